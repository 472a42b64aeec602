"""Tests comparing multi-index nearest neighbour search with a brute-force reference."""

from dataclasses import replace

import numpy as np
import pytest

from revmatch.llm import multi_index, queries
from revmatch.llm.multi_index import (
    build_index,
    iter_cells_by_distance,
    fit_quantiser,
    measure_recall,
    search,
)
from revmatch.sources.tables import small_table
from tests.llm.support import read_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, query_ids, k=5):
    vectors = {vec_id: np.array(vector, float) for vec_id, vector in rows}

    def cosine(a, b):
        return (a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum()))

    for query_id in query_ids:
        neighbours = sorted(
            (-cosine(vectors[n], vectors[query_id]), n)
            for n in vectors
            if n != query_id
        )
        yield from (
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(neighbours[:k], start=1)
        )


def test_cells_are_ordered_by_summed_distance():
    left, right = np.random.default_rng(0).integers(5, size=(2, 9))
    cells = list(iter_cells_by_distance(left, right[:7]))
    distances = np.add.outer(left, right[:7]).ravel()
    assert sorted(cells) == list(range(63)) and distances[cells].tolist() == sorted(
        distances
    )


def test_exhaustive_search_is_exact_across_tiles_and_ties(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "TILE_ENTRIES", 30)
    monkeypatch.setattr(multi_index, "TILE_QUERIES", 8)
    vectors = np.random.default_rng(1).standard_normal((300, 7))
    vectors[::3] = vectors[0]
    vectors[1] = 2 * vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = small_table(spark, rows, VECTORS_SCHEMA)
    quantiser = replace(fit_quantiser(vectors_df, centroids=2), probe_share=1)
    index_df = build_index(vectors_df, quantiser)
    assert index_df.count() == 300
    actual = collect_sorted_rows(
        search(index_df, quantiser, vectors_df.filter("vec_id % 10 = 0"))
    )
    assert actual == list(brute_force_knn(rows, range(0, 300, 10)))


def test_clustered_vectors_reach_high_recall_with_small_probe_share(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.standard_normal((100, 16)), 30, axis=0)
    vectors += 0.1 * rng.standard_normal(vectors.shape)
    vectors_df = small_table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    quantiser = fit_quantiser(vectors_df, sample_rows=1500)
    assert quantiser.probe_share < 0.05
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert (
        measure_recall(build_index(vectors_df, quantiser), quantiser, queries_df) >= 0.9
    )


def test_search_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(1, [3.0, 4.0]), (1, [3.0, 4.0]), (2, [1.0]), (3, [0.0, -1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=4), (None, [1.0, 1.0])]
    vectors_df = with_conflicting_columns(
        small_table(spark, rows, VECTORS_SCHEMA), "cell", "score", "rank"
    )
    quantiser = fit_quantiser(vectors_df)
    assert collect_sorted_rows(
        search(build_index(vectors_df, quantiser), quantiser, vectors_df)
    ) == [
        (1, 1, 2, 0.6),
        (1, 2, 3, -0.8),
        (2, 1, 1, 0.6),
        (2, 2, 3, 0),
        (3, 1, 2, 0),
        (3, 2, 1, -0.8),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    vectors_df = small_table(spark, [(0, [1.0])], VECTORS_SCHEMA).limit(len(rows))
    quantiser = fit_quantiser(vectors_df)
    assert (
        search(build_index(vectors_df, quantiser), quantiser, vectors_df).collect()
        == []
    )


def test_query_recall_is_at_least_90_percent(spark, corpus):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(corpus, "embeddings")
    ]
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    expected = {
        (query_id, n, score)
        for query_id, _, n, score in brute_force_knn(rows, query_ids)
    }
    actual = collect_sorted_rows(
        queries.nearest_neighbours(spark, corpus), "query_id", "vec_id", "score"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)
