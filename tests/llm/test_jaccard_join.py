"""Tests comparing the Jaccard similarity join with a brute-force reference on synthetic text."""

import itertools
import random

import pytest

from revmatch.llm import jaccard_join, queries
from revmatch.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
    find_similar_pairs,
)
from revmatch.sources.tables import small_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    documents,
    unique_text,
    text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def shingles(content, width=5):
    words = (content or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(texts, similarity=SimilarityConfig()):
    shingle_sets, labels = [
        shingles(content, similarity.width) for content in texts
    ], list(range(len(texts)))
    for (a, x), (b, y) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(x & y)
        if overlap and 100 * overlap >= similarity.percent * (
            len(x) + len(y) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingle_sets[n]), label) for n, label in enumerate(labels)]


def make_near_duplicates(seed, families, members):
    """Generate texts by lightly editing earlier ones, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for family in range(families):
        variants = [
            unique_text(family, rng.randint(6, 80))
            + unique_text("footer", rng.choice([0, 30]))
        ]
        for _ in range(members):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 4)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 2)] = unique_text(
                    rng.randrange(4), rng.randint(0, 2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


def test_components_handle_exact_threshold_transitive_matches_and_edge_cases(spark):
    words = unique_text("edge", 60)
    long_text = text("long", 150_000)
    at_threshold = [" ".join(words[:16]), " ".join(words[:20]), " ".join(words[:12])]
    chain = [
        " ".join(unique_text("chain", 90)[start : start + 40])
        for start in range(0, 50, 4)
    ]
    texts = [
        *at_threshold,
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a B  c d",
        "É",
        "é",
        long_text,
        f"x {long_text}",
    ]
    actual = collect_sorted_rows(near_duplicate_components(documents(spark, texts)))
    assert actual[:3] == [(0, 12, 0), (1, 16, 0), (2, 8, 2)]
    assert {component for _, _, component in actual[3:16]} == {3}
    assert actual == brute_force_clusters(texts)


@pytest.mark.parametrize(
    ("similarity", "tile_load"),
    [(SimilarityConfig(), 64_000), (SimilarityConfig(width=3, percent=85), 1500)],
)
def test_components_match_brute_force(spark, monkeypatch, similarity, tile_load):
    monkeypatch.setattr(jaccard_join, "TILE_LOAD", tile_load)
    texts = make_near_duplicates(tile_load, families=12, members=40)
    components_df = near_duplicate_components(documents(spark, texts), similarity)
    assert collect_sorted_rows(components_df) == brute_force_clusters(texts, similarity)


def test_finds_all_similar_pairs_of_representatives(spark):
    texts = make_near_duplicates(1, families=6, members=30)
    sets = list(map(shingles, texts))
    representatives = list(map(sets.index, sets))
    all_pairs = itertools.combinations(sorted(set(representatives)), 2)
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in all_pairs
    ]

    result = find_similar_pairs(documents(spark, texts))
    assert collect_sorted_rows(result.pairs) == [
        pair for pair in scored_pairs if pair[2] >= 0.75
    ]
    assert collect_sorted_rows(result.membership) == list(enumerate(representatives))


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(candidates_df, *args):
        comparison_counts.append(candidates_df.distinct().count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    words = unique_text("template", 150)
    texts = [
        " ".join([*words[: n % 150], f"own{n}", *words[n % 150 :]]) for n in range(1500)
    ]
    components_df = near_duplicate_components(documents(spark, texts))
    assert collect_sorted_rows(components_df.groupBy("component_id").count()) == [
        (0, 1500)
    ]
    assert sum(comparison_counts) < 10 * len(texts)


def test_returns_one_result_per_row_with_null_and_duplicate_ids(spark):
    shared_text = text(1, 80)
    other_text = text(2, 80)
    singleton_text = text(3, 80)
    rows = [
        (None, shared_text),
        (5, shared_text),
        (5, shared_text),
        (7, f"{shared_text} x"),
        (7, other_text),
        (None, singleton_text),
    ]
    docs_df = small_table(spark, [(*row, None) for row in rows], DOCUMENTS_SCHEMA)
    assert collect_sorted_rows(near_duplicate_components(docs_df)) == [
        (None, 76, None),
        (None, 76, 5),
        (5, 76, 5),
        (5, 76, 5),
        (7, 76, 7),
        (7, 77, 5),
    ]


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    content = text(1, 80)
    rows = [
        (3, content, "a"),
        (3, content, "a"),
        (4, content, "b"),
        (5, None, None),
        (None, "x", "c"),
    ]
    docs_df = with_conflicting_columns(
        small_table(spark, rows, DOCUMENTS_SCHEMA), "component_id", "_place"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "source", "_place") == [
        (3, "a", "mine"),
        (5, None, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_reference_sql(
        queries.near_duplicates(spark, corpus), corpus, "near_duplicates"
    )
