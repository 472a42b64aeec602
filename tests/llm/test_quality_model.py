"""Tests for the quality classifier on held-out rows, using synthetic texts and labels."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from revmatch.llm import queries
from revmatch.llm.quality_model import (
    FourierFeatures,
    QualityModel,
    fit_quality_model,
    fit_isotonic_regression,
    with_quality_score,
)
from revmatch.llm.text_statistics import STATISTIC_NAMES, text_statistics
from revmatch.sources.tables import small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import collect_sorted_rows

EXAMPLES_SCHEMA = "statistics array<double>, label int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 2))
    scales = np.array([1.0, 3.0])
    features = FourierFeatures.draw(scales, 20_000, seed=0)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_by_weight():
    fitted = fit_isotonic_regression(
        np.array([0.1, 0.6, 0.8, 0.2, 1]), np.array([1, 1, 1, 2, 1])
    )
    assert fitted == pytest.approx([0.1, 0.45, 0.45, 0.45, 1])


def test_model_learns_calibrated_scores_for_noisy_circular_boundary(spark):
    rng = np.random.default_rng(1)
    statistics = np.zeros((9000, len(STATISTIC_NAMES)))
    statistics[:, :2] = rng.standard_normal((9000, 2))
    probabilities = np.where(np.hypot(*statistics[:, :2].T) < 1.2, 0.9, 0.2)
    rows = list(
        zip(
            statistics.tolist(), (rng.random(9000) < probabilities).astype(int).tolist()
        )
    )
    invalid_rows = [(rows[0][0], None), (rows[0][0], 1000)]
    fitted = fit_quality_model(
        small_table(spark, rows[:6000] + invalid_rows, EXAMPLES_SCHEMA)
    )
    model = QualityModel.from_json(fitted.to_json())
    scores = (
        small_table(spark, rows[6000:], EXAMPLES_SCHEMA)
        .select(model.score("statistics"))
        .collect()
    )
    assert np.abs(np.ravel(scores) - probabilities[6000:]).mean() < 0.06


@pytest.mark.parametrize(("label", "score"), [("NULL", 0.5), ("0", 0), ("1", 1)])
def test_scores_edge_case_texts_with_no_labels_or_single_class(spark, label, score):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, text(1, 200_000)]
    docs_df = with_conflicting_columns(documents(spark, texts), "score")
    examples_df = docs_df.select(text_statistics("text").alias("statistics"))
    model = fit_quality_model(examples_df.selectExpr("*", f"int({label}) AS label"))
    assert collect_sorted_rows(with_quality_score(docs_df, model), "score") == [
        (score,)
    ] * len(texts)
    assert with_quality_score(docs_df.limit(0), model).collect() == []


def test_query_predicts_held_out_labels_without_leakage(spark, corpus, tmp_path):
    scored_rows = collect_sorted_rows(queries.quality_scores(spark, corpus))
    assert all(
        held_out == is_held_out(doc_id) for doc_id, held_out, _, _ in scored_rows
    )
    predictions = {row[0]: row[3] for row in scored_rows}
    labels = read_rows(corpus, "labels")
    held_out_rows = [row for row in labels if is_held_out(row["doc_id"])]
    for quality in (0, 1):
        class_predictions = [
            predictions[row["doc_id"]]
            for row in held_out_rows
            if row["quality"] == quality
        ]
        assert class_predictions.count(quality) >= 0.9 * len(class_predictions)

    for row in held_out_rows:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    doc_rows = [
        (doc["doc_id"], doc["text"], None) for doc in read_rows(corpus, "documents")
    ]
    assert (
        collect_sorted_rows(
            queries.quality_scores(spark, write_documents(tmp_path, doc_rows))
        )
        == scored_rows
    )
