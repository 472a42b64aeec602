"""Tests for ML model quality on holdout data and for reproducibility."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from revmatch.learning import failures, queries, segments
from revmatch.models.graph import Models
from revmatch.sources.tables import small_table
from tests.support import (
    connect_duckdb,
    intent,
    payment,
    collect_sorted_rows,
    write_tables,
)


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_failure_model_beats_base_rate_on_holdout_set(spark, shop_data, tmp_path):
    examples = connect_duckdb(shop_data, "matched_payments").sql("""
        SELECT tx_id, status = 'failed' AS failed,
               max(report_date) OVER () - report_date < 7 AS held
        FROM matched_payments
        QUALIFY event_id IS NOT NULL AND status IN ('completed', 'failed')
    """)
    base_rate = np.mean(
        [failed for _, failed, is_holdout in examples.fetchall() if not is_holdout]
    )
    holdout_rows = sorted(
        (tx_id, failed)
        for tx_id, failed, is_holdout in examples.fetchall()
        if is_holdout
    )

    predictions = collect_sorted_rows(
        queries.payment_failure_model(spark, shop_data, str(tmp_path / "model"))
    )
    assert [row[:2] for row in predictions] == holdout_rows
    labels = np.array([row[1] for row in predictions])
    probabilities = np.array([row[2] for row in predictions])
    roc_auc = (
        np.mean(np.sign(probabilities[labels][:, None] - probabilities[~labels]) + 1)
        / 2
    )
    assert roc_auc >= 0.66
    assert log_loss(labels, probabilities) < log_loss(labels, base_rate)

    models = Models.from_folder(spark, shop_data)
    examples_df = failures.build_payment_examples(
        models.intents, models.classified_payments
    )
    saved_model = PipelineModel.load(str(tmp_path / "model"))
    assert set(predictions) <= set(
        collect_sorted_rows(failures.score_payments(saved_model, examples_df))
    )


def test_backtest_does_not_leak_holdout_labels_or_future_payments(
    spark, shop_data, tmp_path
):
    models = Models.from_folder(spark, shop_data)
    holdout_start = date(2025, 3, 20)

    def run_backtest(payments_df, model_name):
        examples_df = failures.build_payment_examples(models.intents, payments_df)
        predictions_df = failures.backtest(
            examples_df, holdout_start, str(tmp_path / model_name)
        )
        return set(collect_sorted_rows(predictions_df, "tx_id", "failure_probability"))

    is_completed_holdout = (col("report_date") >= holdout_start) & (
        col("status") == "completed"
    )
    altered_df = (
        models.classified_payments.filter("report_date < DATE '2025-03-25'")
        .withColumn(
            "status", when(is_completed_holdout, "failed").otherwise(col("status"))
        )
        .repartition(5)
    )
    assert (
        set()
        < run_backtest(altered_df, "altered")
        < run_backtest(models.classified_payments, "whole")
    )


def test_payments_are_scored_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        client_events=[intent("a1", None)],
        server_logs=[payment("tx_1", -1e12, "a1")],
    )
    assert collect_sorted_rows(queries.payment_failure_model(spark, data_dir)) == [
        ("tx_1", False, 0.5)
    ]


def test_segments_are_compact_converged_and_deterministic(spark, shop_data, configure):
    users = collect_sorted_rows(queries.user_segments(spark, shop_data))
    profiles = connect_duckdb(shop_data, "dim_users").table("dim_users")
    expected_profiles = profiles.select(
        "user_id", *segments.BEHAVIOUR_COLUMNS
    ).fetchall()
    assert [row[:-1] for row in users] == sorted(expected_profiles)

    features = np.log1p([row[1:-1] for row in users])
    labels = np.array([row[-1] for row in users])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * features.var(
        axis=0
    ).sum() * len(features)
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))

    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert collect_sorted_rows(queries.user_segments(spark, shop_data)) == users


@pytest.mark.parametrize("views", [[7], [0, 1, 9], [0, 1000, 1001, 1002, 10**6]])
def test_up_to_k_distinct_points_get_separate_segments(spark, views):
    rows = [(count, 0, 0, 0, 0) for count in views + views[:1] * 50]
    behaviour_df = small_table(
        spark, rows, ", ".join(f"{name} long" for name in segments.BEHAVIOUR_COLUMNS)
    )
    segments_df = (
        segments.segment_users(behaviour_df).select("segment", "page_views").distinct()
    )
    assert collect_sorted_rows(segments_df) == list(enumerate(views))
