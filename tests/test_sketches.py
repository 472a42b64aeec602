"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from revmatch.analysis import queries, sketches
from tests.support import connect_duckdb


@pytest.fixture(params=["shop_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    return {row[0]: row[1:] for row in rows}


def is_close(estimate, exact):
    return (
        estimate == 0 if exact == 0 else abs(estimate - exact) <= max(2, 0.05 * exact)
    )


def test_active_user_estimates_for_rolling_weeks_and_custom_range(
    spark, data_dir, store
):
    connection = connect_duckdb(data_dir, "fct_user_journey")
    weekly_counts = connection.sql("""
        SELECT day, count(DISTINCT user_id) FILTER (activity_date = day), count(DISTINCT user_id),
               count(DISTINCT user_id) FILTER (had_conversion)
        FROM (SELECT DISTINCT activity_date AS day FROM fct_user_journey)
        JOIN fct_user_journey ON day - activity_date BETWEEN 0 AND 6
        GROUP BY day
    """)
    exact = index_by_key(weekly_counts.fetchall())
    estimates = index_by_key(
        queries.approx_active_users(spark, data_dir, store.root).collect()
    )
    assert estimates.keys() == exact.keys()
    assert all(all(map(is_close, estimates[day], exact[day])) for day in exact)

    march_counts = connection.sql("""
        SELECT count(DISTINCT user_id), count(DISTINCT user_id) FILTER (had_conversion)
        FROM fct_user_journey WHERE month(activity_date) = 3
    """)
    daily_sketches = store.read("daily_user_sketches")
    estimate = sketches.estimate_users_between(
        daily_sketches, date(2025, 3, 1), date(2025, 3, 31)
    )
    assert all(map(is_close, estimate.first(), march_counts.fetchall()[0]))


def test_product_reach(spark, data_dir):
    products = connect_duckdb(data_dir, "dim_products").sql("""
        SELECT product_id, total_add_to_cart, total_purchase_intents, unique_users_carted,
               unique_users_intented
        FROM dim_products WHERE total_add_to_cart + total_purchase_intents > 0
    """)
    exact = index_by_key(products.fetchall())
    estimates = index_by_key(queries.approx_product_reach(spark, data_dir).collect())
    assert estimates.keys() == exact.keys()
    for product, counts in exact.items():
        assert estimates[product][:2] == counts[:2]
        assert all(map(is_close, estimates[product][2:], counts[2:]))


def test_product_reach_is_within_tolerance_at_high_cardinality(spark):
    events = spark.range(400_000).select(
        lit("p_1").alias("product_id"),
        lit("add_to_cart").alias("event_name"),
        (col("id") % 300_000).cast("string").alias("user_id"),
    )
    assert is_close(
        sketches.estimate_product_reach(events).first().users_carted, 300_000
    )


def test_lag_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    daily_lags = connect_duckdb(data_dir, "matched_payments").sql("""
        SELECT report_date, list(lag_minutes ORDER BY lag_minutes)
        FROM matched_payments WHERE event_id IS NOT NULL GROUP BY ALL
    """)
    exact = dict(daily_lags.fetchall())
    estimates = index_by_key(queries.approx_lag_quantiles(spark, data_dir).collect())
    assert estimates.keys() == exact.keys()
    for day, (pair_count, *quantiles) in estimates.items():
        lags = exact[day]
        assert pair_count == len(lags) and quantiles == sorted(quantiles)
        for probability, lag in zip([0.5, 0.9, 0.99], quantiles):
            assert lag in lags
            assert bisect_left(lags, lag) <= (probability + 0.005) * pair_count + 1
            assert bisect_right(lags, lag) >= (probability - 0.005) * pair_count - 1


def test_finds_heavy_hitters_in_client_events(spark, data_dir):
    user_counts = connect_duckdb(data_dir).sql(
        "SELECT user_id, count(*) FROM client_events GROUP BY ALL"
    )
    assert_finds_heavy_hitters(
        queries.approx_heavy_users(spark, data_dir), dict(user_counts.fetchall())
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    user = (
        when(bucket < 3000, "guest")
        .when(bucket < 3050, "")
        .when(bucket < 3089, "just too light")
        .otherwise(col("id").cast("string"))
    )
    events = spark.range(500_000, numPartitions=9).select(user.alias("user_id"))
    exact_counts = {"guest": 150_000, "": 2500, "just too light": 1950} | dict.fromkeys(
        range(345_550), 1
    )
    assert_finds_heavy_hitters(sketches.find_heavy_hitters(events), exact_counts)


def assert_finds_heavy_hitters(result_df, exact_counts):
    heavy_hitters = index_by_key(result_df.collect())
    total = sum(exact_counts.values())
    assert {
        user for user, count in exact_counts.items() if count >= 0.005 * total
    } <= heavy_hitters.keys()
    for user, (estimate, total_rows) in heavy_hitters.items():
        assert exact_counts[user] >= 0.004 * total
        assert abs(estimate - exact_counts[user]) <= 0.001 * total
        assert total_rows == total
