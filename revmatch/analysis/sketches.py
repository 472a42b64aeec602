"""Approximate aggregates from mergeable sketches, for feeds too large to count exactly on every run."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from revmatch.functions.classes import is_cart_add, is_completed, is_intent
from revmatch.models.staging import user_activity

# Log2 of the HyperLogLog bucket counts. The standard errors are about 0.6% and 1.1%.
# Low-cardinality sketches stay small and are nearly exact.
_DAY_SKETCH_LG_K = 15
_PRODUCT_SKETCH_LG_K = 13

# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
_LAG_QUANTILES = {"lag_p50": 0.5, "lag_p90": 0.9, "lag_p99": 0.99}

# Per-partition frequency sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def daily_user_sketches(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of active and paying users, to be stored for reuse."""
    return (
        user_activity(events, payments)
        .groupBy("activity_date")
        .agg(
            _user_sketch(lit(True), _DAY_SKETCH_LG_K).alias("users"),
            _user_sketch(is_completed(), _DAY_SKETCH_LG_K).alias("payers"),
        )
    )


def estimate_users_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct active and paying users from `start_date` to `end_date`, inclusive."""
    return daily_sketches.filter(
        col("activity_date").between(start_date, end_date)
    ).agg(
        _estimate_distinct_count("users").alias("active_users"),
        _estimate_distinct_count("payers").alias("paying_users"),
    )


def estimate_weekly_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily users and trailing 7-day users and payers for each day with activity."""
    activity_date = col("activity_date")
    rolling_weeks = daily_sketches.withColumn(
        "week_end", explode(sequence(activity_date, date_add(activity_date, 6)))
    )
    daily_users = when(activity_date == col("week_end"), hll_sketch_estimate("users"))
    estimates = rolling_weeks.groupBy("week_end").agg(
        F.max(daily_users).alias("daily_users"),
        _estimate_distinct_count("users").alias("weekly_users"),
        _estimate_distinct_count("payers").alias("weekly_payers"),
    )
    active_days = estimates.filter(col("daily_users").isNotNull())
    return active_days.withColumnRenamed("week_end", "activity_date")


def estimate_product_reach(events: DataFrame) -> DataFrame:
    """Return exact cart add and intent counts per product, with approximate distinct user counts."""

    def approx_distinct_users(condition: Column) -> Column:
        return hll_sketch_estimate(_user_sketch(condition, _PRODUCT_SKETCH_LG_K))

    return (
        events.filter(col("product_id").isNotNull() & (is_cart_add() | is_intent()))
        .groupBy("product_id")
        .agg(
            count_if(is_cart_add()).alias("total_add_to_cart"),
            count_if(is_intent()).alias("total_purchase_intents"),
            approx_distinct_users(is_cart_add()).alias("users_carted"),
            approx_distinct_users(is_intent()).alias("users_intented"),
        )
    )


def estimate_lag_quantiles(reconciliation: DataFrame) -> DataFrame:
    """Estimate the daily p50, p90 and p99 lag from intent to payment, in minutes."""
    quantiles = percentile_approx(
        "lag_minutes", list(_LAG_QUANTILES.values()), _RANK_ACCURACY
    )
    return (
        reconciliation.filter(col("event_id").isNotNull())
        .groupBy("report_date")
        .agg(
            count("*").alias("matched_pairs"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_LAG_QUANTILES)
            ],
        )
    )


def find_heavy_hitters(
    raw_events: DataFrame, min_share: float = 0.005, slack: float = 0.001
) -> DataFrame:
    """Return every user with at least `min_share` of all rows, and none below `min_share - slack`.

    Uses a single-pass frequent-items sketch, so only sketches are shuffled. A sketch tracking n users
    has an error of at most 3.5 / n of all rows; n is chosen to keep this below `slack / 2`.
    """
    if not 0 < slack < min_share:
        raise ValueError("slack must lie between 0 and share")
    threshold = min_share - slack / 2
    max_items_tracked = lit(math.ceil(8 / slack))
    top_k = lit(math.ceil(1 / (min_share - slack)))
    partial_sketches = raw_events.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        call_function(
            "approx_top_k_accumulate", col("user_id"), max_items_tracked
        ).alias("sketch"),
        count("*").alias("rows"),
    )
    # Combining zero sketches raises an error, so group by a constant to get no rows for empty input.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_k_estimates = call_function("approx_top_k_estimate", col("sketch"), top_k)
    user_counts = merged.select(
        inline(top_k_estimates).alias("user_id", "estimated_rows"), "total_rows"
    )
    return user_counts.filter(col("estimated_rows") >= col("total_rows") * threshold)


def _user_sketch(condition: Column, lg_k: int) -> Column:
    """Build an HLL sketch of matching users. Ids are hashed because the sketch ignores empty ids."""
    return hll_sketch_agg(when(condition, xxhash64("user_id")), lg_k)


def _estimate_distinct_count(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col, allowDifferentLgConfigK=True))
