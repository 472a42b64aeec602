"""Aggregate expressions shared by several models."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, negative, struct, when

from revmatch.functions import classes

FUNNEL_COUNTS = ("page_views", "add_to_cart_count", "purchase_intent_count")
PAYMENT_COUNTS = ("total_txns", "completed_txns", "failed_txns")
STAGE_FLAGS = (
    "had_page_view",
    "had_add_to_cart",
    "had_purchase_intent",
    "had_conversion",
)


def funnel_counts() -> list[Column]:
    """Count events per funnel stage, aliased to the names in `FUNNEL_COUNTS`."""
    stages = classes.is_page_view(), classes.is_cart_add(), classes.is_intent()
    return [count_if(stage).alias(name) for name, stage in zip(FUNNEL_COUNTS, stages)]


def payment_counts() -> list[Column]:
    """Count total, completed and failed payments, aliased to the names in `PAYMENT_COUNTS`."""
    conditions = col("tx_id").isNotNull(), classes.is_completed(), classes.is_failed()
    return [
        count_if(condition).alias(name)
        for name, condition in zip(PAYMENT_COUNTS, conditions)
    ]


def stage_flags() -> list[Column]:
    """Flag whether any row reached each funnel stage, aliased to the names in `STAGE_FLAGS`."""
    stages = (
        classes.is_page_view,
        classes.is_cart_add,
        classes.is_intent,
        classes.is_completed,
    )
    return [
        (count_if(stage()) > 0).alias(name) for name, stage in zip(STAGE_FLAGS, stages)
    ]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Sum partial aggregates, preserving their column names."""
    return [F.sum(name).alias(name) for name in names]


def most_frequent_value(
    value_col: str, count_col: str, condition: Column | bool = True
) -> Column:
    """Return the non-null value with the highest count, breaking ties by the smallest value.

    Expects one pre-aggregated row per value. Unlike `mode`, this keeps no frequency map per group,
    so it scales to high-cardinality groups.
    """
    sort_key = struct(negative(count_col).alias("rank"), value_col)
    return F.min(when(col(value_col).isNotNull() & condition, sort_key))[value_col]
