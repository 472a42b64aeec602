"""Settled revenue history by calendar date and across successive loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    date_sub,
    explode,
    lag,
    lead,
    posexplode,
    sequence,
    struct,
    when,
)

from revmatch.functions.classes import is_completed, is_unattributed
from revmatch.functions.money import ratio, to_money, total
from revmatch.functions.times import day_of, is_weekend
from revmatch.sources.feeds import SERVER_LOGS

_DAYS_PER_WEEK = 7


def calendar_revenue(classified_payments: DataFrame) -> DataFrame:
    """Return settled revenue for every day in the ledger's range, with week-over-week measures."""
    daily = classified_payments.groupBy("report_date").agg(
        total("server_amount", is_completed()).alias("revenue"),
        total("server_amount", is_unattributed()).alias("unattributed_revenue"),
    )
    # As in `_fill_missing_days`, the unpartitioned window has only one row per day.
    date_window = Window.orderBy("date_day")
    return _fill_missing_days(daily).select(
        "date_day",
        is_weekend(col("date_day")).alias("is_weekend"),
        "revenue",
        "unattributed_revenue",
        ratio("unattributed_revenue", "revenue").alias("unattributed_share"),
        F.sum("revenue")
        .over(date_window.rowsBetween(1 - _DAYS_PER_WEEK, 0))
        .alias("trailing_week_revenue"),
        (col("revenue") - lag("revenue", _DAYS_PER_WEEK).over(date_window)).alias(
            "week_change"
        ),
    )


def compute_revenue_restatements(raw_payments: DataFrame) -> DataFrame:
    """Compute each day's completed payment count and revenue as of every load that changed either.

    A payment version is valid from its own load until the next load containing that payment. Each
    version is posted once and reversed when superseded, so no load has to be replayed.
    """
    versions = raw_payments.select(
        "tx_id",
        "load_id",
        day_of("tx_timestamp").alias("report_date"),
        when(is_completed(), to_money("amount")).alias("settled"),
    ).distinct()
    next_load = lead("load_id").over(Window.partitionBy("tx_id").orderBy("load_id"))
    entries = (
        versions.withColumn("next_load", next_load)
        .filter(col("settled").isNotNull())
        .select(
            "report_date",
            "settled",
            posexplode(array("load_id", "next_load")).alias("reversal", "load_id"),
        )
    )
    sign = when(col("reversal") == 1, -1).otherwise(1)
    changes = (
        entries.filter(col("load_id").isNotNull())
        .groupBy("report_date", "load_id")
        .agg(
            F.sum(sign).alias("txns_change"),
            F.sum(sign * col("settled")).alias("revenue_change"),
        )
        .filter((col("txns_change") != 0) | (col("revenue_change") != 0))
    )
    cumulative_window = Window.partitionBy("report_date").orderBy("load_id")
    return changes.select(
        "report_date",
        "load_id",
        F.sum("txns_change").over(cumulative_window).alias("completed_txns"),
        F.sum("revenue_change").over(cumulative_window).alias("revenue"),
        "txns_change",
        "revenue_change",
    )


def ledger_corrections(raw_payments: DataFrame) -> DataFrame:
    """Return one row per payment update, with the changed columns and the settled revenue delta.

    This is the audit trail for `compute_revenue_restatements`. Amounts are compared to the cent.
    """
    versions = raw_payments.withColumn("amount", to_money("amount"))
    tracked_cols = [name for name in SERVER_LOGS.columns if name != SERVER_LOGS.key]
    version_window = Window.partitionBy("tx_id").orderBy("load_id")
    with_previous = (
        versions.select("tx_id", "load_id", *tracked_cols)
        .distinct()
        .withColumn("settled", when(is_completed(), col("amount")).otherwise(0))
        .withColumn(
            "was", lag(struct("load_id", "settled", *tracked_cols)).over(version_window)
        )
    )
    changed_cols = [
        when(~col(name).eqNullSafe(col("was")[name]), name) for name in tracked_cols
    ]
    return (
        with_previous.filter(col("was").isNotNull())
        .select(
            "tx_id",
            "load_id",
            col("was.load_id").alias("previous_load_id"),
            concat_ws(",", *changed_cols).alias("changed_columns"),
            col("was.status").alias("previous_status"),
            "status",
            (col("settled") - col("was.settled")).alias("settled_change"),
        )
        .filter(col("changed_columns") != "")
    )


def _fill_missing_days(daily: DataFrame) -> DataFrame:
    """Add zero-filled rows for missing dates. The unpartitioned window has only one row per day."""
    next_date = lead("report_date").over(Window.orderBy("report_date"))
    date_ranges = daily.withColumn(
        "until", coalesce(date_sub(next_date, 1), "report_date")
    )
    date_spine = date_ranges.withColumn(
        "date_day", explode(sequence("report_date", "until"))
    )
    has_data = col("date_day") == col("report_date")
    measures = [when(has_data, col(m)).otherwise(0).alias(m) for m in daily.columns[1:]]
    return date_spine.select("date_day", *measures)
