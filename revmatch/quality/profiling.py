"""Profile the raw feeds: column statistics, load statistics and duplicates."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from revmatch.functions.classes import is_intent, is_page_view
from revmatch.functions.money import ratio, total
from revmatch.functions.times import day_of
from revmatch.models.staging import stage_events
from revmatch.operators.joins import union_by_name, union_with_label
from revmatch.sources.feeds import CLIENT_EVENTS

# Suffix and data type of each min/max column pair in a column profile.
_RANGE_TYPES = {"text": "string", "number": "double", "time": "timestamp_ntz"}


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, null and exact distinct counts and min/max for each column of a stored table.

    Each column is scanned and aggregated separately. With Parquet column pruning, this reads no
    more data than a single scan of all columns, and it shuffles single values instead of wide rows.
    """
    return union_with_label(
        "column_name", {name: _profile_column(df, name) for name in columns}
    )


def load_stats(raw: DataFrame, key: str) -> DataFrame:
    """Count source rows, distinct keys, new keys, and current and superseded rows per load."""
    # The set is bounded by the number of loads, no matter how many duplicates a key has.
    loads_per_key = raw.groupBy(key).agg(collect_set("load_id").alias("loads"))
    per_key_and_load = loads_per_key.select("loads", explode("loads").alias("load_id"))
    key_counts = per_key_and_load.groupBy("load_id").agg(
        count("*").alias("distinct_keys"),
        count_if(col("load_id") == array_min("loads")).alias("new_keys"),
        count_if(col("load_id") == array_max("loads")).alias("loaded_rows"),
    )
    row_counts = raw.groupBy("load_id").agg(count("*").alias("source_rows"))
    return row_counts.join(key_counts, "load_id").withColumn(
        "duplicates_removed", col("source_rows") - col("loaded_rows")
    )


def arrival_lateness(
    raw: DataFrame,
    key: str,
    time_column: str,
    first_day: date | None = None,
    interval: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return the distribution of days from event date to each key's first and last delivery.

    `share_arrived` shows how long a day's rows take to arrive, and `share_final` how long until
    they stop changing. Load 1 corresponds to `first_day`, with one load every `interval`. If
    omitted, `first_day` is the date that maximizes on-time rows, with ties going to the latest.
    """

    def to_epoch_day(day: Column) -> Column:
        return unix_date(day).cast("long")

    # Derive lateness from the schedule start date that would make the row on time.
    load_offset_days = floor((col("load_id") - 1) * (interval / timedelta(days=1)))
    implied_start = (to_epoch_day(day_of(time_column)) - load_offset_days).alias(
        "start"
    )
    deliveries = raw.select(key, "load_id", implied_start)
    if first_day:
        start = to_epoch_day(lit(first_day))
    else:
        start_counts = deliveries.groupBy("start").count()
        start = lit(
            start_counts.agg(max_by("start", struct("count", "start"))).first()[0]
        )

    starts = array(min_by("start", "load_id"), max_by("start", "load_id")).alias(
        "starts"
    )
    counts = (
        deliveries.groupBy(key)
        .agg(starts)
        .select(posexplode("starts").alias("is_last", "start"))
        .groupBy(greatest(start - col("start"), lit(0)).alias("days_late"))
        .agg(
            count_if(col("is_last") == 0).alias("first_deliveries"),
            count_if(col("is_last") == 1).alias("last_deliveries"),
        )
    )

    def cumulative_share(count_column: str) -> Column:
        """Return the running total as a fraction of the overall total.

        The unpartitioned windows are small: one row per `days_late` value.
        """
        cumulative = Window.orderBy("days_late")
        overall = Window.partitionBy()
        return ratio(
            F.sum(count_column).over(cumulative), F.sum(count_column).over(overall)
        )

    return counts.select(
        "*",
        cumulative_share("first_deliveries").alias("share_arrived"),
        cumulative_share("last_deliveries").alias("share_final"),
    )


def duplicate_profile(raw_events: DataFrame) -> DataFrame:
    """Count identical and conflicting duplicate events per event type.

    Duplicates are compared by a 64-bit hash to avoid shuffling URLs.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in CLIENT_EVENTS.columns for expr in (name, isnull(name))
    ]
    fingerprinted = raw_events.withColumn("fingerprint", xxhash64(*hash_inputs))
    per_event = fingerprinted.groupBy("event_id").agg(
        max_by("event_name", "load_id").alias("event_name"),
        count("*").alias("copies"),
        (F.min("fingerprint") == F.max("fingerprint")).alias("agree"),
    )
    has_duplicates = col("copies") > 1
    per_type = per_event.groupBy("event_name").agg(
        count("*").alias("events"),
        F.sum("copies").alias("raw_rows"),
        F.sum(col("copies") - 1).alias("surplus_rows"),
        count_if(has_duplicates).alias("repeated_keys"),
        count_if(has_duplicates & col("agree")).alias("identical_keys"),
        count_if(~col("agree")).alias("conflicting_keys"),
    )
    return per_type.withColumn("inflation_rate", ratio("surplus_rows", "events"))


def conversion_rate_distortion(raw_events: DataFrame) -> DataFrame:
    """Return the daily conversion rate (intents per page view) before and after deduplication."""
    is_staged = col("load_id").isNull()
    combined = union_by_name([raw_events, stage_events(raw_events)])
    daily = combined.groupBy(day_of("event_timestamp").alias("activity_date")).agg(
        count_if(~is_staged & is_page_view()).alias("raw_page_views"),
        count_if(~is_staged & is_intent()).alias("raw_intents"),
        count_if(is_staged & is_page_view()).alias("page_views"),
        count_if(is_staged & is_intent()).alias("intents"),
    )
    return daily.withColumns(
        {
            "raw_rate": ratio("raw_intents", "raw_page_views"),
            "true_rate": ratio("intents", "page_views"),
        }
    )


def _profile_column(df: DataFrame, column: str) -> DataFrame:
    col_kind = _range_kind(df.schema[column].dataType)
    bounds = [
        (agg_fn("value") if kind == col_kind else lit(None))
        .cast(dtype)
        .alias(f"{prefix}_{kind}")
        for kind, dtype in _RANGE_TYPES.items()
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    ]
    value_counts = df.groupBy(col(column).alias("value")).count()
    return value_counts.agg(
        total("count").alias("row_count"),
        total("count", isnull("value")).alias("null_count"),
        count("value").alias("distinct_count"),
        *bounds,
    )


def _range_kind(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return (
        "time"
        if isinstance(data_type, TimestampNTZType | TimestampType | DateType)
        else "text"
    )
