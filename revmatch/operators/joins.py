"""Skew-tolerant joins and union helpers.

Spark broadcasts a side whose size is under the session's threshold. Otherwise it shuffles both,
and adaptive query execution (AQE) splits skewed partitions across tasks.

AQE can split a partition only if both sides come directly from a shuffle. A side that was just
deduplicated is already partitioned by its key and would not be shuffled again. These joins
therefore compare a hash of the key as well as the key itself, which costs the smaller side one
extra shuffle but keeps skew join optimization possible.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

# At eight bytes each, this many key hashes make a broadcast of a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def left_join_unique(
    rows: DataFrame,
    foreign_key: str,
    lookup_df: DataFrame,
    lookup_key: str,
    row_id: str | None = None,
) -> DataFrame:
    """Left join `rows` to `lookup_df` where `foreign_key` equals the unique `lookup_key`.

    If many foreign keys are null, pass a `row_id` column to distribute those rows across tasks.
    """
    return _join_on_key(rows, foreign_key, lookup_df, lookup_key, "left", row_id)


def having_key(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose `column` is in the single-column DataFrame `keys` (semi-join)."""
    return _join_on_key(rows, column, keys.toDF("_key").distinct(), "_key", "left_semi")


def anti_join_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose `column` is not in the single-column DataFrame `keys`."""
    return _join_on_key(rows, column, keys.toDF("_key").distinct(), "_key", "left_anti")


def prefilter_by_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Drop rows whose `column` is not in `keys`, on a best-effort basis and without a shuffle.

    Use this on a raw feed before deduplicating and joining it. A regular semi-join would shuffle
    every duplicate of a hot key, and duplicates compress so well that AQE does not detect the skew.
    `keys` is counted first, so pass a materialized table. If the count exceeds
    `MAX_BROADCAST_KEYS`, `rows` is returned unfiltered.
    """
    if keys.count() > MAX_BROADCAST_KEYS:
        return rows
    key_hashes = keys.select(xxhash64(*keys.columns).alias("_hash"))
    return rows.join(
        broadcast(key_hashes), xxhash64(column) == col("_hash"), "left_semi"
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, prepending `label_column` with each row's source table name."""
    return union_by_name(
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def _join_on_key(
    rows: DataFrame,
    foreign_key: str,
    lookup_df: DataFrame,
    lookup_key: str,
    how: str,
    row_id: str | None = None,
) -> DataFrame:
    distribution_key = coalesce(foreign_key, row_id) if row_id else foreign_key
    join_condition = (xxhash64(distribution_key) == xxhash64(lookup_key)) & (
        col(foreign_key) == col(lookup_key)
    )
    return rows.join(lookup_df, join_condition, how)
