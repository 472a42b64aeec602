"""Deduplicate by key, and upsert a batch into a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, lit, row_number


def dedup_latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("load_id",)
) -> DataFrame:
    """Keep the latest row per key according to `order`. Tied rows must be exact duplicates.

    Spark keeps only the top row per key in each task before the shuffle, so a heavily duplicated
    key does not cause skew. Filter on other columns after deduplicating, not before, or a
    superseded row may be returned.
    """
    return _first_per_key(df, keys, [desc(name) for name in order])


def dedup_earliest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("load_id",)
) -> DataFrame:
    """Keep the earliest row per key according to `order` (by default, the first one loaded)."""
    return _first_per_key(df, keys, [asc(name) for name in order])


def upsert_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("load_id",),
) -> DataFrame:
    """Upsert `batch` into `target` in a single shuffle, leaving one row per key.

    A batch row replaces the whole target row, including with nulls. Duplicates within either side
    resolve to the latest row by `order`. The operation is idempotent.
    """
    combined = target.withColumn("_in_batch", lit(False)).unionByName(
        batch.withColumn("_in_batch", lit(True)), allowMissingColumns=True
    )
    return dedup_latest(combined, keys, ["_in_batch", *order]).drop("_in_batch")


def _first_per_key(
    df: DataFrame, keys: Sequence[str], order: list[Column]
) -> DataFrame:
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_num).filter(col("_place") == 1).drop("_place")
