"""Find runs of consecutive rows with the same flag in a global sort order (gaps and islands)."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

Measures = Mapping[str, Callable[[str], Column]]


def with_range_partition_id(
    df: DataFrame, id_column: str, *order_by: Column | str, position: str | None = None
) -> DataFrame:
    """Range-partition `df` into roughly equal parts and add the partition ID as `id_column`.

    A window can be partitioned only by a column, so each ID is routed to its own task. Hash
    partitioning the IDs would give some tasks several ranges and others none.

    Pass a `position` column name to number the rows as well. Positions increase with `order_by`,
    which must then have no ties, and have gaps only between ranges.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartitionByRange(*order_by)
    if position:
        sorted_df = partitioned_df.sortWithinPartitions(*order_by)
        partitioned_df = sorted_df.withColumn(position, monotonically_increasing_id())
    return partitioned_df.withColumn(id_column, spark_partition_id()).repartitionById(
        num_partitions, id_column
    )


def find_consecutive_runs(
    df: DataFrame, position: str, flag: str, measures: Measures
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same `flag`.

    `position` is a unique, sortable column; the result has each run's `first` and `last`
    position. `measures` maps columns to aggregates that can be reapplied to partial results, such
    as `sum`, `min` and `max`.

    Runs are first computed within range partitions of roughly equal size. Only the first and last
    run of a partition can cross its boundaries, so at most two rows per partition are shuffled to
    a single task for merging.
    """
    partitioned_df = with_range_partition_id(df, "_range", position).select(
        "_range",
        col(position).alias("first"),
        col(position).alias("last"),
        flag,
        *measures,
    )
    local_runs = _merge_adjacent_runs(
        partitioned_df, "_range", lit(True), flag, measures
    )

    # Boundary runs form one group. Two runs from the same range never merge: either their flags
    # differ or other runs lie between them.
    range_window = Window.partitionBy("_range").orderBy("first")
    is_boundary = (
        lag("first").over(range_window).isNull()
        | lead("first").over(range_window).isNull()
    )
    grouped_runs = local_runs.withColumn(
        "_group", when(is_boundary, -1).otherwise(col("_range"))
    )
    previous_range = lag("_range").over(Window.partitionBy("_group").orderBy("first"))
    runs = _merge_adjacent_runs(
        grouped_runs, "_group", previous_range != col("_range"), flag, measures
    )
    return runs.drop("_group")


def _merge_adjacent_runs(
    runs: DataFrame,
    group_column: str,
    is_adjacent_to_previous: Column,
    flag: str,
    measures: Measures,
) -> DataFrame:
    """Merge adjacent runs that have the same flag within each group."""
    group_window = Window.partitionBy(group_column).orderBy("first")
    continues_run = is_adjacent_to_previous & col(flag).eqNullSafe(
        lag(flag).over(group_window)
    )
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        runs.withColumn("_opens", when(continues_run, 0).otherwise(1))
        .withColumn("_run", F.sum("_opens").over(running_window))
        .groupBy(group_column, "_run", flag)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *[aggregate(name).alias(name) for name, aggregate in measures.items()],
        )
        .drop("_run")
    )
