"""Skew-tolerant window operations on per-key timelines.

A window partitioned by user puts all rows of a shared or bot account into one task. These
operators first compute within equally sized range partitions, which distributes such an account
across the cluster even if its timestamps are identical. They then propagate state between
partitions using a few summary rows from each.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    first,
    isnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from revmatch.functions.measures import sum_columns
from revmatch.operators.runs import with_range_partition_id
from revmatch.sources.scratch import materialize

# By default a window buffers this many rows in a plain list; beyond that it allocates memory pages.
BLOCK_ROWS = 4096


def sum_by_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tie_break: Column | str,
    value: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum `measures` by each row's `value` and by `previous`, the last non-null value before it.

    Rows are ordered within each key by `time`, then `tie_break`. With values on some rows and
    measures on the others this is an as-of join; with both on all rows it counts transitions.

    Apart from its sort, a task holds one block of rows and the totals, but no per-key state.
    """
    partitioned_df = with_range_partition_id(
        df, "_range", *keys, time, tie_break, position="_position"
    )
    blocks = partitioned_df.withColumn("_block", expr(f"_position DIV {BLOCK_ROWS}"))
    block_window = Window.partitionBy("_block", "_range").orderBy(*keys, "_position")
    key_window = Window.partitionBy("_block", "_range", *keys).orderBy("_position")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_rows_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    first_key_conditions = [
        col(key).eqNullSafe(first(key).over(running_window)) for key in keys
    ]
    local_state = blocks.withColumns(
        {
            "previous": last(value, ignorenulls=True).over(preceding_rows_window),
            "_first_key": reduce(and_, first_key_conditions, lit(True)),
            "_closes": lead("_block").over(block_window).isNull(),
        }
    )

    # Only a block's first key can inherit a value from earlier blocks, and only its last row can
    # carry one forward. That is at most three groups; other rows are summed without key or block.
    is_boundary = (col("_first_key") & col("previous").isNull()) | col("_closes")
    partial_totals = local_state.groupBy(
        when(is_boundary, struct(*keys)).alias("_key"),
        when(is_boundary, col("_block")).alias("_block"),
        "previous",
        value,
        "_closes",
    ).agg(*sum_columns(measures))

    # Boundary rows are partitioned by key; the other totals stay in separate window partitions.
    preceding_blocks_window = (
        Window.partitionBy("_key", when(isnull("_key"), struct("previous", value)))
        .orderBy("_block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    closing_value = when(col("_closes"), coalesce(value, "previous"))
    inherited_value = last(closing_value, ignorenulls=True).over(
        preceding_blocks_window
    )
    filled_totals = partial_totals.withColumn(
        "previous", coalesce("previous", inherited_value)
    )
    return filled_totals.groupBy("previous", value).agg(*sum_columns(measures))


def with_running_state(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    delta: str,
    value: str,
) -> DataFrame:
    """Add `balance`, the running sum of `delta`, and `latest`, the forward-filled `value`.

    Rows are ordered within each key by `order_by`; keys must not be null. Only the last row of each
    range carries state forward. Range boundaries come from sampling, so the partitioned rows are
    materialized before both steps read them.
    """
    key_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    range_window = Window.partitionBy("_range").orderBy(*keys, *order_by)
    local_state = materialize(
        with_range_partition_id(df, "_range", *keys, *order_by).withColumns(
            {
                "balance": F.sum(delta).over(running_window),
                "latest": last(value, ignorenulls=True).over(running_window),
                "_closes": lead("_range").over(range_window).isNull(),
            }
        )
    )

    # These windows and the broadcast hold one row per range.
    cross_range_window = Window.partitionBy(*keys).orderBy("_range")
    closing_state = local_state.filter("_closes").select(
        lead("_range").over(Window.orderBy("_range")).alias("_next"),
        F.sum("balance").over(cross_range_window).alias("_balance"),
        last("latest", ignorenulls=True).over(cross_range_window).alias("_latest"),
        *keys,
    )
    inherited_state = broadcast(closing_state.withColumnRenamed("_next", "_range"))
    return local_state.join(inherited_state, ["_range", *keys], "left").select(
        *df.columns,
        (col("balance") + coalesce("_balance", lit(0))).alias("balance"),
        coalesce("latest", "_latest").alias("latest"),
    )


def with_session_start(intervals: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Add `session_start` to non-overlapping activity intervals from `first_at` to `last_at`.

    An interval continues the previous session unless the gap between them exceeds `max_gap`.
    """
    key_window = Window.partitionBy(key).orderBy("first_at")
    continues_session = col("first_at") <= lag("last_at").over(key_window) + lit(
        max_gap
    )
    new_session_start = when(continues_session, None).otherwise(col("first_at"))
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marked_intervals = intervals.withColumn("session_start", new_session_start)
    return marked_intervals.withColumn(
        "session_start", F.max("session_start").over(running_window)
    )
