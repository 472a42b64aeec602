"""Mix sources by target weight, truncating each at its exact word budget.

Uses only built-in Spark functions, and only aggregates are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from revmatch.llm.frames import AliasedFrame, null_safe_join, stored
from revmatch.llm.text import first_words, word_count
from revmatch.operators.dedup import dedup_earliest
from revmatch.operators.runs import with_range_partition_id

_ROW_KEY = ["doc_id", "source", "text_hash"]


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row of `doc_id`, `source` and `text`.

    `weights` is either a table of `source` and `weight`, or a sequence assigned round-robin to the
    sources in code point order, nulls last. Sources without a positive weight get no budget. The
    others split `budget_share` of the total word count by weight. Each is capped at `max_epochs`
    times its own size, and the excess is redistributed by weight to the uncapped sources.

    A source is repeated for as many full epochs as fit its target, rounded to a whole word. The
    final epoch is shuffled using `seed` and stops within the document that reaches the target.

    Returns `doc_id`, `source`, `text_hash`, `size`, `source_size`, `target` and `taken` for each
    row. Duplicate rows are counted separately, and texts with no words are never sampled.
    """
    text_hash = xxhash64("text").alias("text_hash")
    size = word_count("text").alias("size")
    doc_sizes = stored(docs.select("doc_id", "source", text_hash, size))
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(
        stored(_with_weights(sources, weights)), budget_share, max_epochs
    )

    random_order = [
        xxhash64(lit(seed), "doc_id", "text_hash"),
        col("doc_id"),
        col("text_hash"),
    ]
    with_offsets = null_safe_join(
        with_prefix_sum(doc_sizes, ["source"], random_order, "size"),
        targets,
        ["source"],
    )
    last_epoch_words = greatest(least(col("rest") - col("before"), "size"), lit(0))
    sampled_words = col("epochs") * col("size") + last_epoch_words
    return with_offsets.select(
        *_ROW_KEY, "size", "source_size", "target", sampled_words.alias("taken")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each document once for every zero-based `epoch` in which `plan` samples it.

    Repeated documents keep their `doc_id`. The text that reaches a source's target is truncated
    there. Rows with the same id, source and text are interchangeable, so one represents them all.
    """
    aliased = AliasedFrame(docs)
    text = aliased["text"]
    keyed = aliased.rows.withColumns(
        {
            "doc_id": aliased["doc_id"],
            "source": aliased["source"],
            "text_hash": xxhash64(text),
        }
    )
    # Use a single struct key so that the deduplication and the join share one shuffle of the texts.
    join_key = struct(*_ROW_KEY).alias("key")
    texts = dedup_earliest(keyed.select(*aliased.columns, join_key), ["key"], ["key"])
    sampled = plan.filter(col("taken") > 0).select(join_key, "size", "taken")
    epochs = explode(sequence(lit(0), expr("int((taken - 1) div size)")))
    repeated = texts.join(sampled, "key").withColumn("epoch", epochs)
    remaining_words = col("taken") - col("epoch") * col("size")
    truncated = when(
        remaining_words < col("size"), first_words(text, remaining_words)
    ).otherwise(text)
    return aliased.restore(repeated, text=truncated, epoch=col("epoch"))


def with_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` within each group.

    Rows are range-partitioned evenly, regardless of group skew. Each partition computes a local
    prefix sum, which is offset by the group's totals from earlier partitions. Range boundaries come
    from sampling, so the partitions are materialised before both steps read them.
    """
    range_window = Window.partitionBy("range", *group_cols).orderBy(*order_by)
    partitioned = with_range_partition_id(df, "range", *group_cols, *order_by)
    local_sums = stored(
        partitioned.withColumn("before", _sum_preceding(value_col, range_window))
    )
    totals = local_sums.groupBy("range", *group_cols).agg(
        F.sum(value_col).alias("total")
    )
    offset = _sum_preceding("total", Window.partitionBy(*group_cols).orderBy("range"))
    range_offsets = totals.select("range", *group_cols, offset.alias("range_start"))
    return (
        null_safe_join(local_sums, range_offsets, ["range", *group_cols])
        .withColumn("before", col("before") + col("range_start"))
        .drop("range", "range_start")
    )


def _sum_preceding(value_col: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value_col).over(cumulative_window) - col(value_col)


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
        weighted = null_safe_join(sources, source_weights, ["source"])
    else:
        by_name = [col("source").asc_nulls_last()]
        ranked = with_prefix_sum(sources.withColumn("one", lit(1)), [], by_name, "one")
        weight_array = lit([float(weight) for weight in weights])
        weighted = ranked.withColumn(
            "weight", weight_array[col("before") % len(weights)]
        )
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    return weighted.select("source", "source_size", weight.alias("weight"))


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target`, and its budget as full `epochs` plus remaining words (`rest`)."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)

    # Water-filling: raise the level (words per unit of weight) until no more sources hit their cap.
    level, n_capped = 0.0, -1
    while True:
        is_capped = weight * level > cap
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        level_expr = try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        next_level, next_n_capped = sources.agg(level_expr, count_if(is_capped)).first()
        if next_level is None or next_n_capped <= n_capped:
            break
        level, n_capped = next_level, next_n_capped

    target = least(weight * level, cap)
    budget = least(F.round(target).cast("long"), floor(cap))
    return sources.withColumns({"target": target, "budget": budget}).selectExpr(
        "source",
        "source_size",
        "target",
        "budget div greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS rest",
    )
