"""Hierarchical packing of documents into training sequences of several lengths.

The method follows Yao et al., "Hierarchical balance packing" (2025): route each document to the
smallest context size that fits it, pack each tier, fill gaps in long windows from shorter tiers,
and batch windows of equal size and similar attention cost into training steps.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    rank,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from revmatch.llm.frames import stored
from revmatch.llm.packing_plan import Slot, TierConfig, plan_slots
from revmatch.llm.tokens import Vocabulary, tokenize
from revmatch.sources.tables import small_table


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, tiers: TierConfig = TierConfig()
) -> DataFrame:
    """Pack rows of `doc_id` and `text` into sequences, assigning each token to exactly one segment.

    A segment holds `length` token `ids`, starting at `start` in a document of `doc_tokens` tokens.
    It is placed at `offset` in sequence `sequence_id`, a context window of `tier` tokens in
    training step `step_id`. Segments are contiguous. All windows are full, except for one remainder
    window and for maximum-size windows with fewer than `tiers.min_gap` unused tokens.

    A document is split only if it exceeds the largest window, or to fill gaps that no whole
    document fits. A null or empty text yields only the end token. Duplicate rows are each packed
    and distinguished by `copy`. Steps are numbered by tier and cost, so a trainer should sample
    them in random order.

    Texts are tokenized once and their ids shuffled once. The driver collects one count per length,
    and the size of the broadcast plan is bounded by the largest window.
    """
    spark = docs.sparkSession
    id_bytes = vocabulary.id_type.itemsize
    max_length = tiers.sizes[-1]
    items = stored(
        tokenize(docs, vocabulary)
        .withColumn("doc_tokens", expr(f"length(ids) div {id_bytes}"))
        .withColumn(
            "start", expr(f"explode(sequence(0, doc_tokens - 1, {max_length}L))")
        )
        .withColumn("length", expr(f"least(doc_tokens - start, {max_length})"))
        .withColumn(
            "ids", expr(f"substring(ids, start * {id_bytes} + 1, length * {id_bytes})")
        )
    )
    histogram = dict(items.groupBy("length").count().collect())
    schema = ", ".join(f"{name} long" for name in Slot._fields)
    slots = small_table(spark, plan_slots(histogram, tiers), schema)

    # First locate each item's tokens within the concatenation of its slot's per-sequence spans.
    item_slots = (
        _with_rank_in_length(items)
        .withColumn("at", expr("rank * length"))
        .join(broadcast(slots), "length")
        .filter("at < high AND at + length > low")
        .withColumn("first", expr("greatest(at, low) - low + skip"))
        .withColumn("end", expr("least(at + length, high) - low + skip"))
    )
    span_indices = expr("sequence(first div width, (end - 1) div width)")
    segments = (
        item_slots.withColumn("hole", explode(span_indices))
        .withColumn("first", expr("greatest(first, hole * width)"))
        .withColumn("length", expr("least(end, (hole + 1) * width) - first"))
        .withColumn("in_item", expr("first - skip + low - at"))
        .withColumn("in_tier", expr("first_sequence + hole - tier_first_sequence"))
    )
    return segments.selectExpr(
        "doc_id",
        "copy",
        "start + in_item AS start",
        "length",
        "doc_tokens",
        "first_sequence + hole AS sequence_id",
        "offset + first - hole * width AS offset",
        "tier",
        f"tier_first_step + in_tier div ({tiers.step_tokens} div tier) AS step_id",
        f"substring(ids, in_item * {id_bytes} + 1, length * {id_bytes}) AS ids",
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded `ids` and its segments' start `offsets`."""
    sorted_segments = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        segments.groupBy("sequence_id", "step_id", "tier")
        .agg(sorted_segments)
        .withColumns({"offsets": col("pieces.offset"), "ids": concatenated_ids})
        .drop("pieces")
    )


def _with_rank_in_length(items: DataFrame) -> DataFrame:
    """Add a zero-based `rank` among items of the same length, ordered by hash.

    Hashes are bucketed by range to spread common lengths across all tasks and avoid skew. Ranks do
    not depend on the number of buckets.
    """
    n_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = items.withColumn("hash", xxhash64("doc_id", "start", "ids"))
    bucketed = hashed.withColumn(
        "bucket", shiftright("hash", 63 - n_partitions.bit_length())
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    offset = (running_count - col("count")).alias("before")
    bucket_offsets = (
        bucketed.groupBy("length", "bucket").count().select("length", "bucket", offset)
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        "hash", "doc_id", "start", "doc_tokens"
    )
    row_number = F.row_number().over(bucket_window)
    return bucketed.join(bucket_offsets, ["length", "bucket"]).withColumns(
        {
            "rank": col("before") + row_number - 1,
            "copy": row_number - rank().over(bucket_window),
        }
    )
