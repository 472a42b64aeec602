"""Deduplicate passages using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk starts at every word where the hash is
the minimum of a sliding window of words (winnowing). Boundaries depend only on nearby text, so an
insertion shifts only the closest ones. Unlike a bitmask test on the hash, this also guarantees a
boundary in every window, so long duplicates cannot be missed.

Chunks are then deduplicated by digest across the whole corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    lag,
    lit,
    sort_array,
    struct,
    transform,
    udf,
    when,
)
from pyspark.sql.types import StructType

from revmatch.llm.batches import slice_batches
from revmatch.llm.frames import (
    AliasedFrame,
    null_safe_join,
    join_to_texts,
    stored,
    stores_result,
)

# The 16-bit hash shifts by one bit per character, so it depends on the last 16 characters.
GEAR_WINDOW_SIZE = 16
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) >> 16 for value in range(256)], np.uint16
)

_ROW_KEY = ["doc_id", "variant"]
_CHUNK_SCHEMA = "start int, end int, words int, digest long"


@dataclass(frozen=True)
class ChunkingConfig:
    """Maximum words per chunk (`window`) and minimum words per removed run (`min_words`).

    The unmatched edges of a duplicate passage total less than two windows plus the rolling hash's
    span of at most eight words. The defaults therefore detect every duplicate passage of 50 words.
    """

    window: int = 9
    min_words: int = 25


def compute_gear_hashes(code_points: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR_TABLE[char]` at each position by recursive doubling."""
    hashes = GEAR_TABLE[(code_points ^ (code_points >> 8)).astype(np.uint8)]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def chunk_text(text: str, window: int) -> np.ndarray:
    """Return one row per chunk: start and end offsets in code points, word count and digest.

    Chunks span from the first word to the end of the text. Each digest also covers the characters
    that determined the chunk's boundary, so a chunk of one common word does not match by chance.
    """
    encoded = (" " * GEAR_WINDOW_SIZE + text).encode("utf-32-le")
    code_points = np.frombuffer(encoded, np.uint32)
    is_space = (code_points == 0x20) | ((code_points >= 0x09) & (code_points <= 0x0D))
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1
    if not len(word_starts):
        return np.empty((0, 4), np.int64)

    is_chunk_start = np.zeros(len(word_starts), bool)
    is_chunk_start[0] = True
    if len(word_starts) > window:
        min_offsets = sliding_window_view(
            compute_gear_hashes(code_points)[word_starts - 1], window
        ).argmin(axis=1)
        is_chunk_start[min_offsets + np.arange(len(min_offsets))] = True
    first_word_indices = np.flatnonzero(is_chunk_start)
    boundaries = np.append(word_starts[first_word_indices], len(code_points))
    digest_inputs = [
        encoded[start - 4 * GEAR_WINDOW_SIZE : end]
        for start, end in pairwise((4 * boundaries).tolist())
    ]
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, digest_inputs), np.uint64).view(
        np.int64
    )
    word_counts = np.diff(first_word_indices, append=len(word_starts))
    return np.column_stack(
        [
            boundaries[:-1] - GEAR_WINDOW_SIZE,
            boundaries[1:] - GEAR_WINDOW_SIZE,
            word_counts,
            digests,
        ]
    )


def remove_repeated_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove long runs of duplicate chunks from `text`, ordering occurrences by ID, then position.

    Adds `removed` (the start and end of each removed span, in code points of the original text) and
    `n_words_removed`. The first occurrence of a chunk is always kept, as are the few words of a
    passage outside its shared chunks. Null and empty texts are unchanged. Null IDs sort first. Rows
    with the same ID and text count as one occurrence and get the same result.
    """
    aliased = AliasedFrame(docs)
    text = aliased["text"]
    keyed_docs = aliased.rows.withColumns(
        {"doc_id": aliased["doc_id"], "variant": F.hash(text)}
    )
    duplicate_runs = _find_duplicate_runs(
        keyed_docs.select(*_ROW_KEY, text.alias("text")), chunking
    )

    @udf("string", useArrow=True)
    def remove_spans(text: str | None, bounds: list[int] | None) -> str | None:
        if text is None:
            return None
        offsets = [0, *bounds, len(text)]
        return "".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    # Only send texts that have spans to remove to the Python UDF.
    text_to_edit = when(col("removed").isNotNull(), text)
    bounds = flatten(
        transform("removed", lambda span: array(span["start"], span["end"]))
    )
    return aliased.restore(
        join_to_texts(keyed_docs, duplicate_runs, _ROW_KEY),
        text=coalesce(remove_spans(text_to_edit, bounds), text),
        removed=coalesce("removed", array()),
        n_words_removed=coalesce("words", lit(0)),
    )


@stores_result
def _find_duplicate_runs(rows: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the spans and total word count of long duplicate runs for each row that has any."""
    chunks = stored(_chunk_documents(rows, chunking.window))
    position = struct(*_ROW_KEY, "start")

    # Most chunks are unique, so filter them out with a cheap count before finding first occurrences.
    duplicate_digests = (
        chunks.groupBy("digest").count().filter("count > 1").select("digest")
    )
    shared_chunks = stored(
        null_safe_join(chunks, duplicate_digests, ["digest"], "left_semi")
    )
    first_occurrences = shared_chunks.groupBy("digest").agg(
        F.min(position).alias("first")
    )
    later_occurrences = null_safe_join(
        shared_chunks, first_occurrences, ["digest"]
    ).filter(position != col("first"))

    def over_doc_window(expression: Column) -> Column:
        return expression.over(Window.partitionBy(*_ROW_KEY).orderBy("start"))

    distinct_spans = (
        later_occurrences.select(*_ROW_KEY, "start", "end", "words")
        .repartition(*_ROW_KEY)
        .distinct()
    )
    return (
        distinct_spans.withColumn(
            "opens", ~col("start").eqNullSafe(over_doc_window(lag("end")))
        )
        .withColumn("run", over_doc_window(count_if("opens")))
        .groupBy(*_ROW_KEY, "run")
        .agg(F.min("start"), F.max("end"), F.sum("words"))
        .toDF(*_ROW_KEY, "run", "start", "end", "words")
        .filter(col("words") >= chunking.min_words)
        .groupBy(*_ROW_KEY)
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("removed"),
            F.sum("words").alias("words"),
        )
    )


def _chunk_documents(rows: DataFrame, window: int) -> DataFrame:
    schema = StructType(
        [*rows.select(*_ROW_KEY).schema, *StructType.fromDDL(_CHUNK_SCHEMA)]
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            chunks = [
                chunk_text(text or "", window) for text in batch["text"].to_pylist()
            ]
            row_indices = np.repeat(
                np.arange(len(chunks)), [len(doc_chunks) for doc_chunks in chunks]
            )
            *int_columns, digests = np.concatenate(chunks).T
            keys = batch.select(_ROW_KEY).take(row_indices).columns
            columns = [
                *keys,
                *(column.astype(np.int32) for column in int_columns),
                digests,
            ]
            yield pa.record_batch(columns, schema.names)

    return rows.mapInArrow(chunk_batches, schema)
