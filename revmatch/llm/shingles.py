"""Compute sets of word shingles as 64-bit hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from revmatch.llm.batches import slice_batches, to_list_array, lengths_to_offsets

# Odd multiplier (2**64 / golden ratio) used to combine word hashes into a shingle hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_shingles(
    docs: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Replace `text` with its shingle set's `size`, 128-bit `digest` and hashed `shingles`.

    ASCII letters are lowercased first. A text with fewer than `width` words yields one shingle, and
    a text with no words yields none. `shingles` keeps only the hashes in the lowest
    `sample_fraction` of the hash range; `size` and `digest` always describe the full set.
    """
    passthrough_fields = [field for field in docs.schema if field.name != "text"]
    shingle_fields = StructType.fromDDL(
        "size long, digest binary, shingles array<long>"
    )
    schema = StructType([*passthrough_fields, *shingle_fields])
    max_hash = int(sample_fraction * 2**64) - 2**63 - 1

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = list(_shingle_sets(batch["text"], width))
            columns = [
                pa.array([len(hashes) for hashes in shingle_sets], pa.int64()),
                pa.array(
                    [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
                    pa.binary(),
                ),
                to_list_array([hashes[hashes <= max_hash] for hashes in shingle_sets]),
            ]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *columns], schema.names
            )

    return docs.mapInArrow(compute_shingles, schema)


class ShingleLists:
    """A column of non-empty lists of distinct shingles, dictionary-encoded for overlap lookups."""

    def __init__(self, lists: pa.ChunkedArray):
        lists = lists.combine_chunks()
        encoded = lists.flatten().dictionary_encode()
        self._lengths = lists.value_lengths().to_numpy()
        self._rows = np.split(encoded.indices.to_numpy(), np.cumsum(self._lengths))
        self._marked = np.zeros(len(encoded.dictionary), bool)

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Count the shingles that `row` shares with each of `other_rows`."""
        if not len(other_rows):
            return np.zeros(0, np.int64)
        self._marked[self._rows[row]] = True
        hits = self._marked[np.concatenate([self._rows[other] for other in other_rows])]
        self._marked[self._rows[row]] = False
        return np.add.reduceat(
            hits, lengths_to_offsets(self._lengths[other_rows])[:-1], dtype=np.int64
        )


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    word_hashes, offsets = _word_hashes(texts)
    window_hashes = _hash_windows(word_hashes, width)
    for start, end in pairwise(offsets.tolist()):
        if end - start < width:
            yield _hash_windows(word_hashes[start:end], max(end - start, 1))
        else:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return hashes[encoded.indices.to_numpy()[is_word]], offsets


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` words."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ word_hashes[offset : offset + n_windows]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)
