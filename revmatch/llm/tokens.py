"""Tokenize documents using a tokenizer file from the `tokenizers` library."""

import json
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from revmatch.llm.batches import slice_batches, lengths_to_offsets
from revmatch.llm.text import null_to_empty

# Number of slices whose distinct words are encoded together (uses about 100 MB of memory).
_SHARED_SLICES = 10
_WORDS_PER_CALL = 128

# Plain byte-level BPE never merges these spaces with a preceding word, or this punctuation with
# a preceding letter.
_SPACES = b" \n"
_PUNCTUATION = b".,;:!?"


class Vocabulary:
    """A tokenizer definition and its end-of-document token id. Only the driver reads the file."""

    def __init__(self, path: str, end_id: int):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        max_id = max(end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self.encodes_words_apart = _supports_per_word_encoding(
            json.loads(self.definition)
        )


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and `ids` for each row: the token ids of `text` followed by the end id.

    `ids` holds little-endian integers of `vocabulary.id_type`. Null text yields only the end id.
    """
    schema = StructType(
        [docs.select("doc_id").schema[0], *StructType.fromDDL("ids binary")]
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "text")
        if (first := next(slices, None)) is None:
            return
        end_token = np.array(vocabulary.end_id, vocabulary.id_type).tobytes()
        for doc_ids, ids in _Encoder(vocabulary).encode(chain([first], slices)):
            ids = [doc_tokens + end_token for doc_tokens in ids]
            yield pa.record_batch([doc_ids, pa.array(ids, pa.binary())], schema.names)

    return docs.select("doc_id", null_to_empty("text").alias("text")).mapInArrow(
        tokenize_partition, schema
    )


def _supports_per_word_encoding(definition: dict) -> bool:
    """Check for plain byte-level BPE, where no token spans a word and the following space."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["content"].isascii()
            and set(token["content"].encode()).isdisjoint(_SPACES + _PUNCTUATION)
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


class _WordBatch(NamedTuple):
    """A batch of texts as dictionary-encoded words, with each text's starting word offset."""

    doc_ids: pa.Array
    words: pa.DictionaryArray
    starts: np.ndarray


class _Encoder:
    """Per-task tokenizer that encodes each distinct word once when doing so yields the same ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = [
            len(token) for token in token_to_id
        ]

    def encode(
        self, slices: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, list[bytes]]]:
        """Yield the document ids and per-document token ids for each slice."""
        if not self._vocabulary.encodes_words_apart:
            for doc_ids, texts in (batch.columns for batch in slices):
                yield doc_ids, [
                    self._ids([text]).tobytes() for text in texts.to_pylist()
                ]
            return
        while group := list(
            map(_split_at_token_boundaries, islice(slices, _SHARED_SLICES))
        ):
            merged = pa.concat_arrays(
                [batch.words.dictionary for batch in group]
            ).dictionary_encode()
            ids_by_word = self._encode_each(merged.dictionary)
            dict_offset = 0
            for doc_ids, words, starts in group:
                batch_tokens = ids_by_word.take(
                    merged.indices.slice(dict_offset, len(words.dictionary))
                )
                offsets, ids = _to_buffers(batch_tokens.take(words.indices))
                yield doc_ids, [
                    ids[a:b].tobytes() for a, b in pairwise(offsets[starts])
                ]
                dict_offset += len(batch_tokens)
            group.clear()

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Encode words in chunks, then split the ids per word using token byte lengths."""
        offsets, data = _to_buffers(words)
        is_chunk_start = ~_token_boundary_mask(data)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = _from_buffers(offsets[is_chunk_start], data).cast(pa.large_string())
        ids = self._ids(chunk.as_py() for chunk in chunks)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return _from_buffers(token_offsets * ids.itemsize, ids)

    def _ids(self, texts: Iterable[str]) -> np.ndarray:
        encode = self._tokenizer.encode_batch_fast
        ids = (encode([text], add_special_tokens=False)[0].ids for text in texts)
        return np.fromiter(chain.from_iterable(ids), self._vocabulary.id_type)


def _split_at_token_boundaries(rows: pa.RecordBatch) -> _WordBatch:
    """Split texts at guaranteed token boundaries. The result shares no buffers with `rows`."""
    doc_ids, texts = rows.columns
    offsets, data = _to_buffers(texts.cast(pa.large_binary()))
    is_boundary = _token_boundary_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = _from_buffers(boundaries, data).dictionary_encode()
    return _WordBatch(
        pa.concat_arrays([doc_ids]), words, np.searchsorted(boundaries, offsets)
    )


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions in UTF-8 text that are guaranteed token boundaries."""
    positions = np.flatnonzero(data[2:] <= max(_PUNCTUATION)) + 2
    curr = data[positions]
    prev = data[positions - 1]
    prev2 = data[positions - 2]
    # Neither printable ASCII nor a character from U+00C0 to U+07FF is whitespace.
    after_word = ((prev > 0x20) & (prev < 0x7F)) | (prev2 >= 0xC3)
    after_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
    is_space, is_punctuation = (
        np.isin(curr, list(chars)) for chars in (_SPACES, _PUNCTUATION)
    )
    mask = np.zeros(len(data) + 1, bool)
    mask[positions] = (is_space & after_word) | (is_punctuation & after_letter)
    return mask


def _from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _to_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's zero-based offsets, including the end offset, and its data buffer."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
