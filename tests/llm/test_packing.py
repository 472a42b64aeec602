"""Round-trip tests for sequence packing: each synthetic document can be rebuilt from its pieces."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from revmatch.llm import queries
from revmatch.llm.packing import assemble_sequences, pack_documents
from revmatch.llm.packing_plan import TierConfig, plan_slots
from revmatch.llm.tokens import Vocabulary, tokenize
from revmatch.sources.tables import small_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    many_examples,
    read_rows,
    text,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SMALL_TIERS = TierConfig(sizes=(8, 16, 64), step_tokens=128, min_gap=3)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(tokenizer_path(), end_id=1)


def reference_token_ids(texts, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        [*tokenizer.encode(content or "", add_special_tokens=False).ids, 1]
        for content in texts
    ]


def group_rows(rows, key_fn, order_col):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_col]):
        groups[key_fn(row)].append(row)
    return groups


def contiguous_length(pieces, offset_col):
    boundaries = np.cumsum([0, *(piece.length for piece in pieces)]).tolist()
    assert [piece[offset_col] for piece in pieces] == boundaries[:-1]
    return boundaries[-1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    parts = [
        *"   \n\t\r\u00a0\u2029\u3000\x85\x1c\x00aé7.'中📉",
        "'s",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(parts, k=n % 40)) for n in range(3000)]
    texts = [*EDGE_CASE_TEXTS, *random_texts, text(1, 20_000)]
    actual = collect_sorted_rows(
        tokenize(documents(spark, texts), Vocabulary(tokenizer_path(name), 1))
    )
    assert [
        np.frombuffer(ids, "<u2").tolist() for _, ids in actual
    ] == reference_token_ids(texts, name)


@many_examples
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 12), max_size=20))
def test_plan_assigns_each_token_once_and_fills_sequences(histogram):
    token_counts = Counter()
    offsets_by_sequence = defaultdict(list)
    tiers = {}
    for slot in plan_slots(histogram, SMALL_TIERS):
        assert slot.low == token_counts[slot.length]
        token_counts[slot.length] = slot.high
        for pos in range(slot.skip, slot.skip + slot.high - slot.low):
            offsets_by_sequence[slot.first_sequence + pos // slot.width].append(
                slot.offset + pos % slot.width
            )
            tiers[slot.first_sequence + pos // slot.width] = slot.tier
    assert token_counts == {
        length: length * count for length, count in histogram.items()
    }
    assert sorted(offsets_by_sequence) == list(range(len(offsets_by_sequence)))
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_sequence.values()
    )
    gaps = [
        (tiers[seq_id], tiers[seq_id] - len(offsets))
        for seq_id, offsets in offsets_by_sequence.items()
    ]
    assert all(gap >= 0 for _, gap in gaps)
    assert (
        sum(gap >= (SMALL_TIERS.min_gap if tier == 64 else 1) for tier, gap in gaps)
        <= 1
    )


def test_short_items_fill_long_sequences_unsplit_or_stay_in_their_tier():
    slots = plan_slots({50: 1, 14: 1, 16: 2, 4: 2}, SMALL_TIERS)
    assert [(slot.tier, slot.length, slot.offset) for slot in slots] == [
        (8, 4, 0),
        (16, 16, 0),
        (64, 50, 0),
        (64, 14, 50),
    ]


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**13 // length for length in range(1, 2049)}
    assert len(plan_slots(histogram, TierConfig())) < 10 * len(histogram)


def test_packing_round_trips_edge_case_and_duplicate_rows(spark, vocabulary, configure):
    texts = [
        *EDGE_CASE_TEXTS,
        *(text(n, n % 25) for n in range(200)),
        text("long", 30_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(30, texts[30])] * 2]
    docs_df = small_table(spark, [(*row, None) for row in rows], DOCUMENTS_SCHEMA)
    packed_df = pack_documents(
        with_conflicting_columns(docs_df, "ids", "length"), vocabulary, SMALL_TIERS
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    def read_token_ids(piece):
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u2")
        return ids[piece.offset : piece.offset + piece.length].tolist()

    pieces_by_copy = group_rows(
        pieces, lambda piece: (piece.doc_id, piece.copy), "start"
    )
    rebuilt = [
        (key[0], *(n for p in group for n in read_token_ids(p)))
        for key, group in pieces_by_copy.items()
    ]
    expected = zip(rows, reference_token_ids(content for _, content in rows))
    assert Counter(rebuilt) == Counter((doc_id, *ids) for (doc_id, _), ids in expected)

    steps = group_rows(
        sequences.values(), lambda row: row.step_id, "sequence_id"
    ).values()
    assert all(len({row.tier for row in step}) == 1 for step in steps)
    assert sum(
        len(step) * step[0].tier != SMALL_TIERS.step_tokens for step in steps
    ) <= len(SMALL_TIERS.sizes)

    configure({"spark.sql.shuffle.partitions": "3"})
    assert Counter(
        pack_documents(docs_df.coalesce(1), vocabulary, SMALL_TIERS).collect()
    ) == Counter(pieces)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).collect() == []


def test_query_packs_all_tokens_with_bounded_padding_and_splits(spark, corpus):
    docs = read_rows(corpus, "documents")
    pieces = queries.packed_pieces(spark, corpus).collect()
    pieces_by_doc = group_rows(pieces, lambda piece: piece.doc_id, "start")
    min_pieces = 0
    for doc, ids in zip(docs, reference_token_ids(doc["text"] for doc in docs)):
        doc_pieces = pieces_by_doc[doc["doc_id"]]
        assert (
            contiguous_length(doc_pieces, "start")
            == len(ids)
            == doc_pieces[0].doc_tokens
        )
        for piece in doc_pieces:
            ids_uint32 = np.array(ids[piece.start : piece.start + piece.length], "<u4")
            assert piece.ids_crc32 == zlib.crc32(ids_uint32)
        min_pieces += -(-len(ids) // 2048)

    sequences = group_rows(pieces, lambda piece: piece.sequence_id, "offset").values()
    lengths = [contiguous_length(sequence, "offset") for sequence in sequences]
    padding = sum(2048 - length for length in lengths if length.bit_count() > 1)
    assert max(lengths) == 2048 and padding < 0.005 * sum(lengths)
    assert len(pieces) < 1.2 * min_pieces
    assert len({sequence[0].tier for sequence in sequences}) > 1
