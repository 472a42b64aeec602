"""Tests for content-defined chunking and repeated passage removal on synthetic text."""

import random

import numpy as np

from revmatch.llm import queries
from revmatch.llm.chunk_dedup import (
    GEAR_TABLE,
    ChunkingConfig,
    chunk_text,
    compute_gear_hashes,
    remove_repeated_passages,
)
from revmatch.sources.tables import small_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_gear_hashes_match_recurrence():
    code_points = [ord(char) for char in text(0, 50) + "📉中"]
    rolling_hash = 0
    expected = []
    for code_point in code_points:
        rolling_hash = (
            2 * rolling_hash + int(GEAR_TABLE[(code_point ^ code_point >> 8) % 256])
        ) % 2**16
        expected.append(rolling_hash)
    assert compute_gear_hashes(np.array(code_points, np.uint32)).tolist() == expected


def test_chunks_cover_text_and_insertion_changes_only_nearby_chunks():
    original = text(1, 2000)
    starts, ends, word_counts, digests = chunk_text(original, 9).T
    assert [*starts, len(original)] == [0, *ends]
    assert word_counts.sum() == 2000 and word_counts.max() <= 9
    edited_chunks = chunk_text(f"{original[:700]}an insertion{original[700:]}", 9)
    assert len(set(digests) - set(edited_chunks[:, 3])) <= 6


def test_removes_repeated_fifty_word_passages_at_any_offset(spark):
    rng = random.Random(0)
    passages = [text(f"passage {n}", 50) for n in range(100)]
    passages += [" ".join(rng.choices("abcdefghij", k=50)) for _ in range(100)]
    affixes = [
        (text(f"a{n}", n % 23) + " ", " " + text(f"b{n}", n % 7)) for n in range(400)
    ]
    texts = [
        prefix + passage + suffix
        for (prefix, suffix), passage in zip(affixes, passages * 2)
    ]
    actual = collect_sorted_rows(
        remove_repeated_passages(documents(spark, texts)), "doc_id", "text"
    )
    assert [content for _, content in actual[:200]] == texts[:200]
    for n, content in actual[200:]:
        assert len(content.split()) <= len(texts[n].split()) - 25
        assert content.startswith(affixes[n][0]) and content.endswith(
            affixes[n][1].lstrip()
        )


def test_preserves_short_repeats_and_handles_edge_case_rows(spark):
    short_text = text("short", 20)
    long_text = text("long", 100_000)
    unchanged = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(f"{text(n, 40)} {short_text}" for n in range(5)),
    ]
    rows = [
        *enumerate(unchanged),
        (None, long_text),
        (50, long_text),
        (50, long_text),
        (50, text("own", 99)),
    ]
    docs_df = small_table(spark, [(*row, None) for row in rows], DOCUMENTS_SCHEMA)
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(docs_df, "words", "removed", "variant")
    )
    expected = [(None, long_text), *enumerate(unchanged), (50, ""), (50, ""), rows[-1]]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "words") == [
        (*row, "mine") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_sequential_reference(spark, corpus):
    seen, expected = set(), []
    for doc in sorted(read_rows(corpus, "documents"), key=lambda doc: doc["doc_id"]):
        runs, content = [], doc["text"]
        for start, end, word_count, digest in chunk_text(
            content, ChunkingConfig.window
        ).tolist():
            if digest in seen and runs and runs[-1][1] == start:
                runs[-1] = (runs[-1][0], end, runs[-1][2] + word_count)
            elif digest in seen:
                runs.append((start, end, word_count))
            seen.add(digest)
        for start, end, word_count in reversed(runs):
            if word_count >= ChunkingConfig.min_words:
                content = content[:start] + content[end:]
        expected.append((doc["doc_id"], content))
    assert (
        collect_sorted_rows(
            queries.texts_without_repeats(spark, corpus), "doc_id", "text"
        )
        == expected
    )
