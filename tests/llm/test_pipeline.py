"""End-to-end tests for the five pipeline stages on a synthetic corpus with one case per stage."""

from collections import Counter

import corpus_pipeline
from revmatch.llm.frames import stored
from revmatch.llm.queries import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    text,
    with_conflicting_columns,
    split_words,
    write_documents,
)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = [(n, f"Home | About\n{text(n, 100)}", "a") for n in range(8)]
    rows += [
        (8, text(0, 100) + " indeed", "b"),
        *[(9, f"{text(9, 99)} ann@example.org", "b")] * 2,
    ]
    rows += [
        (10, text(10, 30_000), None),
        (11, "buy now " * 50, "b"),
        (None, text(12, 60), "b"),
    ]
    rows += [(n, content, None) for n, content in enumerate(EDGE_CASE_TEXTS, start=20)]
    corpus_dir = write_documents(tmp_path, rows)

    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    results = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(
            stage(spark, with_conflicting_columns(docs_df, "kept", "epoch"), corpus_dir)
        )
        results.append(docs_df.collect())
    filtered, deduplicated, sanitised, mixed, packed = results

    assert Counter(row.doc_id for row in filtered) == Counter([*range(11), 9, None])
    assert not any("Home" in row.text for row in filtered)
    assert sorted(row.doc_id for row in deduplicated) == [*range(8), 9, 10]
    assert {row.doc_id: row.text for row in set(sanitised) - set(deduplicated)} == {
        9: f"{text(9, 99)} [EMAIL]"
    }

    word_counts = Counter()
    for row in mixed:
        assert row.n_chars == len(row.text)
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == {"a": 2400, "b": 300, None: 28_200}
    first_pieces = [piece for piece in packed if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        row.doc_id for row in mixed
    )
    assert sum(piece.length for piece in packed) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
