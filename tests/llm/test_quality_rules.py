"""Tests for text quality metrics and boilerplate line removal on synthetic text."""

from revmatch.llm import queries
from revmatch.llm.quality_rules import (
    BoilerplateThresholds,
    apply_quality_rules,
    remove_frequent_lines,
    with_text_metrics,
)
from revmatch.sources.tables import small_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    documents,
    text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import collect_sorted_rows

MEASURES = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def test_text_metrics_match_expected_values(spark):
    texts = [
        None,
        "a a a a",
        "a b c x a b c",
        "<é> #1\n\n<é> #1\n \n \n<é> #1 ",
        "a b c A b c",
    ]
    assert collect_sorted_rows(
        with_text_metrics(documents(spark, texts)), "doc_id", *MEASURES
    ) == [
        (0, 0, 0, 0, 0, 0),
        (1, 4, 4, 0, 0, 4),
        (2, 7, 7, 0, 0, 6),
        (3, 6, 15, 9, 1, 6),
        (4, 6, 6, 0, 0, 0),
    ]


def test_word_count_and_repetition_thresholds_are_inclusive(spark):
    def make_repetitive_text(n_filler_words):
        return " ".join([text(1, 15), text(2, n_filler_words), text(1, 15)])

    texts = [
        text(0, 49),
        text(0, 50),
        make_repetitive_text(30),
        make_repetitive_text(29),
    ]
    metrics_df = with_text_metrics(documents(spark, texts))
    assert collect_sorted_rows(metrics_df.filter("base_failed"), "doc_id") == [
        (0,),
        (3,),
    ]


def test_removes_line_only_from_hosts_where_it_is_frequent(spark):
    def make_page(n):
        return (
            f"{'Page' if n % 2 else ' PAGE  '} {n * 7}\n{text(n, 60)}\n\nend{'s' * n}"
        )

    hosts = ["busy"] * 6 + ["quiet"] * 5 + [None] * 6
    docs_df = small_table(
        spark,
        [(n, make_page(n), host) for n, host in enumerate(hosts)],
        DOCUMENTS_SCHEMA,
    )
    assert collect_sorted_rows(
        remove_frequent_lines(docs_df), "doc_id", "text", "depleted"
    ) == [
        (n, make_page(n) if host == "quiet" else make_page(n).partition("\n")[2], False)
        for n, host in enumerate(hosts)
    ]


def test_frequency_threshold_scales_with_host_size(spark):
    docs_df = documents(
        spark, [f"{'menu' if n < 6 else ''}\n{text(n, 30)}" for n in range(20)]
    )
    for max_share, expected_count in ((0.3, 0), (0.29, 6)):
        cleaned_df = remove_frequent_lines(
            docs_df, BoilerplateThresholds(max_share=max_share)
        )
        assert cleaned_df.filter("n_lines_removed > 0").count() == expected_count


def test_rejects_mostly_boilerplate_documents_but_keeps_exact_duplicates(spark):
    boilerplate = text("legal", 40)
    texts = [f"{boilerplate}\n{text(n, 37 + n)}" for n in range(6)] + [
        text("copied", 60)
    ] * 30
    assert collect_sorted_rows(
        apply_quality_rules(documents(spark, texts)).filter("NOT kept"), "doc_id"
    ) == [
        (0,),
        (1,),
        (2,),
    ]


def test_removes_line_shared_by_six_documents_regardless_of_host_size(spark, tmp_path):
    licence = text("licence", 60)
    rare_line = text("rare", 9)
    texts = [f"{text(n, 10 if n < 2 else 70)}\n{licence}" for n in range(6)]
    texts += [f"{text(n, 50)}\n{rare_line if n < 11 else ''}" for n in range(6, 2000)]
    corpus_dir = write_documents(
        tmp_path, [(n, content, "hot") for n, content in enumerate(texts)]
    )
    verdicts_df = queries.quality_verdicts(spark, corpus_dir)
    changed_df = verdicts_df.filter("n_lines_removed > 0 OR NOT kept")
    assert collect_sorted_rows(changed_df, "doc_id", "n_words_removed", "kept") == [
        (n, 60, n >= 2) for n in range(6)
    ]
    assert_matches_reference_sql(verdicts_df, corpus_dir, "quality_verdicts")


def test_keeps_one_near_duplicate_with_only_boilerplate_removed(spark, tmp_path):
    def make_near_duplicate(n):
        lines = [text(f"body {line_index}", 20) for line_index in range(10)]
        lines[n % 10] += f" {text(n, 1)}"
        return "\n".join(lines)

    bodies = [make_near_duplicate(n) for n in range(40)]
    bodies += [text(n, 70 if n < 46 else 5) for n in range(40, 60)]
    rows = [
        (n, f"{body}\n{text('licence', 60)}", None) for n, body in enumerate(bodies)
    ]
    accepted_df = apply_quality_rules(
        small_table(spark, rows, DOCUMENTS_SCHEMA)
    ).filter("kept")
    (representative_id, content), *other_rows = collect_sorted_rows(
        accepted_df, "doc_id", "text"
    )
    assert representative_id < 40 and content == bodies[representative_id]
    assert other_rows == [(n, bodies[n]) for n in range(40, 46)]
    corpus_dir = write_documents(tmp_path, rows)
    assert_matches_reference_sql(
        queries.quality_verdicts(spark, corpus_dir), corpus_dir, "quality_verdicts"
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    ids = [None, None, 1, 1, 2, 3]
    rows = [(doc_id, f"menu\n{text(n, 60)}", "web") for n, doc_id in enumerate(ids)]
    docs_df = small_table(spark, [*rows, rows[-1], (4, None, "web")], DOCUMENTS_SCHEMA)
    verdicts_df = apply_quality_rules(
        with_conflicting_columns(docs_df, "host", "digest", "n_words", "kept")
    )
    assert collect_sorted_rows(
        verdicts_df, "text", "n_words", "kept", "host", "digest", "`a.b`"
    ) == [
        (None, 0, False, *["mine"] * 3),
        *sorted((text(n, 60), 61, True, *["mine"] * 3) for n in (0, 1, 2, 3, 4, 5, 5)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus, tmp_path):
    texts = [*EDGE_CASE_TEXTS, text(1, 100_000) + " la" * 100_000, "x\n" * 50_000]
    edge_case_dir = write_documents(
        tmp_path, [(n, content, None) for n, content in enumerate(texts)]
    )
    for corpus_dir in (corpus, edge_case_dir):
        assert_matches_reference_sql(
            queries.quality_verdicts(spark, corpus_dir), corpus_dir, "quality_verdicts"
        )
