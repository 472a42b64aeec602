"""Tests for source mixing on synthetic documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from revmatch.llm import queries
from revmatch.llm.mixing import apply_mix, plan_mix, with_prefix_sum
from revmatch.sources.tables import small_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def make_source_documents(spark, documents_per_source):
    sources = [
        source for source, count in documents_per_source.items() for _ in range(count)
    ]
    return small_table(
        spark,
        [(n, text(n, 10), source) for n, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )


def totals_per_source(plan_df):
    return collect_sorted_rows(
        plan_df.groupBy("source", "source_size", "target").sum("taken")
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark, many_partitions):
    plan_df = plan_mix(
        make_source_documents(spark, {"B": 60, "a": 11, "é": 1, None: 28}), (1, 2, 3)
    )
    assert totals_per_source(plan_df) == [
        (None, 280, 320, 320),
        ("B", 600, 320, 320),
        ("a", 110, 330, 330),
        ("é", 10, 30, 30),
    ]
    assert plan_df.filter("taken > 3 * size").isEmpty()


def test_applies_weights_table_when_budget_exceeds_all_caps(spark):
    docs_df = make_source_documents(spark, {"a": 3, "b": 3, "c": 3, "d": 3})
    weights_df = small_table(
        spark, [("a", 1), ("b", None), ("c", -1)], "source string, weight int"
    )
    assert [row[2:] for row in totals_per_source(plan_mix(docs_df, weights_df))] == [
        (90, 90),
        *[(0, 0)] * 3,
    ]


def test_prefix_sum_spans_range_partitions(spark, many_partitions):
    rows = [(None if n % 3 else "few", n, n % 5) for n in range(300)]
    df = small_table(spark, rows, "key string, place int, value int")
    totals_df = with_prefix_sum(df, ["key"], [col("place")], "value")
    assert collect_sorted_rows(totals_df, "place", "before") == [
        (
            position,
            sum(value for other_key, _, value in rows[:position] if other_key == key),
        )
        for key, position, _ in rows
    ]


def test_mix_matches_planned_word_counts_for_edge_case_rows(spark):
    rows = [(n, content, None) for n, content in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, text(1, 7), "small")] * 2 + [(9, "\n " + text(2, 100_000), "vast")]
    docs_df = with_conflicting_columns(
        small_table(spark, rows, DOCUMENTS_SCHEMA), "size", "taken", "key"
    )
    plan_df = plan_mix(docs_df, (1,), budget_share=0.5)
    assert plan_df.count() == len(rows)

    mixed_rows = apply_mix(docs_df, plan_df).collect()
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == {None: 27, "small": 42, "vast": 49_943}
    assert word_counts == {
        source: taken for source, _, _, taken in totals_per_source(plan_df)
    }
    assert sorted(row.epoch for row in mixed_rows if row.source == "small") == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]
    (truncated_row,) = (row for row in mixed_rows if row.source == "vast")
    assert (
        rows[-1][1].startswith(truncated_row.text + " ")
        and truncated_row.taken == "mine"
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    docs_df = documents(spark, texts)
    plan_df = plan_mix(docs_df, (1, 2))
    assert collect_sorted_rows(plan_df, "target", "taken") == [(0, 0)] * len(texts)
    assert apply_mix(docs_df, plan_df).isEmpty()


def test_query_meets_targets_regardless_of_partitioning(spark, corpus, configure):
    plan_df = queries.source_mix(spark, corpus)
    totals = totals_per_source(plan_df)
    first_run = collect_sorted_rows(plan_df)
    assert all(abs(taken - target) <= 0.5 for _, _, target, taken in totals)
    assert sum(row[2] for row in totals) == pytest.approx(sum(row[1] for row in totals))
    assert plan_df.filter("taken % size > 0").count() <= len(totals)

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_sorted_rows(queries.source_mix(spark, corpus)) == first_run
