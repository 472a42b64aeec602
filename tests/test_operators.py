"""Tests for the generic DataFrame operators against plain Python reference results."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc

from revmatch.operators.components import connected_components
from revmatch.operators.dedup import dedup_earliest, dedup_latest, upsert_by_key
from revmatch.operators.joins import (
    left_join_unique,
    having_key,
    anti_join_keys,
    prefilter_by_keys,
)
from revmatch.operators.runs import find_consecutive_runs
from revmatch.operators.timeline import sum_by_previous_value, with_running_state
from revmatch.sources.tables import small_table
from tests.support import at, collect_sorted_rows

KEYED_SCHEMA = "key string, value string, load_id long"


def test_dedup_keeps_whole_row_from_single_load(spark):
    df = small_table(
        spark, [("a", "old", 1), ("A", "x", 1)] + [("a", None, 2)] * 2, KEYED_SCHEMA
    )
    assert collect_sorted_rows(dedup_latest(df, ["key"])) == [
        ("A", "x", 1),
        ("a", None, 2),
    ]
    assert collect_sorted_rows(dedup_earliest(df, ["key"])) == [
        ("A", "x", 1),
        ("a", "old", 1),
    ]


def test_upsert_prefers_batch_rows_and_is_idempotent(spark):
    target_df = small_table(
        spark, [("a", "kept", 1), ("b", "old", 8), ("b", "newer", 9)], KEYED_SCHEMA
    )
    batch_df = small_table(
        spark, [("b", None, 2), ("c", "first", 2), ("c", "second", 3)], KEYED_SCHEMA
    )
    merged_df = upsert_by_key(target_df, batch_df, ["key"])
    assert collect_sorted_rows(merged_df) == [
        ("a", "kept", 1),
        ("b", None, 2),
        ("c", "second", 3),
    ]
    assert collect_sorted_rows(
        upsert_by_key(merged_df, batch_df, ["key"])
    ) == collect_sorted_rows(merged_df)


def test_null_join_key_is_unmatched_even_if_row_id_equals_a_key(spark):
    left_df = small_table(
        spark, [("k", None), ("r2", "k"), ("r3", "other")], "id string, link string"
    )
    right_df = small_table(spark, [("k", 1)], "key string, found int")
    joined_df = left_join_unique(left_df, "link", right_df, "key", "id")
    assert collect_sorted_rows(joined_df, "id", "found") == [
        ("k", None),
        ("r2", 1),
        ("r3", None),
    ]


def test_semi_and_anti_joins_split_rows_without_duplicates(spark):
    df = small_table(spark, [("a",), ("b",), (None,)], "key string")
    keys_df = small_table(spark, [("a",), ("a",), (None,)], "key string")
    assert collect_sorted_rows(having_key(df, "key", keys_df)) == [("a",)]
    assert collect_sorted_rows(anti_join_keys(df, "key", keys_df)) == [(None,), ("b",)]


@pytest.mark.parametrize(("limit", "kept"), [(2, [("a",)]), (1, [("a",), ("b",)])])
def test_prefilter_applies_only_within_broadcast_limit(spark, monkeypatch, limit, kept):
    monkeypatch.setattr("revmatch.operators.joins.MAX_BROADCAST_KEYS", limit)
    df = small_table(spark, [("a",), ("b",)], "key string")
    keys_df = small_table(spark, [("a",), ("a",)], "key string")
    assert collect_sorted_rows(prefilter_by_keys(df, "key", keys_df)) == kept


@pytest.mark.parametrize("chance_of_change", [0, 0.02, 0.5, 1])
def test_consecutive_runs_are_merged_across_range_partitions(
    spark, configure, chance_of_change
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    changes = (rng.random() < chance_of_change for _ in range(300))
    rows = [
        (3 * n, bool(change_count % 2), 1)
        for n, change_count in enumerate(itertools.accumulate(changes))
    ]
    expected_runs = [
        list(run) for _, run in itertools.groupby(rows, key=lambda row: row[1])
    ]

    df = small_table(
        spark, rng.sample(rows, len(rows)), "place int, flag boolean, size int"
    )
    runs_df = find_consecutive_runs(df, "place", "flag", {"size": F.sum})
    assert collect_sorted_rows(runs_df, "first", "last", "flag", "size") == [
        (run[0][0], run[-1][0], run[0][1], len(run)) for run in expected_runs
    ]


@pytest.mark.parametrize("minutes_apart", [0, 2, 60])
def test_sum_by_previous_value_is_independent_of_range_partitioning(
    spark, configure, minutes_apart
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    values = ["x", "y", *[None] * 6]
    timestamps = [
        at("00:00") + timedelta(minutes=n * minutes_apart) for n in range(400)
    ]
    rows = [
        (rng.choice("aab"), ts, rng.choice(values), n)
        for n, ts in enumerate(timestamps)
    ]
    expected, last_values = Counter(), {}
    for key, _, value, n in rows:
        expected[last_values.get(key), value] += n
        last_values[key] = value or last_values.get(key)

    df = small_table(spark, rows, "key string, time timestamp_ntz, value string, n int")
    totals_df = sum_by_previous_value(df, ["key"], "time", "n", "value", ["n"])
    assert {
        (previous, value): total for previous, value, total in totals_df.collect()
    } == expected


@pytest.mark.parametrize("block_rows", [1, 3, 16])
def test_sum_by_previous_value_is_independent_of_block_size(
    spark, configure, monkeypatch, block_rows
):
    monkeypatch.setattr("revmatch.operators.timeline.BLOCK_ROWS", block_rows)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    values = ["x", "y", *[None] * 6]
    keys = [*itertools.product([None, *"aaaaaabcdefgh"], [None, 1, 1, 1])]
    rows = [(*rng.choice(keys), n // 50, rng.choice(values), n) for n in range(600)]
    expected, last_values = Counter(), {}
    for key, day, _, value, n in sorted(rows, key=lambda row: (row[2], -row[4])):
        expected[last_values.get((key, day)), value] += n
        last_values[key, day] = value or last_values.get((key, day))

    df = small_table(spark, rows, "key string, day int, time int, value string, n int")
    totals_df = sum_by_previous_value(
        df, ["key", "day"], "time", desc("n"), "value", ["n"]
    )
    assert {
        (previous, value): total for previous, value, total in totals_df.collect()
    } == expected


def test_running_state_carries_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    values = ["x", "y", *[None] * 100]
    rows = [
        (rng.choice("abbbc"), n, rng.randint(-1, 1), rng.choice(values))
        for n in range(400)
    ]
    expected = []
    balances = Counter()
    last_values = {}
    for key, n, delta, value in rows:
        balances[key] += delta
        last_values[key] = value or last_values.get(key)
        expected.append((n, balances[key], last_values[key]))

    df = small_table(spark, rows, "key string, n int, change int, value string")
    state_df = with_running_state(df, ["key"], ["n"], "change", "value")
    assert collect_sorted_rows(state_df, "n", "balance", "latest") == expected


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(300)]
    star = [(f"s{n}", "hub") for n in range(200)] * 2
    cycle = [("x", "y"), ("y", "z"), ("z", "x"), ("y", "x"), ("x", "x")]
    degenerate_edges = [("alone", "alone"), ("half", None)]
    edges_df = small_table(
        spark, chain + star + cycle + degenerate_edges, "one string, other string"
    )

    components_df = (
        connected_components(edges_df).groupBy("component").agg(collect_list("node"))
    )
    actual = sorted(sorted(nodes) for _, nodes in components_df.collect())
    assert actual == [
        sorted(set(itertools.chain(*subgraph))) for subgraph in (chain, star, cycle)
    ]
