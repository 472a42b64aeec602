"""Tests for the table store and scratch folder management."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import isnull

from revmatch.sources import store as store_module
from revmatch.sources.files import SharedPath
from revmatch.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize_all,
    create_scratch_folder,
    scratch_scope,
)
from revmatch.sources.store import TOMBSTONE_COLUMN
from revmatch.sources.tables import small_table
from tests.support import collect_sorted_rows, stopped_before_commit

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
WEDNESDAY = date(2024, 3, 6)


def make_key_value_df(spark, *rows):
    return small_table(spark, rows, "key string, value int")


def test_transaction_commits_tables_atomically(spark, store):
    with store.transaction() as transaction:
        transaction.replace("first", make_key_value_df(spark, ("a", 1)))
        transaction.append("second", make_key_value_df(spark, ("b", 2)))
        transaction.put_document("note.md", "größer")
        assert "first" not in store.snapshot()
    assert collect_sorted_rows(store.read("first").union(store.read("second"))) == [
        ("a", 1),
        ("b", 2),
    ]
    assert store.snapshot().document("note.md") == "größer"


def test_interrupted_write_preserves_previous_table_version(spark, store):
    def write(value):
        with store.transaction() as transaction:
            transaction.replace("table", make_key_value_df(spark, ("a", value)))

    write(1)
    first_version_df = store.read("table")
    with stopped_before_commit(1):
        write(2)
    assert collect_sorted_rows(store.read("table")) == [("a", 1)]
    assert store.snapshot().unused_folders() == []

    write(3)
    assert collect_sorted_rows(store.read("table")) == [("a", 3)]
    assert collect_sorted_rows(first_version_df) == [("a", 1)]
    assert len(store.snapshot().unused_folders()) == 2


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as slow_transaction:
        slow_transaction.replace("table", make_key_value_df(spark, ("slow", 1)))
        with store.transaction() as fast_transaction:
            fast_transaction.replace("table", make_key_value_df(spark, ("quick", 1)))
    assert collect_sorted_rows(store.read("table")) == [("quick", 1)]


def test_upsert_results_are_consistent_across_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 3)
    batches = [
        {"a": 1, "b": 1, "x": None},
        {"a": 2, "c": 2},
        {"a": None},
        {"b": None},
        {"a": 5},
    ]
    expected = {}
    for batch in batches:
        changes = make_key_value_df(spark, *batch.items()).withColumn(
            TOMBSTONE_COLUMN, isnull("value")
        )
        with store.transaction() as transaction:
            transaction.upsert("table", changes, ["key"])
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        snapshot = store.snapshot()
        lookup_keys = small_table(spark, [("a",)], "key string")
        assert dict(snapshot.read("table").collect()) == expected
        assert dict(snapshot.lookup("table", "key", lookup_keys).collect()).get(
            "a"
        ) == expected.get("a")
    assert len(store.snapshot().folders("table")) == 2


def test_partition_overwrite_preserves_files_in_other_partitions(spark, store):
    def make_daily_df(*rows):
        return small_table(spark, rows, "day date, value int")

    with store.transaction() as transaction:
        transaction.replace(
            "facts", make_daily_df((MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)), "day"
        )
    files_before = set(store.read("facts").inputFiles())
    with store.transaction() as transaction:
        transaction.replace_days(
            "facts", make_daily_df((TUESDAY, 20)), [TUESDAY, WEDNESDAY]
        )

    assert collect_sorted_rows(store.read("facts")) == [(MONDAY, 1), (TUESDAY, 20)]
    (unchanged_file,) = files_before & set(store.read("facts").inputFiles())
    assert str(MONDAY) in unchanged_file


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(KeyError, match="has no table absent"):
        store.read("absent")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize_all([spark.range(3)])[0].inputFiles()
    assert files and all(
        str(Path(checkpoint_dir.removeprefix("file:"))) in file for file in files
    )


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    (unscoped_df,) = materialize_all([spark.range(3)])
    with scratch_scope():
        (scoped_df,) = materialize_all([spark.range(3)])
        files = scoped_df.inputFiles()
    assert files and not any(SharedPath(spark, file).exists() for file in files)
    assert unscoped_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(cluster_session, "step")


def test_small_writes_are_compacted_without_rewriting_base_data(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 2)
    base_df = make_key_value_df(spark, *((f"k{n}", n) for n in range(20_000)))
    with store.transaction() as transaction:
        for name in ("log", "table"):
            transaction.declare(name, base_df, sorted_by="key")
        for df in (
            base_df,
            make_key_value_df(spark, ("k1", None)),
            make_key_value_df(spark, ("k2", -2)),
        ):
            transaction.append("log", df)
            transaction.upsert(
                "table", df.withColumn(TOMBSTONE_COLUMN, isnull("value")), ["key"]
            )
    snapshot = store.snapshot()
    lookup_keys = make_key_value_df(spark, ("k1", 0), ("k2", 0)).select("key")
    assert len(snapshot.folders("log")) == len(snapshot.folders("table")) == 2
    for limit in (0, 2):
        monkeypatch.setattr(store_module, "MAX_NAMED_VALUES", limit)
        assert collect_sorted_rows(snapshot.lookup("table", "key", lookup_keys)) == [
            ("k2", -2)
        ]
        assert snapshot.lookup("log", "key", lookup_keys).count() == 4
