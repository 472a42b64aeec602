"""Tests for backfilling event properties as columns, using synthetic valid and malformed records."""

import pytest

from revmatch import cli
from revmatch.plans.backfill import NEW_PROPERTIES, AdoptionError, backfill_properties
from revmatch.plans.ingest import ingest
from revmatch.sources.feeds import CLIENT_EVENTS
from revmatch.streaming.queries import stream_ingest
from tests.support import (
    event_record,
    export_file_row,
    collect_sorted_rows,
    stopped_before_commit,
    view,
    write_tables,
)

ADOPTED_FIELDS = ("event_id", "currency", "voucher", "ab_group")


def write_event_load(data_dir, load_id, records, **tables):
    return write_tables(
        data_dir,
        client_event_files=[export_file_row(load_id, records, load_id)],
        **tables
    )


def test_new_columns_are_populated_from_latest_valid_records_and_later_loads(
    spark, store, tmp_path
):
    records = [
        event_record("a1", properties={"currency": "lost", "voucher": "lost"}),
        event_record(
            "a1", properties={"currency": "", "ab.group": "B", "ab": {"group": "no"}}
        ),
        event_record("a1", user_id=None, properties={"currency": "rejected"}),
        event_record(
            "a2", properties={"Currency": "no", "voucher": {"off": [1, True]}}
        ),
        event_record("a3", properties="currency"),
    ]
    source_dir = write_event_load(
        tmp_path / "first", 1, records, client_events=[view("a0")]
    )
    ingest(source_dir, store, [CLIENT_EVENTS])
    original_df = store.read("client_events")

    with stopped_before_commit(1):
        backfill_properties(source_dir, store, NEW_PROPERTIES)
    assert collect_sorted_rows(store.read("client_events")) == collect_sorted_rows(
        original_df
    )

    assert (
        cli.main(
            ["adopt", source_dir, store.root, "currency", "ab.group=ab_group"], spark
        )
        == 0
    )
    backfilled_df = backfill_properties(source_dir, store, NEW_PROPERTIES)
    assert collect_sorted_rows(
        backfilled_df, *original_df.columns
    ) == collect_sorted_rows(original_df)
    assert collect_sorted_rows(backfilled_df, *ADOPTED_FIELDS) == [
        ("a0", None, None, None),
        ("a1", "", None, "B"),
        ("a2", None, '{"off":[1,true]}', None),
        ("a3", None, None, None),
    ]

    version = store.snapshot().version
    backfill_properties(source_dir, store, NEW_PROPERTIES)
    assert store.snapshot().version == version

    corrected_records = [event_record("a2", properties={"currency": "EUR"})]
    ingest(
        write_event_load(tmp_path / "second", 2, corrected_records),
        store,
        [CLIENT_EVENTS],
    )
    streamed_records = [event_record("a4", properties={"ab.group": 2})]
    stream_ingest(
        spark, write_event_load(tmp_path / "third", 3, streamed_records), store.root
    )
    assert collect_sorted_rows(store.read("client_events"), *ADOPTED_FIELDS)[1:] == [
        ("a1", "", None, "B"),
        ("a2", "EUR", None, None),
        ("a3", None, None, None),
        ("a4", None, None, "2"),
    ]


@pytest.mark.parametrize(
    "properties",
    [
        {"a": "user_id"},
        {"a": "load_id"},
        {"a": "a.b"},
        {"URL": "link"},
        {"a": "x", "b": "x"},
    ],
)
def test_rejects_conflicting_names(spark, store, empty_data, properties):
    with store.transaction() as transaction:
        transaction.declare("client_events", spark.range(0))
    with pytest.raises(AdoptionError):
        backfill_properties(empty_data, store, properties)
