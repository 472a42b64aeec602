"""Tests for parsing and ingesting exports. The malformed files and records are synthetic."""

import json
import os

import pytest

from revmatch.plans.ingest import (
    QUARANTINE,
    LoadNumberingError,
    ingest,
    build_load_report,
    validate_exports,
)
from revmatch.sources import records
from revmatch.sources.feeds import CLIENT_EVENTS, SERVER_LOGS
from tests.support import (
    at,
    event_record,
    export_file_row,
    payment,
    payment_record,
    collect_sorted_rows,
    stopped_before_commit,
    table,
    write_tables,
)


def files(spark, *exports):
    return table(spark, "client_event_files", exports)


def write_files(base_dir, contents):
    for name, text in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text)
    return str(base_dir)


def make_payment_json(amount, tx_id="tx_1"):
    return json.dumps([payment_record(tx_id, amount=amount)])


@pytest.fixture
def source(tmp_path):
    payments = [
        payment_record("tx_1"),
        payment_record("tx_3"),
        payment_record("tx_4", amount="n/a"),
    ]
    return write_tables(
        tmp_path / "source",
        server_logs=[payment("tx_1", 10, "a1", "failed", load=9)]
        + [payment("tx_2", 5)] * 2,
        client_event_files=[
            export_file_row(1, [event_record("a1")] * 2, load=2),
            (2, 2, '[{"event_id"'),
        ],
        server_log_files=[
            export_file_row(1, payments, load=2),
            export_file_row(2, [], load=2),
        ],
    )


def test_unknown_fields_are_dropped_and_missing_fields_are_null(spark):
    events = [
        event_record(
            "extra", properties={"value": "19.99", "currency": "EUR"}, sdk={"v": 2}
        ),
        event_record("no_value", properties={"product_id": 11}),
        event_record("no_properties", properties=None),
        event_record("odd_properties", properties="none"),
    ]
    flattened_df = records.flatten_client_events(
        files(spark, export_file_row(1, events))
    )
    assert flattened_df.columns == [
        "file_id",
        "record_no",
        "load_id",
        *CLIENT_EVENTS.columns,
    ]
    assert collect_sorted_rows(
        flattened_df, "record_no", "event_id", "product_id", "intent_value"
    ) == [
        (1, "extra", None, 19.99),
        (2, "no_value", "11", None),
        (3, "no_properties", None, None),
        (4, "odd_properties", None, None),
    ]


def test_payment_without_meta_has_null_ext_id(spark):
    meta_cases = [
        {"meta": {"ext_id": "a1"}},
        {"meta": {"ext_id": None}},
        {"meta": {"ext_id": ""}},
        {},
    ]
    file_row = export_file_row(
        1, [payment_record("tx_1", **meta) for meta in meta_cases]
    )
    flattened_df = records.flatten_server_logs(files(spark, file_row))
    assert collect_sorted_rows(flattened_df, "record_no", "ext_id") == [
        (1, "a1"),
        (2, None),
        (3, ""),
        (4, None),
    ]


def test_paginated_export_preserves_all_records(spark):
    event_ids = [f"a{n}" for n in range(1234)]
    pages = [
        export_file_row(n, list(map(event_record, event_ids[n : n + 500])))
        for n in range(0, len(event_ids), 500)
    ]
    flattened_df = records.flatten_client_events(files(spark, *pages))
    assert collect_sorted_rows(flattened_df, "event_id") == [
        (event_id,) for event_id in sorted(event_ids)
    ]


def test_duplicate_json_keys_keep_last_value(spark):
    body = (
        '[{"event_id": "x", "event_id": "a1", "properties": {"url": null, "url": "/"}}]'
    )
    files_df = files(spark, (1, 1, body))
    assert collect_sorted_rows(
        records.flatten_client_events(files_df), "event_id", "url"
    ) == [("a1", "/")]
    assert collect_sorted_rows(
        records.property_inventory(files_df), "records", "null_values"
    ) == [(1, 0)]


def test_rejected_records_are_quarantined_with_raw_text(source, store):
    rejected_df = validate_exports(source, store)
    (_, file_reason, file_text), (_, record_reason, record_text) = collect_sorted_rows(
        rejected_df, "feed", "reasons", "raw_text"
    )
    assert (file_reason, file_text) == ("unreadable_file", '[{"event_id"')
    assert (record_reason, json.loads(record_text)) == (
        "amount",
        payment_record("tx_4", amount="n/a"),
    )
    accepted_rows = collect_sorted_rows(
        store.read("accepted_server_logs"), "tx_id", "tx_timestamp"
    )
    assert accepted_rows == [("tx_1", at("10:05")), ("tx_3", at("10:05"))]


def test_ingest_upserts_whole_rows(source, store):
    assert collect_sorted_rows(build_load_report(ingest(source, store))) == [
        ("client_events", 2, 1, 2, 0, 1, 0, 1),
        ("server_logs", 2, 0, 3, 1, 1, 1, 3),
    ]
    assert collect_sorted_rows(
        store.read("server_logs"), "tx_id", "status", "ext_id", "load_id"
    ) == [
        ("tx_1", "completed", None, 2),
        ("tx_2", "completed", None, 1),
        ("tx_3", "completed", None, 2),
    ]
    assert store.read("server_logs").select("row_id").distinct().count() == 3


def test_ingest_is_idempotent_across_reruns_and_interruptions(source, store):
    def snapshot_tables():
        return [
            collect_sorted_rows(store.read(name))
            for name in ("client_events", "server_logs", QUARANTINE)
        ]

    ingest(source, store)
    initial_snapshot = snapshot_tables()
    with stopped_before_commit(1):
        ingest(source, store)
    assert snapshot_tables() == initial_snapshot

    report_df = build_load_report(ingest(source, store))
    assert snapshot_tables() == initial_snapshot
    assert collect_sorted_rows(
        report_df, "keys_added", "keys_replaced", "rows_after"
    ) == [(0, 1, 1), (0, 2, 3)]


@pytest.mark.parametrize("job", [ingest, validate_exports])
def test_strict_mode_raises_before_writing(source, store, tmp_path, job):
    with pytest.raises(
        records.RejectedRecordsError, match="file 2, record 0: unreadable_file"
    ):
        job(source, store, strict=True)
    assert not (tmp_path / "store").exists()


def test_ingest_supports_all_file_layouts(store, tmp_path):
    def make_multiline_json(tx_id, amount):
        return json.dumps([payment_record(tx_id, amount=amount)], indent=2)

    contents = {
        "server_logs.json": make_multiline_json("tx_single", 1),
        "server_logs.jsonl": json.dumps(payment_record("tx_line", amount=2))
        + "\n\n{broken\n",
        "server_logs/load_id=8/10.json": make_multiline_json("tx_paged", 3),
        "server_logs/load_id=8/9.json": make_multiline_json("tx_paged", 4),
        "server_logs/load_id=7/11.json": make_multiline_json("tx_paged", 5),
    }
    write_files(tmp_path, contents)
    ingest(str(tmp_path), store, [SERVER_LOGS], load_id=5)
    assert collect_sorted_rows(
        store.read("server_logs"), "tx_id", "amount", "load_id"
    ) == [
        ("tx_line", 2, 5),
        ("tx_paged", 3, 8),
        ("tx_single", 1, 5),
    ]
    assert collect_sorted_rows(
        store.read(QUARANTINE), "record_no", "reasons", "raw_text"
    ) == [(2, "not_object", "{broken")]


def test_load_id_defaults_to_mtime_and_is_stable_across_reruns(store, tmp_path):
    export_path = tmp_path / "server_logs.json"
    export_path.write_text(json.dumps([payment_record("tx_1"), "not a record"]))
    os.utime(export_path, (1700000000, 1700000000))
    for _ in range(2):
        ingest(str(tmp_path), store, [SERVER_LOGS])
        assert collect_sorted_rows(store.read("server_logs"), "row_id") == [
            ("1700000000:tx_1",)
        ]
        assert store.read(QUARANTINE).count() == 1


def test_same_filename_in_different_directories_does_not_collide(store, tmp_path):
    for region in ("east", "west"):
        (tmp_path / "server_logs" / region).mkdir(parents=True)
        (tmp_path / "server_logs" / region / "1.json").write_text(json.dumps([region]))
    ingest(str(tmp_path), store, [SERVER_LOGS], load_id=1)
    assert collect_sorted_rows(store.read(QUARANTINE), "raw_text") == [
        ("east",),
        ("west",),
    ]


def test_missing_feed_raises_file_not_found(store, tmp_path):
    with pytest.raises(FileNotFoundError, match="No exports of client_events"):
        ingest(str(tmp_path), store)


def test_jsonl_keeps_last_duplicate_and_quarantines_every_malformed_line(
    store, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    statuses = ("pending", "completed")
    payments = [
        payment_record(f"tx_{n}", status=status)
        for status in statuses
        for n in range(40)
    ]
    lines = [*map(json.dumps, payments), "", *["{broken"] * 3, "{},{}"]
    contents = {"all.jsonl": "\n".join(lines), "blank.jsonl": "\n \n"}
    write_files(tmp_path / "server_logs.jsonl", contents)
    report_df = build_load_report(ingest(str(tmp_path), store, [SERVER_LOGS]))
    assert collect_sorted_rows(report_df) == [("server_logs", 2, 1, 84, 4, 40, 0, 40)]
    assert collect_sorted_rows(
        store.read("server_logs"), "record_no", "tx_id", "status"
    ) == [(41 + n, f"tx_{n}", "completed") for n in range(40)]
    assert collect_sorted_rows(store.read(QUARANTINE), "record_no") == [
        (0,),
        (81,),
        (82,),
        (83,),
        (84,),
    ]


def test_dedup_uses_natural_page_order_and_empty_file_is_quarantined(store, tmp_path):
    pages = {f"page-{n}.json": make_payment_json(n) for n in range(1, 13)}
    write_files(
        tmp_path / "server_logs/load_id=1",
        {**pages, "page-13.json": "", "_SUCCESS": ""},
    )
    report_df = build_load_report(ingest(str(tmp_path), store, [SERVER_LOGS]))
    assert collect_sorted_rows(report_df, "files", "unreadable_files") == [(13, 1)]
    assert collect_sorted_rows(store.read("server_logs"), "amount") == [(12,)]
    assert collect_sorted_rows(store.read(QUARANTINE), "reasons", "raw_text") == [
        ("unreadable_file", "")
    ]


def test_only_new_and_changed_files_are_parsed(store, tmp_path):
    def write_and_ingest(contents):
        write_files(tmp_path / "server_logs/load_id=1", contents)
        return ingest(str(tmp_path), store, [SERVER_LOGS])

    write_and_ingest(
        {"5.json": make_payment_json(5), "6.json": make_payment_json(6, "tx_2")}
    )
    loads = write_and_ingest(
        {
            "4.json": make_payment_json(4),
            "6.json": make_payment_json(7, "tx_2"),
            "7.json": make_payment_json(1, "tx_3"),
        }
    )
    assert collect_sorted_rows(loads[0].delivered.records, "file_id") == [
        (4,),
        (6,),
        (7,),
    ]
    assert collect_sorted_rows(build_load_report(loads)) == [
        ("server_logs", 4, 0, 4, 0, 1, 2, 3)
    ]
    assert collect_sorted_rows(store.read("server_logs"), "amount") == [
        (1,),
        (5,),
        (7,),
    ]
    assert write_and_ingest({})[0].delivered.records.isEmpty()


def test_mixing_explicit_and_mtime_load_ids_raises(store, tmp_path):
    source_dir = write_files(
        tmp_path, {"server_logs/unlabelled.json": make_payment_json(1)}
    )
    ingest(source_dir, store, [SERVER_LOGS])
    write_files(tmp_path, {"server_logs/load_id=44/1.json": make_payment_json(2)})
    with pytest.raises(LoadNumberingError):
        ingest(source_dir, store, [SERVER_LOGS])


def test_clean_batch_does_not_report_previously_rejected_records(
    source, store, tmp_path
):
    validate_exports(source, store)
    assert validate_exports(write_tables(tmp_path / "clean"), store).isEmpty()
    assert store.read(QUARANTINE).count() == 2


def test_amount_validation_is_independent_of_session_config(spark, configure):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    values = ['{"n": 1, "n": 2}', '"1e5"', "1e999", "true", "1e5", "null"]
    template = json.dumps(event_record("a1", properties={"value": "?", "url": "/"}))
    file_row = (
        1,
        1,
        f"""[{",".join(template.replace('"?"', value) for value in values)}]""",
    )
    parsed_df = records.parse_records(files(spark, file_row), CLIENT_EVENTS)
    assert collect_sorted_rows(
        parsed_df, "record_no", "reasons", "intent_value", "url"
    ) == [
        *[(n, "value", None, "/") for n in range(1, 5)],
        (5, None, 1e5, "/"),
        (6, None, None, "/"),
    ]


def test_exceeding_max_nesting_depth_quarantines_whole_file(spark):
    body = f"[{json.dumps(event_record('a1'))}, {'[' * 1001}{']' * 1001}]"
    parsed_df = records.parse_records(files(spark, (1, 1, body)), CLIENT_EVENTS)
    assert collect_sorted_rows(parsed_df, "record_no", "reasons", "raw_text") == [
        (0, "unreadable_file", body)
    ]
