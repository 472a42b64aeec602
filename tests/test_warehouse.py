"""Tests for the warehouse build and refresh jobs."""

from datetime import date
from pathlib import Path

from revmatch import plain_sql
from revmatch.audit.briefing import BRIEFING_DOCUMENT
from revmatch.functions.money import cast_decimals_to_double
from revmatch.models.graph import MARTS, VIEWS, Models
from revmatch.plans import incremental, queries, report, warehouse
from revmatch.plans.ingest import ingest
from revmatch.plans.marts import publish_marts
from revmatch.quality.scorecard import quality_scorecard
from revmatch.sources.tables import TableFolder
from tests.support import (
    assert_equals_sql,
    event_record,
    export_file_row,
    intent,
    build_models,
    payment,
    payment_record,
    collect_sorted_rows,
    stopped_before_commit,
    view,
    write_tables,
)


def write_exports_with_payment(folder, amount):
    linked_payment = payment_record("tx_1", amount=amount, meta={"ext_id": "a1"})
    return write_tables(
        folder,
        client_event_files=[export_file_row(1, [event_record("a1")])],
        server_log_files=[export_file_row(1, [linked_payment, "not a record"])],
    )


def assert_store_matches_sql(store, data_dir, *table_names):
    for name in table_names:
        stored_df = cast_decimals_to_double(store.read(name))
        assert_equals_sql(stored_df, data_dir, plain_sql.statement(name))


def test_build_stores_marts_and_registers_views(spark, awkward_data, store):
    queries.build_marts(spark, awkward_data, store.root)
    assert_store_matches_sql(store, awkward_data, *MARTS)
    for name in VIEWS:
        view_df = cast_decimals_to_double(spark.table(name))
        assert_equals_sql(view_df, awkward_data, plain_sql.statement(name))


def test_build_replaces_marts_atomically(spark, store):
    def count_mart_rows():
        return [store.read(name).count() for name in MARTS]

    publish_marts(
        build_models(spark, [intent("a1", 10)], [payment("tx_1", 10, "a1")]), store
    )
    schemas = [store.read(name).schema for name in MARTS]
    with stopped_before_commit(1):
        publish_marts(build_models(spark), store)
    assert count_mart_rows() == [1, 2, 1, 1, 1, 1]

    publish_marts(build_models(spark), store)
    assert count_mart_rows() == [0] * 6
    assert [store.read(name).schema for name in MARTS] == schemas


def test_incremental_loads_match_full_build(spark, awkward_data, store):
    raw_tables = TableFolder(spark, awkward_data)
    first_load = {
        name: raw_tables[name].filter("load_id = 1")
        for name in ("client_events", "server_logs")
    }
    publish_marts(Models({**raw_tables, **first_load}), store)
    incremental.apply_incremental_loads(raw_tables, store, 2)
    incremental.apply_incremental_loads(raw_tables, store, 8)
    with stopped_before_commit(1):
        incremental.apply_incremental_loads(raw_tables, store, 9)
    changes = collect_sorted_rows(
        incremental.apply_incremental_loads(raw_tables, store, 9)
    )
    version = store.snapshot().version
    assert (
        changes
        and collect_sorted_rows(
            incremental.apply_incremental_loads(raw_tables, store, 9)
        )
        == changes
    )
    assert store.snapshot().version == version
    assert_store_matches_sql(
        store, awkward_data, "fct_reconciliation", "fct_revenue_summary"
    )


def test_payment_date_change_drops_emptied_partition_and_preserves_others(spark, store):
    payments = [
        payment("tx_1", 1, time="2024-03-01 10:00"),
        payment("tx_1", 1, time="2024-03-01 10:00", load=2),
        payment("tx_2", 2, time="2024-03-02 10:00"),
        payment("tx_2", 2, time="2024-03-03 10:00", load=2),
    ]
    raw_tables = build_models(spark, payments=payments)
    incremental.full_refresh_as_of(raw_tables, store, 1)
    first_partition, _ = store.snapshot().folders("fct_reconciliation")

    changes = incremental.apply_incremental_loads(raw_tables, store, 2)
    assert collect_sorted_rows(changes, "tx_id", "change_type") == [("tx_2", "updated")]
    assert first_partition in store.snapshot().folders("fct_reconciliation")
    report_dates = store.read("fct_revenue_summary").select("report_date").distinct()
    assert collect_sorted_rows(report_dates) == [
        (date(2024, 3, 1),),
        (date(2024, 3, 3),),
    ]


def test_report_contains_sorted_summary_and_all_checks(spark, awkward_data, store):
    queries.reconciliation_report(spark, awkward_data, store.root)
    summary = [row[:2] for row in store.read("report_revenue_summary").collect()]
    assert summary == sorted(summary, key=lambda row: (row[0], row[1] is None, row[1]))
    scorecard_sql = plain_sql.statement("quality_scorecard")
    assert_equals_sql(store.read("report_checks"), awkward_data, scorecard_sql)
    assert collect_sorted_rows(
        store.read("report_verdict"), "checks", "all_passed"
    ) == [(37, False)]
    assert store.read("report_anomalies").count() == 15


def test_report_page_escapes_html_in_feed_values(spark, store):
    # The malicious status value is synthetic test data.
    models = build_models(spark, payments=[payment("tx_1", 12.5, status="<script>")])
    report.publish_report(models, quality_scorecard(models), store)
    page = Path(report.publish_report_page(store)).read_text()
    assert (
        "<td>12.50</td>" in page and "&lt;script&gt;" in page and "<script>" not in page
    )


def test_decisions_are_read_from_markdown(store, tmp_path):
    ingest(write_exports_with_payment(tmp_path / "source", amount=10), store)
    (tmp_path / "decision_log.md").write_text(
        "# Log\n\n## D-07 · [MODEL] Ledger first [always]\n\nTopic: joins\n- Why.\n\n---\n\n"
        "## D-8 Undecided\n"
    )
    warehouse.load_reference_tables(str(tmp_path), store)
    assert collect_sorted_rows(warehouse.read_stored_models(store)["decision_log"]) == [
        (7, "MODEL", "joins", "Ledger first [always]", "Topic: joins\n- Why."),
        (8, None, None, "Undecided", ""),
    ]


def test_csv_lookups_are_used_by_subsequent_builds(store, tmp_path):
    page_view = event_record(
        "a1", event_name="page_view", properties={"source": "poster"}
    )
    source = write_tables(
        tmp_path / "source", client_event_files=[export_file_row(1, [page_view])]
    )
    files = {
        "dim_event_types.csv": "event_name,description,funnel_stage,funnel_order\n",
        "dim_traffic_sources.csv": "traffic_source,channel_type,is_paid\nposter,print,true\n",
    }
    for name, text in files.items():
        Path(source, name).write_text(text)
    ingest(source, store)
    warehouse.load_reference_tables(source, store)
    journey = warehouse.rebuild_marts(store).fct_user_journey
    assert collect_sorted_rows(journey, "primary_channel_type", "any_paid_session") == [
        ("print", True)
    ]


def test_failed_checks_block_briefing_and_report_unless_overridden(store, tmp_path):
    source = write_exports_with_payment(tmp_path / "source", amount=12)
    blocked_result = warehouse.refresh(source, store)
    assert not blocked_result.passed and not blocked_result.reported
    assert store.read(warehouse.SCORECARD).count() == 37
    assert (
        BRIEFING_DOCUMENT not in store.snapshot()
        and "report_overview" not in store.snapshot()
    )

    forced_result = warehouse.refresh(source, store, ignore_failed_checks=True)
    assert not forced_result.passed and forced_result.reported
    assert (
        BRIEFING_DOCUMENT in store.snapshot() and "report_overview" in store.snapshot()
    )


def test_refresh_can_be_retried_after_interruption_at_any_stage(store, tmp_path):
    source = write_exports_with_payment(tmp_path / "source", amount=10)
    stages = (
        "load",
        "side tables",
        "marts",
        "checks",
        "briefing",
        "report",
        "report page",
    )
    for stage in range(1, len(stages) + 1):
        with stopped_before_commit(stage):
            warehouse.refresh(source, store)
    version = store.snapshot().version
    assert warehouse.refresh(source, store).passed
    assert store.snapshot().version == version + len(stages)

    tables = "client_events", "server_logs", "quarantine", "fct_reconciliation"
    assert [store.read(name).count() for name in tables] == [1, 1, 1, 1]
    assert collect_sorted_rows(store.read("report_verdict")) == [(37, 0, True)]


def test_large_amount_does_not_overflow_at_any_stage(spark, store, tmp_path):
    source = write_exports_with_payment(tmp_path / "source", amount=1e16)
    summary = queries.end_to_end_refresh(
        spark, source, store.root, ignore_failed_checks=True
    )
    assert collect_sorted_rows(summary, "server_revenue") == [(1e16,)] * 2
    assert collect_sorted_rows(store.read("dim_users"), "avg_tx_amount") == [(1e16,)]


def test_incremental_load_does_not_shuffle_historical_events(
    spark, store, tmp_path, work_of, configure, monkeypatch
):
    monkeypatch.setattr("revmatch.operators.joins.MAX_BROADCAST_KEYS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events = [*(view(f"a{n}") for n in range(5000)), intent("b1", 10), intent("b2", 7)]
    payments = [payment("tx_1", 10, "b1", load=2), payment("tx_2", 7, "b2")]
    tables = {"client_events": [*events, view("b2", load=2)], "server_logs": payments}
    raw_tables = TableFolder(spark, write_tables(tmp_path / "raw", **tables))
    incremental.full_refresh_as_of(raw_tables, store, 1)
    assert (
        sum(
            work_of(
                lambda: incremental.apply_incremental_loads(raw_tables, store, 2)
            ).rows_shuffled_by_task
        )
        < 100
    )
    changes = incremental.apply_incremental_loads(raw_tables, store, 2)
    assert collect_sorted_rows(changes, "tx_id", "intent_value") == [
        ("tx_1", 10),
        ("tx_2", None),
    ]
