"""Tests for streaming job output between micro-batches and idempotency across restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from revmatch import plain_sql
from revmatch.plans.ingest import QUARANTINE
from revmatch.sources.feeds import FEEDS
from revmatch.sources.tables import SCHEMAS, TableFolder
from revmatch.streaming import current, first_seen, queries
from revmatch.streaming.ingest import INGEST_JOB
from revmatch.streaming.runner import start
from tests.support import (
    assert_equals_sql,
    at,
    cart_event,
    export_file_row,
    intent,
    payment,
    payment_record,
    collect_sorted_rows,
    stopped_before_commit,
    table,
    write_tables,
)


class FileStreamSources:
    """Input directories for both feeds and the file streams that read them."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.receive()
        self.streams = {
            feed.name: spark.readStream.schema(SCHEMAS[feed.name]).parquet(
                f"{folder}/{feed.name}"
            )
            for feed in FEEDS
        }

    def receive(self, events=(), payments=()):
        for feed, rows in zip(FEEDS, (events, payments)):
            batch_df = table(self.spark, feed.name, rows).coalesce(1)
            batch_df.write.mode("append").parquet(f"{self.folder}/{feed.name}")

    def feed(self, job, store, events=(), payments=()):
        self.receive(events, payments)
        start(job, self.streams, store).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSources(spark, tmp_path / "inbox")


def test_committed_batch_is_skipped_on_replay(inbox, store, tmp_path):
    inbox.feed(current.SUMMARY_JOB, store, payments=[payment("tx_1", 10)])
    version = store.snapshot().version
    for commit_file in (
        tmp_path / "store/_checkpoints/daily_summary/commits"
    ).iterdir():
        commit_file.unlink()
    start(current.SUMMARY_JOB, inbox.streams, store).awaitTermination()
    assert store.snapshot().version == version


def test_ingest_handles_out_of_order_files(spark, awkward_data, store, tmp_path):
    raw_tables = TableFolder(spark, awkward_data)
    streams = {}
    for feed in FEEDS:
        files_df = raw_tables[feed.files_table]
        files_df.repartition(6).write.parquet(str(tmp_path / feed.name))
        reader = spark.readStream.schema(files_df.schema).option(
            "maxFilesPerTrigger", 2
        )
        streams[feed.name] = reader.parquet(str(tmp_path / feed.name))
    with stopped_before_commit(2):
        start(INGEST_JOB, streams, store).awaitTermination()
    start(INGEST_JOB, streams, store).awaitTermination()

    quarantined_df = store.read(QUARANTINE).select(
        "feed", "file_id", "record_no", "reasons"
    )
    assert_equals_sql(
        quarantined_df, awkward_data, plain_sql.statement("enforce_contract")
    )
    for feed in FEEDS:
        records_sql = plain_sql.statement(f"read_{feed.name}")
        retained_keys_sql = (
            plain_sql.statement("winning_records") + f" WHERE feed = '{feed.name}'"
        )
        deduplicated_sql = f"FROM ({records_sql}) SEMI JOIN ({retained_keys_sql}) USING (file_id, record_no)"
        merged_df = store.read(feed.name).select(
            "file_id", "record_no", "load_id", *feed.columns
        )
        assert_equals_sql(merged_df, awkward_data, deduplicated_sql)


def test_processing_time_trigger_keeps_processing_new_loads(inbox, store):
    query = start(
        current.USER_TOTALS_JOB, inbox.streams, store, every="100 milliseconds"
    )
    try:
        for load in (1, 2):
            inbox.receive(payments=[payment(f"tx_{load}", 10, load=load)])
            query.processAllAvailable()
            assert collect_sorted_rows(
                store.read(current.USER_TOTALS), "total_txns"
            ) == [(load,)]
    finally:
        query.stop()


def test_out_of_order_load_fails_order_dependent_job(inbox, store):
    inbox.feed(current.USER_TOTALS_JOB, store, payments=[payment("tx_1", 10, load=2)])
    with pytest.raises(StreamingQueryException, match="load 1 arrived after load 2"):
        inbox.feed(
            current.USER_TOTALS_JOB, store, payments=[payment("tx_1", 99, load=1)]
        )
    assert collect_sorted_rows(store.read(current.USER_TOTALS), "total_revenue") == [
        (10,)
    ]


def test_linked_payment_is_buffered_until_matched_or_flushed(inbox, store):
    def read_matched_payments():
        return collect_sorted_rows(
            store.read(first_seen.MATCHED_PAYMENTS), "tx_id", "event_id"
        )

    payments = [
        payment("tx_1", 10),
        payment("tx_2", 10, "late"),
        payment("tx_3", 10, "never"),
    ]
    inbox.feed(first_seen.RECONCILE_JOB, store, payments=payments)
    assert read_matched_payments() == [("tx_1", None)]
    inbox.feed(
        first_seen.RECONCILE_JOB, store, events=[intent("late", 10, "11:05", load=2)]
    )
    assert read_matched_payments() == [("tx_1", None), ("tx_2", "late")]
    first_seen.flush_pending_payments(store)
    assert read_matched_payments() == [("tx_1", None), ("tx_2", "late"), ("tx_3", None)]


def test_correction_deletes_emptied_summary_group(inbox, store):
    def read_summary():
        return collect_sorted_rows(
            store.read(current.DAILY_SUMMARY), "reconciliation_status", "revenue_delta"
        )

    inbox.feed(
        current.SUMMARY_JOB, store, payments=[payment("tx_1", 10, "a1", "pending")]
    )
    assert read_summary() == [(None, 10)]
    completed_payment = payment("tx_1", 10, "a1", load=2)
    inbox.feed(
        current.SUMMARY_JOB, store, [intent("a1", 9, load=2)], [completed_payment]
    )
    assert read_summary() == [("confirmed_revenue", 1)]


def test_alerts_are_opened_resolved_and_reopened(inbox, store):
    def read_open_alerts():
        return collect_sorted_rows(
            store.read(current.OPEN_ALERTS), "event_id", "reason"
        )

    inbox.feed(
        current.ALERTS_JOB, store, events=[intent("a1", 10), intent("a2", 10, "10:30")]
    )
    assert read_open_alerts() == [("a1", "no_payment"), ("a2", "no_payment")]
    overdue_df = current.overdue_alerts(
        store.read(current.OPEN_ALERTS), now=at("11:15")
    )
    assert collect_sorted_rows(overdue_df, "event_id") == [("a1",)]

    inbox.feed(
        current.ALERTS_JOB,
        store,
        [cart_event("a2", load=2)],
        [payment("tx_1", 10, "a1", load=2)],
    )
    assert read_open_alerts() == []
    inbox.feed(current.ALERTS_JOB, store, payments=[payment("tx_1", 10, None, load=3)])
    assert read_open_alerts() == [("a1", "no_payment")]


def test_reassigned_payment_is_retracted_from_previous_user_totals(inbox, store):
    initial_payments = [
        payment("tx_1", 10, time="09:00"),
        payment("tx_2", 20),
        payment("tx_3", 5, user="u3"),
    ]
    inbox.feed(current.USER_TOTALS_JOB, store, payments=initial_payments)
    reassigned_payments = [
        payment("tx_2", 20, user="u2", load=2),
        payment("tx_3", 5, user="u2", load=2),
    ]
    inbox.feed(current.USER_TOTALS_JOB, store, payments=reassigned_payments)
    assert collect_sorted_rows(
        store.read(current.USER_TOTALS), "user_id", "total_revenue", "last_tx_at"
    ) == [
        ("u1", 10, at("09:00")),
        ("u2", 25, at("10:05")),
    ]


def test_single_load_is_ingested_in_bounded_batches(spark, store, tmp_path):
    files = [
        export_file_row(n, [payment_record(f"tx_{n % 4000}")]) for n in range(5000)
    ]
    source = write_tables(tmp_path / "source", server_log_files=files)
    ingested_df = queries.stream_ingest(spark, source, store.root, batch_rows=1250)
    assert collect_sorted_rows(ingested_df, "file_id") == [
        (n,) for n in range(1000, 5000)
    ]
    batch_sizes = [
        spark.read.parquet(path).count()
        for path in store.snapshot().folders("server_logs")
    ]
    assert len(batch_sizes) == 4 and max(batch_sizes) < 1400


@pytest.mark.parametrize(
    "job",
    [
        first_seen.DEDUP_JOB,
        first_seen.RECONCILE_JOB,
        current.SUMMARY_JOB,
        current.ALERTS_JOB,
        current.USER_TOTALS_JOB,
    ],
    ids=lambda job: job.name,
)
def test_small_batch_avoids_full_state_scan(inbox, store, work_of, job):
    historical_ids = range(50_000)
    events = [intent(f"a{n}", 10) for n in historical_ids]
    payments = [
        payment(f"tx_{n}", 10, f"a{2 * n}", user=f"u{n % 3 and n}")
        for n in historical_ids
    ]
    inbox.feed(job, store, events, payments)
    inbox.receive(
        [intent("a18", 9, load=2)], [payment("tx_9", 8, "a18", user="u0", load=2)]
    )
    metrics = work_of(lambda: start(job, inbox.streams, store).awaitTermination())
    assert 0 < metrics.rows_read < len(historical_ids) / 10
