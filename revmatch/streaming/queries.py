"""Entry points that replay a data folder through a streaming job and return its output table.

Each writes to the store at `destination`, or to a temporary one. `batch_rows` limits the rows (or
export files) per batch; 0 uses the job's default. To run a job on live input, pass its streams to
`runner.start`.
"""

from pyspark.sql import DataFrame, SparkSession

from revmatch.functions.money import cast_decimals_to_double
from revmatch.operators.joins import union_with_label
from revmatch.sources.exports import read_exports
from revmatch.sources.feeds import FEEDS
from revmatch.sources.records import RECORD_POSITION_COLUMNS
from revmatch.sources.store import TableStore, open_store
from revmatch.sources.tables import TableFolder
from revmatch.streaming import current, first_seen, ingest
from revmatch.streaming.replay import replay
from revmatch.streaming.runner import StreamJob

# Columns shared by the two feeds, and their source names in each feed.
_COMMON_COLUMNS = (
    "record_key",
    "record_timestamp",
    "user_id",
    "kind",
    "money",
    *RECORD_POSITION_COLUMNS,
)
_FEED_COLUMN_NAMES = {
    "client_events": (
        "event_id",
        "event_timestamp",
        "user_id",
        "event_name",
        "intent_value",
    ),
    "server_logs": ("tx_id", "tx_timestamp", "user_id", "status", "amount"),
}


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batch_rows: int = 0,
) -> DataFrame:
    """Stream the export files into two raw tables and return the latest record for each key."""
    store = open_store(spark, destination)
    files = {feed.name: read_exports(spark, data_dir, feed) for feed in FEEDS}
    replay(ingest.INGEST_JOB, files, store, batch_rows=batch_rows)
    records = {
        feed: store.read(feed)
        .select(*columns, *RECORD_POSITION_COLUMNS)
        .toDF(*_COMMON_COLUMNS)
        for feed, columns in _FEED_COLUMN_NAMES.items()
    }
    return union_with_label("feed", records)


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batch_rows: int = 0,
) -> DataFrame:
    """Return deduplicated client events, keeping the first delivery of each."""
    store = _replay_to_store(
        first_seen.DEDUP_JOB, spark, data_dir, destination, batch_rows
    )
    return store.read(first_seen.UNIQUE_EVENTS)


def stream_reconcile(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batch_rows: int = 0,
) -> DataFrame:
    """Deduplicate and classify payments, and match them to intents up to an hour before or after."""
    store = _replay_to_store(
        first_seen.RECONCILE_JOB, spark, data_dir, destination, batch_rows
    )
    first_seen.flush_pending_payments(store)
    return cast_decimals_to_double(store.read(first_seen.MATCHED_PAYMENTS))


def stream_daily_summary(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batch_rows: int = 0,
) -> DataFrame:
    """Return revenue per day and class, restated for late data and corrections."""
    store = _replay_to_store(
        current.SUMMARY_JOB, spark, data_dir, destination, batch_rows
    )
    return cast_decimals_to_double(store.read(current.DAILY_SUMMARY))


def stream_unsettled_intents(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batch_rows: int = 0,
) -> DataFrame:
    """Return the open alerts: purchase intents with no completed payment in the following hour."""
    store = _replay_to_store(
        current.ALERTS_JOB, spark, data_dir, destination, batch_rows
    )
    return cast_decimals_to_double(store.read(current.OPEN_ALERTS))


def stream_user_totals(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batch_rows: int = 0,
) -> DataFrame:
    """Return each payer's running payment counts, settled revenue and unattributed revenue."""
    store = _replay_to_store(
        current.USER_TOTALS_JOB, spark, data_dir, destination, batch_rows
    )
    return cast_decimals_to_double(store.read(current.USER_TOTALS))


def _replay_to_store(
    job: StreamJob,
    spark: SparkSession,
    data_dir: str,
    destination: str | None,
    batch_rows: int,
) -> TableStore:
    store = open_store(spark, destination)
    replay(job, TableFolder(spark, data_dir), store, batch_rows=batch_rows)
    return store
