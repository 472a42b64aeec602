"""Load export files into the raw tables: validate, quarantine, add row IDs and upsert by key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from revmatch.functions.measures import sum_columns
from revmatch.operators.dedup import dedup_latest, upsert_by_key
from revmatch.operators.joins import prefilter_by_keys, union_by_name, union_with_label
from revmatch.plans.backfill import get_evolved_feed
from revmatch.session import run_concurrently
from revmatch.sources.exports import read_exports
from revmatch.sources.feeds import FEEDS, Feed
from revmatch.sources.records import (
    DELIVERY_ORDER,
    RECORD_POSITION_COLUMNS,
    ValidatedFeed,
    enforce_contract,
)
from revmatch.sources.scratch import materialize
from revmatch.sources.store import Snapshot, TableStore, Transaction
from revmatch.sources.tables import TableFolder, small_table

QUARANTINE = "quarantine"
LATEST_REJECTS = "latest_rejects"
LOADED_FILES = "loaded_files"

_FILE_KEY_COLUMNS = ["load_id", "file_id"]
_FILE_COUNT_COLUMNS = ("unreadable_files", "records", "rejected_records")
_FILE_SCHEMA = ", ".join(
    f"{name} long" for name in (*_FILE_KEY_COLUMNS, "fingerprint", *_FILE_COUNT_COLUMNS)
)


class LoadNumberingError(ValueError):
    """Raised when only some of a feed's files have an explicit load ID, preventing ordering."""


@dataclass(frozen=True)
class FeedLoad:
    """The result of loading one feed, including its raw table before and after the load.

    `delivered` holds the new and changed files. `skipped` lists those that were already loaded, and
    `standing` holds the existing rows that came from the skipped files.
    """

    delivered: ValidatedFeed
    skipped: DataFrame
    standing: DataFrame
    before: DataFrame
    after: DataFrame


def with_row_id(df: DataFrame, feed: Feed) -> DataFrame:
    """Add a deterministic `row_id` that identifies a key's version in a given load."""
    return df.withColumn("row_id", concat_ws(":", "load_id", feed.key))


def quarantine(transaction: Transaction, delivered: Sequence[ValidatedFeed]) -> None:
    """Upsert rejects with their reasons and raw text. Reloading a file adds no duplicates."""
    keys = ["feed", *RECORD_POSITION_COLUMNS]
    rejects = union_by_name(feed.rejected for feed in delivered).dropDuplicates(keys)
    transaction.upsert(QUARANTINE, rejects, keys)


def check_load_numbering(transaction: Transaction, delivered: ValidatedFeed) -> None:
    """Reject a mix of explicit and timestamp-based load IDs, as the latter always sort as newer."""
    progress_key = f"{delivered.feed.name}.loads_by_clock"
    is_timestamp_based = col("by_clock").eqNullSafe(True).cast("int")
    observed_modes = delivered.records.agg(
        F.min(is_timestamp_based), F.max(is_timestamp_based)
    ).first()
    numbering_modes = {*observed_modes, transaction.progress.get(progress_key)} - {None}
    if len(numbering_modes) > 1:
        raise LoadNumberingError(
            f"{delivered.feed.name}: either all files or none must name their load; "
            "put the others into folders load_id=<number>"
        )
    if numbering_modes:
        transaction.progress[progress_key] = numbering_modes.pop()


def validate_exports(source: str, store: TableStore, strict: bool = False) -> DataFrame:
    """Validate the exports without merging them and return the rejected records.

    Accepted records are stored with typed columns in `accepted_<feed>`. The quarantine table also
    retains the rejects from earlier runs.
    """
    spark = store.spark

    def validate(feed: Feed) -> ValidatedFeed:
        return enforce_contract(read_exports(spark, source, feed), feed, strict)

    validated_feeds = run_concurrently(
        spark, [partial(validate, feed) for feed in FEEDS]
    )
    tables = {
        f"accepted_{validated.feed.name}": validated.accepted
        for validated in validated_feeds
    }
    tables[LATEST_REJECTS] = union_by_name(
        validated.rejected for validated in validated_feeds
    )
    with store.transaction() as transaction:
        write_jobs = [
            partial(transaction.replace, name, df) for name, df in tables.items()
        ]
        run_concurrently(
            spark, [*write_jobs, partial(quarantine, transaction, validated_feeds)]
        )
    return transaction.read(LATEST_REJECTS)


def ingest(
    source: str,
    store: TableStore,
    feeds: Sequence[Feed] = FEEDS,
    strict: bool = False,
    load_id: int | None = None,
) -> list[FeedLoad]:
    """Upsert the export files in `source` into the store's raw tables, keeping one row per key.

    The latest source record for each key replaces its stored row. A file that was loaded before
    and has not changed is not parsed again and modifies no rows.

    A missing raw table is initialized from `<source>/<feed>.parquet` if that exists. In `strict`
    mode the first reject aborts the load before anything is written to the store. The raw tables
    and the quarantine table are committed atomically.
    """
    spark = store.spark
    with store.transaction() as transaction:

        def validate(feed: Feed) -> tuple[ValidatedFeed, DataFrame]:
            files = read_exports(spark, source, feed, load_id)
            new_files, skipped_files = _split_new_and_loaded_files(
                files, feed, transaction
            )
            validated = enforce_contract(
                new_files, get_evolved_feed(transaction, feed), strict
            )
            check_load_numbering(transaction, validated)
            return validated, skipped_files

        validation_results = run_concurrently(
            spark, [partial(validate, feed) for feed in feeds]
        )
        validated_feeds = [validated for validated, _ in validation_results]
        merge_jobs = [
            partial(_merge_feed, transaction, source, *result)
            for result in validation_results
        ]
        log_jobs = [
            partial(write_log, transaction, validated_feeds)
            for write_log in (quarantine, _log_files)
        ]
        return run_concurrently(spark, [*merge_jobs, *log_jobs])[: len(merge_jobs)]


def build_load_report(loads: Sequence[FeedLoad]) -> DataFrame:
    """Return per-feed counts of files, records, rejects, added and replaced keys and total rows."""
    return union_with_label(
        "feed",
        {load.delivered.feed.name: _compute_load_metrics(load) for load in loads},
    )


def _split_new_and_loaded_files(
    files: DataFrame, feed: Feed, snapshot: Snapshot
) -> tuple[DataFrame, DataFrame]:
    """Return the new or changed files, and the log entries of those already loaded."""
    if LOADED_FILES not in snapshot:
        return files, small_table(snapshot.spark, [], _FILE_SCHEMA)
    file_log = snapshot.read(LOADED_FILES).filter(col("feed") == feed.name).drop("feed")
    file_status = materialize(
        _fingerprint_files(files).join(
            file_log, [*_FILE_KEY_COLUMNS, "fingerprint"], "left"
        )
    )
    # Materializing gives the key list a known size; if it is small, file contents are not shuffled.
    new_file_keys = materialize(
        file_status.filter(isnull("records")).select(*_FILE_KEY_COLUMNS)
    )
    return files.join(
        new_file_keys, _FILE_KEY_COLUMNS, "left_semi"
    ), file_status.filter(isnotnull("records"))


def _fingerprint_files(files: DataFrame) -> DataFrame:
    return files.groupBy(*_FILE_KEY_COLUMNS).agg(
        bit_xor(xxhash64("line_no", "body")).alias("fingerprint")
    )


def _count_records(delivered: ValidatedFeed, *group_columns: str) -> DataFrame:
    is_record = col("record_no") > 0
    is_reject = col("reasons").isNotNull()
    conditions = ~is_record, is_record, is_record & is_reject
    counts = [
        count_if(condition).alias(name)
        for name, condition in zip(_FILE_COUNT_COLUMNS, conditions)
    ]
    return delivered.records.groupBy(*group_columns).agg(*counts)


def _log_files(transaction: Transaction, delivered: Sequence[ValidatedFeed]) -> None:
    log_entries = {
        validated.feed.name: _fingerprint_files(validated.files).join(
            _count_records(validated, *_FILE_KEY_COLUMNS), _FILE_KEY_COLUMNS, "left"
        )
        for validated in delivered
    }
    transaction.upsert(
        LOADED_FILES,
        union_with_label("feed", log_entries).fillna(0),
        ["feed", *_FILE_KEY_COLUMNS],
    )


def _merge_feed(
    transaction: Transaction, source: str, delivered: ValidatedFeed, skipped: DataFrame
) -> FeedLoad:
    feed = delivered.feed
    key = delivered.feed.key
    accepted_rows = delivered.accepted
    if feed.name in transaction:
        existing_rows = transaction.read(feed.name)
        skipped_file_rows = existing_rows.join(skipped, _FILE_KEY_COLUMNS, "left_semi")
        # Skipped files are still part of the delivery, so only later records replace their rows.
        conflict_candidates = prefilter_by_keys(
            skipped_file_rows, key, accepted_rows.select(key)
        ).select(key, *DELIVERY_ORDER)
        combined_rows = union_by_name(
            [accepted_rows.withColumn("is_new", lit(True)), conflict_candidates]
        )
        changes = (
            dedup_latest(combined_rows, [key], DELIVERY_ORDER)
            .filter("is_new")
            .drop("is_new")
        )
    else:
        skipped_file_rows = accepted_rows.limit(0)
        existing_rows = TableFolder(transaction.spark, source).get(
            feed.name, skipped_file_rows
        )
        changes = upsert_by_key(existing_rows, accepted_rows, [key], DELIVERY_ORDER)
    transaction.upsert(feed.name, with_row_id(changes, feed), [key])
    return FeedLoad(
        delivered,
        skipped,
        skipped_file_rows,
        existing_rows,
        transaction.read(feed.name),
    )


def _compute_load_metrics(load: FeedLoad) -> DataFrame:
    key = load.delivered.feed.key
    incoming_keys = load.delivered.accepted.select(key)
    rows_by_flag = {
        "is_delivered": incoming_keys.union(load.standing.select(key)),
        "was_stored": union_by_name(
            [prefilter_by_keys(load.before, key, incoming_keys), load.standing]
        ),
    }
    key_counts = (
        union_by_name(
            df.select(key, lit(1).alias(flag)) for flag, df in rows_by_flag.items()
        )
        .groupBy(key)
        .agg(*sum_columns(rows_by_flag))
        .filter(isnotnull("is_delivered"))
    )
    counts = union_by_name(
        [
            _fingerprint_files(load.delivered.files).agg(count("*").alias("files")),
            _count_records(load.delivered),
            load.skipped.select(lit(1).alias("files"), *_FILE_COUNT_COLUMNS),
            key_counts.agg(
                count_if(isnull("was_stored")).alias("keys_added"),
                count("was_stored").alias("keys_replaced"),
            ),
            load.after.agg(count("*").alias("rows_after")),
        ]
    )
    return counts.agg(*sum_columns(counts.columns))
