"""Load export files as they arrive."""

from functools import partial

from pyspark.sql.functions import col, isnull, struct

from revmatch.operators.dedup import dedup_latest
from revmatch.plans.backfill import get_evolved_feed
from revmatch.plans.ingest import check_load_numbering, quarantine, with_row_id
from revmatch.session import run_concurrently
from revmatch.sources.exports import FILE_METADATA_COLUMNS, with_disk_columns
from revmatch.sources.feeds import FEEDS
from revmatch.sources.records import DELIVERY_ORDER, ValidatedFeed, enforce_contract
from revmatch.sources.store import Transaction
from revmatch.streaming.runner import Batch, StreamJob


def load_files(transaction: Transaction, batch: Batch) -> None:
    """Quarantine a batch's invalid files and records, and upsert valid records into the raw tables."""
    spark = transaction.spark
    feeds = [get_evolved_feed(transaction, feed) for feed in FEEDS]
    validations = [partial(enforce_contract, batch[feed.name], feed) for feed in feeds]
    validated_feeds = run_concurrently(spark, validations)
    upserts = [
        partial(_upsert_newer_records, transaction, validated)
        for validated in validated_feeds
    ]
    run_concurrently(
        spark, [*upserts, partial(quarantine, transaction, validated_feeds)]
    )


def _upsert_newer_records(transaction: Transaction, delivered: ValidatedFeed) -> None:
    """Upsert records, replacing only rows exported earlier, since files may arrive out of order."""
    check_load_numbering(transaction, delivered)
    feed, key = delivered.feed, delivered.feed.key
    records = with_row_id(dedup_latest(delivered.accepted, [key], DELIVERY_ORDER), feed)
    transaction.declare(feed.name, records, sorted_by=key)
    existing = transaction.lookup(feed.name, key, delivered.accepted.select(key))
    version = struct(*DELIVERY_ORDER)
    newer_records = (
        records.join(existing.select(key, version.alias("stored")), key, "left")
        .filter(isnull("stored") | (version > col("stored")))
        .drop("stored")
    )
    transaction.upsert(feed.name, newer_records, [key])


INGEST_JOB = StreamJob(
    "ingest",
    {feed.name: ["file_id", "body", *FILE_METADATA_COLUMNS] for feed in FEEDS},
    load_files,
    needs_load_order=False,
    prepare=with_disk_columns,
    replay_rows=100_000,
)
