"""Entry points for inspecting the export files in a data directory without loading them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from revmatch.operators.joins import union_by_name
from revmatch.session import run_concurrently
from revmatch.sources import records
from revmatch.sources.exports import read_exports
from revmatch.sources.feeds import CLIENT_EVENTS, FEEDS, SERVER_LOGS, Feed
from revmatch.sources.tables import read_table


def read_client_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read client exports as flat, typed rows, including duplicate and invalid records."""
    return records.flatten_client_events(read_exports(spark, data_dir, CLIENT_EVENTS))


def read_server_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read server log exports as flat, typed rows, including duplicate and invalid records."""
    return records.flatten_server_logs(read_exports(spark, data_dir, SERVER_LOGS))


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported event and payment keys that the raw tables would still lack after a load."""

    def find_missing_keys(feed: Feed) -> DataFrame:
        files = read_exports(spark, data_dir, feed)
        return records.missing_keys(files, read_table(spark, data_dir, feed.name), feed)

    return union_by_name(
        run_concurrently(spark, [partial(find_missing_keys, feed) for feed in FEEDS])
    )


def property_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile property keys by event type to detect new fields that the loader drops."""
    return records.property_inventory(read_exports(spark, data_dir, CLIENT_EVENTS))
