"""Add columns for previously ignored event properties and backfill them from retained files."""

import json
import re
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from revmatch.sources.exports import read_exports
from revmatch.sources.feeds import CLIENT_EVENTS, Feed, Field
from revmatch.sources.records import (
    LOADER_COLUMNS,
    RECORD_POSITION_COLUMNS,
    parse_records,
)
from revmatch.sources.store import Snapshot, TableStore

# Properties that the shop has started sending, mapped to their target columns.
NEW_PROPERTIES = {"currency": "currency", "voucher": "voucher", "ab.group": "ab_group"}

_BACKFILLED_PROPERTIES_DOCUMENT = "adopted_properties.json"
_PARENT_FIELD = "properties"


class AdoptionError(ValueError):
    """Raised when a property cannot be loaded into its target column."""


def get_evolved_feed(snapshot: Snapshot, feed: Feed) -> Feed:
    """Return the feed definition, extended with any properties backfilled in the store."""
    return (
        _extend_feed_schema(feed, _read_backfilled_properties(snapshot))
        if feed == CLIENT_EVENTS
        else feed
    )


def backfill_properties(
    source: str,
    store: TableStore,
    properties: Mapping[str, str],
    load_id: int | None = None,
) -> DataFrame:
    """Add a string column to the stored events for each property and return the updated table.

    `properties` maps a top-level key of an event's properties (dots are literal) to its column.
    Each row is backfilled from its original source record, or gets nulls if `source` has no such
    record. `load_id` is the ID that was assigned to files without a load ID of their own.

    The table and its property list are committed atomically, so later loads also populate the new
    columns and an interrupted backfill changes nothing. Properties already backfilled are skipped.
    """
    snapshot = store.snapshot()
    table_name = CLIENT_EVENTS.name
    existing_properties = _read_backfilled_properties(snapshot)
    events = snapshot.read(table_name)
    new_properties = {
        key: column
        for key, column in properties.items()
        if existing_properties.get(key) != column
    }
    if not new_properties:
        return events

    feed = _extend_feed_schema(
        get_evolved_feed(snapshot, CLIENT_EVENTS), new_properties
    )
    join_keys = [feed.key, *RECORD_POSITION_COLUMNS]
    records = parse_records(read_exports(store.spark, source, feed, load_id), feed)
    property_values = records.filter(isnull("reasons")).select(
        *join_keys, *new_properties.values()
    )
    backfilled_events = events.join(
        property_values.dropDuplicates(join_keys), join_keys, "left"
    )
    with store.transaction() as transaction:
        transaction.rewrite(
            table_name,
            backfilled_events.select(*events.columns, *new_properties.values()),
        )
        transaction.put_document(
            _BACKFILLED_PROPERTIES_DOCUMENT,
            json.dumps(existing_properties | new_properties),
        )
    return transaction.read(table_name)


def _read_backfilled_properties(snapshot: Snapshot) -> dict[str, str]:
    return (
        json.loads(snapshot.document(_BACKFILLED_PROPERTIES_DOCUMENT))
        if _BACKFILLED_PROPERTIES_DOCUMENT in snapshot
        else {}
    )


def _extend_feed_schema(feed: Feed, properties: Mapping[str, str]) -> Feed:
    """Add a field per property. Spark is case-insensitive, so names differing by case collide."""
    for key, column in properties.items():
        if not re.fullmatch("[a-z][a-z0-9_]*", column):
            raise AdoptionError(f"{column!r} is not a plain column name in lower case")
        if column in (*feed.columns, *LOADER_COLUMNS):
            raise AdoptionError(f"The column name {column} is taken")
        if key.lower() in (
            field.source.lower()
            for field in feed.fields
            if field.parent == _PARENT_FIELD
        ):
            raise AdoptionError(f"The property {key} is loaded already")
        feed = replace(
            feed, fields=(*feed.fields, Field(column, key, parent=_PARENT_FIELD))
        )
    return feed
