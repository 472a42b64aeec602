"""Data contracts for the JSON feeds, mapping source fields to raw table columns.

New upstream fields are ignored until declared here, so schema evolution is always explicit.
"""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import StringType, StructType


class FieldType(Enum):
    """The type that a field's JSON value is parsed as."""

    TEXT = auto()
    TIME = auto()
    AMOUNT = auto()


@dataclass(frozen=True)
class Field:
    """A mapping from the JSON field `source`, optionally nested in `parent`, to a raw column."""

    column: str
    source: str
    kind: FieldType = FieldType.TEXT
    required: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class Feed:
    """A feed definition: raw table, export files table, key and timestamp columns, and fields."""

    name: str
    files_table: str
    key: str
    time: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The raw table's column names, excluding load metadata."""
        return [field.column for field in self.fields]

    def record_schema(self) -> StructType:
        """Build the record schema. Leaf fields are strings, which can hold any JSON value."""
        schema = StructType()
        for field in self.fields:
            if field.parent and field.parent not in schema.names:
                schema.add(field.parent, StructType())
            parent_struct = schema[field.parent].dataType if field.parent else schema
            parent_struct.add(field.source, StringType())
        return schema


CLIENT_EVENTS = Feed(
    name="client_events",
    files_table="client_event_files",
    key="event_id",
    time="event_timestamp",
    fields=(
        Field("event_id", "event_id", required=True),
        Field("event_timestamp", "timestamp", FieldType.TIME, required=True),
        Field("user_id", "user_id", required=True),
        Field("event_name", "event_name", required=True),
        Field("url", "url", parent="properties"),
        Field("traffic_source", "source", parent="properties"),
        Field("product_id", "product_id", parent="properties"),
        Field("intent_value", "value", FieldType.AMOUNT, parent="properties"),
    ),
)

SERVER_LOGS = Feed(
    name="server_logs",
    files_table="server_log_files",
    key="tx_id",
    time="tx_timestamp",
    fields=(
        Field("tx_id", "tx_id", required=True),
        Field("tx_timestamp", "timestamp", FieldType.TIME, required=True),
        Field("user_id", "user_id", required=True),
        Field("status", "status", required=True),
        Field("amount", "amount", FieldType.AMOUNT, required=True),
        Field("ext_id", "ext_id", parent="meta"),
    ),
)

FEEDS = (CLIENT_EVENTS, SERVER_LOGS)
