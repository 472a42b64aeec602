"""Parse export files into flat, typed records and validate them against the feed contract."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    map_keys,
    nullif,
    posexplode,
    reverse,
    size,
    substr,
    when,
)
from pyspark.sql.types import StructType

from revmatch.functions import json_text
from revmatch.functions.times import parse_iso_time
from revmatch.operators.joins import anti_join_keys, prefilter_by_keys
from revmatch.sources.exports import with_disk_columns
from revmatch.sources.feeds import CLIENT_EVENTS, SERVER_LOGS, Feed, Field, FieldType
from revmatch.sources.scratch import materialize

UNREADABLE_FILE = "unreadable_file"
NOT_OBJECT = "not_object"

# Deduplication order: for each key, the record that sorts last on these columns is current.
DELIVERY_ORDER = ("load_id", "file_order", "file_id", "record_no")

# Columns that uniquely identify a record within its feed.
RECORD_POSITION_COLUMNS = ("load_id", "file_id", "record_no")

# Column names reserved for parsing, merging and staging. Feed fields must not map to them.
LOADER_COLUMNS = (
    *DELIVERY_ORDER,
    *(
        "by_clock",
        "unreadable",
        "raw_text",
        "record",
        "reasons",
        "row_id",
        "is_new",
        "stored",
    ),
)


class RejectedRecordsError(ValueError):
    """Raised in strict mode when a file or record violates its feed's contract."""


@dataclass(frozen=True)
class ValidatedFeed:
    """A feed's parsed records, materialized so that `accepted` and `rejected` are cheap scans."""

    feed: Feed
    files: DataFrame
    records: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """Valid, typed records with their source positions."""
        valid_df = self.records.filter(col("reasons").isNull())
        return valid_df.select(*self.feed.columns, *DELIVERY_ORDER)

    @property
    def rejected(self) -> DataFrame:
        """Unreadable files and invalid records, with their rejection reasons and raw text."""
        invalid_df = self.records.filter(col("reasons").isNotNull())
        feed_name = lit(self.feed.name).alias("feed")
        return invalid_df.select(
            feed_name, *RECORD_POSITION_COLUMNS, "reasons", "raw_text"
        )


def split_files(files: DataFrame) -> DataFrame:
    """Explode files into one row per array element, with its 1-based `record_no` and `raw_text`.

    A file that is not a single well-formed JSON array yields one row, numbered 0, with the whole
    body. A JSON Lines row keeps its line number and is `unreadable` unless it is one JSON value.
    """
    body = col("body")
    elements = col("elements")
    is_json_line = col("line_no").isNotNull()
    is_unreadable = elements.isNull() | (is_json_line & (size(elements) != 1))
    raw_body = when(is_json_line, substr(body, lit(2), length(body) - 2)).otherwise(
        body
    )
    raw_texts = when(is_unreadable, array(coalesce(raw_body, lit("")))).otherwise(
        elements
    )
    file_columns = ["file_id", "load_id", "file_order", "by_clock"]
    exploded_df = (
        with_disk_columns(files)
        .withColumn(
            "elements",
            json_text.prevent_filter_pushdown(json_text.array_elements(body)),
        )
        .select(
            *file_columns,
            "line_no",
            is_unreadable.alias("unreadable"),
            raw_texts.alias("texts"),
        )
        .select(
            *file_columns,
            "line_no",
            "unreadable",
            posexplode("texts").alias("index", "raw_text"),
        )
    )
    element_no = when(col("unreadable"), 0).otherwise(col("index") + 1)
    return exploded_df.withColumn("record_no", coalesce("line_no", element_no)).drop(
        "line_no", "index"
    )


def parse_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Flatten and cast every record. `reasons` lists validation failures, or is null if valid.

    A value that fails to cast becomes null without affecting other fields. Only rejected records
    keep their `raw_text`.
    """
    typed_df = _with_parsed_record(
        split_files(files), feed.record_schema()
    ).withColumns({field.column: _typed_value(field) for field in feed.fields})
    invalid_fields = [when(_is_invalid(field), field.source) for field in feed.fields]
    reasons = (
        when(col("record_no") == 0, UNREADABLE_FILE)
        .when(col("unreadable") | ~json_text.is_object(col("raw_text")), NOT_OBJECT)
        .otherwise(nullif(concat_ws(",", *invalid_fields), lit("")))
    )
    return typed_df.withColumn("reasons", reasons).select(
        "file_id",
        "record_no",
        "load_id",
        *feed.columns,
        "file_order",
        "by_clock",
        "reasons",
        when(col("reasons").isNotNull(), col("raw_text")).alias("raw_text"),
    )


def flatten_client_events(files: DataFrame) -> DataFrame:
    """Parse readable client files and flatten `properties`, keeping invalid records."""
    return _flatten(files, CLIENT_EVENTS)


def flatten_server_logs(files: DataFrame) -> DataFrame:
    """Parse readable server log files and flatten `meta.ext_id`, keeping invalid records."""
    return _flatten(files, SERVER_LOGS)


def enforce_contract(
    files: DataFrame, feed: Feed, strict: bool = False
) -> ValidatedFeed:
    """Validate files against the feed's contract. In `strict` mode, raise on any rejection."""
    validated = ValidatedFeed(feed, files, materialize(parse_records(files, feed)))
    if strict and (reject := validated.rejected.drop("raw_text").first()):
        raise RejectedRecordsError(
            f"{feed.name}: file {reject.file_id}, record {reject.record_no}: {reject.reasons}"
        )
    return validated


def missing_keys(files: DataFrame, raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return keys that appear only in rejected records and are also missing from the raw table."""
    rejected_only_df = (
        parse_records(files, feed)
        .filter(col(feed.key).isNotNull())
        .groupBy(feed.key)
        .agg(
            count("*").alias("records"),
            F.min("file_id").alias("first_file_id"),
            count("reasons").alias("rejects"),
        )
        .filter(col("rejects") == col("records"))
    )
    # The raw table is far larger than the candidate set, so prefilter it before the anti join.
    candidates_df = materialize(rejected_only_df)
    existing_keys_df = prefilter_by_keys(
        raw_df.select(feed.key), feed.key, candidates_df.select(feed.key)
    )
    return anti_join_keys(candidates_df, feed.key, existing_keys_df).select(
        lit(feed.name).alias("feed"),
        col(feed.key).alias("record_key"),
        "records",
        "first_file_id",
    )


def property_inventory(files: DataFrame) -> DataFrame:
    """Profile property keys by event type: counts, first and last load, and whether each is loaded."""
    records_df = _with_parsed_record(
        split_files(files), "event_name string, properties map<string, string>"
    )
    properties_df = records_df.select(
        "record.event_name",
        "load_id",
        reverse(map_keys("record.properties")).alias("keys_backwards"),
        posexplode("record.properties").alias("index", "property_key", "value"),
    )
    # JSON objects can contain duplicate keys. Keep the last occurrence, as the loader does.
    position_from_end = array_position("keys_backwards", col("property_key"))
    is_last_occurrence = size("keys_backwards") - position_from_end == col("index")
    declared_keys = [
        field.source for field in CLIENT_EVENTS.fields if field.parent == "properties"
    ]
    return (
        properties_df.filter(is_last_occurrence)
        .groupBy("event_name", "property_key")
        .agg(
            count("*").alias("records"),
            count_if(col("value").isNull()).alias("null_values"),
            F.min("load_id").alias("first_load_id"),
            F.max("load_id").alias("last_load_id"),
        )
        .withColumn("is_loaded", col("property_key").isin(declared_keys))
    )


def _flatten(files: DataFrame, feed: Feed) -> DataFrame:
    records_df = parse_records(files, feed).filter(col("record_no") > 0)
    return records_df.select("file_id", "record_no", "load_id", *feed.columns)


def _with_parsed_record(df: DataFrame, schema: StructType | str) -> DataFrame:
    record = json_text.parse_json_object(
        when(~col("unreadable"), col("raw_text")), schema
    )
    return df.withColumn("record", json_text.prevent_filter_pushdown(record))


def _source_value(field: Field, record: Column | None = None) -> Column:
    record = col("record") if record is None else record
    return (record[field.parent] if field.parent else record)[field.source]


def _typed_value(field: Field) -> Column:
    value = _source_value(field)
    if field.kind is FieldType.TIME:
        return parse_iso_time(value)
    if field.kind is FieldType.AMOUNT:
        field_ddl = f"{field.source} double"
        schema = f"{field.parent} struct<{field_ddl}>" if field.parent else field_ddl
        numeric_value = _source_value(
            field, json_text.parse_json_object(col("raw_text"), schema)
        )
        return json_text.prevent_filter_pushdown(
            json_text.amount_value(value, numeric_value)
        )
    return value


def _is_invalid(field: Field) -> Column:
    is_null = col(field.column).isNull()
    return is_null if field.required else is_null & _source_value(field).isNotNull()
