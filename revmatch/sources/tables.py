"""Schemas and Parquet readers for the input tables."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revmatch.sources.files import SharedPath

EXPORT_FILES_SCHEMA = "file_id bigint, load_id bigint, body string"

SCHEMAS = {
    "client_events": (
        "event_id string, event_timestamp timestamp_ntz, user_id string, event_name string, "
        "url string, traffic_source string, product_id string, intent_value double, load_id bigint"
    ),
    "server_logs": (
        "tx_id string, tx_timestamp timestamp_ntz, user_id string, status string, amount double, "
        "ext_id string, load_id bigint"
    ),
    "client_event_files": EXPORT_FILES_SCHEMA,
    "server_log_files": EXPORT_FILES_SCHEMA,
    "dim_event_types": (
        "event_name string, description string, funnel_stage string, funnel_order int"
    ),
    "dim_traffic_sources": "traffic_source string, channel_type string, is_paid boolean",
    "audit_replies": "run_id bigint, turn int, reply string",
    "audit_findings": (
        "finding_id bigint, audit_id bigint, title string, finding string, category string, "
        "estimated_impact_usd double, confidence string, verification_sql string, topic string, "
        "user_id string, report_date date"
    ),
    "decision_log": "decision_id bigint, tag string, topic string, title string, body string",
}


class MissingTableError(KeyError):
    """Raised when a required table is missing from a directory or store."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


class TableFolder(Mapping[str, DataFrame]):
    """A lazy mapping from table name to DataFrame for the input tables in a directory.

    A table's files are listed once, so all steps of a job see the same rows even if more arrive.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, name: object) -> bool:
        path = f"{self._data_dir}/{name}.parquet"
        return name in SCHEMAS and SharedPath(self._spark, path).exists()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self:
                raise MissingTableError(f"{self._data_dir} has no table {name}")
            self._opened[name] = read_table(self._spark, self._data_dir, name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return (name for name in SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)


def small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
