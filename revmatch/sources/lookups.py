"""Event type and traffic source lookup tables, maintained manually as CSV files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from revmatch.operators.joins import union_with_label
from revmatch.sources.store import TableStore
from revmatch.sources.tables import SCHEMAS, small_table

LOOKUP_KEYS = {"dim_event_types": "event_name", "dim_traffic_sources": "traffic_source"}

# Defaults used until a shop loads its own lookups: the three funnel stages, and common traffic
# sources with their marketing channel and paid flag.
DEFAULT_LOOKUPS = {
    "dim_event_types": [
        ("page_view", "User viewed a product or page", "awareness", 1),
        (
            "add_to_cart",
            "User added a product to their shopping cart",
            "consideration",
            2,
        ),
        ("purchase_intent", "User initiated checkout and payment", "conversion", 3),
    ],
    "dim_traffic_sources": [
        ("direct", "direct", False),
        ("google", "search", True),
        ("bing", "search", True),
        ("facebook", "social", True),
        ("twitter", "social", True),
        ("tiktok", "social", True),
        ("youtube", "video", True),
        ("email", "email", False),
        ("affiliate", "affiliate", True),
        ("referral", "referral", False),
    ],
}

# RFC 4180 with a header row and no trimming. An empty field is null; `""` is an empty string.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class LookupKeyError(ValueError):
    """Raised when a lookup has a null or duplicate key, which would drop or fan out joined rows."""


def default_lookup(spark: SparkSession, name: str) -> DataFrame:
    """Return the built-in default for a lookup table."""
    return small_table(spark, DEFAULT_LOOKUPS[name], SCHEMAS[name])


def write_lookup_csv(lookup_df: DataFrame, path: str) -> None:
    """Export a lookup table as CSV for editing. `path` must not already exist."""
    lookup_df.write.options(**_CSV_FORMAT).csv(path)


def read_lookup_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a lookup CSV with its declared schema, failing on a header or type mismatch."""
    # Spark reads any text equal to `nullValue` as null, so use a random sentinel no file contains.
    options = {"multiLine": True, "enforceSchema": False, "nullValue": uuid.uuid4().hex}
    return spark.read.options(**_CSV_FORMAT, **options).csv(
        path, SCHEMAS[name], mode="FAILFAST"
    )


def load_lookups(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Overwrite both stored lookups from `<source_dir>/<lookup>.csv` and return the loaded rows.

    The update is atomic: if either file is invalid, neither stored lookup changes.
    """
    loaded_dfs = {}
    with store.transaction() as transaction:
        for name, key in LOOKUP_KEYS.items():
            lookup_df = transaction.replace(
                name, read_lookup_csv(spark, f"{source_dir}/{name}.csv", name)
            )
            _require_unique_keys(lookup_df, name)
            loaded_dfs[name] = lookup_df.withColumnRenamed(key, "lookup_key")
    return union_with_label("lookup", loaded_dfs)


def _require_unique_keys(lookup_df: DataFrame, name: str) -> None:
    key = LOOKUP_KEYS[name]
    key_counts_df = lookup_df.groupBy(key).count()
    if violation := key_counts_df.filter(
        col(key).isNull() | (col("count") > 1)
    ).first():
        raise LookupKeyError(
            f"{name}: {violation['count']} row(s) have {key} = {violation[key]!r}"
        )
