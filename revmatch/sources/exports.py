"""Discover a feed's export files and read them as rows of `file_id`, `load_id` and `body`.

A source directory can use any of these layouts, shown for the client feed::

    client_event_files.parquet               an archive with one row per file
    client_events/load_id=43/1001.json       one directory per load, one JSON array per file
    client_events.json                       a single JSON array
    client_events.jsonl                      JSON Lines, as one file or a directory of files

JSON arrays are not splittable, so each is parsed by a single task. Deliver large volumes as many
files or as JSON Lines.

JSON files get three extra metadata columns. `file_order` is a natural sort key for the path, so
page-2 precedes page-10. `by_clock` is true if the load ID comes from the modification time.
`line_no` numbers the non-blank lines of a JSON Lines file; each becomes one row whose body is the
line wrapped in a single-element array.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    unix_seconds,
    xxhash64,
)

from revmatch.operators.joins import union_by_name
from revmatch.sources.feeds import Feed
from revmatch.sources.files import SharedPath
from revmatch.sources.scratch import materialize
from revmatch.sources.tables import EXPORT_FILES_SCHEMA, small_table

FILE_METADATA_COLUMNS = {
    "file_order": "string",
    "by_clock": "boolean",
    "line_no": "int",
}


def read_exports(
    spark: SparkSession, source_dir: str, feed: Feed, load_id: int | None = None
) -> DataFrame:
    """Read all of a feed's export files from `source_dir`.

    Files with no load ID in their path use `load_id`, falling back to their modification time in
    epoch seconds. This keeps the ID stable across reads and orders newer exports later.
    """
    readers = {
        f"{source_dir}/{feed.files_table}.parquet": spark.read.schema(
            EXPORT_FILES_SCHEMA
        ).parquet,
        f"{source_dir}/{feed.name}": partial(_read_array_files, spark, load_id),
        f"{source_dir}/{feed.name}.json": partial(_read_array_files, spark, load_id),
        f"{source_dir}/{feed.name}.jsonl": partial(_read_json_lines, spark, load_id),
    }
    export_dfs = [
        read(path) for path, read in readers.items() if SharedPath(spark, path).exists()
    ]
    if not export_dfs:
        raise FileNotFoundError(
            f"No exports of {feed.name}; looked for {', '.join(readers)}"
        )
    return with_disk_columns(union_by_name(export_dfs))


def with_disk_columns(files: DataFrame) -> DataFrame:
    """Add any missing `FILE_METADATA_COLUMNS` as typed null columns."""
    missing = {
        name: dtype
        for name, dtype in FILE_METADATA_COLUMNS.items()
        if name not in files.columns
    }
    return files.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing.items()}
    )


def stream_exports(
    spark: SparkSession, source_dir: str, feed: Feed, files_per_batch: int
) -> DataFrame:
    """Stream new files from a feed's directory in bounded micro-batches.

    Files must be delivered atomically. Streams skip zero-byte files; `read_exports` reports them.
    """
    # Raise maxFileAge so no export is lost: by default Spark skips files a week older than the newest.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    text_df = reader.text(
        f"{source_dir}/{feed.name}", wholetext=True, recursiveFileLookup=True
    )
    return with_disk_columns(_to_export_files(_with_file_metadata(text_df), None))


def _read_array_files(spark: SparkSession, load_id: int | None, path: str) -> DataFrame:
    text_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return _to_export_files(
        union_by_name([_with_file_metadata(text_df), _list_empty_files(spark, path)]),
        load_id,
    )


def _read_json_lines(spark: SparkSession, load_id: int | None, path: str) -> DataFrame:
    """Read JSON Lines files and number their non-blank lines.

    A file's blocks are read in parallel, so a first pass counts lines per block to compute offsets.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True)
    is_record = col("value").rlike(r"\S")
    block_start = col("_metadata.file_block_start").alias("block")
    row_id = monotonically_increasing_id().alias("row")
    lines_df = _with_file_metadata(text_df.filter(is_record), block_start, row_id)

    # Include every block so that files containing only blank lines are reported too.
    block_counts_df = (
        union_by_name(
            [lines_df, _with_file_metadata(text_df.filter(~is_record), block_start)]
        )
        .groupBy("path", "modified", "block")
        .agg(count("row").alias("lines"), F.max("row").alias("last_row"))
    )
    file_window = Window.partitionBy("path")
    line_offset = F.sum("lines").over(file_window.orderBy("block")) - col("last_row")
    is_blank = F.sum("lines").over(file_window) == 0
    blocks_df = materialize(
        block_counts_df.withColumns({"shift": line_offset, "is_blank": is_blank})
    )

    numbered_df = lines_df.join(
        blocks_df.select("path", "block", "shift"), ["path", "block"]
    ).select(
        "path",
        "modified",
        concat(lit("["), "body", lit("]")).alias("body"),
        (col("row") + col("shift")).cast("int").alias("line_no"),
    )
    blank_df = (
        blocks_df.filter("is_blank")
        .select("path", "modified", lit("").alias("body"))
        .distinct()
    )
    return _to_export_files(
        union_by_name([numbered_df, blank_df, _list_empty_files(spark, path)]), load_id
    )


def _with_file_metadata(text_df: DataFrame, *extra_columns: Column) -> DataFrame:
    modified = unix_seconds("_metadata.file_modification_time").alias("modified")
    path = col("_metadata.file_path").alias("path")
    return text_df.select(path, modified, col("value").alias("body"), *extra_columns)


def _list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """List zero-byte files directly from the file system, since Spark's readers skip them."""
    rows = [(*file, "") for file in SharedPath(spark, path).empty_files()]
    return small_table(spark, rows, "path string, modified long, body string")


def _to_export_files(text_df: DataFrame, load_id: int | None) -> DataFrame:
    """Derive each file's ID, load ID and sort key from its metadata.

    A numbered JSON file in a load directory uses that number as its ID. Other files use a hash of
    the path, which identifies them but implies no order.
    """
    path = col("path")
    file_number = regexp_extract(
        path, r"/load_id=\d+/(\d+)\.json(?!l)[^/]*\z", 1
    ).try_cast("long")
    path_load_id = regexp_extract(path, r"/load_id=(\d+)/", 1).try_cast("long")
    explicit_load_id = coalesce(path_load_id, lit(load_id))
    padded_path = regexp_replace(path, r"(\d+)", "0" * 19 + "$1")
    columns = {
        "file_id": coalesce(file_number, xxhash64(path)),
        "load_id": coalesce(explicit_load_id, "modified"),
        "file_order": regexp_replace(padded_path, r"0*(\d{20})", "$1"),
        "by_clock": explicit_load_id.isNull(),
    }
    return text_df.withColumns(columns).drop("path", "modified")
