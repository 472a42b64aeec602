"""Parquet table store with atomic multi-table commits.

Overwriting plain Parquet is unsafe: a job that fails midway has already destroyed the old table.
Instead, every write goes to a new directory, and a small commit file, written last, lists the
directories that make up each table::

    <root>/_commits/0000000007.json
    <root>/<table>/_write=0000000007-<random>/part-*.parquet

A failed job leaves only orphaned directories. Files are never modified or deleted, so readers get
snapshot isolation; `Snapshot.unused_folders` lists what a retention job can delete. A store
supports one writer at a time.
"""

import itertools
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from revmatch.operators.dedup import dedup_latest
from revmatch.operators.joins import having_key
from revmatch.sources.files import SharedPath
from revmatch.sources.scratch import create_scratch_folder
from revmatch.sources.tables import MissingTableError, small_table

# Optional boolean column in an upsert: true deletes the key from the table.
TOMBSTONE_COLUMN = "_removed"

# Number of pending writes that triggers compaction. Until then, upserts are merged on read.
MAX_PENDING_UPSERTS = 16

# Lookups of up to this many values use predicate pushdown, so Parquet skips non-matching pages.
MAX_NAMED_VALUES = 200

# Longer IN lists are pushed down to Parquet only as a min/max range.
_MAX_IN_LIST_SIZE = 10

# Sorted writes use small pages to limit read amplification for point lookups.
_SORTED_WRITE_OPTIONS = {"parquet.page.row.count.limit": "200"}

_WRITE = "_write"


@dataclass
class _TableMetadata:
    """Per-table metadata stored in a commit. Paths are relative to the table directory."""

    schema: str
    folders: list[str]
    upserts: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    day_column: str | None = None
    sorted_by: str | None = None


class Snapshot:
    """A view of the store's tables, documents and progress markers as of one commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        latest_commit = SharedPath(spark, f"{root}/_commits").last_name("*.json")
        self.version = int(latest_commit.removesuffix(".json")) if latest_commit else 0
        state = (
            json.loads(self._commit_file(self.version).read_text())
            if latest_commit
            else {}
        )
        self._tables = {
            name: _TableMetadata(**table)
            for name, table in state.get("tables", {}).items()
        }
        self._documents: dict[str, str] = state.get("documents", {})
        self.progress: dict[str, int] = state.get("progress", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables or name in self._documents

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, applying any pending upserts."""
        table = self._table(name)
        df = self._scan(name, table.folders)
        if table.upserts:
            upserts_df = self._scan(name, table.upserts)
            unchanged_df = df.join(
                upserts_df.select(*table.keys), table.keys, "left_anti"
            )
            latest_df = _drop_tombstones(dedup_latest(upserts_df, table.keys, [_WRITE]))
            df = latest_df.unionByName(unchanged_df)
        return df.drop(_WRITE, TOMBSTONE_COLUMN)

    def lookup(self, name: str, key: str, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, applying only those keys' upserts.

        `keys_df` may be evaluated twice, so it should be cheap to compute. Large key sets fall
        back to a join against a table scan.
        """
        table = self._table(name)
        df = self._scan(name, table.folders + table.upserts)
        key_values = (
            [row[0] for row in keys_df.take(MAX_NAMED_VALUES + 1)]
            if table.folders
            else []
        )
        if len(key_values) <= MAX_NAMED_VALUES:
            df = df.filter(_is_in(key, sorted({*key_values} - {None})))
        else:
            df = having_key(df, key, keys_df)
        if table.upserts:
            df = _drop_tombstones(dedup_latest(df, table.keys, [_WRITE]))
        return df.drop(_WRITE, TOMBSTONE_COLUMN)

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's data directories."""
        table = self._table(name)
        return [
            f"{self.root}/{name}/{folder}" for folder in table.folders + table.upserts
        ]

    def document_path(self, name: str) -> str:
        """Return the path to the current version of a text document."""
        return f"{self.root}/{self._documents[name]}"

    def document(self, name: str) -> str:
        """Read the current version of a text document."""
        return SharedPath(self.spark, self.document_path(name)).read_text()

    def unused_folders(self) -> list[str]:
        """List directories from earlier commits and failed jobs not referenced by this commit."""
        unused = []
        for name, table in self._tables.items():
            referenced = {
                folder.partition("/")[0] for folder in table.folders + table.upserts
            }
            next_write = f"{_WRITE}={self.version + 1:010d}"
            existing = SharedPath(self.spark, f"{self.root}/{name}").names()
            stale = [
                folder
                for folder in existing
                if folder not in referenced and folder < next_write
            ]
            unused += [f"{self.root}/{name}/{folder}" for folder in stale]
        return unused

    def _table(self, name: str) -> _TableMetadata:
        if name not in self._tables:
            raise MissingTableError(f"{self.root} has no table {name}")
        return self._tables[name]

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = (
            f"{self._table(name).schema}, {TOMBSTONE_COLUMN} boolean, {_WRITE} string"
        )
        if not folders:
            return small_table(self.spark, [], schema)
        base_path = f"{self.root}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*[f"{base_path}/{folder}" for folder in folders])
        return df.select(*StructType.fromDDL(schema).names)

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_commits/{version:010d}.json")


class Transaction(Snapshot):
    """A set of writes published as one atomic commit. Reads see the transaction's own writes.

    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._writes = itertools.count()

    def committed(self) -> Snapshot:
        """Return the latest committed snapshot, without this transaction's pending writes."""
        return Snapshot(self.spark, self.root)

    def replace(
        self, name: str, rows: DataFrame, day_column: str | None = None
    ) -> DataFrame:
        """Create or replace a table, optionally partitioned by day, and return the written rows."""
        folders = self._write(name, rows, day_column)
        self._tables[name] = _TableMetadata(
            _schema_ddl(rows), folders, day_column=day_column
        )
        return self.read(name)

    def rewrite(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table, keeping its partitioning and sort order. `rows` may add columns."""
        table = self._table(name)
        table.schema, table.folders, table.upserts = (
            _schema_ddl(rows),
            self._add(name, rows),
            [],
        )

    def replace_days(self, name: str, rows: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions for `days` with `rows`, leaving other partitions unchanged."""
        table = self._table(name)
        partitions = {f"{table.day_column}={day}" for day in days}
        retained = [
            folder
            for folder in table.folders
            if folder.partition("/")[2] not in partitions
        ]
        table.folders = retained + self._write(name, rows, table.day_column)

    def declare(
        self, name: str, template_df: DataFrame, sorted_by: str | None = None
    ) -> None:
        """Create an empty table with the schema of `template_df` if it does not already exist.

        If `sorted_by` is given, files are sorted by that column to speed up lookups on it.
        """
        self._tables.setdefault(
            name,
            _TableMetadata(
                _schema_ddl(template_df.drop(TOMBSTONE_COLUMN)), [], sorted_by=sorted_by
            ),
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the written rows."""
        self.declare(name, rows)
        table = self._tables[name]
        new_folders = self._add(name, rows)
        table.folders += new_folders
        if table.sorted_by and len(table.folders) > MAX_PENDING_UPSERTS:
            compaction_start = self._settled(name)
            compacted_df = self._scan(name, table.folders[compaction_start:]).drop(
                _WRITE, TOMBSTONE_COLUMN
            )
            table.folders[compaction_start:] = self._add(name, compacted_df)
        return self._scan(name, new_folders).drop(_WRITE, TOMBSTONE_COLUMN)

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert, update or delete rows by key and return the written rows.

        Keys must be unique in `rows`. Only `rows` is written, apart from periodic compaction of
        recent writes.
        """
        self.declare(name, rows)
        table = self._tables[name]
        table.keys = list(keys)
        if not table.folders:
            return self.append(
                name,
                _drop_tombstones(rows) if TOMBSTONE_COLUMN in rows.columns else rows,
            )
        new_folders = self._add(name, rows)
        table.upserts += new_folders
        if len(table.upserts) >= MAX_PENDING_UPSERTS:
            self._merge_upserts(name)
        return self._scan(name, new_folders).drop(_WRITE, TOMBSTONE_COLUMN)

    def put_document(self, name: str, text: str) -> None:
        """Store a small text file, such as a briefing or a memo."""
        self._documents[name] = f"documents/{self._new_folder()}/{name}"
        SharedPath(self.spark, self.document_path(name)).create_text(text)

    def commit(self) -> None:
        """Publish all writes atomically. Fail if another writer has committed in the meantime."""
        state = {
            "tables": {name: asdict(table) for name, table in self._tables.items()},
            "documents": self._documents,
            "progress": self.progress,
        }
        self._commit_file(self.version + 1).create_text(json.dumps(state, indent=1))

    def _settled(self, name: str) -> int:
        """Return how many of a table's oldest writes to exclude from compaction.

        A write is compacted once later writes total at least half its size, so each row is
        rewritten a logarithmic number of times and the bulk of a table is rarely rewritten.
        If no write qualifies, the last two are compacted.
        """
        sizes = [SharedPath(self.spark, folder).size() for folder in self.folders(name)]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
        )
        return next(eligible_indices, len(sizes) - 2)

    def _merge_upserts(self, name: str) -> None:
        table = self._tables[name]
        compaction_start = self._settled(name) - len(table.folders)
        if compaction_start < 0:
            table.folders, table.upserts = self._add(name, self.read(name)), []
        else:
            latest_df = dedup_latest(
                self._scan(name, table.upserts[compaction_start:]), table.keys, [_WRITE]
            )
            table.upserts[compaction_start:] = self._add(name, latest_df.drop(_WRITE))

    def _add(self, name: str, rows: DataFrame) -> list[str]:
        table = self._tables[name]
        if table.sorted_by is None:
            return self._write(name, rows, table.day_column)
        return self._write(
            name,
            rows.sortWithinPartitions(table.sorted_by),
            None,
            **_SORTED_WRITE_OPTIONS,
        )

    def _new_folder(self) -> str:
        """Generate a unique directory name that sorts after all earlier writes."""
        return f"{_WRITE}={self.version + 1:010d}-{next(self._writes):04d}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, name: str, rows: DataFrame, day_column: str | None, **options
    ) -> list[str]:
        folder = self._new_folder()
        path = f"{self.root}/{name}/{folder}"
        if day_column is None:
            rows.write.options(**options).parquet(path)
            return [folder]
        # Rebalance to write a few evenly sized files per day and split skewed days across tasks.
        rows.hint("rebalance", day_column).write.partitionBy(day_column).parquet(path)
        return [
            f"{folder}/{partition}"
            for partition in SharedPath(self.spark, path).names()
        ]


@dataclass(frozen=True)
class TableStore:
    """A directory of transactional tables on shared storage."""

    spark: SparkSession
    root: str

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit for consistent reads across tables."""
        return Snapshot(self.spark, self.root)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the `with` block exits without an error."""
        transaction = Transaction(self.spark, self.root)
        yield transaction
        transaction.commit()


def open_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """Open the store at `root`, or create a temporary one that is deleted on application exit."""
    return TableStore(
        spark, root or create_scratch_folder(spark, "store", scoped=False)
    )


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)


def _is_in(column: str, values: Sequence) -> Column:
    offsets = range(0, len(values), _MAX_IN_LIST_SIZE)
    predicates = (col(column).isin(values[i : i + _MAX_IN_LIST_SIZE]) for i in offsets)
    return reduce(or_, predicates, lit(False))


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~col(TOMBSTONE_COLUMN).eqNullSafe(True))
