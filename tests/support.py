"""Test data builders and result comparison helpers."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from revmatch import plain_sql
from revmatch.models.graph import Models
from revmatch.sources.lookups import DEFAULT_LOOKUPS
from revmatch.sources.store import Transaction
from revmatch.sources.tables import SCHEMAS, small_table

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class JobMetrics(NamedTuple):
    """Spark job count and per-task metrics."""

    jobs: int
    tasks: list[dict]

    @property
    def rows_read(self):
        return sum(task["Input Metrics"]["Records Read"] for task in self.tasks)

    @property
    def rows_written(self):
        return sum(task["Output Metrics"]["Records Written"] for task in self.tasks)

    @property
    def rows_shuffled_by_task(self):
        return [
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self.tasks
        ]


def at(time):
    """Convert a time such as "10:05" to a datetime. The date defaults to 2024-03-01."""
    if isinstance(time, datetime):
        return time
    return datetime.fromisoformat(time if "-" in time else f"2024-03-01 {time}")


def event(
    event_id,
    name,
    time,
    user="u1",
    url=None,
    source=None,
    product=None,
    value=None,
    load=1,
):
    return (event_id, at(time), user, name, url, source, product, value, load)


def view(event_id, time="09:00", source="google", url="/", **kwargs):
    return event(event_id, "page_view", time, url=url, source=source, **kwargs)


def cart_event(event_id, time="09:30", product="p_1", **kwargs):
    return event(event_id, "add_to_cart", time, product=product, **kwargs)


def intent(event_id, value, time="10:00", product="p_1", **kwargs):
    return event(
        event_id, "purchase_intent", time, product=product, value=value, **kwargs
    )


def payment(
    tx_id, amount, ext_id=None, status="completed", time="10:05", user="u1", load=1
):
    return (tx_id, at(time), user, status, amount, ext_id, load)


def event_record(event_id, **changes):
    """Build an exported client event as a JSON-serializable dict."""
    defaults = {
        "timestamp": "2024-03-01T10:00:00Z",
        "user_id": "u1",
        "event_name": "purchase_intent",
    }
    return {"event_id": event_id, **defaults, "properties": {"value": 10}} | changes


def payment_record(tx_id, **changes):
    """Build an exported payment as a JSON-serializable dict."""
    defaults = {
        "timestamp": "2024-03-01T10:05:00Z",
        "user_id": "u1",
        "status": "completed",
    }
    return {"tx_id": tx_id, **defaults, "amount": 10} | changes


def export_file_row(file_id, records, load=1):
    return (file_id, load, json.dumps(records))


def table(spark, name, rows):
    return small_table(spark, rows, SCHEMAS[name])


def build_models(spark, events=(), payments=(), **overrides):
    inputs = {"client_events": events, "server_logs": payments, "decision_log": []}
    tables = DEFAULT_LOOKUPS | inputs | overrides
    return Models({name: table(spark, name, rows) for name, rows in tables.items()})


def write_tables(folder, **tables):
    """Write all source tables as Parquet. Omitted tables are empty, except for default lookups."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        columns = dict(column.split() for column in schema.split(", "))
        records = [
            dict(zip(columns, row)) for row in (DEFAULT_LOOKUPS | tables).get(name, [])
        ]
        arrow_schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, converting decimals to floats."""
    selected_df = df.select(*columns) if columns else df
    converters = [
        float if dtype.startswith("decimal") else None
        for _, dtype in selected_df.dtypes
    ]
    rows = [
        tuple(
            value if value is None or convert is None else convert(value)
            for value, convert in zip(row, converters)
        )
        for row in selected_df.collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir, *statement_names):
    """Open a DuckDB connection with views for the source tables and the named SQL statements."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name in statement_names:
        connection.execute(f"CREATE VIEW {name} AS {plain_sql.statement(name)}")
    return connection


def assert_equals_sql(actual_df, data_dir, statement):
    expected = connect_duckdb(data_dir).sql(statement)
    assert actual_df.columns == expected.columns
    actual_rows = Counter(map(tuple, actual_df.collect()))
    expected_rows = Counter(expected.fetchall())
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not unexpected and not missing
    ), f"got {list(unexpected)[:3]}, not {list(missing)[:3]}"


@contextmanager
def stopped_before_commit(number):
    """Fail the nth commit after its data files are written, and assert that the block raises."""
    original_commit = Transaction.commit
    call_counter = iter(range(1, number + 1))

    def commit_or_fail(transaction):
        if next(call_counter) == number:
            raise InterruptedError("stopped by the test")
        original_commit(transaction)

    with mock.patch.object(Transaction, "commit", commit_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
