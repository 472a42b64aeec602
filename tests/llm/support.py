"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings

from revmatch import plain_sql
from revmatch.sources.tables import small_table
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "A\x0bb\x0cc\rd",
    "nb\u00a0sp É\u2003é 📉\x1c\x85",
    "\n\nx\n",
)

many_examples = settings(
    max_examples=500, deadline=None, derandomize=True, database=None
)


def unique_text(seed, num_words):
    """Return a deterministic list of random words, unlikely to overlap with those of other seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 9)))
        for _ in range(num_words)
    ]


def text(seed, num_words):
    return " ".join(unique_text(seed, num_words))


def split_words(content):
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def documents(spark, texts):
    """Build a documents DataFrame with sequential ids from 0 and a single source."""
    return small_table(
        spark,
        [(doc_id, content, "web") for doc_id, content in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with operators' internal columns or need quoting."""
    extra_columns = [f"'mine' AS `{name}`" for name in (*names, "_carried_0", "a.b")]
    return df.selectExpr("*", *extra_columns)


def write_documents(data_dir, rows):
    """Write (doc_id, text, source) rows as the documents table in `data_dir`."""
    column_types = {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    }
    schema = pa.schema([*column_types.items(), ("n_chars", "int64")])
    padded_rows = [
        (doc_id, content, None, source, None) for doc_id, content, source in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in padded_rows], schema
    )
    pq.write_table(table, f"{data_dir}/documents.parquet")
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def tokenizer_path(filename="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def assert_matches_reference_sql(result, data_dir, query_name):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(plain_sql.statement(query_name))
    assert result.columns == expected.columns
    assert collect_sorted_rows(result) == sorted(expected.fetchall())
