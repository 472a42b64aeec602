"""Tests for the ad hoc SQL table catalog, using counts from each table's DuckDB reference query."""

import pytest

from revmatch.audit.evidence import WAREHOUSE_TABLES, unqualified_name
from revmatch.audit.queries import warehouse_catalog
from revmatch.models.graph import MARTS, VIEWS
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_catalog_reports_row_and_null_counts_per_column(spark, request, data):
    data_dir = request.getfixturevalue(data)
    connection = connect_duckdb(data_dir, *VIEWS, *MARTS)
    expected = []
    for table_name in WAREHOUSE_TABLES:
        table = connection.sql(f"SELECT * FROM {unqualified_name(table_name)}")
        rows = table.fetchall()
        for index, column in enumerate(table.columns):
            expected.append(
                (table_name, column, len(rows), sum(row[index] is None for row in rows))
            )

    catalog_df = warehouse_catalog(spark, data_dir)
    assert len(WAREHOUSE_TABLES) == 14
    assert collect_sorted_rows(
        catalog_df.filter("data_type != ''").drop("data_type")
    ) == sorted(expected)
