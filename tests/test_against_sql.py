"""Every query expressible in SQL must match its reference SQL statement row for row."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from revmatch import plain_sql
from revmatch.catalog import discover_queries
from tests.support import assert_equals_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in plain_sql.names()]


@pytest.fixture(scope="module", params=["shop_data", "awkward_data", "empty_data"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single query leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    selected_queries = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def compare_with_sql(name):
        assert_equals_sql(
            QUERIES[name](spark, data_dir), data_dir, plain_sql.statement(name)
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in selected_queries}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_reference_sql_accept_empty_tables(spark, empty_data, name):
    expected_row_counts = {
        "executive_memo": 1,
        "live_model_audit": 5,
        "warehouse_catalog": 130,
    }
    assert len(QUERIES[name](spark, empty_data).collect()) == expected_row_counts.get(
        name, 0
    )
