"""Tests for verification queries. The malicious SQL statements are synthetic."""

import json
import re
from datetime import timedelta

import duckdb
import pytest

from revmatch.audit import evidence, queries
from revmatch.audit.evidence import ERROR, OK, REFUSED, ReadOnlySql
from revmatch.models.graph import Models
from revmatch.plans.queries import audit_loop
from revmatch.sources.tables import small_table
from tests.support import (
    connect_duckdb,
    build_models,
    payment,
    collect_sorted_rows,
    view,
    write_tables,
)


@pytest.fixture(scope="module")
def sql(spark):
    return ReadOnlySql(spark, {"t": spark.range(29)})


def test_select_returns_columns_and_at_most_20_rows(sql):
    result = sql.run("\n\tSelect id, NULL AS gap FROM t ORDER BY id DESC;")
    assert result[:3] == (OK, "id,gap", 20) and result.error_message is None
    assert json.loads(result.sample_rows) == [
        {"id": n, "gap": None} for n in range(28, 8, -1)
    ]


@pytest.mark.parametrize(
    ("statement", "rows"),
    [
        ("SELECT 1", 1),
        ("SELECT id, id, '{0} :name ?' AS `a.b` FROM t WHERE id < 0", 0),
        (
            "SELECT transform(array(id), x -> 'using reflect()') FROM t JOIN t u USING (id)",
            20,
        ),
    ],
)
def test_allows_unusual_but_safe_selects(sql, statement, rows):
    result = sql.run(statement)
    assert (result.outcome, result.row_count) == (OK, rows)


@pytest.mark.parametrize(
    "statement",
    [
        "DELETE FROM t",
        "DROP VIEW t",
        "WITH w AS (SELECT 1) SELECT * FROM w",
        "-- a comment\nSELECT 1",
        "selected by hand",
        None,
    ],
)
def test_refuses_statements_not_starting_with_select(sql, statement):
    result = sql.run(statement)
    assert result[:4] == (REFUSED, None, 0, None) and result.error_message


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM absent",
        "SELECT 1; DROP VIEW t",
        "SELECT FROM (",
        "SELECT 1 / id FROM t",
    ],
)
def test_errors_are_returned_instead_of_raised(sql, statement):
    result = sql.run(statement)
    assert result[:4] == (ERROR, None, 0, None) and result.error_message
    assert sql.run("SELECT count(*) AS n FROM t").sample_rows == '[{"n":29}]'


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT reflect('java.lang.System', 'setProperty', 'revmatch.probe', 'set')",
        "SELECT try_reflect('java.lang.System', 'setProperty', 'revmatch.probe', 'set') FROM t",
        "SELECT IDENTIFIER('java_' || 'method')('java.lang.System', 'lineSeparator')",
        "SELECT TRANSFORM(id) USING 'touch {folder}/probe' AS (x) FROM t",
        "SELECT 'x' IN (SELECT TRANSFORM(id) USING 'touch {folder}/probe' AS x FROM t)",
        "SELECT * FROM text.`{folder}/private.txt`",
    ],
)
def test_blocks_reflection_scripts_and_file_access(spark, sql, tmp_path, statement):
    (tmp_path / "private.txt").write_text("not for auditors")
    assert sql.run(statement.format(folder=tmp_path)).outcome == ERROR
    assert not (tmp_path / "probe").exists()
    assert spark._jvm.System.getProperty("revmatch.probe") is None


def test_timeout_cancels_query_without_affecting_later_queries(sql):
    slow_query = "SELECT max(hash(id)) FROM range(10000000000000)"
    result = sql.run(slow_query, max_time=timedelta(seconds=1))
    assert result.outcome == ERROR and "time-limit" in result.error_message
    assert sql.run("SELECT * FROM t").outcome == OK


def test_temp_views_are_isolated_between_caller_and_audit_sessions(spark, sql):
    spark.range(1).createOrReplaceTempView("callers_view")
    assert sql.run("SELECT * FROM callers_view").outcome == ERROR
    assert not spark.catalog.tableExists("t")


def test_statements_are_deduplicated_across_pages(spark, monkeypatch):
    planned, original_plan = [], ReadOnlySql.plan
    monkeypatch.setattr(evidence, "_STATEMENTS_PER_PAGE", 2)
    monkeypatch.setattr(
        ReadOnlySql,
        "plan",
        lambda sql, query: planned.append(query) or original_plan(sql, query),
    )
    statements = [f"SELECT * FROM stg_server_logs LIMIT {n}" for n in range(5)]
    findings_df = small_table(
        spark, [(query,) for query in statements * 3], "verification_sql string"
    )
    models = build_models(spark, payments=[payment(f"tx_{n}", 1) for n in range(9)])
    evidence_df = evidence.collect_evidence(findings_df, models)
    assert collect_sorted_rows(evidence_df, "row_count") == sorted(
        [(n,) for n in range(5)] * 3
    )
    assert sorted(planned) == statements


def make_findings_df(spark, statements):
    return small_table(
        spark, [(query,) for query in statements], "verification_sql string"
    )


def test_statements_are_batched_and_failures_are_isolated(spark, work_of):
    statements = [
        f"SELECT {n} AS n, 1 / (count(*) - {n}) FROM stg_server_logs"
        for n in range(250)
    ]
    statements.append("SELECT tx_id FROM stg_server_logs ORDER BY tx_id DESC")
    models = build_models(spark, payments=[payment(f"tx_{n}", 1) for n in range(9)])
    results = {}

    def collect_results():
        evidence_df = evidence.collect_evidence(
            make_findings_df(spark, statements), models
        )
        results.update((row.verification_sql, row) for row in evidence_df.collect())

    assert work_of(collect_results).jobs < 120
    assert [query for query in statements if results[query].outcome != OK] == [
        statements[9]
    ]
    tx_ids = [row["tx_id"] for row in json.loads(results[statements[-1]].sample_rows)]
    assert tx_ids == [f"tx_{n}" for n in range(8, -1, -1)]


def test_executors_write_results_for_joins_and_failed_batches(
    spark, sql, tmp_path, monkeypatch
):
    def small_table_spy(session, rows, schema):
        driver_rows.extend(rows)
        return small_table(session, rows, schema)

    driver_rows = []
    monkeypatch.setattr(evidence, "small_table", small_table_spy)
    valid_queries = [
        "SELECT id FROM t JOIN t u USING (id) ORDER BY id DESC",
        "SELECT max(id) FROM t",
    ]
    failing_queries = [
        "SELECT 1 / id FROM t",
        "SELECT 1 / id FROM t JOIN t u USING (id)",
    ]
    sql.run_all(valid_queries + failing_queries, str(tmp_path), None)
    reader = spark.read.schema(evidence._EVIDENCE_SCHEMA)
    output_df = reader.parquet(str(tmp_path), recursiveFileLookup=True)
    assert collect_sorted_rows(output_df) == [
        (query, *sql.run(query)) for query in sorted(valid_queries + failing_queries)
    ]
    assert [row[:2] for row in driver_rows] == [
        (query, ERROR) for query in failing_queries
    ]


def test_raw_events_are_scanned_once_for_all_models(spark, tmp_path, work_of):
    tables = {
        "client_events": [view("a1")] * 10_000,
        "server_logs": [payment("tx_1", 1)],
    }
    models = Models.from_folder(spark, write_tables(tmp_path, **tables))
    findings_df = make_findings_df(
        spark, [f"SELECT * FROM {name}" for name in evidence.AUDITED_MODELS]
    )
    metrics = work_of(lambda: evidence.collect_evidence(findings_df, models).collect())
    assert 10_000 < metrics.rows_read < 10_100


def test_resolves_schema_qualified_table_names(spark):
    sql = ReadOnlySql(spark, {"main.t": spark.range(2), "raw.r": spark.range(3)})
    statement = (
        "SELECT main.t.id, 'main.t' AS s FROM MAIN.t JOIN `raw`.`r` ON r.id = t.id + 2"
    )
    assert sql.run(statement).sample_rows == '[{"id":0,"s":"main.t"}]'
    assert sql.run("SELECT * FROM raw.t").outcome == ERROR


class DuckDBEvidenceOracle(dict):
    """Cache of each statement's expected outcome, columns and capped row count from DuckDB."""

    def __init__(self, data_dir):
        self.connection = connect_duckdb(data_dir, *evidence.AUDITED_MODELS)

    def __missing__(self, statement):
        self[statement] = self.run(statement or "")
        return self[statement]

    def run(self, statement):
        if re.split(r"\W", statement.strip().lower())[0] != "select":
            return REFUSED, None, 0
        try:
            result = self.connection.sql(f"FROM ({statement.rstrip(';')}) LIMIT 20")
            return OK, ",".join(result.columns), len(result.fetchall())
        except duckdb.Error:
            return ERROR, None, 0


@pytest.mark.parametrize("data", ["shop_data", "awkward_data"])
def test_evidence_for_audit_findings_matches_duckdb(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = DuckDBEvidenceOracle(data_dir)
    findings = connect_duckdb(data_dir).sql("""
        SELECT finding_id, audit_id, ifnull(title, 'Untitled'), verification_sql FROM audit_findings
        QUALIFY row_number() OVER (PARTITION BY audit_id ORDER BY finding_id) <= 5 ORDER BY ALL
    """)
    actual = collect_sorted_rows(queries.collect_evidence(spark, data_dir))
    assert [row[:6] for row in actual] == [
        (*row[:3], *expected[row[3]]) for row in findings.fetchall()
    ]
    for *_, outcome, _, row_count, sample_rows, error_message in actual:
        assert len(json.loads(sample_rows or "[]")) == row_count
        assert (sample_rows is None) == bool(error_message) == (outcome != OK)


@pytest.mark.parametrize("data", ["shop_data", "awkward_data"])
def test_evidence_and_verdicts_for_recorded_runs_match_duckdb(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = DuckDBEvidenceOracle(data_dir)
    verdicts = connect_duckdb(data_dir, "parse_findings", "merge_verdicts").sql("""
        SELECT run_id, finding_no, v.title, verification_sql, status, final_impact_usd
        FROM merge_verdicts v JOIN parse_findings USING (run_id, finding_no) ORDER BY ALL
    """)
    assert collect_sorted_rows(audit_loop(spark, data_dir)) == [
        (
            run_id,
            finding_no,
            title,
            expected[sql][0],
            expected[sql][2],
            status,
            impact_usd,
            status == "confirmed",
        )
        for run_id, finding_no, title, sql, status, impact_usd in verdicts.fetchall()
    ]
