"""Run each finding's verification SQL and capture its result or error as evidence."""

import itertools
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from datetime import timedelta
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit, row_number, struct, to_json, when

from revmatch.audit.terms import MAX_EVIDENCE_ROWS, MAX_FINDINGS
from revmatch.functions.money import cast_decimals_to_double
from revmatch.models.graph import MARTS, VIEWS, Models
from revmatch.session import configured, run_concurrently, time_limit
from revmatch.sources.feeds import FEEDS
from revmatch.sources.lookups import LOOKUP_KEYS
from revmatch.sources.scratch import materialize, create_scratch_folder
from revmatch.sources.tables import small_table

OK = "ok"
ERROR = "error"
REFUSED = "refused"

AUDITED_MODELS = (
    "fct_reconciliation",
    "fct_revenue_summary",
    "fct_user_journey",
    "stg_client_events",
    "stg_server_logs",
)

# All warehouse tables. A statement may reference them with or without the schema qualifier.
WAREHOUSE_TABLES = (
    *(f"raw.{feed.name}" for feed in FEEDS),
    *(f"main.{name}" for name in (*LOOKUP_KEYS, *VIEWS, *MARTS)),
)

# Models in dependency order: each layer is built from the preceding layers.
_BUILD_ORDER = (
    ("stg_client_events", "stg_server_logs"),
    (
        "fct_reconciliation",
        "fct_user_journey",
        "dim_users",
        "dim_products",
        "dim_dates",
    ),
    ("fct_revenue_summary",),
)

# String literals and comments are matched only to skip them; the groups capture schema and table.
_QUALIFIED_NAME = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|--[^\n]*|/\*.*?\*/|(?<![\w.`])`?(\w+)`?\.`?(\w+)`?""",
    re.DOTALL,
)

_STARTS_WITH_SELECT = r"(?i)\A\s*select\b"
_REFUSAL_MESSAGE = "Only a statement that starts with SELECT is run"

# Built-in functions that call arbitrary Java methods, and so could modify data from a SELECT.
_JAVA_CALLS = ("reflect", "try_reflect", "java_method")

_STATEMENTS_PER_PAGE = 256
_STATEMENTS_PER_JOB = 32
_EVIDENCE_SCHEMA = (
    "verification_sql string, outcome string, column_names string, row_count int, "
    "sample_rows string, error_message string"
)


class Evidence(NamedTuple):
    """The result of one statement. `sample_rows` is a JSON array of `row_count` objects."""

    outcome: str
    column_names: str | None = None
    row_count: int = 0
    sample_rows: str | None = None
    error_message: str | None = None


class StatementError(ValueError):
    """Raised when a statement is refused or fails; `evidence` holds the outcome and error message."""

    def __init__(self, outcome: str, message: str):
        super().__init__(message)
        self.evidence = Evidence(outcome, error_message=message)


class ReadOnlySql:
    """Runs ad hoc queries over the given tables in a separate Spark session.

    A statement must be a single SELECT. It cannot see the caller's views, read files by path, call
    Java methods or run scripts. This guards against mistakes but is not a security boundary:
    the session shares the application's catalog access and cluster resources.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self._session = spark.newSession()
        for key, value in spark.conf.getAll.items():
            if spark.conf.isModifiable(key):
                self._session.conf.set(key, value)
        self._session.conf.set("spark.sql.runSQLOnFiles", "false")
        self._disable_java_calls()
        self._names = set(tables)
        for name, df in tables.items():
            self._expose(unqualified_name(name), df)

    def plan(self, statement: str | None) -> DataFrame:
        """Return a statement's full result as a lazy DataFrame. Raises `StatementError`."""
        if not re.match(_STARTS_WITH_SELECT, statement or ""):
            raise StatementError(REFUSED, _REFUSAL_MESSAGE)
        statement = _QUALIFIED_NAME.sub(self._without_schema, statement)
        try:
            result = self._session.sql(statement)
            if self._runs_a_script(statement):
                raise StatementError(ERROR, "TRANSFORM ... USING is not allowed")
        except (PySparkException, Py4JJavaError) as error:
            raise StatementError(ERROR, _first_line(error)) from error
        return result

    def run(
        self,
        statement: str | None,
        max_rows: int = MAX_EVIDENCE_ROWS,
        max_time: timedelta | None = None,
    ) -> Evidence:
        """Run a statement and return its first `max_rows` rows, or its error, as `Evidence`.

        If `max_time` is given, a statement that exceeds it is cancelled and reported as an error.
        """
        return _collect_sample(self._plan_or_evidence(statement), max_rows, max_time)

    def run_all(
        self, statements: Sequence[str], folder: str, max_time: timedelta | None
    ) -> None:
        """Run the statements and write their evidence to new subfolders of `folder`.

        Executors write all results. Statements run in batches, each as one union. Adaptive query
        execution (AQE) is disabled for batches, as it would launch a job per shuffle. A statement
        runs individually if it has a join, which needs AQE to handle skew, or if its batch failed.
        """
        session = self._session
        plan_tasks = [
            partial(self._plan_or_evidence, statement) for statement in statements
        ]
        pending = dict(zip(statements, run_concurrently(session, plan_tasks)))

        def write_parquet(df: DataFrame) -> None:
            df.repartition(1).write.parquet(f"{folder}/{uuid.uuid4().hex}")

        def write_results(batch: Sequence[str]) -> None:
            evidence_dfs = [
                _to_evidence_df(statement, pending[statement]) for statement in batch
            ]
            with time_limit(session, max_time):
                write_parquet(reduce(DataFrame.union, evidence_dfs))
            for statement in batch:
                del pending[statement]

        def try_write_batch(batch: Sequence[str]) -> None:
            with suppress(PySparkException, Py4JJavaError):
                write_results(batch)

        def try_write_single(statement: str) -> None:
            try:
                write_results([statement])
            except (PySparkException, Py4JJavaError) as error:
                pending[statement] = Evidence(ERROR, error_message=_first_line(error))

        batchable = [
            sql for sql, result in pending.items() if _is_plan_without_join(result)
        ]
        offsets = range(0, len(batchable), _STATEMENTS_PER_JOB)
        batch_tasks = [
            partial(try_write_batch, batchable[i : i + _STATEMENTS_PER_JOB])
            for i in offsets
        ]
        with configured(session, {"spark.sql.adaptive.enabled": "false"}):
            run_concurrently(session, batch_tasks)
        remaining = [
            sql for sql, result in pending.items() if not isinstance(result, Evidence)
        ]
        run_concurrently(session, [partial(try_write_single, sql) for sql in remaining])
        if failures := [(sql, *failure) for sql, failure in pending.items()]:
            write_parquet(small_table(session, failures, _EVIDENCE_SCHEMA))

    def _plan_or_evidence(self, statement: str | None) -> DataFrame | Evidence:
        try:
            return self.plan(statement)
        except StatementError as error:
            return error.evidence

    def _without_schema(self, match: re.Match) -> str:
        """Strip the schema qualifier from a known table, since temporary views are unqualified."""
        return match[2] if f"{match[1]}.{match[2]}".lower() in self._names else match[0]

    def _disable_java_calls(self) -> None:
        def reject_java_call(*_args: object) -> str:
            raise PermissionError("Calling Java methods is not allowed")

        for name in _JAVA_CALLS:
            self._session.udf.register(name, reject_java_call)

    def _expose(self, name: str, df: DataFrame) -> None:
        """Register `df` as a temp view via a global temp view, the only way to cross sessions."""
        global_view = f"handover_{uuid.uuid4().hex}"
        df.createGlobalTempView(global_view)
        database = self._session.conf.get("spark.sql.globalTempDatabase")
        self._session.table(f"{database}.{global_view}").createTempView(name)
        self._session.catalog.dropGlobalTempView(global_view)

    def _runs_a_script(self, statement: str) -> bool:
        if "using" not in statement.lower():
            return False
        (plan,) = self._session.sql(f"EXPLAIN EXTENDED {statement}").first()
        return "ScriptTransformation" in plan


def unqualified_name(name: str) -> str:
    """Return a table name without its schema qualifier."""
    return name.rpartition(".")[2]


def collect_json_rows(result: DataFrame, max_rows: int) -> list[str]:
    """Collect the first `max_rows` rows of a query result as JSON strings. Raises `StatementError`."""
    try:
        return [
            row[0] for row in result.limit(max_rows).select(_row_as_json()).collect()
        ]
    except (PySparkException, Py4JJavaError) as error:
        raise StatementError(ERROR, _first_line(error)) from error


def limit_findings_per_audit(
    findings: DataFrame, max_findings: int = MAX_FINDINGS
) -> DataFrame:
    """Keep the first `max_findings` findings of each audit for verification."""
    row_num = row_number().over(Window.partitionBy("audit_id").orderBy("finding_id"))
    return (
        findings.withColumn("place", row_num)
        .filter(col("place") <= max_findings)
        .drop("place")
    )


def collect_evidence(
    findings: DataFrame,
    models: Models,
    tables: Sequence[str] = AUDITED_MODELS,
    max_time: timedelta | None = None,
) -> DataFrame:
    """Run each finding's `verification_sql` and add the resulting `Evidence` columns.

    Statements can query the models named in `tables`, with decimals cast to double. Each distinct
    SELECT runs once, even if findings share it, with no timeout unless `max_time` is set. Only the
    driver can plan a statement, so the SQL strings are fetched one page at a time.
    """
    spark = findings.sparkSession
    runnable = findings.filter(
        col("verification_sql").rlike(f"(?U){_STARTS_WITH_SELECT}")
    )
    statements = materialize(runnable.select("verification_sql").distinct())

    folder = create_scratch_folder(spark, "evidence")
    statement_iter = (row.verification_sql for row in statements.toLocalIterator())
    while page := list(itertools.islice(statement_iter, _STATEMENTS_PER_PAGE)):
        models = _build_referenced_models(models, page)
        queryable_tables = {
            name: cast_decimals_to_double(models[unqualified_name(name)])
            for name in tables
        }
        ReadOnlySql(spark, queryable_tables).run_all(page, folder, max_time)
    evidence = spark.read.schema(_EVIDENCE_SCHEMA).parquet(
        folder, recursiveFileLookup=True
    )

    error_message = when(col("outcome").isNull(), _REFUSAL_MESSAGE).otherwise(
        col("error_message")
    )
    return (
        findings.join(evidence, "verification_sql", "left")
        .withColumn("error_message", error_message)
        .fillna({"outcome": REFUSED, "row_count": 0})
        .select(*findings.columns, *Evidence._fields)
    )


def _build_referenced_models(models: Models, statements: Iterable[str]) -> Models:
    """Build the models that the statements reference, computing the staging models only once."""
    referenced = {
        token for sql in statements for token in re.findall(r"\w+", sql.lower())
    }
    if "fct_revenue_summary" in referenced:
        referenced.add("fct_reconciliation")
    if not referenced.isdisjoint(VIEWS + MARTS):
        referenced.update(_BUILD_ORDER[0])
    for layer in _BUILD_ORDER:
        models = models.computed(*referenced.intersection(layer))
    return models


def _is_plan_without_join(result: DataFrame | Evidence) -> bool:
    if isinstance(result, Evidence):
        return False
    return "Join " not in result._jdf.queryExecution().analyzed().toString()


def _row_as_json() -> Column:
    return to_json(struct("*"), {"ignoreNullFields": "false"}).alias("row")


def _to_evidence_df(statement: str, result: DataFrame) -> DataFrame:
    """Aggregate a sample of the query result into one row compatible with `_EVIDENCE_SCHEMA`."""
    return (
        result.limit(MAX_EVIDENCE_ROWS)
        .select(_row_as_json())
        .agg(
            lit(statement).alias("verification_sql"),
            lit(OK).alias("outcome"),
            lit(",".join(result.columns)).alias("column_names"),
            expr("int(count(*)) AS row_count"),
            expr("'[' || concat_ws(',', collect_list(row)) || ']' AS sample_rows"),
        )
    )


def _collect_sample(
    result: DataFrame | Evidence, max_rows: int, max_time: timedelta | None
) -> Evidence:
    if isinstance(result, Evidence):
        return result
    try:
        with time_limit(result.sparkSession, max_time):
            rows = collect_json_rows(result, max_rows)
    except StatementError as error:
        return error.evidence
    return Evidence(OK, ",".join(result.columns), len(rows), f"[{','.join(rows)}]")


def _first_line(error: Exception) -> str:
    message = str(
        error.java_exception if isinstance(error, Py4JJavaError) else error
    ).strip()
    return message.partition("\n")[0] or type(error).__name__
