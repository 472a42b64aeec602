"""Reconcile a client event feed with a payment ledger."""

import inspect
import pkgutil
import sys
from argparse import SUPPRESS, ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from revmatch.audit.auditors import create_auditor
from revmatch.audit.evidence import StatementError, collect_json_rows
from revmatch.audit.inventory import warehouse_catalog, create_warehouse_sql
from revmatch.audit.terms import DECISION_TAGS
from revmatch.catalog import discover_queries
from revmatch.plans import audits, warehouse
from revmatch.plans.backfill import AdoptionError, backfill_properties
from revmatch.plans.ingest import LoadNumberingError, ingest, build_load_report
from revmatch.plans.marts import control_totals
from revmatch.plans.report import publish_report, publish_report_page
from revmatch.quality.scorecard import all_passed, quality_scorecard
from revmatch.session import create_session
from revmatch.sources.exports import stream_exports
from revmatch.sources.feeds import FEEDS
from revmatch.sources.lookups import LookupKeyError, load_lookups
from revmatch.sources.records import RejectedRecordsError
from revmatch.sources.store import TableStore
from revmatch.sources.tables import MissingTableError
from revmatch.streaming.ingest import INGEST_JOB
from revmatch.streaming.runner import start

_QUERIES = discover_queries()
_MAX_DISPLAY_ROWS = 50


class UsageError(ValueError):
    """An option was given to a query that does not take it."""


_INPUT_ERRORS = (
    AdoptionError,
    FileNotFoundError,
    LoadNumberingError,
    LookupKeyError,
    MissingTableError,
    RejectedRecordsError,
    UsageError,
)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _adoption(text: str) -> tuple[str, str]:
    key, equals, column = text.rpartition("=")
    return key if equals else column, column


_ARGUMENTS = {
    "source": {"help": "folder of input files"},
    "store": {"help": "folder of the stored tables"},
    "properties": {
        "nargs": "+",
        "type": _adoption,
        "help": "each as KEY or KEY=COLUMN",
    },
    "statement": {"help": "one SELECT in Spark SQL"},
    "name": {
        "choices": _QUERIES,
        "metavar": "name",
        "help": "one of the queries below",
    },
    "data_dir": {"help": "folder of input tables in Parquet"},
    "--strict": {
        "action": "store_true",
        "help": "stop at the first bad file or record",
    },
    "--load-id": {"type": int, "help": "load of the files that name none"},
    "--ignore-failed-checks": {
        "action": "store_true",
        "help": "brief and report regardless",
    },
    "--tags": {
        "nargs": "*",
        "default": DECISION_TAGS,
        "help": "tags of the decisions to brief on",
    },
    "--all-decisions": {
        "dest": "tags",
        "action": "store_const",
        "help": "whatever their tag",
    },
    "--max-time": {
        "type": _seconds,
        "help": "seconds after which a statement ends as an error",
    },
    "--max-rows": {"type": int, "default": _MAX_DISPLAY_ROWS, "help": "rows to show"},
    "--model": {
        "type": pkgutil.resolve_name,
        "help": "chat function, as package.module:function",
    },
    "--files-per-batch": {"type": int, "default": 1000, "help": "per feed"},
    "--every": {
        "help": 'interval such as "1 minute"; without it, stop when no file is left'
    },
    "--output": {"help": "new folder to write the result to, instead of showing it"},
}

# Options that are handed to a named query as the parameter of the same name.
_QUERY_PARAMETERS = {
    "destination": {"help": "store for the tables that the query writes"},
    "ids": {"nargs": "+", "help": "for lookup_transactions and gap_drilldown"},
    "user": {"help": "the one user for user_ghost_revenue and gap_drilldown"},
    "gap": {
        "type": Decimal,
        "help": "dollars for explain_discrepancy and gap_drilldown",
    },
    "k": {"type": int, "help": "length of a top list"},
    "model_path": {"help": "new folder to keep the payment_failure_model in"},
    "first_day": {
        "type": date.fromisoformat,
        "help": "day of load 1, for arrival_lateness",
    },
    "batch_rows": {
        "type": int,
        "help": "rows or export files in one batch of a stream",
    },
    "max_time": _ARGUMENTS["--max-time"],
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The exit status is 1 if checks or a statement failed, 2 for bad input."""
    options = _parser().parse_args(arguments)
    try:
        succeeded = options.run(spark or create_session(options.master), options)
    except _INPUT_ERRORS as error:
        print("revmatch:", *error.args, file=sys.stderr)
        return 2
    return 1 if succeeded is False else 0


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="revmatch", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as local[*]")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, *arguments: str) -> ArgumentParser:
        command = commands.add_parser(run.__name__.removeprefix("_"), help=run.__doc__)
        command.set_defaults(run=run)
        for name in arguments:
            command.add_argument(name, **_ARGUMENTS[name])
        return command

    decisions = "--tags", "--all-decisions"
    add(_refresh, "source", "store", "--strict", "--ignore-failed-checks", *decisions)
    add(_ingest, "source", "store", "--strict", "--load-id")
    add(_adopt, "source", "store", "properties", "--load-id")
    add(_watch, "source", "store", "--files-per-batch", "--every")
    add(_lookups, "source", "store")
    add(_build, "store")
    add(_check, "store")
    add(_report, "store")
    add(_memo, "store", "--model", *decisions)
    add(_audit, "store", "--model", "--max-time", *decisions)
    add(_tables, "store")
    add(_sql, "store", "statement", "--max-rows", "--output")
    query = add(_query, "name", "data_dir", "--max-rows", "--output")
    for name, settings in _QUERY_PARAMETERS.items():
        query.add_argument(f"--{name.replace('_', '-')}", default=SUPPRESS, **settings)
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__.splitlines()[0]}"
        for name, run in sorted(_QUERIES.items())
    )
    return parser


def _refresh(spark: SparkSession, options: Namespace) -> bool:
    """load, build, check, brief and report"""
    store = TableStore(spark, options.store)
    done = warehouse.refresh(
        options.source,
        store,
        options.strict,
        options.ignore_failed_checks,
        options.tags,
    )
    _show(build_load_report(done.loads))
    _show(done.scorecard)
    return done.reported


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """merge export files into the raw tables, and store any lookups and decision log"""
    store = TableStore(spark, options.store)
    loads = ingest(
        options.source, store, strict=options.strict, load_id=options.load_id
    )
    warehouse.load_reference_tables(options.source, store)
    _show(build_load_report(loads))


def _adopt(spark: SparkSession, options: Namespace) -> None:
    """add event properties as columns, and fill them from the files already loaded"""
    store = TableStore(spark, options.store)
    properties = dict(options.properties)
    widened = backfill_properties(options.source, store, properties, options.load_id)
    _show(widened.agg(dict.fromkeys(properties.values(), "count")))


def _watch(spark: SparkSession, options: Namespace) -> None:
    """merge export files into the raw tables as they arrive"""
    streams = {
        feed.name: stream_exports(spark, options.source, feed, options.files_per_batch)
        for feed in FEEDS
    }
    start(
        INGEST_JOB, streams, TableStore(spark, options.store), options.every
    ).awaitTermination()


def _lookups(spark: SparkSession, options: Namespace) -> None:
    """replace the lookups from CSV files"""
    _show(load_lookups(spark, options.source, TableStore(spark, options.store)))


def _build(spark: SparkSession, options: Namespace) -> None:
    """rebuild the marts from the raw tables"""
    _show(control_totals(warehouse.rebuild_marts(TableStore(spark, options.store))))


def _check(spark: SparkSession, options: Namespace) -> bool:
    """run and record the data checks"""
    store = TableStore(spark, options.store)
    scorecard = warehouse.run_and_store_checks(
        warehouse.read_stored_models(store), store
    )
    _show(scorecard)
    return all_passed(scorecard)


def _report(spark: SparkSession, options: Namespace) -> None:
    """write the run report's datasets and its page"""
    store = TableStore(spark, options.store)
    models = warehouse.read_stored_models(store)
    _show(publish_report(models, quality_scorecard(models), store))
    print(publish_report_page(store))


def _memo(spark: SparkSession, options: Namespace) -> None:
    """write a memo straight from the briefing"""
    store = TableStore(spark, options.store)
    models = warehouse.read_stored_models(store)
    print(
        audits.publish_memo(models, store, create_auditor(options.model), options.tags)
    )


def _audit(spark: SparkSession, options: Namespace) -> None:
    """propose findings, test each with SQL and write a memo on those that hold"""
    store = TableStore(spark, options.store)
    models = warehouse.read_stored_models(store)
    auditor = create_auditor(options.model)
    audit = audits.run_live_audit(
        models, store, auditor, options.tags, options.max_time
    )
    _show(audit.findings.select("id", "title", "status", "final_impact_usd"))
    print(audit.memo)


def _tables(spark: SparkSession, options: Namespace) -> None:
    """list the tables and columns that sql can read"""
    catalog = warehouse_catalog(
        spark, warehouse.read_stored_models(TableStore(spark, options.store))
    )
    _show(catalog.orderBy("table_name", "column_name"), catalog.count())


def _sql(spark: SparkSession, options: Namespace) -> bool:
    """query the raw tables, lookups and models"""
    models = warehouse.read_stored_models(TableStore(spark, options.store))
    sql = create_warehouse_sql(spark, models)
    try:
        result = sql.plan(options.statement)
        if options.output:
            result.write.parquet(options.output)
            return True
        rows = collect_json_rows(result, options.max_rows + 1)
    except StatementError as error:
        print(error)
        return False
    print(f"[{','.join(rows[: options.max_rows])}]")
    if len(rows) > options.max_rows:
        print(
            "revmatch: further rows are left out; use --max-rows or --output",
            file=sys.stderr,
        )
    return True


def _query(spark: SparkSession, options: Namespace) -> None:
    """run a named query on a folder of input tables"""
    query = _QUERIES[options.name]
    given = {
        name: value
        for name, value in vars(options).items()
        if name in _QUERY_PARAMETERS
    }
    if unknown := given.keys() - inspect.signature(query).parameters.keys():
        raise UsageError(f"{options.name} takes no {', '.join(sorted(unknown))}")
    result = query(spark, options.data_dir, **given)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result, options.max_rows)


def _show(table: DataFrame, max_rows: int = _MAX_DISPLAY_ROWS) -> None:
    """Spark says so if there are further rows."""
    table.show(max_rows, truncate=False)
