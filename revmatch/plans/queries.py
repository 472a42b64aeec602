"""Entry points that run an end-to-end job on a data directory.

Each job writes its tables to the store at `destination`. If omitted, the job is a trial run that
writes to a new store in the shared scratch directory, readable until the application ends.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from revmatch.audit.auditors import ChatModel, create_auditor
from revmatch.audit.terms import DECISION_TAGS, Tags
from revmatch.functions.money import cast_decimals_to_double
from revmatch.models.graph import Models
from revmatch.plans import (
    audits,
    backfill,
    incremental,
    ingest,
    marts,
    report,
    warehouse,
)
from revmatch.quality.scorecard import quality_scorecard
from revmatch.sources.feeds import CLIENT_EVENTS, SERVER_LOGS, Feed
from revmatch.sources.scratch import scratch_scope
from revmatch.sources.store import TableStore, open_store
from revmatch.sources.tables import TableFolder, small_table


@scratch_scope()
def enforce_contract(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Split both feeds' exports into typed and quarantined records; return the rejected ones."""
    rejects = ingest.validate_exports(data_dir, open_store(spark, destination), strict)
    return rejects.select("feed", "file_id", "record_no", "reasons")


def ingest_feeds(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load both feeds' exports into the raw tables; return the load report."""
    loads = ingest.ingest(data_dir, open_store(spark, destination), strict=strict)
    return ingest.build_load_report(loads)


def upsert_client_events(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert the exported client events into the raw event table; return the merged table."""
    return _upsert(data_dir, open_store(spark, destination), CLIENT_EVENTS)


def upsert_server_logs(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert the exported payments into the raw ledger; return the merged table."""
    return _upsert(data_dir, open_store(spark, destination), SERVER_LOGS)


@scratch_scope()
def backfill_properties(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    properties: Mapping[str, str] = backfill.NEW_PROPERTIES,
) -> DataFrame:
    """Upsert the exported client events, then backfill columns for dropped properties."""
    store = open_store(spark, destination)
    ingest.ingest(data_dir, store, [CLIENT_EVENTS])
    backfilled = backfill.backfill_properties(data_dir, store, properties)
    return backfilled.select(*CLIENT_EVENTS.columns, "load_id", *properties.values())


@scratch_scope()
def build_marts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Register the staging views and publish all six marts; return their control totals."""
    models = Models.from_folder(spark, data_dir)
    marts.register_views(models)
    published = marts.publish_marts(models, open_store(spark, destination))
    return cast_decimals_to_double(marts.control_totals(published))


@scratch_scope()
def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Apply the latest load to the stored reconciliation and summary; return changed payments.

    If the store has neither table yet, they are first built from the earlier loads.
    """
    raw = TableFolder(spark, data_dir)
    store = open_store(spark, destination)
    latest_load_id = marts.newest_load(raw)
    if marts.RECONCILED_LOAD not in store.snapshot().progress:
        incremental.full_refresh_as_of(raw, store, latest_load_id - 1)
    return cast_decimals_to_double(
        incremental.apply_incremental_loads(raw, store, latest_load_id)
    )


@scratch_scope()
def reconciliation_report(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the run report's datasets, including check results; return its summary metrics."""
    models = (
        Models.from_folder(spark, data_dir).staged_once().computed("fct_reconciliation")
    )
    store = open_store(spark, destination)
    return cast_decimals_to_double(
        report.publish_report(models, quality_scorecard(models), store)
    )


@scratch_scope()
def end_to_end_refresh(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    ignore_failed_checks: bool = False,
) -> DataFrame:
    """Run the full pipeline from ingestion to reporting; return the published daily summary."""
    store = open_store(spark, destination)
    result = warehouse.refresh(
        data_dir, store, ignore_failed_checks=ignore_failed_checks
    )
    return cast_decimals_to_double(result.models.fct_revenue_summary)


def audit_briefing(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    tags: Tags = DECISION_TAGS,
) -> DataFrame:
    """Store the auditor's briefing as a JSON document; return it as a DataFrame."""
    models = Models.from_folder(spark, data_dir).computed("fct_reconciliation")
    briefing = audits.publish_briefing(models, open_store(spark, destination), tags)
    return cast_decimals_to_double(briefing.as_table())


@scratch_scope()
def audit_loop(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    max_time: timedelta | None = None,
) -> DataFrame:
    """Replay every recorded audit run against the data; return the outcome of each finding."""
    models = Models.from_folder(spark, data_dir)
    store = open_store(spark, destination)
    verified = audits.replay_audits(
        models["audit_replies"], models, store, max_time=max_time
    )
    outcome_columns = ["outcome", "row_count", "status", "final_impact_usd", "in_memo"]
    return verified.select("run_id", "finding_no", "title", *outcome_columns)


@scratch_scope()
def executive_memo(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    model: ChatModel | None = None,
) -> DataFrame:
    """Publish the executive memo and return one row per paragraph.

    `model` generates the memo from the briefing. Without one, the memo presents the revenue bridge.
    """
    models = Models.from_folder(spark, data_dir).computed("intents", "stg_server_logs")
    models = models.computed("fct_reconciliation")
    memo = audits.publish_memo(
        models, open_store(spark, destination), create_auditor(model)
    )
    paragraphs = list(enumerate(memo.split("\n\n"), start=1))
    return small_table(spark, paragraphs, "paragraph_no int, paragraph string")


@scratch_scope()
def live_model_audit(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    model: ChatModel | None = None,
    max_time: timedelta | None = None,
) -> DataFrame:
    """Use `model` to propose, test and assess findings; without one, evaluate the built-in ones."""
    staging_names = "stg_client_events" if model else "intents", "stg_server_logs"
    models = (
        Models.from_folder(spark, data_dir)
        .computed(*staging_names)
        .computed("fct_reconciliation")
    )
    store = open_store(spark, destination)
    audit = audits.run_live_audit(
        models, store, create_auditor(model), max_time=max_time
    )
    return audit.findings.withColumn("memo", lit(audit.memo))


@scratch_scope()
def _upsert(source: str, store: TableStore, feed: Feed) -> DataFrame:
    (load,) = ingest.ingest(source, store, [feed])
    return load.after.select(*feed.columns, "load_id")
