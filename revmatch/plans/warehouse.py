"""Warehouse operations on a table store: models, quality checks and the end-to-end refresh."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from revmatch.audit.terms import DECISION_TAGS, Tags
from revmatch.models.graph import MARTS, Models
from revmatch.plans.audits import publish_briefing
from revmatch.plans.ingest import FeedLoad, ingest, build_load_report
from revmatch.plans.marts import publish_marts
from revmatch.plans.report import publish_report, publish_report_page
from revmatch.quality.scorecard import all_passed, quality_scorecard
from revmatch.session import run_concurrently
from revmatch.sources.decisions import read_decision_log
from revmatch.sources.feeds import FEEDS
from revmatch.sources.files import SharedPath
from revmatch.sources.lookups import LOOKUP_KEYS, default_lookup, load_lookups
from revmatch.sources.scratch import materialize_all
from revmatch.sources.store import Snapshot, TableStore
from revmatch.sources.tables import SCHEMAS, TableFolder, small_table

SCORECARD = "quality_scorecard"

# Small, manually maintained tables.
REFERENCE_TABLES = (*LOOKUP_KEYS, "decision_log")

# Spark broadcasts the keys of upserts up to about this size.
_SMALL_UPSERT_BYTES = 32 << 20


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh. `reported` is False if failed checks blocked the briefing and report."""

    loads: list[FeedLoad]
    models: Models
    scorecard: DataFrame
    passed: bool
    reported: bool


def load_reference_tables(source: str, store: TableStore) -> None:
    """Load any lookup tables and decision log found in `source` into the store.

    Each can be a Parquet table. Alternatively, the lookups can be two CSV files and the decision
    log can be `decision_log.md`.
    """
    spark = store.spark
    folder = TableFolder(store.spark, source)
    tables = {name: folder[name] for name in REFERENCE_TABLES if name in folder}
    if SharedPath(spark, markdown_path := f"{source}/decision_log.md").exists():
        tables["decision_log"] = read_decision_log(spark, markdown_path)
    with store.transaction() as transaction:
        run_concurrently(
            spark, [partial(transaction.replace, name, tables[name]) for name in tables]
        )
    if any(SharedPath(spark, f"{source}/{name}.csv").exists() for name in LOOKUP_KEYS):
        load_lookups(spark, source, store)


def read_stored_models(store: TableStore, with_marts: bool = True) -> Models:
    """Return the models over a store's raw tables, reusing stored marts if `with_marts` is set.

    Missing reference tables fall back to the default lookups and an empty decision log.
    """
    spark, snapshot = store.spark, store.snapshot()
    tables = {name: default_lookup(spark, name) for name in LOOKUP_KEYS}
    tables["decision_log"] = small_table(spark, [], SCHEMAS["decision_log"])
    tables |= {
        name: snapshot.read(name) for name in REFERENCE_TABLES if name in snapshot
    }
    tables |= {feed.name: snapshot.read(feed.name) for feed in FEEDS}
    # The stored raw tables are already deduplicated by key, so staging needs no shuffle.
    prebuilt = {
        f"stg_{feed.name}": tables[feed.name].select(*feed.columns) for feed in FEEDS
    }
    if with_marts:
        prebuilt |= {name: snapshot.read(name) for name in MARTS if name in snapshot}
    return Models(tables, **prebuilt)


def rebuild_marts(store: TableStore) -> Models:
    """Build and publish all marts from the store's raw tables."""
    snapshot = store.snapshot()
    models = read_stored_models(store, with_marts=False)
    # Several marts read each raw table. Merge-on-read is cheap for small upserts, but large ones
    # would cost a shuffle per mart, so in that case materialize the merged rows once.
    staging_names = [
        f"stg_{feed.name}" for feed in FEEDS if _has_large_upserts(snapshot, feed.name)
    ]
    merged = materialize_all([models[name].drop("url") for name in staging_names])
    return publish_marts(models.using(**dict(zip(staging_names, merged))), store)


def run_and_store_checks(models: Models, store: TableStore) -> DataFrame:
    """Run the standard checks, store their results and return them."""
    with store.transaction() as transaction:
        return transaction.replace(SCORECARD, quality_scorecard(models))


def refresh(
    source: str,
    store: TableStore,
    strict: bool = False,
    ignore_failed_checks: bool = False,
    tags: Tags = DECISION_TAGS,
) -> RefreshResult:
    """Ingest the feeds, rebuild the marts, run the checks, then publish the briefing and report.

    Every stage publishes atomically and is idempotent, so an interrupted refresh can be rerun.
    By default, failed checks block the briefing and the report, since their recipients will not
    see the checks. The marts are published regardless.
    """
    loads = ingest(source, store, strict=strict)
    load_reference_tables(source, store)
    models = rebuild_marts(store)
    scorecard = run_and_store_checks(models, store)
    passed = all_passed(scorecard)
    if should_report := passed or ignore_failed_checks:
        publish_briefing(models, store, tags)
        publish_report(models, scorecard, store, build_load_report(loads))
        publish_report_page(store)
    return RefreshResult(loads, models, scorecard, passed, should_report)


def _has_large_upserts(snapshot: Snapshot, table_name: str) -> bool:
    sizes = (
        SharedPath(snapshot.spark, path).size()
        for path in snapshot.folders(table_name)[1:]
    )
    return sum(sizes) > _SMALL_UPSERT_BYTES
