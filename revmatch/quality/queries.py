"""Entry points that check and profile the raw tables in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from revmatch.functions.money import cast_decimals_to_double
from revmatch.models.graph import Models
from revmatch.models.reconciliation import reconcile
from revmatch.operators.joins import union_with_label
from revmatch.quality import checks, links, profiling, scorecard
from revmatch.sources.feeds import FEEDS
from revmatch.sources.tables import TableFolder, read_table
from revmatch.vocabulary import EVENT_NAMES, PAYMENT_STATUSES


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each standard check's failure count; see `scorecard.all_passed` for overall status."""
    models = (
        Models.from_folder(spark, data_dir).staged_once().computed("fct_reconciliation")
    )
    return scorecard.quality_scorecard(models)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate event and payment IDs in the raw feeds."""
    raw = TableFolder(spark, data_dir)
    duplicates = {
        feed.name: checks.check_unique(raw[feed.name], feed.key) for feed in FEEDS
    }
    return union_with_label("table_name", duplicates)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments missing a revenue class and events missing properties their type requires."""
    models = Models.from_folder(spark, data_dir)
    # A payment's class does not depend on its intent, so the join is not needed here.
    payments = models.classified_payments
    events = models.stg_client_events
    unclassified = checks.check_not_null(
        payments, "tx_id", {"reconciliation_status": True}
    )
    incomplete = checks.check_not_null(events, "event_id", checks.required_properties())
    return union_with_label(
        "model", {"fct_reconciliation": unclassified, "stg_client_events": incomplete}
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event names and payment statuses outside the accepted values, with their counts."""
    models = Models.from_folder(spark, data_dir)
    specs = {
        "stg_client_events": ("event_name", EVENT_NAMES),
        "dim_event_types": ("event_name", EVENT_NAMES),
        "stg_server_logs": ("status", PAYMENT_STATUSES),
    }
    violations = {
        name: checks.check_accepted_values(models[name], *specs[name]) for name in specs
    }
    return union_with_label("model", violations)


def check_ext_ids_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linked payments whose `ext_id` does not resolve to a purchase intent."""
    reconciliation = Models.from_folder(spark, data_dir).fct_reconciliation
    return cast_decimals_to_double(checks.check_ext_ids_resolve(reconciliation))


def check_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed payments that differ from the client's intent value by more than a cent."""
    reconciliation = Models.from_folder(spark, data_dir).fct_reconciliation
    return cast_decimals_to_double(checks.check_amount_drift(reconciliation))


def check_causality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments timestamped before their purchase intent."""
    return checks.check_causality(
        Models.from_folder(spark, data_dir).fct_reconciliation
    )


def causality_violation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments timestamped before their purchase intent."""
    return checks.causality_violation_count(
        Models.from_folder(spark, data_dir).fct_reconciliation
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts and min/max for every column of both raw feeds."""
    raw = TableFolder(spark, data_dir)
    profiles = {
        feed.name: profiling.profile_columns(raw[feed.name], feed.columns)
        for feed in FEEDS
    }
    return union_with_label("table_name", profiles)


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and key counts per feed and load, including how many rows are still current."""
    raw = TableFolder(spark, data_dir)
    stats = {
        feed.name: profiling.load_stats(raw[feed.name], feed.key) for feed in FEEDS
    }
    return union_with_label("feed", stats)


def arrival_lateness(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    interval: timedelta = timedelta(days=1),
) -> DataFrame:
    """Measure, per feed, how many days a day's rows take to arrive and to stop changing."""
    raw = TableFolder(spark, data_dir)
    schedule = (first_day, interval)
    delays = {
        feed.name: profiling.arrival_lateness(
            raw[feed.name], feed.key, feed.time, *schedule
        )
        for feed in FEEDS
    }
    return union_with_label("feed", delays)


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identical and conflicting duplicate counts and the inflation rate per event type."""
    return profiling.duplicate_profile(read_table(spark, data_dir, "client_events"))


def conversion_rate_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily conversion rate before and after deduplication."""
    return profiling.conversion_rate_distortion(
        read_table(spark, data_dir, "client_events")
    )


def link_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matched payments with their intents on amount, timestamp order, lag and user."""
    models = Models.from_folder(spark, data_dir)
    reconciliation = reconcile(
        models.stg_server_logs, models.intents, with_intent_user=True
    )
    return links.link_integrity(reconciliation)


def fast_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clock skew for users whose intents are timestamped after their payments."""
    models = Models.from_folder(spark, data_dir)
    reconciliation = reconcile(
        models.stg_server_logs, models.intents, with_intent_user=True
    )
    return links.detect_clock_skew(reconciliation)


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with and without a referencing payment, per event type."""
    models = Models.from_folder(spark, data_dir)
    return links.link_coverage(models.stg_client_events, models.stg_server_logs)
