"""Query entry points, each of which runs one analysis on the raw tables in a data directory."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from revmatch.analysis import (
    channels,
    cohorts,
    drilldown,
    gaps,
    history,
    lost_links,
    overview,
    rankings,
    retries,
    settlement,
    sketches,
    users,
)
from revmatch.functions.classes import is_anomaly, is_failed_intent
from revmatch.functions.money import cast_decimals_to_double
from revmatch.models.graph import Models
from revmatch.sources.store import open_store
from revmatch.sources.tables import read_table


def status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full-period payment counts, ledger amounts and declared values per revenue class."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(gaps.status_totals(models.fct_reconciliation))


def net_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the client overcount from failed payments with the undercount from unlinked ones."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(gaps.net_impact(models.fct_reconciliation))


def gap_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overcount and undercount per user, per day and per product."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(gaps.gap_by_dimension(models.fct_reconciliation))


def user_ghost_revenue(
    spark: SparkSession, data_dir: str, user: str | None = None
) -> DataFrame:
    """Sum confirmed, client-declared and unattributed revenue per payer, or only for `user`."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        gaps.user_ghost_revenue(models.fct_reconciliation, user)
    )


def daily_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily dashboard revenue with attributed and unattributed settled revenue."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        gaps.daily_gap(models.intents, models.classified_payments)
    )


def daily_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's share of total declared value, to show which days to investigate first."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(gaps.daily_concentration(models.intents))


def top_anomalies(
    spark: SparkSession, data_dir: str, k: int = rankings.ANOMALIES_FOR_AUDIT
) -> DataFrame:
    """Return the `k` largest payments that are not confirmed revenue."""
    top_payments = rankings.reconcile_top_payments(
        Models.from_folder(spark, data_dir), is_anomaly(), k
    )
    return cast_decimals_to_double(rankings.top_anomalies(top_payments, k))


def top_failed_intents(
    spark: SparkSession, data_dir: str, k: int = rankings.DEFAULT_TOP_K
) -> DataFrame:
    """Return the `k` largest failed payments that a client dashboard may report as revenue."""
    top_payments = rankings.reconcile_top_payments(
        Models.from_folder(spark, data_dir), is_failed_intent(), k
    )
    return cast_decimals_to_double(rankings.top_failed_intents(top_payments, k))


def explain_discrepancy(
    spark: SparkSession, data_dir: str, gap: Decimal = Decimal("200.00")
) -> DataFrame:
    """Return the ten anomalous payments whose amounts are closest to a reported gap."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        rankings.explain_discrepancy(models.classified_payments, gap)
    )


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most confirmed payments."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(rankings.top_users(models.classified_payments))


def conversions_without_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-revenue user-days that have no purchase intent."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        rankings.conversions_without_intent(
            models.stg_client_events, models.stg_server_logs
        )
    )


def intent_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each intent with its paid amount, so dashboards can report settled revenue."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        settlement.intent_settlement(models.intents, models.stg_server_logs)
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the full daily difference between dashboard and ledger revenue by cause."""
    models = Models.from_folder(spark, data_dir)
    bridge = settlement.build_revenue_bridge(models.intents, models.classified_payments)
    return cast_decimals_to_double(bridge)


def gap_drilldown(
    spark: SparkSession,
    data_dir: str,
    ids: Sequence[str] | None = None,
    user: str | None = None,
    gap: Decimal | None = None,
) -> DataFrame:
    """Return the intents and payments that contribute to each user's daily gap, with causes."""
    models = Models.from_folder(spark, data_dir).computed("classified_payments")
    items = drilldown.gap_drilldown(models.intents, models.classified_payments)
    return cast_decimals_to_double(drilldown.filter_items(items, ids, user, gap))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ledger-based and client-declared lifetime value for weekly cohorts."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        cohorts.compute_cohort_lifetime_value(
            models.stg_client_events, models.stg_server_logs
        )
    )


def failed_payment_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each linked failed payment by whether the sale was recovered or lost."""
    models = Models.from_folder(spark, data_dir).computed("fct_reconciliation")
    return cast_decimals_to_double(
        retries.classify_failed_payments(models.fct_reconciliation)
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed payments for already-paid purchases, so they can be refunded."""
    models = Models.from_folder(spark, data_dir).computed("fct_reconciliation")
    return cast_decimals_to_double(
        retries.find_double_charges(models.fct_reconciliation)
    )


def calendar_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily settled revenue with a rolling 7-day sum and weekly change."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(history.calendar_revenue(models.classified_payments))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving rows and corrections changed daily settled revenue across loads."""
    raw_payments = read_table(spark, data_dir, "server_logs")
    return cast_decimals_to_double(history.compute_revenue_restatements(raw_payments))


def ledger_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment update from a later load, with its effect on settled revenue."""
    raw_payments = read_table(spark, data_dir, "server_logs")
    return cast_decimals_to_double(history.ledger_corrections(raw_payments))


def attribution_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive runs of linked and unlinked payments in id order."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        lost_links.find_attribution_runs(models.classified_payments)
    )


def attribution_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which nearly all payments are unlinked, with their unattributed revenue."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        lost_links.detect_attribution_outages(
            models.stg_client_events, models.classified_payments
        )
    )


def recover_lost_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unlinked payment to an unreferenced intent by user, amount and time."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        lost_links.recover_lost_links(models.intents, models.classified_payments)
    )


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user-days that reach each funnel stage, per marketing channel."""
    models = Models.from_folder(spark, data_dir)
    return channels.funnel_dropoff(models.events_with_channel, models.stg_server_logs)


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute all settled revenue to each payer's last-touch traffic source."""
    models = Models.from_folder(spark, data_dir)
    attributed = channels.channel_revenue(
        models.stg_client_events,
        models.classified_payments,
        models["dim_traffic_sources"],
    )
    return cast_decimals_to_double(attributed)


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of conversions that would be lost by removing each channel."""
    models = Models.from_folder(spark, data_dir)
    transitions = channels.count_channel_transitions(
        models.events_with_channel, models.classified_payments
    )
    return channels.compute_channel_removal_effect(transitions)


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return browsing sessions with their funnel counts and settled revenue."""
    models = Models.from_folder(spark, data_dir)
    sessions = users.session_funnel(models.stg_client_events, models.stg_server_logs)
    return cast_decimals_to_double(sessions)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user ids where one pays for another's intent, and return revenue per cluster."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        users.identity_clusters(models.intents, models.stg_server_logs)
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Estimate daily and weekly active users, writing the daily sketches to `destination`."""
    models = Models.from_folder(spark, data_dir)
    daily_sketches = sketches.daily_user_sketches(
        models.stg_client_events, models.stg_server_logs
    )
    with open_store(spark, destination).transaction() as transaction:
        stored_sketches = transaction.replace("daily_user_sketches", daily_sketches)
    return sketches.estimate_weekly_active_users(stored_sketches)


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per product, as a cheaper alternative to the product dimension."""
    return sketches.estimate_product_reach(
        Models.from_folder(spark, data_dir).stg_client_events
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of intent-to-payment lag, for choosing a streaming time bound."""
    return sketches.estimate_lag_quantiles(
        Models.from_folder(spark, data_dir).fct_reconciliation
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users that account for at least 0.5% of the raw event feed."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "client_events"))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events by name, sorted by descending count."""
    return overview.event_type_counts(
        Models.from_folder(spark, data_dir).stg_client_events
    )


def tx_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated payments per status."""
    return overview.tx_status_counts(
        Models.from_folder(spark, data_dir).stg_server_logs
    )


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue summary sorted for display, with the date cast to a string."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        overview.build_revenue_report(models.fct_revenue_summary)
    )


def peak_daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum daily ledger total."""
    models = Models.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        overview.peak_daily_total(models.classified_payments)
    )
