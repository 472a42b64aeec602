"""Incremental jobs that keep a table consistent with its batch version under late data and corrections.

Each micro-batch computes its changes to the current intents and payments, and looks up only the
affected keys.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from revmatch.analysis.settlement import SETTLEMENT_WAIT, find_unsettled_intents
from revmatch.functions.classes import (
    is_completed,
    is_failed,
    is_linked,
    is_unattributed,
)
from revmatch.functions.measures import sum_columns
from revmatch.functions.money import total
from revmatch.models.reconciliation import with_revenue_delta
from revmatch.models.staging import (
    INTENT_COLUMNS,
    classify_payments,
    stage_intents,
    stage_payments,
)
from revmatch.operators.joins import union_by_name
from revmatch.session import run_concurrently
from revmatch.sources.feeds import CLIENT_EVENTS, SERVER_LOGS
from revmatch.sources.scratch import materialize
from revmatch.sources.store import TOMBSTONE_COLUMN, Transaction
from revmatch.streaming.journal import WEIGHT_COLUMN, Changelog, net
from revmatch.streaming.runner import Batch, StreamJob

DAILY_SUMMARY = "daily_summary"
OPEN_ALERTS = "open_alerts"
USER_TOTALS = "user_totals"

_SUMMARY_MEASURES = ("tx_count", "server_revenue", "client_declared_revenue")

_COLUMNS_BY_FEED = {
    CLIENT_EVENTS.name: [*INTENT_COLUMNS, "event_name"],
    SERVER_LOGS.name: SERVER_LOGS.columns,
}


def update_daily_summary(transaction: Transaction, batch: Batch) -> None:
    """Apply a batch's changes to the daily summary.

    Declared revenue is the sum over links of payment count times intent value. Its delta is the
    count changes times the old values, plus the value changes times the current counts. Payments
    are pre-aggregated per link, day and class, so correcting a hot-key intent costs no extra.
    """
    value_log = Changelog("summary_values", "event_id")
    link_log = Changelog("summary_links", "ext_id")
    group_keys = ["report_date", "reconciliation_status"]
    snapshot = transaction.committed()

    def track_payments() -> tuple[DataFrame, DataFrame]:
        payment_log = Changelog("summary_payments", "tx_id")
        columns = ["ext_id", *group_keys, "server_amount"]
        payment_changes = _update_payment_changelog(
            transaction, payment_log, batch, *columns
        )
        linked = net(
            payment_changes.filter(is_linked()).select(
                "ext_id", *group_keys, WEIGHT_COLUMN
            )
        )
        return payment_changes, link_log.record(transaction, linked)

    track_values = partial(
        _update_intent_changelog, transaction, value_log, batch, "intent_value"
    )
    (payment_changes, link_changes), value_changes = run_concurrently(
        snapshot.spark, [track_payments, track_values]
    )

    def compute_declared_revenue(
        link_counts: DataFrame, intent_values: DataFrame
    ) -> DataFrame:
        weighted_values = intent_values.select(
            "event_id", _weighted("intent_value").alias("worth")
        )
        joined = link_counts.join(weighted_values, col("ext_id") == col("event_id"))
        return joined.select(
            *group_keys, _weighted("worth").alias("client_declared_revenue")
        )

    server_measures = col(WEIGHT_COLUMN).alias("tx_count"), _weighted(
        "server_amount"
    ).alias("server_revenue")
    parts = [
        payment_changes.select(*group_keys, *server_measures),
        compute_declared_revenue(
            link_log.lookup(transaction, value_changes.select("event_id")),
            value_changes,
        ),
    ]
    if DAILY_SUMMARY in snapshot:
        old_values = value_log.lookup(snapshot, link_changes.select("ext_id"))
        parts += [
            compute_declared_revenue(link_changes, old_values),
            snapshot.read(DAILY_SUMMARY),
        ]
    measures = [total(name).alias(name) for name in _SUMMARY_MEASURES]
    summary = (
        union_by_name(parts)
        .groupBy(*group_keys)
        .agg(*measures)
        .filter(col("tx_count") > 0)
    )
    transaction.replace(DAILY_SUMMARY, with_revenue_delta(summary))


def update_alerts(transaction: Transaction, batch: Batch) -> None:
    """Insert, update or delete the alert for each intent affected by a batch.

    An alert is open from the intent's arrival until a payment completes within the settlement
    window; `overdue_alerts` selects those whose one-hour window has expired.
    """
    intent_log = Changelog("alert_intents", "event_id")
    link_log = Changelog("alert_links", "ext_id")

    def track_intents() -> DataFrame:
        columns = "user_id", "event_timestamp", "intent_value"
        return _update_intent_changelog(
            transaction, intent_log, batch, *columns
        ).select("event_id")

    def track_payments() -> DataFrame:
        payment_log = Changelog("alert_payments", "tx_id")
        columns = ["ext_id", "tx_timestamp", "status"]
        payment_changes = _update_payment_changelog(
            transaction, payment_log, batch, *columns
        )
        return link_log.record(transaction, payment_changes.filter(is_linked())).select(
            "ext_id"
        )

    event_ids, ext_ids = run_concurrently(
        transaction.spark, [track_intents, track_payments]
    )
    affected_ids = event_ids.union(ext_ids)
    alerts = find_unsettled_intents(
        *(net(log.lookup(transaction, affected_ids)) for log in (intent_log, link_log))
    )
    transaction.declare(OPEN_ALERTS, alerts, sorted_by="event_id")
    existing_ids = transaction.lookup(OPEN_ALERTS, "event_id", affected_ids).select(
        "event_id"
    )
    changes = alerts.withColumn(TOMBSTONE_COLUMN, lit(False)).join(
        existing_ids, "event_id", "full"
    )
    transaction.upsert(
        OPEN_ALERTS, changes.fillna({TOMBSTONE_COLUMN: True}), ["event_id"]
    )


def overdue_alerts(open_alerts: DataFrame, now: datetime) -> DataFrame:
    """Return the open alerts whose settlement window expired before `now`, a naive UTC datetime."""
    cutoff = lit((now - SETTLEMENT_WAIT).isoformat()).cast("timestamp_ntz")
    return open_alerts.filter(col("event_timestamp") < cutoff)


def update_user_totals(transaction: Transaction, batch: Batch) -> None:
    """Apply a batch's changes to each user's totals.

    A user's payment history is looked up only if a correction retracts their latest payment.
    """
    payment_log = Changelog("user_payments", "tx_id")
    timestamp_log = Changelog("user_payment_times", "user_id")
    columns = "user_id", "tx_timestamp", "status", "ext_id", "server_amount"
    changes = _update_payment_changelog(transaction, payment_log, batch, *columns)
    timestamp_changes = timestamp_log.record(
        transaction, net(changes.select("user_id", "tx_timestamp", WEIGHT_COLUMN))
    )

    amount = _weighted("server_amount")
    measures = {
        "total_txns": total(WEIGHT_COLUMN),
        "completed_txns": total(WEIGHT_COLUMN, is_completed()),
        "failed_txns": total(WEIGHT_COLUMN, is_failed()),
        "total_revenue": total(amount, is_completed()),
        "ghost_revenue": total(amount, is_unattributed()),
    }
    deltas = changes.groupBy("user_id").agg(
        *[measure.alias(name) for name, measure in measures.items()],
        F.max(when(col(WEIGHT_COLUMN) > 0, col("tx_timestamp"))).alias("last_tx_at"),
    )
    transaction.declare(USER_TOTALS, deltas, sorted_by="user_id")
    existing = transaction.lookup(USER_TOTALS, "user_id", changes.select("user_id"))
    retractions = timestamp_changes.filter(col(WEIGHT_COLUMN) < 0).toDF(
        "user_id", "last_tx_at", "lost"
    )
    existing = materialize(
        existing.join(retractions, ["user_id", "last_tx_at"], "left")
    )

    stale_users = existing.filter(isnotnull("lost")).select("user_id")
    remaining = net(timestamp_log.lookup(transaction, stale_users)).toDF(
        "user_id", "last_tx_at", WEIGHT_COLUMN
    )
    previous_totals = existing.withColumn(
        "last_tx_at", when(isnull("lost"), col("last_tx_at"))
    )
    totals = (
        union_by_name([deltas, previous_totals, remaining])
        .groupBy("user_id")
        .agg(*sum_columns(measures), F.max("last_tx_at").alias("last_tx_at"))
        .withColumn(TOMBSTONE_COLUMN, col("total_txns") == 0)
    )
    transaction.upsert(USER_TOTALS, totals, ["user_id"])


def _update_intent_changelog(
    transaction: Transaction, journal: Changelog, batch: Batch, *content: str
) -> DataFrame:
    """Record and return a batch's intent changes. Any event with the same id supersedes an intent."""
    events = batch[CLIENT_EVENTS.name]
    intents = stage_intents(events).select("event_id", *content)
    return journal.replace(transaction, events.select("event_id"), intents)


def _update_payment_changelog(
    transaction: Transaction, journal: Changelog, batch: Batch, *content: str
) -> DataFrame:
    """Record and return a batch's payment changes."""
    server_logs = batch[SERVER_LOGS.name]
    payments = classify_payments(stage_payments(server_logs)).select("tx_id", *content)
    return journal.replace(transaction, server_logs.select("tx_id"), payments)


def _weighted(column_name: str) -> Column:
    return col(column_name) * col(WEIGHT_COLUMN)


SUMMARY_JOB = StreamJob("daily_summary", _COLUMNS_BY_FEED, update_daily_summary)
ALERTS_JOB = StreamJob("alerts", _COLUMNS_BY_FEED, update_alerts)
USER_TOTALS_JOB = StreamJob(
    "user_totals", {SERVER_LOGS.name: SERVER_LOGS.columns}, update_user_totals
)
