"""Top-k rankings of the payments and users to investigate. Ties are broken by ascending key."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from revmatch.functions import classes
from revmatch.functions.measures import stage_flags
from revmatch.functions.money import coalesce_zero, to_money, total
from revmatch.models.graph import Models
from revmatch.models.reconciliation import lookup_intents, reconcile
from revmatch.models.staging import user_activity
from revmatch.sources.scratch import materialize

ANOMALIES_FOR_AUDIT = 25
DEFAULT_TOP_K = 10


def reconcile_top_payments(models: Models, condition: Column, k: int) -> DataFrame:
    """Reconcile only the `k` largest payments that match `condition`.

    Amount and class depend only on the ledger. Applying the limit first leaves `k` ids to look up,
    so the event feed is scanned but never shuffled.
    """
    sorted_payments = models.stg_server_logs.filter(condition).orderBy(
        to_money("amount").desc(), "tx_id"
    )
    top_payments = materialize(sorted_payments.limit(k))
    return reconcile(
        top_payments,
        lookup_intents(models["client_events"], top_payments.select("ext_id")),
    )


def top_anomalies(reconciliation: DataFrame, k: int = ANOMALIES_FOR_AUDIT) -> DataFrame:
    """Return the `k` largest payments outside confirmed revenue, with null intent values as 0."""
    return _top_k_payments(reconciliation.filter(classes.is_anomaly()), k).select(
        "tx_id",
        "ext_id",
        "status",
        "server_amount",
        coalesce_zero("intent_value").alias("intent_value"),
        "amount_delta",
        "reconciliation_status",
        "report_date",
    )


def top_failed_intents(reconciliation: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the `k` largest failed payments that the client side may have counted as revenue."""
    return _top_k_payments(reconciliation.filter(classes.is_failed_intent()), k).select(
        "tx_id",
        "ext_id",
        "user_id",
        "status",
        "server_amount",
        "intent_value",
        "reconciliation_status",
        "report_date",
    )


def explain_discrepancy(
    classified_payments: DataFrame, discrepancy: Decimal, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `k` anomalous payments closest in amount to a reported discrepancy."""
    candidates = classified_payments.filter(classes.is_anomaly()).select(
        "tx_id",
        "user_id",
        "ext_id",
        "server_amount",
        "reconciliation_status",
        "report_date",
        F.abs(col("server_amount") - to_money(lit(discrepancy))).alias("distance"),
    )
    return candidates.orderBy("distance", "tx_id").limit(k)


def top_users(classified_payments: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` users by confirmed payment count (power users, shared or test accounts)."""
    confirmed_payments = classified_payments.filter(classes.is_confirmed())
    user_totals = confirmed_payments.groupBy("user_id").agg(
        count("*").alias("confirmed_txns"),
        F.sum("server_amount").alias("confirmed_revenue"),
    )
    return user_totals.orderBy(desc("confirmed_txns"), "user_id").limit(k)


def conversions_without_intent(
    events: DataFrame, payments: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` user-days by settled revenue with a conversion but no purchase intent."""
    user_days = (
        user_activity(events, payments)
        .groupBy("user_id", "activity_date")
        .agg(
            *stage_flags(),
            total("amount", classes.is_completed()).alias("server_revenue")
        )
    )
    without_intent = user_days.filter(
        col("had_conversion") & ~col("had_purchase_intent")
    )
    return without_intent.orderBy(
        desc("server_revenue"), "user_id", "activity_date"
    ).limit(k)


def _top_k_payments(payments: DataFrame, k: int) -> DataFrame:
    return payments.orderBy(desc("server_amount"), "tx_id").limit(k)
