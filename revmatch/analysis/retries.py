"""Analyze purchase intents with multiple payments: retries after a failure, and double charges.

An intent's payments are ordered by timestamp and then by id. Each is compared with a per-intent
aggregate rather than pairwise, so this scales to any number of payments per intent. Both public
functions scan the reconciliation twice, so pass the materialized mart.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from revmatch.functions.classes import is_completed, is_failed_intent
from revmatch.functions.times import minutes_between
from revmatch.operators.joins import left_join_unique


def classify_failed_payments(reconciliation: DataFrame) -> DataFrame:
    """Classify each `intent_but_failed` payment by the outcome of its purchase.

    The class covers four cases, of which only the last is a lost sale:
    `already_paid` (preceded by a completed payment), `paid_on_retry` (followed by one),
    `retried` (retried without success so far) and `abandoned` (the last attempt).
    A payment that matches no intent is a `dangling_link`, and its purchase outcome is unknown.
    """
    cause = (
        when(col("event_id").isNull(), "dangling_link")
        .when(col("settling") < _attempt(), "already_paid")
        .when(col("settling").isNotNull(), "paid_on_retry")
        .when(col("last_attempt") > _attempt(), "retried")
        .otherwise("abandoned")
    )
    return _with_attempts(reconciliation, is_failed_intent()).select(
        "tx_id",
        "event_id",
        "report_date",
        "server_amount",
        "intent_value",
        cause.alias("cause"),
    )


def find_double_charges(reconciliation: DataFrame) -> DataFrame:
    """Return completed payments for already settled intents, which are candidates for a refund."""
    return (
        _with_attempts(reconciliation, is_completed())
        .filter(col("tx_id") != col("settling.tx_id"))
        .select(
            "tx_id",
            "event_id",
            "user_id",
            "server_amount",
            col("settling.tx_id").alias("first_tx_id"),
            minutes_between("settling.tx_timestamp", "tx_timestamp").alias(
                "minutes_later"
            ),
        )
    )


def _attempt() -> Column:
    return struct("tx_timestamp", "tx_id")


def _with_attempts(reconciliation: DataFrame, condition: Column) -> DataFrame:
    """Filter payments by `condition` and add their intent's `settling` payment and `last_attempt`."""
    matched = reconciliation.filter(col("event_id").isNotNull())
    intent_attempts = matched.groupBy(col("event_id").alias("intent_id")).agg(
        F.min(when(is_completed(), _attempt())).alias("settling"),
        F.max(_attempt()).alias("last_attempt"),
    )
    return left_join_unique(
        reconciliation.filter(condition),
        "event_id",
        intent_attempts,
        "intent_id",
        "tx_id",
    )
