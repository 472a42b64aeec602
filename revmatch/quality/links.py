"""Integrity and coverage metrics for the links between payments and client events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, count_if, lit

from revmatch.functions.classes import is_linked
from revmatch.functions.money import ratio, total
from revmatch.functions.times import MINUTE
from revmatch.quality.checks import precedes_intent


def link_integrity(reconciliation: DataFrame) -> DataFrame:
    """Summarize in one row how consistent matched payments are with their intents.

    Requires the `intent_user_id` column.
    """
    per_intent = (
        reconciliation.filter(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            count("*").alias("pairs"),
            count_if(col("server_amount") == col("intent_value")).alias("same_amount"),
            count_if(precedes_intent()).alias("early"),
            count_if(col("user_id") != col("intent_user_id")).alias("other_user"),
            F.min("lag_minutes").alias("min_lag"),
            F.max("lag_minutes").alias("max_lag"),
        )
    )
    return per_intent.agg(
        total("pairs").alias("matched_pairs"),
        total("same_amount").alias("exact_amount_matches"),
        total("early").alias("causality_violations"),
        total("other_user").alias("user_mismatches"),
        count_if(col("pairs") > 1).alias("shared_intents"),
        F.min("min_lag").alias("min_lag_minutes"),
        F.max("max_lag").alias("max_lag_minutes"),
    )


def detect_clock_skew(reconciliation: DataFrame) -> DataFrame:
    """Estimate clock skew for client users with causality violations. Requires `intent_user_id`.

    A payment cannot precede its intent, so `minutes_ahead`, the largest observed skew in whole
    minutes, is a lower bound on how far ahead the user's clock was. An `early_share` near 1 over
    many pairs suggests a misconfigured clock rather than an incorrect link.
    """
    max_skew = F.max(col("client_timestamp") - col("tx_timestamp"))
    per_user = (
        reconciliation.filter(col("event_id").isNotNull())
        .groupBy(col("intent_user_id").alias("user_id"))
        .agg(
            count("*").alias("matched_pairs"),
            count_if(precedes_intent()).alias("early_pairs"),
            call_function("div", max_skew, lit(MINUTE)).alias("minutes_ahead"),
        )
    )
    affected_users = per_user.filter(col("early_pairs") > 0)
    return affected_users.withColumn(
        "early_share", ratio("early_pairs", "matched_pairs")
    )


def link_coverage(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Count events with and without a referencing payment, per event type."""
    ref_counts = (
        payments.filter(is_linked()).groupBy(col("ext_id").alias("event_id")).count()
    )
    return (
        events.join(ref_counts, "event_id", "left")
        .groupBy("event_name")
        .agg(
            count("*").alias("events"),
            count("count").alias("referenced_events"),
            count_if(col("count").isNull()).alias("unreferenced_events"),
            total("count").alias("referring_payments"),
        )
    )
