"""User sessionization and identity resolution."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from revmatch.functions.classes import (
    is_cart_add,
    is_completed,
    is_confirmed,
    is_intent,
    is_page_view,
)
from revmatch.functions.measures import sum_columns
from revmatch.functions.money import coalesce_zero, to_money, total
from revmatch.functions.times import MINUTE, slot_of
from revmatch.models.reconciliation import reconcile
from revmatch.operators.components import connected_components
from revmatch.operators.joins import left_join_unique, union_by_name
from revmatch.operators.timeline import with_session_start
from revmatch.sources.scratch import materialize

SESSION_GAP = 30 * MINUTE

# Events are pre-aggregated by time slot before sessionization, so a task's rows per user are bounded
# by the time range rather than by event volume: six weeks have about 4,000 slots.
_SLOT_WIDTH = 15 * MINUTE

_EVENT_COUNTS = ("events", "page_views", "cart_adds", "intents")


def session_funnel(
    events: DataFrame, payments: DataFrame, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return funnel metrics per user session, splitting on inactivity longer than `session_gap`.

    `intents_without_view` counts intents before the session's first page view, a sign of lost
    beacons or scripted checkouts. `settled_revenue` is the amount paid for the session's intents.
    """
    # Cap the slot width at the session gap so that a slot never spans two sessions.
    partial_aggs = materialize(
        preaggregate_by_slot(events, payments, min(_SLOT_WIDTH, session_gap))
    )
    slots = with_session_start(_slot_totals(partial_aggs), "user_id", session_gap)
    preceding_slots_window = (
        Window.partitionBy("user_id", "session_start")
        .orderBy("first_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots.withColumn(
            "earlier_views",
            coalesce_zero(F.sum("page_views").over(preceding_slots_window)),
        )
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            *sum_columns(_EVENT_COUNTS),
            total("unprompted", col("earlier_views") == 0).alias(
                "intents_without_view"
            ),
            total("settled").alias("settled_revenue"),
        )
    )


def identity_clusters(intents: DataFrame, payments: DataFrame) -> DataFrame:
    """Cluster user ids into connected components, linking two ids if one paid for the other's intent.

    Returns one row per linked id, with its cluster's minimum id, size and settled revenue.
    """
    reconciliation = reconcile(payments, intents, with_intent_user=True)
    components = connected_components(
        reconciliation.select("user_id", "intent_user_id")
    )
    total_spent = F.sum(to_money("amount")).alias("spent")
    user_spend = payments.filter(is_completed()).groupBy("user_id").agg(total_spent)
    members = materialize(
        components.toDF("user_id", "component").join(user_spend, "user_id", "left")
    )
    clusters = members.groupBy(col("component").alias("cluster")).agg(
        F.min("user_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        total("spent").alias("cluster_revenue"),
    )
    clustered_users = left_join_unique(
        members, "component", clusters, "cluster", "user_id"
    )
    return clustered_users.select(
        "user_id", "cluster_id", "cluster_size", "cluster_revenue"
    )


def preaggregate_by_slot(
    events: DataFrame, payments: DataFrame, slot_width: timedelta = _SLOT_WIDTH
) -> DataFrame:
    """Aggregate events by user and time slot, also grouping intents by timestamp (`intended_at`)."""
    settled_amounts = (
        payments.filter(is_confirmed())
        .groupBy(col("ext_id").alias("event_id"))
        .agg(F.sum(to_money("amount")).alias("settled"))
    )
    event_ts = col("event_timestamp")
    slot = slot_of("event_timestamp", slot_width)
    return (
        events.join(settled_amounts, "event_id", "left")
        .groupBy(
            "user_id",
            slot.alias("slot"),
            when(is_intent(), event_ts).alias("intended_at"),
        )
        .agg(
            F.min(event_ts).alias("first_at"),
            F.max(event_ts).alias("last_at"),
            F.min(when(is_page_view(), event_ts)).alias("viewed_at"),
            count("*").alias("events"),
            count_if(is_page_view()).alias("page_views"),
            count_if(is_cart_add()).alias("cart_adds"),
            count_if(is_intent()).alias("intents"),
            total("settled", is_intent()).alias("settled"),
        )
    )


def _slot_totals(partial_aggs: DataFrame) -> DataFrame:
    """Roll up to one row per user and slot; `unprompted` counts intents before its first page view."""
    keyed_aggs = partial_aggs.withColumn("cell", struct("user_id", "slot"))
    has_intents = col("intended_at").isNotNull()
    first_views = keyed_aggs.filter(col("viewed_at").isNotNull()).select(
        col("cell").alias("viewed_cell"), col("viewed_at").alias("first_view")
    )
    intents = left_join_unique(
        keyed_aggs.filter(has_intents), "cell", first_views, "viewed_cell"
    )
    intents_before_view = when(col("intended_at") >= col("first_view"), 0).otherwise(
        col("intents")
    )
    return (
        union_by_name([intents, keyed_aggs.filter(~has_intents)])
        .withColumn("unprompted", intents_before_view)
        .groupBy("user_id", "slot")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sum_columns([*_EVENT_COUNTS, "unprompted", "settled"]),
        )
    )
