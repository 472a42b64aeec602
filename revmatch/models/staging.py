"""Deduplicate events and payments to their latest versions and add basic derived columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from revmatch.functions.classes import is_intent, revenue_class
from revmatch.functions.money import to_money
from revmatch.functions.times import day_of
from revmatch.operators.dedup import dedup_latest
from revmatch.operators.joins import union_by_name
from revmatch.sources.feeds import CLIENT_EVENTS, SERVER_LOGS

INTENT_COLUMNS = (
    "event_id",
    "user_id",
    "event_timestamp",
    "intent_value",
    "product_id",
)


def stage_events(raw_events: DataFrame) -> DataFrame:
    """Return the latest version of each event, without load metadata columns."""
    return dedup_latest(raw_events, [CLIENT_EVENTS.key]).select(*CLIENT_EVENTS.columns)


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    """Return the latest version of each payment, without load metadata columns."""
    return dedup_latest(raw_payments, [SERVER_LOGS.key]).select(*SERVER_LOGS.columns)


def with_marketing_channel(df: DataFrame, traffic_sources: DataFrame) -> DataFrame:
    """Add `channel_type` and `is_paid`; both are null for sources missing from the lookup table."""
    joined = df.join(traffic_sources, "traffic_source", "left")
    return joined.select(*df.columns, "channel_type", "is_paid")


def enrich_events(
    events: DataFrame, event_types: DataFrame, traffic_sources: DataFrame
) -> DataFrame:
    """Add the funnel stage and the marketing channel to staged events."""
    joined = events.join(event_types, "event_name", "left")
    events_with_funnel = joined.select(*events.columns, "funnel_stage", "funnel_order")
    return with_marketing_channel(events_with_funnel, traffic_sources)


def purchase_intents(events: DataFrame) -> DataFrame:
    """Filter staged events to purchase intents, with values rounded to cents."""
    intents = events.filter(is_intent()).select(*INTENT_COLUMNS)
    return intents.withColumn("intent_value", to_money("intent_value"))


def stage_intents(raw_events: DataFrame) -> DataFrame:
    """Return deduplicated purchase intents directly from the raw feed."""
    return purchase_intents(
        dedup_latest(nullify_non_intent_fields(raw_events), [CLIENT_EVENTS.key])
    )


def nullify_non_intent_fields(raw_events: DataFrame) -> DataFrame:
    """Null out every column except the key and `load_id` on non-intent rows.

    These rows cannot be dropped before deduplication, because any of them may supersede an intent.
    They make up most of the feed, so nulling their payload reduces the shuffle size.
    """
    payload_cols = set(raw_events.columns) - {CLIENT_EVENTS.key, "load_id"}
    return raw_events.withColumns(
        {name: when(is_intent(), col(name)) for name in payload_cols}
    )


def classify_payments(payments: DataFrame) -> DataFrame:
    """Add the ledger-derived columns: amount rounded to cents, revenue class and report date."""
    derived_cols = {
        "server_amount": to_money("amount"),
        "reconciliation_status": revenue_class(),
        "report_date": day_of("tx_timestamp"),
    }
    return payments.withColumns(derived_cols).drop("amount")


def user_activity(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Union both staged feeds, deriving `activity_date` from each row's own timestamp.

    Aggregating this union avoids a full outer join of two aggregates. Columns that exist only in
    the other feed are null.
    """
    combined = union_by_name(
        [events, payments.withColumn("amount", to_money("amount"))]
    )
    activity_date = coalesce(day_of("event_timestamp"), day_of("tx_timestamp"))
    return combined.withColumn("activity_date", activity_date)
