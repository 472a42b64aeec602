"""Daily funnel metrics per user, across both feeds.

Each user-day needs two modes and two distinct counts. Computing those directly would load a hot
key, such as a shared account's whole day, into one task's memory. Instead, each row is exploded
into (kind, value) facts, such as a traffic source or a carted product, which are pre-aggregated.
Every journey column is then a simple aggregate over the user-day's fact totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from revmatch.functions.classes import is_cart_add, is_intent, is_page_view
from revmatch.functions.measures import most_frequent_value
from revmatch.functions.money import to_money, total
from revmatch.models.staging import user_activity
from revmatch.vocabulary import COMPLETED, FAILED

# Fact kinds. In order, `value` holds: source, channel, product id, product id, payment status.
_SOURCE, _CHANNEL, _CARTED, _INTENDED, _PAYMENT = range(5)


def user_journey(events_with_channel: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per user and day with at least one event or payment.

    `server_revenue` sums completed payments only. The four `had_` flags are independent and ignore
    event order. Each feed uses its own timestamp, so a purchase across midnight spans two rows.
    """
    daily_facts = _aggregate_daily_facts(user_activity(events_with_channel, payments))
    kind, value = col("kind"), col("value")
    is_completed = (kind == _PAYMENT) & (value == COMPLETED)
    is_failed = (kind == _PAYMENT) & (value == FAILED)
    journey = daily_facts.groupBy("user_id", "activity_date").agg(
        total("page_views", kind == _SOURCE).alias("page_views"),
        total("rows", kind == _CARTED).alias("add_to_cart_count"),
        count(when(kind == _CARTED, value)).alias("unique_products_carted"),
        total("rows", kind == _INTENDED).alias("purchase_intent_count"),
        count(when(kind == _INTENDED, value)).alias("unique_products_intented"),
        total("money", kind == _INTENDED).alias("total_intent_value"),
        most_frequent_value("value", "rows", kind == _SOURCE).alias(
            "primary_traffic_source"
        ),
        most_frequent_value("value", "rows", kind == _CHANNEL).alias(
            "primary_channel_type"
        ),
        coalesce(bool_or("is_paid"), lit(False)).alias("any_paid_session"),
        total("rows", kind == _PAYMENT).alias("total_txns"),
        total("rows", is_completed).alias("completed_txns"),
        total("rows", is_failed).alias("failed_txns"),
        total("money", is_completed).alias("server_revenue"),
    )
    return journey.withColumns(
        {
            "had_page_view": col("page_views") > 0,
            "had_add_to_cart": col("add_to_cart_count") > 0,
            "had_purchase_intent": col("purchase_intent_count") > 0,
            "had_conversion": col("completed_txns") > 0,
        }
    )


def _aggregate_daily_facts(activity: DataFrame) -> DataFrame:
    """Aggregate activity to one row per user, day, fact kind and value."""
    action_kind = (
        when(is_cart_add(), _CARTED)
        .when(is_intent(), _INTENDED)
        .when(col("tx_id").isNotNull(), _PAYMENT)
    )
    # Rows with no action emit a source fact even when the source is null, so they are not dropped.
    source_kind = when(
        action_kind.isNull() | col("traffic_source").isNotNull(), _SOURCE
    )
    channel_kind = when(col("channel_type").isNotNull(), _CHANNEL)

    kind = col("kind")
    value = (
        when(kind == _SOURCE, col("traffic_source"))
        .when(kind == _CHANNEL, col("channel_type"))
        .when(kind == _PAYMENT, col("status"))
        .otherwise(col("product_id"))
    )
    amount = when(kind == _INTENDED, to_money("intent_value")).otherwise(col("amount"))
    return (
        activity.withColumn(
            "kind", explode(array(action_kind, source_kind, channel_kind))
        )
        .filter(kind.isNotNull())
        .groupBy("user_id", "activity_date", "kind", value.alias("value"))
        .agg(
            count("*").alias("rows"),
            count_if(is_page_view()).alias("page_views"),
            F.sum(amount).alias("money"),
            bool_or("is_paid").alias("is_paid"),
        )
    )
