"""User, product and date dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    dayofmonth,
    dayofweek,
    explode,
    month,
    sequence,
    when,
    year,
)

from revmatch.functions.classes import is_cart_add, is_completed, is_intent
from revmatch.functions.measures import (
    FUNNEL_COUNTS,
    PAYMENT_COUNTS,
    most_frequent_value,
    funnel_counts,
    payment_counts,
    sum_columns,
)
from revmatch.functions.money import coalesce_zero, divide_and_round, to_money, total
from revmatch.functions.times import day_of, is_weekend


def user_transaction_summary(payments: DataFrame) -> DataFrame:
    """Aggregate payments to one row per user.

    `total_revenue` sums completed payments only, and is null if there are none. `avg_tx_amount` is
    the mean of all attempts, including failed ones.
    """
    amount = to_money("amount")
    return payments.groupBy("user_id").agg(
        *payment_counts(),
        F.sum(when(is_completed(), amount)).alias("total_revenue"),
        divide_and_round(F.sum(amount), count("*")).alias("avg_tx_amount"),
        F.min("tx_timestamp").alias("first_tx_at"),
        F.max("tx_timestamp").alias("last_tx_at"),
    )


def users(events: DataFrame, transaction_summary: DataFrame) -> DataFrame:
    """Return one row per user in either feed. Missing counts and amounts default to 0."""
    stats_by_source = events.groupBy("user_id", "traffic_source").agg(
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        count("*").alias("total_events"),
        *funnel_counts(),
    )
    event_summary = stats_by_source.groupBy("user_id").agg(
        F.min("first_event_at").alias("first_event_at"),
        F.max("last_event_at").alias("last_event_at"),
        *sum_columns(["total_events", *FUNNEL_COUNTS]),
        most_frequent_value("traffic_source", "total_events").alias(
            "primary_traffic_source"
        ),
    )
    measures = [
        "total_events",
        *FUNNEL_COUNTS,
        *PAYMENT_COUNTS,
        "total_revenue",
        "avg_tx_amount",
    ]
    return (
        event_summary.join(transaction_summary, "user_id", "full")
        .withColumns({name: coalesce_zero(name) for name in measures})
        .withColumn("has_client_activity", col("total_events") > 0)
        .withColumn("has_server_activity", col("total_txns") > 0)
    )


def products(events: DataFrame) -> DataFrame:
    """Return one row per product referenced by any event.

    `cart_to_intent_rate` compares event counts, so it can exceed 1; it is null without cart adds.
    """
    intent_value = when(is_intent(), to_money("intent_value"))
    product_user_stats = (
        events.filter(col("product_id").isNotNull())
        .groupBy("product_id", "user_id")
        .agg(
            count_if(is_cart_add()).alias("carts"),
            count_if(is_intent()).alias("intents"),
            count(intent_value).alias("valued_intents"),
            F.sum(intent_value).alias("value"),
        )
    )
    mean_value = divide_and_round(F.sum("value"), F.sum("valued_intents"))
    return product_user_stats.groupBy("product_id").agg(
        F.sum("carts").alias("total_add_to_cart"),
        count_if(col("carts") > 0).alias("unique_users_carted"),
        F.sum("intents").alias("total_purchase_intents"),
        count_if(col("intents") > 0).alias("unique_users_intented"),
        total("value").alias("total_intent_value"),
        coalesce_zero(mean_value).alias("avg_intent_value"),
        divide_and_round(F.sum("intents"), F.sum("carts"), places=3).alias(
            "cart_to_intent_rate"
        ),
    )


def build_date_dimension(payments: DataFrame) -> DataFrame:
    """Return one row per date from the first payment to the last. Sunday is weekday 0."""
    payment_date = day_of("tx_timestamp")
    date_range = payments.agg(
        sequence(F.min(payment_date), F.max(payment_date)).alias("days")
    )
    day = col("date_day")
    return date_range.select(explode("days").alias("date_day")).select(
        day,
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day_of_month"),
        (dayofweek(day) - 1).alias("day_of_week_num"),
        date_format(day, "EEEE").alias("day_of_week_name"),
        date_format(day, "MMMM").alias("month_name"),
        is_weekend(day).alias("is_weekend"),
    )
