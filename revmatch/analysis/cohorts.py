"""Lifetime value (LTV) of weekly user cohorts, from both the ledger and the client feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, first

from revmatch.functions.classes import is_completed, is_intent, is_unattributed
from revmatch.functions.measures import sum_columns
from revmatch.functions.money import ratio, to_money, total
from revmatch.functions.times import week_of
from revmatch.models.staging import user_activity


def compute_cohort_lifetime_value(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute user counts, revenue and cumulative revenue per user by cohort and activity week.

    A user's cohort is the week of their first event or payment of any kind. `ledger_ltv` uses
    settled revenue and `client_ltv` uses declared revenue, paid or not. Rows are pre-aggregated to
    one per user and week, so the number of weeks bounds the partition size of both windows.
    """
    revenue_aggs = {
        "settled_revenue": total("amount", is_completed()),
        "ghost_revenue": total("amount", is_unattributed()),
        "declared_revenue": total(to_money("intent_value"), is_intent()),
    }
    weekly = (
        user_activity(events, payments)
        .groupBy("user_id", week_of("activity_date").alias("activity_week"))
        .agg(
            bool_or(is_completed()).alias("paid"),
            *[agg_expr.alias(name) for name, agg_expr in revenue_aggs.items()],
        )
        .withColumn(
            "cohort_week", F.min("activity_week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", "activity_week")
        .agg(
            count("*").alias("active_users"),
            count_if("paid").alias("paying_users"),
            *sum_columns(revenue_aggs),
        )
    )
    cumulative_window = Window.partitionBy("cohort_week").orderBy("activity_week")
    # Every user is active in their cohort's first week, so that week's count is the cohort size.
    cohort_size = first("active_users").over(cumulative_window)
    return weekly.select(
        "cohort_week",
        "activity_week",
        cohort_size.alias("cohort_users"),
        "active_users",
        "paying_users",
        *revenue_aggs,
        ratio(F.sum("settled_revenue").over(cumulative_window), cohort_size).alias(
            "ledger_ltv"
        ),
        ratio(F.sum("declared_revenue").over(cumulative_window), cohort_size).alias(
            "client_ltv"
        ),
    )
