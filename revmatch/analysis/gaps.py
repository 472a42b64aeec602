"""Measure and break down the overcount and undercount in client-side revenue.

The client overcounts when it reports an intent whose payment failed. It undercounts when a payment
settles without a link. The two partly offset each other, so a grand total masks both.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from revmatch.functions.classes import is_confirmed, is_failed_intent, is_unattributed
from revmatch.functions.money import ratio, total
from revmatch.functions.times import day_of
from revmatch.models.reconciliation import revenue_measures
from revmatch.operators.joins import union_by_name

GAP_DIMENSIONS = {"user": "user_id", "day": "report_date", "product": "product_id"}


def status_totals(reconciliation: DataFrame) -> DataFrame:
    """Return full-period payment counts, ledger amounts and declared values per revenue class."""
    return reconciliation.groupBy("reconciliation_status").agg(*revenue_measures())


def net_impact(reconciliation: DataFrame) -> DataFrame:
    """Return a single row with the overcount, the undercount and their net difference."""
    return reconciliation.filter(is_failed_intent() | is_unattributed()).agg(
        *_gap_measures()
    )


def gap_by_dimension(
    reconciliation: DataFrame, dimensions: Mapping[str, str] = GAP_DIMENSIONS
) -> DataFrame:
    """Compute the `net_impact` measures per dimension value. `dimensions` maps names to columns."""
    dimension_cols = [
        col(column).cast("string").alias(name) for name, column in dimensions.items()
    ]
    measure_inputs = ["status", "ext_id", "server_amount", "intent_value"]
    unpivoted = reconciliation.select(*measure_inputs, *dimension_cols).unpivot(
        measure_inputs, list(dimensions), "dimension", "dimension_value"
    )
    return unpivoted.groupBy("dimension", "dimension_value").agg(*_gap_measures())


def user_ghost_revenue(reconciliation: DataFrame, user: str | None = None) -> DataFrame:
    """Sum confirmed, client-declared and unattributed revenue per payer, or only for `user`."""
    payments = (
        reconciliation
        if user is None
        else reconciliation.filter(col("user_id") == user)
    )
    return payments.groupBy("user_id").agg(
        total("server_amount", is_confirmed()).alias("server_confirmed"),
        total("intent_value").alias("client_declared"),
        total("server_amount", is_unattributed()).alias("ghost_revenue"),
    )


def daily_gap(intents: DataFrame, classified_payments: DataFrame) -> DataFrame:
    """Compare client-declared revenue by event date with settled revenue by payment date."""
    declared_values = intents.select(
        day_of("event_timestamp").alias("report_date"), "intent_value"
    )
    daily = (
        union_by_name([declared_values, classified_payments])
        .groupBy("report_date")
        .agg(
            total("intent_value").alias("client_intent_total"),
            total("server_amount", is_confirmed()).alias("attributed_revenue"),
            total("server_amount", is_unattributed()).alias("unattributed_revenue"),
        )
    )
    return daily.withColumn(
        "gap", col("client_intent_total") - col("attributed_revenue")
    )


def daily_concentration(intents: DataFrame) -> DataFrame:
    """Return each day's declared value and its share of the period total."""
    daily = intents.groupBy(day_of("event_timestamp").alias("activity_date")).agg(
        count("*").alias("intents"), total("intent_value").alias("intent_total")
    )
    # The unpartitioned window is safe because there is only one row per day.
    period_total = F.sum("intent_total").over(Window.partitionBy())
    return daily.withColumn("share", ratio("intent_total", period_total))


def _gap_measures() -> list[Column]:
    overcount = total("intent_value", is_failed_intent())
    undercount = total("server_amount", is_unattributed())
    return [
        overcount.alias("client_overcount"),
        undercount.alias("server_undercount"),
        (undercount - overcount).alias("net_server_surplus"),
    ]
