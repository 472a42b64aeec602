"""Summary metrics for a pipeline run: row counts, revenue classes and anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, desc, lit

from revmatch.functions.measures import sum_columns
from revmatch.models.graph import Models
from revmatch.operators.joins import union_with_label
from revmatch.sources.feeds import FEEDS
from revmatch.vocabulary import DAY_TOTAL


def event_type_counts(events: DataFrame) -> DataFrame:
    """Count events by name, sorted by descending count."""
    counts = events.groupBy("event_name").agg(count("*").alias("events"))
    return counts.orderBy(desc("events"), "event_name")


def tx_status_counts(payments: DataFrame) -> DataFrame:
    """Count payments per status, sorted by status."""
    return (
        payments.groupBy("status").agg(count("*").alias("payments")).orderBy("status")
    )


def build_revenue_report(summary: DataFrame) -> DataFrame:
    """Sort the daily summary by date, with each day's total first and the null class last."""
    ordered = summary.orderBy("report_date", asc_nulls_last("reconciliation_status"))
    return ordered.withColumn("report_date", col("report_date").cast("string"))


def sum_by_revenue_class(summary: DataFrame) -> DataFrame:
    """Aggregate the daily summary by revenue class, excluding the daily total rows."""
    per_class = summary.filter(~col("reconciliation_status").eqNullSafe(DAY_TOTAL))
    return per_class.groupBy("reconciliation_status").agg(
        *sum_columns(["tx_count", "server_revenue", "client_declared_revenue"])
    )


def peak_daily_total(classified_payments: DataFrame) -> DataFrame:
    """Return the maximum daily ledger total for scaling charts, or 1 if there are no payments."""
    daily = classified_payments.groupBy("report_date").agg(
        F.sum("server_amount").alias("amount")
    )
    return daily.agg(coalesce(F.max("amount"), lit(1)).alias("peak_daily_total"))


def build_run_overview(models: Models, anomalies: DataFrame) -> DataFrame:
    """Union all summary metrics into one table of `section`, `label`, `row_count` and `amount`."""

    def count_rows_per_feed(prefix: str) -> DataFrame:
        row_count = count("*").alias("row_count")
        counts = {
            feed.name: models[prefix + feed.name].agg(row_count) for feed in FEEDS
        }
        return union_with_label("label", counts)

    summary = models.fct_revenue_summary
    payments = models.fct_reconciliation
    class_totals = sum_by_revenue_class(summary).select(
        "reconciliation_status", "tx_count", "server_revenue"
    )
    peak = peak_daily_total(payments).select(lit(DAY_TOTAL), "peak_daily_total")
    top_anomalies = anomalies.select("tx_id", lit(1), "server_amount")
    sections = {
        "source": count_rows_per_feed(""),
        "loaded": count_rows_per_feed("stg_"),
        "event_type": event_type_counts(models.stg_client_events).toDF(
            "label", "row_count"
        ),
        "tx_status": tx_status_counts(models.stg_server_logs).toDF(
            "label", "row_count"
        ),
        "class": class_totals.toDF("label", "row_count", "amount"),
        "peak_day": peak.toDF("label", "amount"),
        "anomaly": top_anomalies.toDF("label", "row_count", "amount"),
    }
    return union_with_label("section", sections)
