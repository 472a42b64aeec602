"""Build an auditor's input: the daily summary, the top anomalies and the logged decisions.

None of the three grows with data volume. The summary has a few rows per day, the anomalies are
limited to the top k and the decision log is maintained manually.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, row_number

from revmatch.analysis.overview import build_revenue_report
from revmatch.analysis.rankings import top_anomalies
from revmatch.audit.findings import filter_decisions_by_tags
from revmatch.audit.terms import DECISION_TAGS, Tags
from revmatch.functions.money import cast_decimals_to_double
from revmatch.models.graph import Models
from revmatch.operators.joins import union_with_label
from revmatch.session import run_concurrently
from revmatch.sources.scratch import materialize_all

BRIEFING_DOCUMENT = "briefing.json"

_TABLE_COLUMNS = (
    "section",
    "ordinal",
    "report_date",
    "label",
    "tx_id",
    "decision_id",
    "tx_count",
    "server_amount",
    "client_amount",
    "delta",
)


@dataclass(frozen=True)
class Briefing:
    """The revenue summary, top anomalies and decisions provided to an auditor."""

    summary: DataFrame
    anomalies: DataFrame
    decisions: DataFrame

    def as_document(self) -> str:
        """Serialize the briefing to a single JSON document."""
        sections = {
            "revenue_summary": build_revenue_report(self.summary),
            "top_anomalies": self.anomalies.orderBy(*_anomaly_order()),
            "decisions": self.decisions.orderBy("decision_id"),
        }
        collect_actions = [
            cast_decimals_to_double(df).collect for df in sections.values()
        ]
        section_rows = run_concurrently(self.summary.sparkSession, collect_actions)
        document = {
            name: [row.asDict() for row in rows]
            for name, rows in zip(sections, section_rows)
        }
        return json.dumps(document, indent=1, ensure_ascii=False, default=str)

    def as_table(self) -> DataFrame:
        """Union the briefing into a single DataFrame, with rows numbered within each `section`."""
        status_col = "reconciliation_status"
        summary = self.summary.select(
            _ordinal("report_date", asc_nulls_last(status_col)),
            "report_date",
            col(status_col).alias("label"),
            "tx_count",
            col("server_revenue").alias("server_amount"),
            col("client_declared_revenue").alias("client_amount"),
            col("revenue_delta").alias("delta"),
        )
        anomalies = self.anomalies.select(
            _ordinal(*_anomaly_order()),
            "report_date",
            col(status_col).alias("label"),
            "tx_id",
            "server_amount",
            col("intent_value").alias("client_amount"),
            col("amount_delta").alias("delta"),
        )
        decisions = self.decisions.select(
            _ordinal("decision_id"), col("title").alias("label"), "decision_id"
        )
        sections = {"summary": summary, "anomaly": anomalies, "decision": decisions}
        combined = union_with_label("section", sections).select(*_TABLE_COLUMNS)
        return combined.withColumn("report_date", col("report_date").cast("string"))


def prepare_briefing(models: Models, tags: Tags = DECISION_TAGS) -> Briefing:
    """Build a briefing from the marts, including the decisions that match any of `tags`."""
    sections = models.fct_revenue_summary, top_anomalies(models.fct_reconciliation)
    summary, anomalies = materialize_all(sections)
    return Briefing(
        summary, anomalies, filter_decisions_by_tags(models["decision_log"], tags)
    )


def _anomaly_order() -> list[Column]:
    return [desc("server_amount"), asc("tx_id")]


def _ordinal(*order_by: Column | str) -> Column:
    return row_number().over(Window.orderBy(*order_by)).alias("ordinal")
