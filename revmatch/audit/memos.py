"""Render memos directly from metrics computed in Spark, without a language model."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    desc,
    element_at,
    format_string,
    lit,
    when,
)

from revmatch.analysis.settlement import build_revenue_bridge
from revmatch.audit.findings import CATEGORIES, detect_findings
from revmatch.audit.terms import CONFIRMED, RETRACTED
from revmatch.functions.money import cast_decimals_to_double
from revmatch.models.graph import Models

# Maps each revenue bridge step to the sign of its effect on revenue and its description.
_CAUSES = {
    "unsettled": (-1, "Checkouts that no payment completed"),
    "price_drift": (1, "Payments that differ from the declared price"),
    "repeat_charges": (1, "Further charges for a checkout that was already paid"),
    "broken_links": (1, "Payments whose link names no checkout"),
    "unattributed": (1, "Payments without a link"),
}

_TITLES = {
    "overcount": "Failed payments are booked as sales",
    "attribution_gap": "Settled payments carry no link to a checkout",
    "undercount": "The missed payments, net of the overcount",
    "semantic_drift": "Users pay on days without a purchase intent",
    "causality_violation": "Payments are timed before their intent",
}


def render_bridge_memo(models: Models, anomalies: DataFrame) -> str:
    """Render a memo reconciling dashboard and ledger revenue. Collects only one row per day."""
    days = sorted(
        build_revenue_bridge(models.intents, models.classified_payments).collect()
    )
    if not days:
        return "There is no checkout and no completed payment, so there is nothing to reconcile."
    dashboard_total = sum(day.dashboard_revenue for day in days)
    ledger_total = sum(day.ledger_revenue for day in days)
    paragraphs = [
        f"From {days[0].report_date} to {days[-1].report_date}, client dashboards show "
        f"{_format_usd(dashboard_total)} and the ledger settled {_format_usd(ledger_total)}, "
        f"a difference of {_format_usd(ledger_total - dashboard_total)}."
    ]
    for step, (sign, cause) in _CAUSES.items():
        peak_day = max(days, key=lambda day: abs(day[step]))
        if peak_day[step]:
            paragraphs.append(
                f"{cause} account for {_format_usd(sign * sum(day[step] for day in days))}, "
                f"most of all on {peak_day.report_date} ({_format_usd(sign * peak_day[step])})."
            )
    if top_anomaly := anomalies.orderBy(desc("server_amount"), "tx_id").first():
        paragraphs.append(
            f"Look first at {top_anomaly.tx_id} of {top_anomaly.report_date}: "
            f"{_format_usd(top_anomaly.server_amount)}, {top_anomaly.reconciliation_status}."
        )
    return "\n\n".join(paragraphs)


def evaluate_standard_findings(models: Models) -> DataFrame:
    """Evaluate the five standard findings: confirmed if any case exists, otherwise retracted."""
    finding_no = array_position(lit(list(CATEGORIES)), col("category")).cast("int")
    has_cases = col("affected_count") > 0
    return cast_decimals_to_double(
        detect_findings(models.fct_reconciliation, models.intents)
    ).select(
        finding_no.alias("finding_no"),
        concat(lit("F"), finding_no).alias("id"),
        element_at(lit([_TITLES[name] for name in CATEGORIES]), finding_no).alias(
            "title"
        ),
        "category",
        when(has_cases, CONFIRMED).otherwise(RETRACTED).alias("status"),
        format_string("Cases: %,d.", "affected_count").alias("explanation"),
        col("impact_usd").alias("final_impact_usd"),
        has_cases.alias("in_memo"),
    )


def render_findings_memo(findings: DataFrame) -> str:
    """Render one paragraph per confirmed finding from `evaluate_standard_findings`."""
    paragraphs = [
        f"{finding.title}. {finding.explanation} Impact: {_format_usd(finding.final_impact_usd)}."
        for finding in sorted(findings.filter("in_memo").collect())
    ]
    if len(paragraphs) > 1:
        paragraphs.append("These impacts overlap, so they must not be added up.")
    return "\n\n".join(paragraphs) or "The audit confirmed no finding."


def _format_usd(amount: Decimal | float) -> str:
    return f"{'-' if amount < 0 else ''}${abs(amount):,.2f}"
