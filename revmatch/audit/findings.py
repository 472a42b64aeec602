"""Compute rule-based metrics per finding category, and validate reported findings against them."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from revmatch.audit.terms import (
    CONFIRMED,
    DECISION_TAGS,
    RETRACTED,
    REVISED,
    UNVERIFIED,
    Tags,
)
from revmatch.functions.classes import is_completed, is_failed_intent, is_unattributed
from revmatch.functions.money import MONEY, ONE_CENT, coalesce_zero, total
from revmatch.functions.times import day_of
from revmatch.operators.joins import left_join_unique, anti_join_keys, union_by_name
from revmatch.quality.checks import precedes_intent

CATEGORIES = (
    "overcount",
    "attribution_gap",
    "undercount",
    "semantic_drift",
    "causality_violation",
)

# Matches a payment id in free text, unless it is part of a longer word.
_TX_ID_PATTERN = r"(?<![A-Za-z0-9_])(tx_[0-9]+)(?![A-Za-z0-9_])"


def detect_findings(reconciliation: DataFrame, intents: DataFrame) -> DataFrame:
    """Return one row per category with the affected count and the dollar impact.

    * `overcount`: linked payments that failed, at their declared value.
    * `attribution_gap`: completed payments without a link.
    * `undercount`: both of the above; the impact is the attribution gap minus the overcount.
    * `semantic_drift`: user-days with a completed payment but no purchase intent.
    * `causality_violation`: payments that precede their intent; the impact is always zero.

    The impacts overlap, so they must not be summed.
    """
    return _compute_category_metrics(
        _aggregate_by_user_day(reconciliation, intents).groupBy()
    )


def judge_findings(
    findings: DataFrame, reconciliation: DataFrame, intents: DataFrame
) -> DataFrame:
    """Confirm, revise or retract each finding using the metrics for its category, user and day.

    A null user or day means all users or all days. Every scope is aggregated in a single cube, so
    the cost does not depend on how many findings share a scope.
    """
    scope_cube = _aggregate_by_user_day(reconciliation, intents).cube(
        "user_id", "report_date"
    )
    metrics = (
        _compute_category_metrics(scope_cube)
        .filter(col("affected_count") > 0)
        .alias("measured")
    )
    join_conditions = [
        col(f"filed.{name}").eqNullSafe(col(f"measured.{name}"))
        for name in ("category", "user_id", "report_date")
    ]
    is_known_category = col("filed.category").isin(*CATEGORIES)
    joined = findings.alias("filed").join(metrics, join_conditions, "left")
    comparison = joined.select(
        "finding_id",
        "filed.category",
        coalesce_zero("estimated_impact_usd").alias("claimed_impact_usd"),
        when(is_known_category, coalesce_zero("affected_count")).alias(
            "affected_count"
        ),
        when(is_known_category, coalesce_zero("impact_usd")).alias(
            "measured_impact_usd"
        ),
    )
    # A claimed impact that overflows MONEY is reported unchanged and fails the one-cent tolerance.
    claimed_decimal = col("claimed_impact_usd").try_cast(MONEY)
    claimed_impact = coalesce(claimed_decimal.cast("double"), "claimed_impact_usd")
    abs_error = F.abs(col("measured_impact_usd") - claimed_decimal)
    status = (
        when(col("affected_count").isNull(), UNVERIFIED)
        .when(col("affected_count") == 0, RETRACTED)
        .when(abs_error <= lit(ONE_CENT), CONFIRMED)
        .otherwise(REVISED)
    )
    return comparison.withColumns(
        {"claimed_impact_usd": claimed_impact, "status": status}
    )


def filter_decisions_by_tags(
    decision_log: DataFrame, tags: Tags = DECISION_TAGS
) -> DataFrame:
    """Return the decisions tagged with one of `tags`, or all decisions if `tags` is None."""
    return decision_log.filter(_has_tag(tags))


def compute_decision_coverage(
    decision_log: DataFrame, findings: DataFrame, tags: Tags = DECISION_TAGS
) -> DataFrame:
    """Return each decision with its topic's finding totals and whether `tags` puts it in a briefing.

    Decisions that share a topic each count all its findings, and a null topic matches none.
    Claimed impacts are summed as exact decimals, except for values that overflow `MONEY`.
    """
    impact = col("estimated_impact_usd")
    impact_decimal = impact.try_cast(MONEY)
    total_impact = total(impact_decimal).cast("double") + total(
        impact, impact_decimal.isNull()
    )
    topic_totals = findings.groupBy("topic").agg(
        F.count("*").alias("findings"),
        count_distinct("audit_id").alias("audits"),
        total_impact.alias("claimed_impact_usd"),
    )
    return decision_log.join(topic_totals, "topic", "left").select(
        *decision_log.columns,
        _has_tag(tags).eqNullSafe(True).alias("in_default_briefing"),
        *[coalesce_zero(metric).alias(metric) for metric in topic_totals.columns[1:]],
    )


def suppress_known_findings(
    findings: DataFrame, decision_log: DataFrame, tags: Tags = DECISION_TAGS
) -> DataFrame:
    """Drop findings whose topic has a decision matching `tags`, as that behaviour is intended."""
    return anti_join_keys(
        findings, "topic", filter_decisions_by_tags(decision_log, tags).select("topic")
    )


def lookup_transactions(
    findings: DataFrame, classified_payments: DataFrame
) -> DataFrame:
    """Look up each payment id mentioned in a finding's text; `found` is false for unknown ids."""
    tx_ids = array_distinct(regexp_extract_all("finding", lit(_TX_ID_PATTERN)))
    mentions = findings.select("finding_id", explode(tx_ids).alias("named_id"))
    return left_join_unique(mentions, "named_id", classified_payments, "tx_id").select(
        "finding_id",
        col("named_id").alias("tx_id"),
        col("tx_id").isNotNull().alias("found"),
        "ext_id",
        "status",
        "server_amount",
        "reconciliation_status",
    )


def _has_tag(tags: Tags) -> Column:
    return lit(True) if tags is None else col("tag").isin(list(tags))


def _aggregate_by_user_day(reconciliation: DataFrame, intents: DataFrame) -> DataFrame:
    """Aggregate each category's additive metrics by user and day, the finest grain of a finding."""
    intent_days = intents.select(
        "user_id", day_of("event_timestamp").alias("report_date")
    )
    has_intent = bool_or(col("tx_id").isNull())
    user_days = (
        union_by_name([reconciliation, intent_days])
        .groupBy("user_id", "report_date")
        .agg(
            count_if(is_failed_intent()).alias("failed_intents"),
            total("intent_value", is_failed_intent()).alias("overcount"),
            count_if(is_unattributed()).alias("unattributed"),
            total("server_amount", is_unattributed()).alias("gap"),
            (bool_or(is_completed()) & ~has_intent).alias("drifted"),
            total("server_amount", is_completed()).alias("settled"),
            count_if(precedes_intent()).alias("early"),
        )
    )
    has_payment_issue = greatest("failed_intents", "unattributed", "early") > 0
    return user_days.filter(has_payment_issue | col("drifted"))


def _compute_category_metrics(grouped: GroupedData) -> DataFrame:
    """Return one row per category, with its count and impact, for each group of user-days."""
    is_drifted = col("drifted")
    metrics = {
        "overcount": (total("failed_intents"), total("overcount")),
        "attribution_gap": (total("unattributed"), total("gap")),
        "undercount": (
            total("failed_intents") + total("unattributed"),
            total(col("gap") - col("overcount")),
        ),
        "semantic_drift": (count_if(is_drifted), total("settled", is_drifted)),
        "causality_violation": (total("early"), lit(0)),
    }
    entries = [
        struct(lit(name).alias("name"), count.alias("count"), impact.alias("usd"))
        for name, (count, impact) in metrics.items()
    ]
    exploded = inline("entries").alias("category", "affected_count", "impact_usd")
    return (
        grouped.agg(array(*entries).alias("entries"))
        .select("*", exploded)
        .drop("entries")
    )
