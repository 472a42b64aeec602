"""Run a suite of data quality checks in one Spark query that reads each model once."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from revmatch.functions.money import total
from revmatch.models.graph import Models
from revmatch.operators.joins import union_by_name
from revmatch.quality import checks
from revmatch.sources.tables import small_table
from revmatch.vocabulary import EVENT_NAMES, PAYMENT_STATUSES, REVENUE_CLASSES

PASS = "PASS"
FAIL = "FAIL"


@dataclass(frozen=True, eq=False)
class Rule:
    """A data quality check on one model.

    Each row matching the `suspect` predicate is a failure. If `allowed_per_value` is set, failures
    are instead the distinct values of `column` that occur in more than that many matching rows.
    """

    model: str
    name: str
    suspect: Column
    column: str = ""
    allowed_per_value: int | None = None


def not_null(model: str, *columns: str) -> list[Rule]:
    """Build one rule per column that counts null values."""
    return [Rule(model, "not_null", col(name).isNull(), name) for name in columns]


def unique(model: str, column: str) -> Rule:
    """Build a rule that counts the non-null values that have duplicates."""
    return Rule(model, "unique", col(column).isNotNull(), column, allowed_per_value=1)


def accepted_values(model: str, column: str, accepted: Sequence[str]) -> Rule:
    """Build a rule that counts the distinct non-null values not in `accepted`."""
    is_invalid = ~col(column).isin(*accepted)
    return Rule(model, "accepted_values", is_invalid, column, allowed_per_value=0)


def primary_key_rules(model: str, column: str) -> list[Rule]:
    """Build the unique and not-null rules for a primary key column."""
    return [unique(model, column), *not_null(model, column)]


def standard_rules() -> list[Rule]:
    """Return the 37 standard rules used to validate every build."""
    return [
        *primary_key_rules("stg_client_events", "event_id"),
        *not_null("stg_client_events", "event_timestamp", "user_id", "event_name"),
        accepted_values("stg_client_events", "event_name", EVENT_NAMES),
        *primary_key_rules("stg_server_logs", "tx_id"),
        *not_null("stg_server_logs", "tx_timestamp", "user_id", "status", "amount"),
        accepted_values("stg_server_logs", "status", PAYMENT_STATUSES),
        *primary_key_rules("dim_event_types", "event_name"),
        *not_null("dim_event_types", "funnel_order"),
        accepted_values("dim_event_types", "event_name", EVENT_NAMES),
        *primary_key_rules("dim_traffic_sources", "traffic_source"),
        *not_null("dim_traffic_sources", "channel_type"),
        *primary_key_rules("dim_users", "user_id"),
        *primary_key_rules("dim_products", "product_id"),
        *primary_key_rules("dim_dates", "date_day"),
        *not_null("fct_user_journey", "user_id", "activity_date"),
        *not_null("fct_revenue_summary", "report_date", "reconciliation_status"),
        *primary_key_rules("fct_reconciliation", "tx_id"),
        *not_null("fct_reconciliation", "reconciliation_status"),
        accepted_values("fct_reconciliation", "reconciliation_status", REVENUE_CLASSES),
        Rule(
            "fct_reconciliation",
            "check_ext_ids_resolve",
            checks.has_orphaned_reference(),
        ),
        Rule("fct_reconciliation", "check_amount_drift", checks.has_amount_drift()),
        Rule("fct_reconciliation", "check_causality", checks.precedes_intent()),
    ]


def quality_scorecard(models: Models, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return one row per rule with its failure count and `PASS` or `FAIL` status."""
    rules_by_id = dict(enumerate(standard_rules() if rules is None else rules))
    rules_by_model: dict[str, dict[int, Rule]] = {}
    for rule_id, rule in rules_by_id.items():
        rules_by_model.setdefault(rule.model, {})[rule_id] = rule
    candidates = union_by_name(
        _find_candidate_failures(models[model], model_rules)
        for model, model_rules in rules_by_model.items()
    )

    row_count = col("count")
    max_allowed = col("allowed")
    failure_count = when(max_allowed.isNull(), row_count).when(
        row_count > max_allowed, 1
    )
    per_value = candidates.groupBy("rule", "allowed", "value").count()
    per_rule = per_value.groupBy("rule").agg(total(failure_count).alias("failures"))

    rule_metadata = small_table(
        candidates.sparkSession,
        [
            (rule_id, rule.model, rule.name, rule.column)
            for rule_id, rule in rules_by_id.items()
        ],
        "rule int, model string, check_name string, column_name string",
    )
    results = (
        rule_metadata.join(per_rule, "rule", "left")
        .drop("rule")
        .fillna({"failures": 0})
    )
    return results.withColumn(
        "status", when(col("failures") == 0, PASS).otherwise(FAIL)
    )


def all_passed(scorecard: DataFrame) -> bool:
    """Return True if every check passed."""
    return scorecard.filter(col("status") != PASS).isEmpty()


def _find_candidate_failures(df: DataFrame, rules: dict[int, Rule]) -> DataFrame:
    """Return one row for each (rule, input row) pair where the `suspect` predicate matches."""

    def build_entry(rule_id: int, rule: Rule) -> Column:
        value = lit(None) if rule.allowed_per_value is None else col(rule.column)
        entry = struct(
            lit(rule_id).alias("rule"),
            lit(rule.allowed_per_value).cast("int").alias("allowed"),
            value.cast("string").alias("value"),
        )
        return when(rule.suspect, entry)

    entries = array(*[build_entry(rule_id, rule) for rule_id, rule in rules.items()])
    # Filtering first does not change the result, but enables predicate pushdown.
    candidates = df.filter(reduce(or_, (rule.suspect for rule in rules.values())))
    return candidates.select(inline(entries)).filter(col("rule").isNotNull())
