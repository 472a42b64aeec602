"""Entry points that run individual audit steps on the tables in a data folder."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from revmatch.analysis.lost_links import get_payments_by_id
from revmatch.audit import evidence, findings, inventory, replies
from revmatch.audit.terms import DECISION_TAGS, UNTITLED, Tags
from revmatch.functions.money import cast_decimals_to_double
from revmatch.models.graph import Models
from revmatch.sources.tables import TableFolder, read_table


def detect_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affected count and dollar impact for each of the five finding categories."""
    models = Models.from_folder(spark, data_dir).computed("intents")
    return cast_decimals_to_double(
        findings.detect_findings(models.fct_reconciliation, models.intents)
    )


def judge_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each finding's claimed and measured impact for its user and day, and add a verdict."""
    models = Models.from_folder(spark, data_dir).computed("intents")
    return cast_decimals_to_double(
        findings.judge_findings(
            models["audit_findings"], models.fct_reconciliation, models.intents
        )
    )


def suppress_known(
    spark: SparkSession, data_dir: str, tags: Tags = DECISION_TAGS
) -> DataFrame:
    """Return the findings not covered by a recorded decision with one of `tags`."""
    tables = TableFolder(spark, data_dir)
    unexplained = findings.suppress_known_findings(
        tables["audit_findings"], tables["decision_log"], tags
    )
    return unexplained.select(
        "finding_id", "audit_id", "title", "category", "topic", "estimated_impact_usd"
    )


def decision_coverage(
    spark: SparkSession, data_dir: str, tags: Tags = DECISION_TAGS
) -> DataFrame:
    """Return each decision with its topic's finding totals and whether a briefing includes it."""
    tables = TableFolder(spark, data_dir)
    return findings.compute_decision_coverage(
        tables["decision_log"], tables["audit_findings"], tags
    )


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table and column available to ad hoc SQL, with row and null counts."""
    staged = Models.from_folder(spark, data_dir).computed(
        "stg_client_events", "stg_server_logs"
    )
    return inventory.warehouse_catalog(spark, staged.computed("fct_reconciliation"))


def lookup_transactions(
    spark: SparkSession, data_dir: str, ids: Sequence[str] | None = None
) -> DataFrame:
    """Look up payments by `ids`, or else by the ids mentioned in findings (flagging unknown ones)."""
    models = Models.from_folder(spark, data_dir)
    if ids is not None:
        return cast_decimals_to_double(
            get_payments_by_id(models.classified_payments, ids)
        )
    return cast_decimals_to_double(
        findings.lookup_transactions(
            models["audit_findings"], models.classified_payments
        )
    )


def collect_evidence(
    spark: SparkSession, data_dir: str, max_time: timedelta | None = None
) -> DataFrame:
    """Return the verification query results for each audit's first five findings."""
    models = Models.from_folder(spark, data_dir)
    to_verify = evidence.limit_findings_per_audit(models["audit_findings"]).fillna(
        {"title": UNTITLED}
    )
    results = evidence.collect_evidence(to_verify, models, max_time=max_time)
    return results.select("finding_id", "audit_id", "title", *evidence.Evidence._fields)


def extract_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON from each recorded reply, whether standalone, in text or in a code fence."""
    audit_replies = replies.deduplicate_replies(
        read_table(spark, data_dir, "audit_replies")
    )
    return replies.extract_json(audit_replies, "reply").drop("reply")


def parse_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the findings proposed in the recorded runs into typed rows."""
    return replies.parse_findings(read_table(spark, data_dir, "audit_replies"))


def merge_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the model's verdicts to each recorded run's first five findings."""
    audit_replies = read_table(spark, data_dir, "audit_replies")
    verified = replies.merge_verdicts(
        replies.select_findings_to_verify(audit_replies), audit_replies
    )
    return verified.drop(
        "finding", "estimated_impact_usd", "confidence", "verification_sql"
    )


def confirmed_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the findings included in and excluded from each recorded run's memo."""
    return replies.confirmed_findings(merge_verdicts(spark, data_dir))


def findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings per verdict and in total, to show how often the auditor corrects itself."""
    return replies.findings_summary(merge_verdicts(spark, data_dir))
