"""End-to-end audits, replayed from recorded replies or run live with an auditor."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from revmatch.audit.auditors import ModelAuditor
from revmatch.audit.briefing import BRIEFING_DOCUMENT, Briefing, prepare_briefing
from revmatch.audit.evidence import (
    AUDITED_MODELS,
    WAREHOUSE_TABLES,
    unqualified_name,
    collect_evidence,
)
from revmatch.audit.memos import (
    render_bridge_memo,
    render_findings_memo,
    evaluate_standard_findings,
)
from revmatch.audit.replies import (
    deduplicate_replies,
    select_findings_to_verify,
    in_memo,
    merge_verdicts,
)
from revmatch.audit.terms import DECISION_TAGS, Tags
from revmatch.models.graph import Models
from revmatch.operators.joins import anti_join_keys
from revmatch.session import run_concurrently
from revmatch.sources.scratch import materialize
from revmatch.sources.store import TableStore
from revmatch.sources.tables import SCHEMAS, small_table

VERIFIED_FINDINGS = "verified_findings"
RUNS_WITHOUT_FINDINGS = "runs_without_findings"
MEMO_DOCUMENT = "memo.md"


@dataclass(frozen=True)
class AuditResult:
    """A live audit's memo, and its findings with their evidence and verdicts."""

    memo: str
    findings: DataFrame


def publish_briefing(
    models: Models, store: TableStore, tags: Tags = DECISION_TAGS
) -> Briefing:
    """Store the auditor's briefing as one JSON document. The marts are not modified."""
    briefing = prepare_briefing(models, tags)
    with store.transaction() as transaction:
        transaction.put_document(BRIEFING_DOCUMENT, briefing.as_document())
    return briefing


def publish_memo(
    models: Models,
    store: TableStore,
    auditor: ModelAuditor | None,
    tags: Tags = DECISION_TAGS,
) -> str:
    """Run a single-pass audit, storing the briefing and the auditor's memo.

    Without an auditor, the memo reports the revenue bridge.
    """
    briefing = prepare_briefing(models, tags)
    briefing_json = briefing.as_document()
    memo = (
        auditor.review(briefing_json)
        if auditor
        else render_bridge_memo(models, briefing.anomalies)
    )
    with store.transaction() as transaction:
        transaction.put_document(BRIEFING_DOCUMENT, briefing_json)
        transaction.put_document(MEMO_DOCUMENT, memo)
    return memo


def replay_audits(
    replies: DataFrame,
    models: Models,
    store: TableStore,
    tables: Sequence[str] = AUDITED_MODELS,
    max_time: timedelta | None = None,
) -> DataFrame:
    """Verify, store and return the findings of any number of recorded runs.

    Each finding is combined with its query's evidence and its recorded verdict, and `in_memo`
    flags those that may appear in a memo. The first reply of each run without findings is stored
    in a separate table for manual review.
    """
    findings = materialize(select_findings_to_verify(replies))
    findings_with_evidence = collect_evidence(findings, models, tables, max_time)
    first_replies = deduplicate_replies(replies.filter(col("turn") == 1))
    runs_without_findings = anti_join_keys(
        first_replies, "run_id", findings.select("run_id")
    )
    with store.transaction() as transaction:
        write_jobs = [
            partial(
                transaction.replace,
                VERIFIED_FINDINGS,
                _with_verdicts(findings_with_evidence, replies),
            ),
            partial(transaction.replace, RUNS_WITHOUT_FINDINGS, runs_without_findings),
        ]
        run_concurrently(store.spark, write_jobs)
    return transaction.read(VERIFIED_FINDINGS)


def run_live_audit(
    models: Models,
    store: TableStore,
    auditor: ModelAuditor | None,
    tags: Tags = DECISION_TAGS,
    max_time: timedelta | None = None,
) -> AuditResult:
    """Have an auditor propose findings, evaluate each query result and write the memo.

    If the proposal cannot be parsed, it is used as the memo. The replies are appended to
    `audit_replies` as a new run, so `replay_audits` can verify them against later data.

    Without an auditor, the five standard findings are evaluated and reported instead.
    """
    if auditor is None:
        return _run_default_audit(models, store, tags)
    spark = store.spark
    run_id = store.snapshot().progress.get("audit_run", 0) + 1
    briefing_json = prepare_briefing(models, tags).as_document()
    columns_by_table = {
        name: ", ".join(models[unqualified_name(name)].columns)
        for name in WAREHOUSE_TABLES
    }
    schema_summary = "\n".join(
        f"{name}({columns})" for name, columns in columns_by_table.items()
    )

    replies = [auditor.propose(briefing_json, schema_summary)]
    findings = materialize(
        select_findings_to_verify(_build_transcript(spark, run_id, replies))
    )
    findings_with_evidence = collect_evidence(
        findings, models, WAREHOUSE_TABLES, max_time
    )
    replies += [
        auditor.judge(finding)
        for finding in _collect_sorted_findings(findings_with_evidence)
    ]

    with store.transaction() as transaction:
        verified_findings = _with_verdicts(
            findings_with_evidence, _build_transcript(spark, run_id, replies)
        )
        verified_findings = transaction.replace(VERIFIED_FINDINGS, verified_findings)
        if len(replies) > 1:
            replies.append(
                auditor.conclude(
                    _collect_sorted_findings(verified_findings.filter("in_memo"))
                )
            )
        transaction.append("audit_replies", _build_transcript(spark, run_id, replies))
        transaction.put_document(BRIEFING_DOCUMENT, briefing_json)
        transaction.put_document(MEMO_DOCUMENT, replies[-1])
        transaction.progress["audit_run"] = run_id
    return AuditResult(replies[-1], verified_findings)


def _run_default_audit(models: Models, store: TableStore, tags: Tags) -> AuditResult:
    with store.transaction() as transaction:
        findings = transaction.replace(
            VERIFIED_FINDINGS, evaluate_standard_findings(models)
        )
        memo = render_findings_memo(findings)
        transaction.put_document(
            BRIEFING_DOCUMENT, prepare_briefing(models, tags).as_document()
        )
        transaction.put_document(MEMO_DOCUMENT, memo)
    return AuditResult(memo, findings)


def _with_verdicts(findings: DataFrame, replies: DataFrame) -> DataFrame:
    return merge_verdicts(findings, replies).withColumn("in_memo", in_memo())


def _build_transcript(
    spark: SparkSession, run_id: int, replies: Sequence[str]
) -> DataFrame:
    turns = [(run_id, turn, reply) for turn, reply in enumerate(replies, start=1)]
    return small_table(spark, turns, SCHEMAS["audit_replies"])


def _collect_sorted_findings(run_findings: DataFrame) -> list[Row]:
    """Collect one run's findings to the driver, in order. A run verifies at most five."""
    return sorted(run_findings.collect(), key=lambda finding: finding.finding_no)
