"""Tests for verifying audit findings against small payment datasets. The findings are synthetic."""

from datetime import date

from revmatch.audit import findings
from revmatch.sources.tables import small_table
from tests.support import intent, build_models, payment, collect_sorted_rows, table

MARCH_1 = date(2024, 3, 1)
MARCH_2 = date(2024, 3, 2)


def test_finding_impact_is_scoped_to_user_and_date(spark):
    payments = [
        payment("tx_1", 30),
        payment("tx_2", 12, user="u2"),
        payment("tx_3", 99, "a1", "failed", time="2024-03-02 10:00"),
    ]
    models = build_models(spark, [intent("a1", 100)], payments)
    expected_verdicts = {
        ("attribution_gap", None, None, 42.01): (2, 42, "confirmed"),
        ("attribution_gap", "u2", None, 12.02): (1, 12, "revised"),
        ("attribution_gap", None, MARCH_2, 0.0): (0, 0, "retracted"),
        ("undercount", "u1", None, -70.0): (2, -70, "confirmed"),
        ("semantic_drift", None, MARCH_1, None): (1, 12, "revised"),
        ("Overcount", None, None, 100.0): (None, None, "unverified"),
    }
    findings_df = small_table(
        spark,
        [
            (finding_id, *finding)
            for finding_id, finding in enumerate(expected_verdicts)
        ],
        "finding_id long, category string, user_id string, report_date date, "
        "estimated_impact_usd double",
    )
    verdicts_df = findings.judge_findings(
        findings_df, models.fct_reconciliation, models.intents
    )
    assert [row[3:] for row in collect_sorted_rows(verdicts_df)] == list(
        expected_verdicts.values()
    )


def test_only_decisions_with_matching_tags_suppress_findings(spark):
    findings_df = small_table(spark, [("joins",), ("pages",), (None,)], "topic string")
    decisions = [(1, "MODEL", "joins"), (2, "MODEL", "joins"), (3, "EXTRACT", "pages")]
    decision_log_df = table(
        spark,
        "decision_log",
        [(*row, "", "") for row in [*decisions, (4, "AUDIT", None)]],
    )
    assert collect_sorted_rows(
        findings.suppress_known_findings(findings_df, decision_log_df)
    ) == [(None,), ("pages",)]
    assert collect_sorted_rows(
        findings.suppress_known_findings(findings_df, decision_log_df, ["EXTRACT"])
    ) == [(None,), ("joins",)]
    assert (
        findings.suppress_known_findings(findings_df, decision_log_df, []).count() == 3
    )


def test_transaction_id_extraction_matches_whole_words_only(spark):
    finding_text = "tx_1,tx_1 (tx_2); not oldtx_3, tx_4b, TX_5 or tx_"
    findings_df = small_table(
        spark, [(1, finding_text), (2, None)], "finding_id long, finding string"
    )
    payments_df = build_models(spark, payments=[payment("tx_1", 5)]).classified_payments
    transactions_df = findings.lookup_transactions(findings_df, payments_df)
    assert collect_sorted_rows(transactions_df, "tx_id", "found", "server_amount") == [
        ("tx_1", True, 5),
        ("tx_2", False, None),
    ]
