"""Tests for gap drilldown, cohort lifetime value and decision coverage with hand-computed values."""

from datetime import date
from decimal import Decimal

from revmatch.analysis.cohorts import compute_cohort_lifetime_value
from revmatch.analysis.drilldown import filter_items, gap_drilldown
from revmatch.audit.findings import compute_decision_coverage, suppress_known_findings
from tests.support import (
    intent,
    build_models,
    payment,
    collect_sorted_rows,
    table,
    view,
)


def test_gap_drilldown_classifies_causes_and_sums_by_user_day(spark):
    events = [
        intent("agrees", 10),
        intent("drifts", 20),
        intent("late", 30),
        intent("gift", 40),
        intent("declined", 50),
        intent("free", None),
        view("seen"),
    ]
    payments = [
        payment("tx_10", 10, "agrees"),
        payment("tx_9", 11, "agrees"),
        payment("tx_2", 21.005, "drifts"),
        payment("tx_3", 30, "late", time="2024-03-02 00:00"),
        payment("tx_4", 40, "gift", time="2024-03-02 00:00", user="u2"),
        payment("tx_5", 50, "declined"),
        payment("tx_5", 50, "declined", "failed", load=2),
        payment("tx_6", 1, "free", "pending"),
        payment("tx_7", 7, "seen"),
        payment("tx_8", 8),
    ]
    models = build_models(spark, events, payments)
    items_df = gap_drilldown(models.intents, models.classified_payments)
    assert collect_sorted_rows(
        items_df, "item_id", "cause", "gap_amount", "user_day_gap"
    ) == [
        ("declined", "failed", -50, -92.99),
        ("drifts", "price_drift", -20, -92.99),
        ("free", "unsettled", 0, -92.99),
        ("gift", "other_user", -40, -92.99),
        ("late", "other_day", -30, -92.99),
        ("tx_2", "price_drift", 21.01, -92.99),
        ("tx_3", "other_day", 30, 30),
        ("tx_4", "other_user", 40, 40),
        ("tx_7", "broken_link", 7, -92.99),
        ("tx_8", "unattributed", 8, -92.99),
        ("tx_9", "repeat_charge", 11, -92.99),
    ]
    assert collect_sorted_rows(
        filter_items(items_df, ids=["tx_8"]), "user_day_gap"
    ) == [(-92.99,)]
    assert collect_sorted_rows(filter_items(items_df, user="u2"), "item_id") == [
        ("tx_4",)
    ]
    assert filter_items(items_df, gap=Decimal("92.99")).count() == 9


def test_cohort_size_is_constant_and_lifetime_value_accumulates_weekly(spark):
    events = [
        view("a1", "2024-03-03 23:59"),
        intent("a2", 30, "2024-03-04 00:00"),
        intent("a3", None, "2024-03-04 00:00", user="u3"),
    ]
    payments = [
        payment("tx_1", 99, status="failed", user="u2"),
        payment("tx_2", 20, "a2", time="2024-03-10 12:00"),
        payment("tx_3", 5, time="2024-03-18 12:00", user="u2"),
    ]
    models = build_models(spark, events, payments)
    week_1 = date(2024, 2, 26)
    week_2 = date(2024, 3, 4)
    week_4 = date(2024, 3, 18)
    assert collect_sorted_rows(
        compute_cohort_lifetime_value(models.stg_client_events, models.stg_server_logs)
    ) == [
        (week_1, week_1, 2, 2, 0, 0, 0, 0, 0, 0),
        (week_1, week_2, 2, 1, 1, 20, 0, 30, 10, 15),
        (week_1, week_4, 2, 1, 1, 5, 5, 0, 12.5, 15),
        (week_2, week_2, 1, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_decision_coverage_joins_findings_by_topic_and_retains_all_decisions(spark):
    def make_finding(finding_id, audit_id, topic, claimed_usd):
        return (
            finding_id,
            audit_id,
            None,
            None,
            None,
            claimed_usd,
            None,
            None,
            topic,
            None,
            None,
        )

    tag_topic_pairs = [
        ("MODEL", "a"),
        (None, "a"),
        ("model", "b"),
        ("AUDIT", None),
        ("INFRA", "A"),
    ]
    decisions_df = table(
        spark,
        "decision_log",
        [(n, *pair, "", "") for n, pair in enumerate(tag_topic_pairs)],
    )
    claims = [
        (1, "a", 0.105),
        (1, "a", 0.2),
        (2, "a", None),
        (2, "b", 1e30),
        (3, None, 5.0),
    ]
    findings_df = table(
        spark,
        "audit_findings",
        [make_finding(n, *claim) for n, claim in enumerate(claims)],
    )
    assert collect_sorted_rows(
        compute_decision_coverage(decisions_df, findings_df).drop(
            "tag", "topic", "title", "body"
        )
    ) == [
        (0, True, 3, 2, 0.31),
        (1, False, 3, 2, 0.31),
        (2, False, 1, 1, 1e30),
        (3, True, 0, 0, 0),
        (4, True, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        suppress_known_findings(findings_df, decisions_df), "finding_id"
    ) == [(3,), (4,)]
    assert (
        compute_decision_coverage(decisions_df, findings_df, tags=None)
        .filter("in_default_briefing")
        .count()
        == 5
    )
