"""Tests for named queries on a small shop dataset with hand-computed expected values.

All LLM responses are synthetic.
"""

import json
from datetime import date

import pytest

from revmatch.catalog import discover_queries
from tests.support import (
    at,
    cart_event,
    event,
    event_record,
    export_file_row,
    intent,
    payment,
    collect_sorted_rows,
    view,
    write_tables,
)

QUERIES = discover_queries()
FRIDAY, SATURDAY, SUNDAY = (date(2024, 3, day) for day in (1, 2, 3))
SUNDAY_TIMESTAMP = "2024-03-03 10:00"

EVENTS = [
    *[view("v1", "09:00", "google")] * 2,
    view("v2", "09:00", "email"),
    cart_event("c1"),
    intent("a1", 100),
    intent("a2", 40, "10:10", user="u2", product="p_2"),
    intent("a3", None, SUNDAY_TIMESTAMP, user="u2", product=None),
    intent("a4", 60, SUNDAY_TIMESTAMP),
    intent("a5", 9),
    view("a5", SUNDAY_TIMESTAMP, "poster", url=None, user="u3", load=2),
    event("x1", "Page_View", "09:00", user="u3"),
]

PAYMENTS = [
    payment("tx_1", 100, "a1", "pending"),
    payment("tx_1", 100, "a1", load=2),
    payment("tx_2", 40, "a2", "failed"),
    payment("tx_3", 40, "a2", "failed", "10:30", user="u2"),
    payment("tx_4", 25, time=SUNDAY_TIMESTAMP, user="u3"),
    payment("tx_5", 7, "a5", "failed", user="u3"),
    payment("tx_6", 25, "", user="u4"),
    payment("tx_7", 5, "a3", "refunded", SUNDAY_TIMESTAMP, user="u4"),
]

LLM_RESPONSES = [
    (1, 1, json.dumps([{"title": "A"}, {"title": "B"}, {}])),
    *[(1, 2, '{"status": "confirmed", "title": "A2"}')] * 2,
    (1, 3, '{"status": "revised"}'),
    (2, 1, json.dumps([{"title": "C"}])),
    (2, 2, "No idea."),
    (3, 1, "[]"),
]

RAW_EVENT_RECORDS = [
    *[event_record("lost", user_id=None)] * 2,
    event_record("a1", timestamp="never"),
    event_record("resent", timestamp=None),
    event_record("resent"),
    event_record(None),
]

EXPECTED = {
    "detect_findings": [
        ("attribution_gap", 1, 25),
        ("causality_violation", 1, 0),
        ("overcount", 3, 80),
        ("semantic_drift", 2, 50),
        ("undercount", 4, -55),
    ],
    "judge_findings": [
        (1, "overcount", 1e17, 3, 80, "revised"),
        (2, "overcount", 1e300, 3, 80, "revised"),
        (3, "overcount", 80.01, 3, 80, "confirmed"),
    ],
    "conversions_without_intent": [
        ("u3", SUNDAY, True, False, False, True, 25),
        ("u4", FRIDAY, False, False, False, True, 25),
    ],
    "top_failed_intents": [
        ("tx_2", "a2", "u1", "failed", 40, 40, "intent_but_failed", FRIDAY),
        ("tx_3", "a2", "u2", "failed", 40, 40, "intent_but_failed", FRIDAY),
        ("tx_5", "a5", "u3", "failed", 7, None, "intent_but_failed", FRIDAY),
    ],
    "intent_settlement": [
        ("a1", "u1", 100, 1, 1, 0, 100, "settled"),
        ("a2", "u2", 40, 2, 0, 2, 0, "failed"),
        ("a3", "u2", None, 1, 0, 0, 0, "unresolved"),
        ("a4", "u1", 60, 0, 0, 0, 0, "unpaid"),
    ],
    "channel_revenue": [
        (None, None, None, 1, 25, 0),
        ("google", "search", True, 1, 100, 0),
        ("poster", None, None, 1, 25, 25),
    ],
    "funnel_dropoff": [(None, 7, 1, 0, 0, 0, 2, 0), ("mail", 1, 1, 1, 1, 1, 0, 1)],
    "identity_clusters": [(user, "u1", 3, 125) for user in ("u1", "u2", "u4")],
    "calendar_revenue": [
        (FRIDAY, False, 125, 0, 0, 125, None),
        (SATURDAY, True, 0, 0, None, 125, None),
        (SUNDAY, True, 25, 25, 1, 150, None),
    ],
    "gap_by_dimension": [
        ("day", "2024-03-01", 80, 0, -80),
        ("day", "2024-03-03", 0, 25, 25),
        ("product", None, 0, 25, 25),
        ("product", "p_1", 0, 0, 0),
        ("product", "p_2", 80, 0, -80),
        ("user", "u1", 40, 0, -40),
        ("user", "u2", 40, 0, -40),
        ("user", "u3", 0, 25, 25),
        ("user", "u4", 0, 0, 0),
    ],
    "daily_gap": [(FRIDAY, 140, 125, 0, 15), (SUNDAY, 60, 0, 25, 60)],
    "daily_concentration": [(FRIDAY, 2, 140, 0.7), (SUNDAY, 2, 60, 0.3)],
    "status_totals": [
        (None, 1, 5, 0),
        ("confirmed_revenue", 2, 125, 100),
        ("intent_but_failed", 3, 87, 80),
        ("unattributed_server_tx", 1, 25, 0),
    ],
    "link_integrity": [(4, 3, 1, 2, 1, -5, 20)],
    "link_coverage": [
        ("Page_View", 1, 0, 1, 0),
        ("add_to_cart", 1, 0, 1, 0),
        ("page_view", 3, 1, 2, 1),
        ("purchase_intent", 4, 3, 1, 4),
    ],
    "load_stats": [
        ("client_events", 1, 10, 9, 9, 8, 2),
        ("client_events", 2, 1, 1, 0, 1, 0),
        ("server_logs", 1, 7, 7, 7, 6, 1),
        ("server_logs", 2, 1, 1, 0, 1, 0),
    ],
    "conversion_rate_distortion": [
        (FRIDAY, 3, 3, 2, 2, 1, 1),
        (SUNDAY, 1, 2, 1, 2, 2, 2),
    ],
    "missing_keys": [("client_events", "lost", 4, 3)],
    "check_unique": [
        ("client_events", "event_id", "a5", 2),
        ("client_events", "event_id", "v1", 2),
        ("server_logs", "tx_id", "tx_1", 2),
    ],
    "check_not_null": [
        ("fct_reconciliation", "reconciliation_status", "tx_7"),
        ("stg_client_events", "intent_value", "a3"),
        ("stg_client_events", "product_id", "a3"),
        ("stg_client_events", "url", "a5"),
    ],
    "check_accepted_values": [
        ("stg_client_events", "event_name", "Page_View", 1),
        ("stg_server_logs", "status", "refunded", 1),
    ],
    "check_ext_ids_resolve": [
        ("tx_5", "a5", "failed", 7),
        ("tx_6", "", "completed", 25),
    ],
    "confirmed_findings": [(1, 1, "A2", 2, "B, Untitled"), (2, 0, "none", 1, "C")],
    "findings_summary": [
        (False, "confirmed", 1, 1),
        (False, "revised", 1, 1),
        (False, "unverified", 2, 2),
        (True, None, 4, 2),
    ],
    "ledger_corrections": [("tx_1", 2, 1, "status", "pending", "completed", 100)],
    "causality_violation_count": [(1,)],
    "event_type_counts": [
        ("Page_View", 1),
        ("add_to_cart", 1),
        ("page_view", 3),
        ("purchase_intent", 4),
    ],
    "tx_status_counts": [("completed", 3), ("failed", 3), ("refunded", 1)],
    "peak_daily_total": [(212,)],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    claimed_impacts = enumerate([1e17, 1e300, 80.01], start=1)
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        client_events=EVENTS,
        server_logs=PAYMENTS,
        client_event_files=[
            export_file_row(7, RAW_EVENT_RECORDS),
            export_file_row(3, RAW_EVENT_RECORDS),
        ],
        dim_traffic_sources=[("google", "search", True), ("email", "mail", False)],
        audit_replies=LLM_RESPONSES,
        audit_findings=[
            (n, 1, None, None, "overcount", usd) for n, usd in claimed_impacts
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop, name):
    assert collect_sorted_rows(QUERIES[name](spark, shop)) == EXPECTED[name]


def test_column_profiles(spark, shop):
    profiles = {
        row[1]: row[2:]
        for row in collect_sorted_rows(QUERIES["profile_columns"](spark, shop))
    }
    assert profiles["ext_id"] == (8, 1, 5, "", "a5", None, None, None, None)
    assert profiles["intent_value"] == (11, 7, 4, None, None, 9, 100, None, None)
    assert profiles["tx_timestamp"] == (
        8,
        0,
        3,
        None,
        None,
        None,
        None,
        at("10:05"),
        at(SUNDAY_TIMESTAMP),
    )


def test_top_ten_breaks_ties_by_ascending_id(spark, tmp_path):
    payments = [payment(f"f{n}", 5, "gone", "failed") for n in range(12)]
    payments += [payment(f"c{n}", 5, user=f"u{n}") for n in range(12)]
    data_dir = write_tables(tmp_path, server_logs=payments)
    expected_suffixes = [0, 1, 10, 11, *range(2, 8)]
    for name, prefix in (
        ("top_failed_intents", "f"),
        ("conversions_without_intent", "u"),
    ):
        actual_ids = [
            row[0] for row in collect_sorted_rows(QUERIES[name](spark, data_dir))
        ]
        assert actual_ids == [f"{prefix}{n}" for n in expected_suffixes]
