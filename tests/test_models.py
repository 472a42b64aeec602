"""Tests for the data models, using small inputs and hand-calculated expected values."""

from datetime import date

from tests.support import (
    cart_event,
    intent,
    build_models,
    payment,
    collect_sorted_rows,
    view,
)

MARCH_1 = date(2024, 3, 1)
MARCH_2 = date(2024, 3, 2)


def test_reconciliation_classifies_payments_by_status_and_ext_id(spark):
    models = build_models(
        spark,
        [intent("a1", 100), cart_event("a2")],
        [
            payment("tx_1", 100, "a1"),
            payment("tx_2", 100, "a1", "failed", time="09:55"),
            payment("tx_3", 30),
            payment("tx_4", 40, status="failed"),
            payment("tx_5", 50, "a2"),
            payment("tx_6", 60, "a1", "refunded"),
        ],
    )
    columns = (
        "tx_id",
        "reconciliation_status",
        "amount_delta",
        "server_after_client",
        "lag_minutes",
    )
    assert collect_sorted_rows(models.fct_reconciliation, *columns) == [
        ("tx_1", "confirmed_revenue", 0, True, 5),
        ("tx_2", "intent_but_failed", 0, False, -5),
        ("tx_3", "unattributed_server_tx", 30, None, None),
        ("tx_4", "failed_unattributed", 40, None, None),
        ("tx_5", "confirmed_revenue", 50, None, None),
        ("tx_6", None, -40, True, 5),
    ]


def test_intent_is_unmatched_after_later_load_changes_event_name(spark):
    models = build_models(
        spark, [intent("a1", 10), cart_event("a1", load=2)], [payment("tx_1", 10, "a1")]
    )
    assert collect_sorted_rows(models.fct_reconciliation, "event_id") == [(None,)]


def test_daily_total_includes_failed_and_unclassified_payments(spark):
    payments = [
        payment("tx_1", 0.1, "a1", "failed"),
        payment("tx_2", 0.2, "a1", "pending"),
    ]
    summary_df = build_models(spark, [intent("a1", 0.1)], payments).fct_revenue_summary
    assert collect_sorted_rows(summary_df) == [
        (MARCH_1, None, 1, 0.2, 0.1, 0.1),
        (MARCH_1, "TOTAL", 2, 0.3, 0.2, 0.1),
        (MARCH_1, "intent_but_failed", 1, 0.1, 0.1, 0),
    ]


def test_user_with_only_failed_payment_has_no_revenue(spark):
    models = build_models(spark, payments=[payment("tx_1", 40, status="failed")])
    amount_columns = "total_revenue", "avg_tx_amount"
    assert collect_sorted_rows(
        models.int_user_transaction_summary, *amount_columns
    ) == [(None, 40)]
    assert collect_sorted_rows(
        models.dim_users, *amount_columns, "has_client_activity"
    ) == [(0, 40, False)]


def test_primary_source_and_channel_are_selected_independently(spark):
    sources = [
        "email",
        "email",
        "facebook",
        "tiktok",
        "twitter",
        "unlisted",
        "unlisted",
        None,
    ]
    events = [view(f"a{n}", source=source) for n, source in enumerate(sources)]
    journey_df = build_models(spark, events).fct_user_journey
    columns = (
        "primary_traffic_source",
        "primary_channel_type",
        "any_paid_session",
        "page_views",
    )
    assert collect_sorted_rows(journey_df, *columns) == [("email", "social", True, 8)]


def test_daily_product_counts_are_distinct_across_sources(spark):
    events = [
        cart_event("a1", source="bing"),
        cart_event("a2", source="email"),
        cart_event("a3"),
        intent("a4", 5),
    ]
    journey_df = build_models(spark, events).fct_user_journey
    count_columns = (
        "add_to_cart_count",
        "unique_products_carted",
        "unique_products_intented",
    )
    assert collect_sorted_rows(
        journey_df, *count_columns, "primary_traffic_source"
    ) == [(3, 1, 1, "bing")]


def test_purchase_across_midnight_spans_two_days(spark):
    models = build_models(
        spark,
        [intent("a1", 10, "23:58")],
        [payment("tx_1", 10, "a1", time="2024-03-02 00:03")],
    )
    assert collect_sorted_rows(models.fct_reconciliation, "report_date") == [(MARCH_2,)]
    columns = "activity_date", "had_purchase_intent", "had_conversion"
    assert collect_sorted_rows(models.fct_user_journey, *columns) == [
        (MARCH_1, True, False),
        (MARCH_2, False, True),
    ]


def test_cart_to_intent_rate(spark):
    events = [
        cart_event("a1"),
        cart_event("a2"),
        cart_event("a3"),
        intent("a4", 0.01),
        intent("a5", 0.02),
    ]
    products_df = build_models(
        spark, [*events, intent("a6", None, product="p_2")]
    ).dim_products
    assert collect_sorted_rows(
        products_df, "product_id", "avg_intent_value", "cart_to_intent_rate"
    ) == [
        ("p_1", 0.02, 0.667),
        ("p_2", 0, None),
    ]


def test_date_dimension_includes_days_without_payments(spark):
    payments = [payment("tx_1", 1), payment("tx_2", 1, time="2024-03-03 23:59")]
    assert collect_sorted_rows(
        build_models(spark, payments=payments).dim_dates.drop("date_day")
    ) == [
        (2024, 3, 1, 5, "Friday", "March", False),
        (2024, 3, 2, 6, "Saturday", "March", True),
        (2024, 3, 3, 0, "Sunday", "March", True),
    ]
