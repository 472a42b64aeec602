"""Data quality checks and profiling, tested on small inputs with hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql.functions import col, lit

from revmatch.models.graph import Models
from revmatch.models.reconciliation import reconcile
from revmatch.quality import checks, links, profiling
from revmatch.quality.scorecard import (
    Rule,
    all_passed,
    quality_scorecard,
    standard_rules,
)
from tests.support import (
    cart_event,
    intent,
    build_models,
    payment,
    collect_sorted_rows,
    view,
)


def clean_models(spark):
    return build_models(
        spark,
        [view("a1"), cart_event("a2"), intent("a3", 10)],
        [payment("tx_1", 10, "a3")],
    )


def test_clean_data_passes_all_37_checks(spark):
    scorecard = quality_scorecard(clean_models(spark))
    assert collect_sorted_rows(scorecard, "failures", "status") == [(0, "PASS")] * 37
    assert all_passed(scorecard)


def test_every_check_can_fail(spark):
    payments = [payment("tx_1", 11, "a1", time="09:00"), payment("tx_2", 5, "nowhere")]
    invalid_models = build_models(spark, [intent("a1", 10)], payments)

    def add_invalid_rows(df):
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        invalid_df = df.withColumns({name: lit("stray") for name in string_columns})
        null_df = df.select([lit(None).cast(dtype) for _, dtype in df.dtypes])
        return df.union(df).union(invalid_df).union(null_df)

    tables = {
        rule.model: add_invalid_rows(invalid_models[rule.model])
        for rule in standard_rules()
    }
    scorecard = quality_scorecard(Models(tables, **tables))
    assert collect_sorted_rows(scorecard, "status") == [("FAIL",)] * 37


def test_one_failing_custom_rule_fails_the_suite(spark):
    rules = [
        Rule("stg_server_logs", "is_positive", col("amount") <= 0),
        Rule("stg_server_logs", "is_small", col("amount") > 5),
    ]
    scorecard = quality_scorecard(clean_models(spark), rules)
    assert collect_sorted_rows(scorecard, "check_name", "failures") == [
        ("is_positive", 0),
        ("is_small", 1),
    ]
    assert not all_passed(scorecard)


def test_amount_drift_tolerates_exactly_one_cent_at_any_price(spark):
    events = [intent("a1", 10.00), intent("a2", 100.00)]
    payments = [payment("tx_1", 10.01, "a1"), payment("tx_2", 100.01, "a2")]
    payments.append(payment("tx_3", 99.98, "a2"))
    reconciliation = build_models(spark, events, payments).fct_reconciliation
    assert collect_sorted_rows(checks.check_amount_drift(reconciliation), "tx_id") == [
        ("tx_3",)
    ]
    assert checks.check_amount_drift(reconciliation, Decimal("0.02")).isEmpty()


def test_causality_check_flags_early_payment_with_zero_lag_minutes(spark):
    payments = [payment("tx_1", 1, "a1", time="10:00:10")]
    payments.append(payment("tx_2", 1, "a1", time="10:00:50"))
    reconciliation = build_models(
        spark, [intent("a1", 1, "10:00:50")], payments
    ).fct_reconciliation
    assert collect_sorted_rows(
        checks.check_causality(reconciliation), "tx_id", "lag_minutes"
    ) == [("tx_1", 0)]


def test_duplicates_with_nulls_in_different_columns_conflict(spark):
    conflicting_events = [
        view("a1", url="x", source=None),
        view("a1", url=None, source="x", load=2),
    ]
    raw_df = build_models(
        spark, [*conflicting_events, view("a2"), view("a2", load=2), view("a3")]
    )["client_events"]
    assert collect_sorted_rows(profiling.duplicate_profile(raw_df)) == [
        ("page_view", 3, 5, 2, 2, 1, 1, 2 / 3)
    ]


def test_lateness_is_measured_against_load_schedule(spark):
    first_day = [payment("tx_1", 1), payment("tx_2", 1)]
    third_day = [
        payment(f"tx_{n}", 1, time="2024-03-03 10:00", load=2) for n in range(3, 8)
    ]
    corrected = payment("tx_2", 9, load=2)
    late = payment("tx_8", 1, load=2)
    raw_df = build_models(spark, [], [*first_day, *third_day, corrected, late])[
        "server_logs"
    ]
    lateness = profiling.arrival_lateness(
        raw_df, "tx_id", "tx_timestamp", interval=timedelta(days=2)
    )
    assert collect_sorted_rows(lateness) == [
        (0, 7, 6, 0.875, 0.75),
        (2, 1, 2, 1, 1),
    ]


def test_lateness_is_detected_when_load_has_only_late_rows(spark):
    payments = [payment("tx_1", 1), payment("tx_2", 1), payment("tx_3", 1, load=2)]
    raw_df = build_models(spark, [], payments)["server_logs"]
    for first_day, expected in (
        (None, [(0, 2), (1, 1)]),
        (date(2024, 3, 3), [(2, 2), (3, 1)]),
    ):
        lateness = profiling.arrival_lateness(
            raw_df, "tx_id", "tx_timestamp", first_day
        )
        assert (
            collect_sorted_rows(lateness, "days_late", "first_deliveries") == expected
        )


def test_one_second_clock_skew_is_reported_as_zero_minutes(spark):
    early_payment = payment("tx_1", 1, "a1", time="10:04:59")
    models = build_models(spark, [intent("a1", 1, "10:05")], [early_payment])
    matched_df = reconcile(
        models.stg_server_logs, models.intents, with_intent_user=True
    )
    assert collect_sorted_rows(
        links.detect_clock_skew(matched_df), "early_pairs", "minutes_ahead"
    ) == [(1, 0)]


def test_clock_skew_is_attributed_to_intent_user(spark):
    events = [
        intent("a1", 1, "10:45", user="fast"),
        intent("a2", 1, user="fast"),
        intent("a3", 1),
    ]
    models = build_models(
        spark, events, [payment(f"tx_{n}", 1, f"a{n}") for n in (1, 2, 3)]
    )
    matched_df = reconcile(
        models.stg_server_logs, models.intents, with_intent_user=True
    )
    assert collect_sorted_rows(links.detect_clock_skew(matched_df)) == [
        ("fast", 2, 1, 40, 0.5)
    ]
