"""Tests for analysis queries on small inputs with hand-computed expected values."""

import itertools
from collections import Counter
from decimal import Decimal

import pytest

from revmatch.analysis import (
    channels,
    gaps,
    history,
    lost_links,
    rankings,
    retries,
    settlement,
    users,
)
from revmatch.analysis.queries import channel_removal_effect
from revmatch.sources.tables import small_table
from tests.support import (
    at,
    cart_event,
    connect_duckdb,
    intent,
    build_models,
    payment,
    collect_sorted_rows,
    view,
)


def test_overcount_and_undercount_are_netted(spark):
    failed = [
        payment("tx_1", 100, "a1", "failed"),
        payment("tx_2", 200, "a2", "failed"),
    ]
    unlinked = [
        payment("tx_3", 150),
        payment("tx_4", 450),
        payment("tx_5", 9, status="failed"),
    ]
    models = build_models(
        spark, [intent("a1", 100), intent("a2", 200)], failed + unlinked
    )
    assert collect_sorted_rows(gaps.net_impact(models.fct_reconciliation)) == [
        (300, 600, 300)
    ]


def test_ghost_revenue_is_attributed_to_payer(spark):
    payments = [
        payment("tx_1", 500, "a1", user="payer"),
        payment("tx_2", 78.32, user="payer"),
    ]
    models = build_models(spark, [intent("a1", 499, user="browser")], payments)
    reconciliation_df = models.fct_reconciliation
    assert collect_sorted_rows(gaps.user_ghost_revenue(reconciliation_df, "payer")) == [
        ("payer", 500, 499, 78.32)
    ]
    assert (
        collect_sorted_rows(gaps.user_ghost_revenue(reconciliation_df, "browser")) == []
    )


def test_explain_discrepancy_returns_nearest_anomaly(spark):
    payments = [payment("tx_1", 80, "a1"), payment("tx_2", 76.99, "a2", "failed")]
    payments.append(payment("tx_3", 90))
    classified_df = build_models(spark, payments=payments).classified_payments
    nearest_df = rankings.explain_discrepancy(classified_df, Decimal(80), k=1)
    assert collect_sorted_rows(nearest_df, "tx_id", "distance") == [("tx_2", 3.01)]


def test_attribution_runs_follow_numeric_id_order(spark):
    linked = [
        payment("tx_998", 1, "a1"),
        payment("tx_999", 2, ""),
        payment("tx_1000", 3, "a3"),
    ]
    unlinked = [payment("tx_1007", 4), payment("tx_10000", 5, status="failed")]
    payments_df = build_models(spark, [], linked + unlinked).classified_payments
    boundary_df = lost_links.get_payments_by_id(payments_df, ["tx_1007", "tx_1000"])
    assert [row.ext_id for row in boundary_df.collect()] == ["a3", None]
    runs_df = lost_links.find_attribution_runs(payments_df)
    assert collect_sorted_rows(
        runs_df, "linked", "first_tx_id", "last_tx_id", "tx_count", "server_amount"
    ) == [
        (False, "tx_1007", "tx_10000", 2, 9),
        (True, "tx_998", "tx_1000", 3, 6),
    ]


def test_outage_requires_90_percent_unlinked_and_ends_at_low_volume_hour(spark):
    ext_ids_by_hour = {
        1: [None] * 9 + ["a"],
        2: [None] * 2,
        3: [None],
        4: [None] * 8 + ["a"],
    }
    payments = [
        payment(f"tx_{hour}_{n}", 1, ext_id, time=f"0{hour}:30")
        for hour, ext_ids in ext_ids_by_hour.items()
        for n, ext_id in enumerate(ext_ids)
    ]
    models = build_models(spark, [view("a1", "01:00"), view("a2", "03:00")], payments)
    outages_df = lost_links.detect_attribution_outages(
        models.stg_client_events, models.classified_payments
    )
    assert collect_sorted_rows(outages_df) == [
        (at("01:00"), at("03:00"), 12, 11, 11, 1)
    ]


def test_link_recovery_uses_inclusive_one_hour_lookback(spark):
    events = [
        intent("a2", 10, "09:30"),
        intent("a1", 10, "09:30"),
        intent("claimed", 10, "09:45"),
    ]
    payments = [
        payment("tx_0", 10, "claimed"),
        payment("tx_1", 10, time="09:29:59.999999"),
        payment("tx_2", 10, time="09:30"),
        payment("tx_3", 10, time="10:30"),
        payment("tx_4", 10, time="10:30:00.000001"),
        payment("tx_5", 10.01, time="10:00"),
    ]
    models = build_models(spark, events, payments)
    proposals_df = lost_links.recover_lost_links(
        models.intents, models.classified_payments
    )
    assert collect_sorted_rows(
        proposals_df, "tx_id", "candidates", "event_id", "contested"
    ) == [
        ("tx_1", 0, None, False),
        ("tx_2", 2, "a1", True),
        ("tx_3", 2, "a1", True),
        ("tx_4", 0, None, False),
        ("tx_5", 0, None, False),
    ]


def test_revenue_bridge_accounts_for_each_discrepancy_type(spark):
    payments = [
        payment("tx_1", 103, "late", time="2024-03-02 08:00"),
        payment("tx_2", 100, "late", time="2024-03-02 09:00"),
        payment("tx_3", 7, "nowhere"),
        payment("tx_4", 5),
    ]
    models = build_models(spark, [intent("late", 100), intent("unpaid", 20)], payments)
    bridge_df = settlement.build_revenue_bridge(
        models.intents, models.classified_payments
    )
    assert [row[1:] for row in collect_sorted_rows(bridge_df)] == [
        (120, 20, -100, 0, 0, 7, 5, 12),
        (0, 0, 100, 3, 100, 0, 0, 203),
    ]


def test_classifies_failed_payments_and_detects_double_charges(spark):
    attempts = {
        "a1": ["failed", "completed", "failed", "completed"],
        "a2": ["failed", "failed"],
    }
    attempts |= {"gone": ["failed", "completed", "completed"], None: ["failed"]}
    payments = [
        payment(f"{ext_id}_{n}", 10, ext_id, status, time=f"10:0{n}")
        for ext_id, statuses in attempts.items()
        for n, status in enumerate(statuses)
    ]
    models = build_models(spark, [intent("a1", 10), intent("a2", 10)], payments)
    assert collect_sorted_rows(
        retries.classify_failed_payments(models.fct_reconciliation), "tx_id", "cause"
    ) == [
        ("a1_0", "paid_on_retry"),
        ("a1_2", "already_paid"),
        ("a2_0", "retried"),
        ("a2_1", "abandoned"),
        ("gone_0", "dangling_link"),
    ]
    double_charges_df = retries.find_double_charges(models.fct_reconciliation)
    assert collect_sorted_rows(
        double_charges_df, "tx_id", "first_tx_id", "minutes_later"
    ) == [("a1_3", "a1_1", 2)]


def test_timestamp_correction_restates_both_days(spark):
    corrected_payment = payment("tx_1", 10, time="2024-03-02 10:00", load=3)
    models = build_models(
        spark, [], [payment("tx_1", 10), payment("tx_1", 10, load=2), corrected_payment]
    )
    restatements_df = history.compute_revenue_restatements(models["server_logs"])
    assert [row[1:] for row in collect_sorted_rows(restatements_df)] == [
        (1, 1, 10, 1, 10),
        (3, 0, 0, -1, -10),
        (3, 1, 10, 1, 10),
    ]


def test_session_spans_midnight_and_gap_of_exactly_30_minutes(spark):
    events = [
        intent("a1", 1, "23:40"),
        view("a2", "2024-03-02 00:10"),
        intent("a3", 1, "2024-03-02 00:10"),
        intent("a4", 1, "2024-03-02 00:40"),
        cart_event("a5", "2024-03-02 01:10:00.000001"),
    ]
    models = build_models(
        spark, events, [payment("tx_1", 8, "a4"), payment("tx_2", 9, "a5")]
    )
    sessions_df = users.session_funnel(models.stg_client_events, models.stg_server_logs)
    assert collect_sorted_rows(
        sessions_df, "events", "intents", "intents_without_view", "settled_revenue"
    ) == [
        (1, 0, 0, 0),
        (4, 3, 1, 8),
    ]


@pytest.mark.parametrize("data", ["shop_data", "awkward_data"])
def test_removal_effects_match_iterative_markov_chain_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    paths = connect_duckdb(data_dir, "current_events", "payments").sql("""
        SELECT list(channel_type ORDER BY event_timestamp, event_id),
               EXISTS (FROM payments p WHERE status = 'completed'
                       AND p.user_id = e.user_id AND report_date = event_date)
        FROM current_events e JOIN dim_traffic_sources USING (traffic_source)
        WHERE event_name = 'page_view'
        GROUP BY user_id, event_date
    """)
    state_paths = [
        ["start", *path, "paid" if paid else "left"] for path, paid in paths.fetchall()
    ]
    transition_counts = Counter(
        transition for path in state_paths for transition in itertools.pairwise(path)
    )
    visit_counts = Counter(state for path in state_paths for state in path)

    def compute_conversion_probability(removed_channel=None):
        state_probs, conversion_prob = {"start": 1.0}, 0.0
        while sum(state_probs.values()) > 1e-13:
            next_probs = Counter()
            for (source, target), count in transition_counts.items():
                if target != removed_channel:
                    next_probs[target] += (
                        state_probs.get(source, 0) * count / visit_counts[source]
                    )
            state_probs = next_probs
            conversion_prob = conversion_prob + next_probs["paid"]
        return conversion_prob

    baseline_prob = compute_conversion_probability()
    effects = {
        row[0]: row[1:] for row in channel_removal_effect(spark, data_dir).collect()
    }
    assert set(effects) == set(visit_counts) - {"start", "paid", "left"}
    for channel, metrics in effects.items():
        prob_after_removal = compute_conversion_probability(channel)
        assert metrics == pytest.approx(
            (
                visit_counts[channel],
                baseline_prob,
                prob_after_removal,
                1 - prob_after_removal / baseline_prob,
            )
        )


def test_removal_effect_is_null_without_conversions(spark):
    models = build_models(
        spark, [view("a1")], [payment("tx_1", 5, user="someone else")]
    )
    transitions_df = channels.count_channel_transitions(
        models.events_with_channel, models.classified_payments
    )
    assert collect_sorted_rows(
        channels.compute_channel_removal_effect(transitions_df)
    ) == [("search", 1, 0, 0, None)]


def test_removal_effect_supports_many_channels(spark):
    channel_names = [f"channel {n}" for n in range(600)]
    rows = [
        *((None, name, 2) for name in channel_names),
        *((name, None, 1) for name in channel_names),
    ]
    transitions_df = small_table(
        spark, rows, "from_channel string, to_channel string, moves long"
    )
    effects = collect_sorted_rows(
        channels.compute_channel_removal_effect(transitions_df), "removal_effect"
    )
    assert effects == [(pytest.approx(1 / 600),)] * 600
