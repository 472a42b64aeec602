"""Marketing channel analysis: funnel drop-off, last-touch attribution and removal effect."""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    desc,
    lit,
    when,
)

from revmatch.functions.classes import is_completed, is_linked, is_page_view
from revmatch.functions.measures import STAGE_FLAGS, most_frequent_value, stage_flags
from revmatch.functions.money import coalesce_zero, ratio
from revmatch.functions.times import day_of
from revmatch.models.staging import user_activity, with_marketing_channel
from revmatch.operators.joins import union_by_name
from revmatch.operators.timeline import sum_by_previous_value
from revmatch.sources.tables import small_table


def funnel_dropoff(events_with_channel: DataFrame, payments: DataFrame) -> DataFrame:
    """Count user-days at each funnel stage, and off-funnel conversions, per primary channel."""
    user_day_key = ["user_id", "activity_date"]
    per_channel = (
        user_activity(events_with_channel, payments)
        .groupBy(*user_day_key, "channel_type")
        .agg(count("*").alias("rows"), *stage_flags())
    )
    user_days = per_channel.groupBy(*user_day_key).agg(
        most_frequent_value("channel_type", "rows").alias("primary_channel_type"),
        *[bool_or(flag).alias(flag) for flag in STAGE_FLAGS],
    )
    reached_view = col("had_page_view")
    reached_cart = reached_view & col("had_add_to_cart")
    reached_intent = reached_cart & col("had_purchase_intent")
    funnel = user_days.groupBy("primary_channel_type").agg(
        count("*").alias("user_days"),
        count_if(reached_view).alias("viewed"),
        count_if(reached_cart).alias("carted"),
        count_if(reached_intent).alias("intended"),
        count_if(reached_intent & col("had_conversion")).alias("converted"),
        count_if(~reached_intent & col("had_conversion")).alias(
            "off_funnel_conversions"
        ),
    )
    return funnel.withColumn("conversion_rate", ratio("converted", "viewed"))


def channel_revenue(
    events: DataFrame, classified_payments: DataFrame, traffic_sources: DataFrame
) -> DataFrame:
    """Attribute settled revenue to the traffic source of the payer's latest prior page view.

    The lookback is unbounded. Matching is by user rather than by link, so unlinked payments are
    attributed too.
    """
    views = events.filter(is_page_view() & col("traffic_source").isNotNull()).select(
        "user_id",
        col("event_timestamp").alias("at"),
        concat(lit("v"), "event_id").alias("id"),
        "traffic_source",
    )
    payments = classified_payments.filter(is_completed()).select(
        "user_id",
        col("tx_timestamp").alias("at"),
        concat(lit("p"), "tx_id").alias("id"),
        lit(1).alias("payments"),
        col("server_amount").alias("revenue"),
        when(~is_linked(), col("server_amount")).alias("ghost_revenue"),
    )
    # Break timestamp ties by descending id: views precede payments, and the lowest view id wins.
    totals = sum_by_previous_value(
        union_by_name([views, payments]),
        keys=["user_id"],
        time="at",
        tie_break=desc("id"),
        value="traffic_source",
        measures=["payments", "revenue", "ghost_revenue"],
    )
    attributed = totals.filter(col("payments") > 0).withColumn(
        "traffic_source", col("previous")
    )
    return with_marketing_channel(attributed, traffic_sources).select(
        "traffic_source",
        "channel_type",
        "is_paid",
        "payments",
        "revenue",
        coalesce_zero("ghost_revenue").alias("ghost_revenue"),
    )


def count_channel_transitions(
    events_with_channel: DataFrame, classified_payments: DataFrame
) -> DataFrame:
    """Count channel-to-channel transitions that occur within a user-day.

    Each user-day's page views form a path. A null `from_channel` marks the start of a path, and a
    null `to_channel` marks a completed payment. Non-converting paths have no terminal transition.
    """
    views = events_with_channel.filter(
        is_page_view() & col("channel_type").isNotNull()
    ).select(
        "user_id",
        day_of("event_timestamp").alias("report_date"),
        "event_timestamp",
        "event_id",
        "channel_type",
    )
    user_day_key = ["user_id", "report_date"]
    conversion_days = (
        classified_payments.filter(is_completed()).select(*user_day_key).distinct()
    )
    # Treat a payment at any time of day as the last step of that day's path.
    day_end = date_add("report_date", 1).cast("timestamp_ntz")
    steps = union_by_name(
        [views, conversion_days.withColumn("event_timestamp", day_end)]
    )
    transitions = sum_by_previous_value(
        steps.withColumn("moves", lit(1)),
        keys=user_day_key,
        time="event_timestamp",
        tie_break="event_id",
        value="channel_type",
        measures=["moves"],
    ).toDF("from_channel", "to_channel", "moves")
    return transitions.filter(coalesce("from_channel", "to_channel").isNotNull())


def compute_channel_removal_effect(transitions: DataFrame) -> DataFrame:
    """Compute the share of conversions that would be lost by removing each channel.

    The transitions form an absorbing Markov chain (Anderl et al., "Mapping the customer journey",
    2016). Its size is bounded by the channel lookup table, so it is solved on the driver.
    """
    transition_rows = transitions.collect()
    channels = sorted({row.to_channel for row in transition_rows} - {None})
    return small_table(
        transitions.sparkSession,
        _solve_markov_chain(transition_rows, channels),
        "channel_type string, touches bigint, base_probability double, probability_without double",
    ).withColumn("removal_effect", 1 - ratio("probability_without", "base_probability"))


def _solve_markov_chain(transition_rows: list[Row], channels: list[str]) -> list[tuple]:
    """Return each channel's touch count and the conversion probability with and without it."""
    # The last row is the start state, and the last column is the conversion state.
    state_index = {name: i for i, name in enumerate([*channels, None])}
    counts = np.zeros((len(state_index), len(state_index)))
    for row in transition_rows:
        counts[state_index[row.from_channel], state_index[row.to_channel]] = row.moves
    touches = counts[:, :-1].sum(axis=0)
    initial_probs = counts[-1, :-1] / max(counts[-1].sum(), 1)
    transition_probs = counts[:-1] / touches[:, None]

    # Fundamental matrix: entry [a, b] is the expected number of visits to b starting from a.
    # Removing a channel loses exactly the conversions whose path reaches it, so a single matrix
    # inversion covers all channels.
    expected_visits = np.linalg.inv(np.eye(len(channels)) - transition_probs[:, :-1])
    conversion_probs = expected_visits @ transition_probs[:, -1]
    hitting_probs = initial_probs @ expected_visits / expected_visits.diagonal()
    base_prob = float(initial_probs @ conversion_probs)
    probs_without = np.maximum(base_prob - hitting_probs * conversion_probs, 0)
    return [
        (name, int(touches[i]), base_prob, float(probs_without[i]))
        for i, name in enumerate(channels)
    ]
