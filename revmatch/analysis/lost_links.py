"""Analyze unlinked payments: detect consecutive runs and outages, and match them to intents."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    length,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from revmatch.functions.classes import is_linked, is_unattributed
from revmatch.functions.measures import sum_columns
from revmatch.functions.money import total
from revmatch.functions.times import HOUR, slot_of, slot_start
from revmatch.operators.joins import anti_join_keys, union_by_name
from revmatch.operators.runs import find_consecutive_runs
from revmatch.operators.timeline import with_running_state

_NUM_BUCKETS = 1024


def find_attribution_runs(classified_payments: DataFrame) -> DataFrame:
    """Find consecutive runs of linked and unlinked payments in id order.

    A few long unlinked runs suggest an outage, while many short ones suggest sporadic link loss.
    Ids are sorted by length and then lexicographically, so that tx_999 precedes tx_1000.
    """
    payments = classified_payments.select(
        struct(length("tx_id").alias("length"), "tx_id").alias("position"),
        is_linked().alias("linked"),
        lit(1).alias("tx_count"),
        "server_amount",
        col("tx_timestamp").alias("first_tx_at"),
        col("tx_timestamp").alias("last_tx_at"),
    )
    measures = {
        "tx_count": F.sum,
        "server_amount": F.sum,
        "first_tx_at": F.min,
        "last_tx_at": F.max,
    }
    return find_consecutive_runs(payments, "position", "linked", measures).select(
        col("first.tx_id").alias("first_tx_id"),
        col("last.tx_id").alias("last_tx_id"),
        "linked",
        *measures,
    )


def get_payments_by_id(
    classified_payments: DataFrame, tx_ids: Sequence[str]
) -> DataFrame:
    """Return the payments in `tx_ids` sorted by id, for example to inspect a run boundary."""
    payments = classified_payments.filter(col("tx_id").isin(list(tx_ids))).orderBy(
        "tx_id"
    )
    return payments.select(
        "tx_id", "ext_id", "status", "server_amount", "reconciliation_status"
    )


def detect_attribution_outages(
    events: DataFrame,
    classified_payments: DataFrame,
    min_payments: int = 2,
    min_unlinked_share: Decimal = Decimal("0.9"),
) -> DataFrame:
    """Find periods of consecutive clock hours in which nearly all payments are unlinked.

    An `event_count` near 0 means that client tracking was also down; otherwise only link
    propagation failed.
    """
    hourly_payments = classified_payments.groupBy(
        slot_of("tx_timestamp", HOUR).alias("hour")
    ).agg(
        count("*").alias("tx_count"),
        count_if(~is_linked()).alias("unlinked_count"),
        total("server_amount", is_unattributed()).alias("unattributed_revenue"),
    )
    outage_hours = hourly_payments.filter(
        (col("tx_count") >= min_payments)
        & (col("unlinked_count") >= col("tx_count") * lit(min_unlinked_share))
    )
    hourly_events = events.groupBy(
        slot_of("event_timestamp", HOUR).alias("hour")
    ).count()
    # Gaps and islands: hour minus row number is constant across consecutive hours.
    # The unpartitioned window has only one row per outage hour.
    island_id = col("hour") - row_number().over(Window.orderBy("hour"))
    return (
        outage_hours.join(hourly_events, "hour", "left")
        .withColumn("stretch", island_id)
        .groupBy("stretch")
        .agg(
            slot_start(F.min("hour"), HOUR).alias("outage_start"),
            slot_start(F.max("hour") + 1, HOUR).alias("outage_end"),
            *sum_columns(["tx_count", "unlinked_count", "unattributed_revenue"]),
            total("count").alias("event_count"),
        )
        .drop("stretch")
    )


def recover_lost_links(
    intents: DataFrame, classified_payments: DataFrame, lookback: timedelta = HOUR
) -> DataFrame:
    """Match each unlinked payment to the intent that most likely led to it.

    Candidates are intents that no payment references, with the same user and amount, at most
    `lookback` before the payment. The latest is selected, with ties broken by lowest id.
    `contested` flags matches whose intent is also selected for another payment.

    To avoid a range join, payments and intents are unioned into one timeline per user and amount,
    where a running count tracks the intents within the lookback window.
    """
    unmatched_intents = anti_join_keys(
        intents, "event_id", classified_payments.select("ext_id")
    )
    unlinked_payments = classified_payments.filter(~is_linked()).select(
        "tx_id",
        "user_id",
        "server_amount",
        col("tx_timestamp").alias("at"),
        lit(0).alias("change"),
    )
    timeline = union_by_name(
        [unlinked_payments, _match_window_boundaries(unmatched_intents, lookback)]
    )

    # On timestamp ties, sort window starts, then payments, then ends, so both bounds are inclusive.
    sort_cols = ["at", desc("change"), desc("intent_id"), "tx_id"]
    running_state = with_running_state(
        timeline, ["user_id", "server_amount"], sort_cols, "change", "enters"
    )
    matches = running_state.filter(col("tx_id").isNotNull()).select(
        "tx_id",
        "user_id",
        "server_amount",
        col("balance").alias("candidates"),
        when(col("balance") > 0, col("latest")).alias("event_id"),
    )

    # A burst of payments can all match one intent, so salt the count and the join to avoid skew.
    salted = matches.withColumn("lane", pmod(F.hash("tx_id"), lit(_NUM_BUCKETS)))
    bucket_counts = (
        salted.filter(col("event_id").isNotNull()).groupBy("event_id", "lane").count()
    )
    is_contested = F.sum("count").over(Window.partitionBy("event_id")) > 1
    contested_buckets = bucket_counts.withColumn("contested", is_contested).filter(
        "contested"
    )
    flagged = salted.join(contested_buckets, ["event_id", "lane"], "left").fillna(
        {"contested": False}
    )
    return flagged.select(*matches.columns, "contested")


def _match_window_boundaries(intents: DataFrame, lookback: timedelta) -> DataFrame:
    """Emit a window start (+1) at each intent's timestamp and an end (-1) `lookback` later."""

    def make_boundary(delta: int, timestamp: Column) -> Column:
        return struct(lit(delta).alias("change"), timestamp.alias("at"))

    start = col("event_timestamp")
    return (
        intents.filter(col("intent_value").isNotNull())
        .select(
            col("event_id").alias("intent_id"),
            "user_id",
            col("intent_value").alias("server_amount"),
            inline(
                array(make_boundary(1, start), make_boundary(-1, start + lit(lookback)))
            ),
        )
        .withColumn("enters", when(col("change") > 0, col("intent_id")))
    )
