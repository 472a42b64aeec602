"""Client-side reconciliation: the settlement outcome of each purchase intent."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    lit,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
)

from revmatch.functions.classes import is_completed, is_failed, is_linked
from revmatch.functions.money import coalesce_zero, to_money, total
from revmatch.functions.times import HOUR, day_of
from revmatch.operators.joins import left_join_unique

SETTLEMENT_WAIT = HOUR


def intent_settlement(intents: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each intent's linked payment totals and outcome, regardless of payment user or time."""
    payment_totals = (
        payments.filter(is_linked())
        .groupBy(col("ext_id").alias("event_id"))
        .agg(
            count("*").alias("attempts"),
            count_if(is_completed()).alias("completed_txns"),
            count_if(is_failed()).alias("failed_txns"),
            total(to_money("amount"), is_completed()).alias("settled_amount"),
        )
    )
    outcome = (
        when(col("completed_txns") > 1, "double_charged")
        .when(col("completed_txns") == 1, "settled")
        .when(col("failed_txns") > 0, "failed")
        .when(col("attempts") > 0, "unresolved")
        .otherwise("unpaid")
    )
    return intents.join(payment_totals, "event_id", "left").select(
        "event_id",
        "user_id",
        "intent_value",
        *[
            coalesce_zero(measure).alias(measure)
            for measure in payment_totals.columns[1:]
        ],
        outcome.alias("outcome"),
    )


def find_unsettled_intents(
    intents: DataFrame, payments: DataFrame, max_wait: timedelta = SETTLEMENT_WAIT
) -> DataFrame:
    """Return intents that are not followed by a completed payment within `max_wait`.

    The `reason` is `failed` if a payment in that window failed, `unresolved` if payments in the
    window have no final status, and `no_payment` if there are none. `intents` is scanned twice.
    """
    intent_ts = col("event_timestamp")
    intent_times = intents.select("event_id", intent_ts)
    status_in_window = (
        left_join_unique(payments, "ext_id", intent_times, "event_id", "tx_id")
        .filter(col("tx_timestamp").between(intent_ts, intent_ts + lit(max_wait)))
        .groupBy("event_id")
        .agg(
            bool_or(is_completed()).alias("settled"),
            bool_or(is_failed()).alias("declined"),
        )
    )
    reason = (
        when(col("settled").isNull(), "no_payment")
        .when(col("declined"), "failed")
        .otherwise("unresolved")
    )
    return (
        intents.join(status_in_window, "event_id", "left")
        .filter(~col("settled").eqNullSafe(True))
        .select(
            "event_id", "user_id", intent_ts, "intent_value", reason.alias("reason")
        )
    )


def build_revenue_bridge(
    intents: DataFrame, classified_payments: DataFrame
) -> DataFrame:
    """Build a daily bridge from client dashboard revenue to ledger revenue, exact to the cent.

    An intent is settled by its earliest completed payment. `ledger_revenue` is `dashboard_revenue`
    minus `unsettled` (unpaid intents), plus `timing` (intent and payment on different days),
    `price_drift` (paid at a different price), `repeat_charges` (extra payments for a settled intent),
    `broken_links` (linked payments with no matching intent) and `unattributed` (unlinked payments).
    """
    intent_values = intents.select(
        "event_id",
        day_of("event_timestamp").alias("intended_on"),
        coalesce_zero("intent_value").alias("value"),
    )
    daily_payments = _aggregate_payments_by_link_and_day(classified_payments)
    joined = intent_values.join(
        daily_payments, col("event_id") == col("ext_id"), "full"
    )

    # Explode each row into a client entry on the intent date and a ledger entry on the payment date.
    # An intent paid on several days gets a client entry only for the first, to avoid double counting.
    has_intent = col("event_id").isNotNull()
    is_unpaid = col("paid_on").isNull()
    is_settlement = has_intent & col("is_first_day")
    entry_dates = array(when(is_unpaid | is_settlement, col("intended_on")), "paid_on")
    entries = joined.select("*", posexplode(entry_dates).alias("side", "report_date"))
    is_client = col("side") == 0
    is_ledger = col("side") == 1

    value = col("value")
    amount = col("amount")
    first_amount = col("first_amount")
    repeat_amount = amount - when(is_settlement, first_amount).otherwise(0)
    return (
        entries.filter(col("report_date").isNotNull())
        .groupBy("report_date")
        .agg(
            total(value, is_client).alias("dashboard_revenue"),
            total(value, is_client & is_unpaid).alias("unsettled"),
            total(when(is_client, -value).otherwise(value), is_settlement).alias(
                "timing"
            ),
            total(first_amount - value, is_ledger & is_settlement).alias("price_drift"),
            total(repeat_amount, is_ledger & has_intent).alias("repeat_charges"),
            total(amount, is_ledger & ~has_intent & is_linked()).alias("broken_links"),
            total(amount, is_ledger & ~is_linked()).alias("unattributed"),
            total(amount, is_ledger).alias("ledger_revenue"),
        )
    )


def _aggregate_payments_by_link_and_day(classified_payments: DataFrame) -> DataFrame:
    """Aggregate completed payments to one row per `ext_id` and day to avoid join key skew."""
    daily_payments = (
        classified_payments.filter(is_completed())
        .groupBy("ext_id", col("report_date").alias("paid_on"))
        .agg(
            F.sum("server_amount").alias("amount"),
            min_by("server_amount", struct("tx_timestamp", "tx_id")).alias(
                "first_amount"
            ),
        )
    )
    row_num = row_number().over(Window.partitionBy("ext_id").orderBy("paid_on"))
    return daily_payments.withColumn("is_first_day", row_num == 1)
