"""Break down each user's daily dashboard-to-ledger gap into individual intents and payments."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from revmatch.functions.classes import is_completed, is_failed, is_linked
from revmatch.functions.money import coalesce_zero
from revmatch.functions.times import day_of
from revmatch.operators.joins import left_join_unique, union_with_label
from revmatch.sources.scratch import materialize

_SALT_BUCKETS = 1024
_USER_DAY_KEY = ("user_id", "report_date")
_ITEM_COLUMNS = ("item_id", *_USER_DAY_KEY, "cause", "gap_amount")


def gap_drilldown(intents: DataFrame, classified_payments: DataFrame) -> DataFrame:
    """Return the intents and completed payments behind each gap, with `cause` and `gap_amount`.

    Each intent is matched to the earliest completed payment that references it. Pairs with the same
    user, day and amount are excluded; otherwise both rows are labeled `other_user`, `other_day` or
    `price_drift`. Unmatched intents are `failed` or `unsettled`, and unmatched payments are
    `unattributed`, `broken_link` or `repeat_charge`. A user-day's amounts sum to `user_day_gap`,
    which is settled revenue minus client-declared revenue. Payments are scanned twice.
    """
    intent_items = materialize(_classify_intent_gaps(intents, classified_payments))
    payment_items = _classify_payment_gaps(
        classified_payments.filter(is_completed()), intent_items
    )
    items = union_with_label(
        "item_type",
        {"intent": intent_items.select(*_ITEM_COLUMNS), "payment": payment_items},
    )
    return _with_user_day_gap(materialize(items.filter(isnotnull("cause"))))


def filter_items(
    items: DataFrame,
    ids: Sequence[str] | None = None,
    user: str | None = None,
    gap: Decimal | None = None,
) -> DataFrame:
    """Filter drill-down items by any combination of item ids, user and absolute user-day gap."""
    if ids is not None:
        items = items.filter(col("item_id").isin(list(ids)))
    if user is not None:
        items = items.filter(col("user_id") == user)
    return items if gap is None else items.filter(F.abs("user_day_gap") == abs(gap))


def _classify_intent_gaps(intents: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one item per intent with its `settled_by` payment; `cause` is null if they match."""
    payment_struct = struct("tx_timestamp", "tx_id", *_USER_DAY_KEY, "server_amount")
    payments_by_intent = (
        payments.filter(is_linked())
        .groupBy(col("ext_id").alias("event_id"))
        .agg(
            F.min(when(is_completed(), payment_struct)).alias("first"),
            bool_or(is_failed()).alias("declined"),
        )
    )
    intent_date = day_of("event_timestamp")
    intent_value = coalesce_zero("intent_value")
    cause = (
        when(isnull("first"), when(col("declined"), "failed").otherwise("unsettled"))
        .when(col("first.user_id") != col("user_id"), "other_user")
        .when(col("first.report_date") != intent_date, "other_day")
        .when(col("first.server_amount") != intent_value, "price_drift")
    )
    return (
        intents.join(payments_by_intent, "event_id", "left")
        .select("event_id", "user_id", intent_date, cause, -intent_value, "first.tx_id")
        .toDF(*_ITEM_COLUMNS, "settled_by")
    )


def _classify_payment_gaps(
    completed_payments: DataFrame, intent_items: DataFrame
) -> DataFrame:
    intent_lookup = intent_items.select("item_id", "settled_by", "cause")
    cause = (
        when(~is_linked(), "unattributed")
        .when(isnull("item_id"), "broken_link")
        .when(col("tx_id") != col("settled_by"), "repeat_charge")
        .otherwise(col("cause"))
    )
    joined = left_join_unique(
        completed_payments, "ext_id", intent_lookup, "item_id", "tx_id"
    )
    return joined.select("tx_id", *_USER_DAY_KEY, cause, "server_amount").toDF(
        *_ITEM_COLUMNS
    )


def _with_user_day_gap(items: DataFrame) -> DataFrame:
    """Add `user_day_gap`, salting the aggregation and join to avoid skew from high-volume users.

    User-days with a single item fall back to that item's `gap_amount`.
    """
    salted_keys = [*_USER_DAY_KEY, "lane"]
    user_day_window = Window.partitionBy(*_USER_DAY_KEY)
    salted = items.withColumn("lane", pmod(xxhash64("item_id"), lit(_SALT_BUCKETS)))
    multi_item_totals = (
        salted.groupBy(*salted_keys)
        .agg(count("*").alias("count"), F.sum("gap_amount").alias("sum"))
        .withColumns(
            {name: F.sum(name).over(user_day_window) for name in ("count", "sum")}
        )
        .filter(col("count") > 1)
    )
    gap = coalesce("sum", "gap_amount").alias("user_day_gap")
    return salted.join(multi_item_totals, salted_keys, "left").select(
        *items.columns, gap
    )
