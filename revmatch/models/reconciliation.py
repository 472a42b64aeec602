"""Match payments to purchase intents and aggregate the result by day.

The ledger is the source of truth for revenue, so it drives the join: every payment appears exactly
once, matched or not. Intents with no payment are excluded; `analysis.settlement` covers those.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from revmatch.functions.money import coalesce_zero, total
from revmatch.functions.times import minutes_between
from revmatch.models.staging import classify_payments, stage_intents
from revmatch.operators.joins import left_join_unique, prefilter_by_keys
from revmatch.vocabulary import DAY_TOTAL

_COLUMNS = (
    "tx_id",
    "tx_timestamp",
    "user_id",
    "status",
    "server_amount",
    "ext_id",
    "event_id",
    "client_timestamp",
    "intent_value",
    "product_id",
    "reconciliation_status",
    "amount_delta",
    "server_after_client",
    "lag_minutes",
    "report_date",
)


def reconcile(
    payments: DataFrame, intents: DataFrame, with_intent_user: bool = False
) -> DataFrame:
    """Left-join each staged payment to its intent on `ext_id` and assign a revenue class.

    Matching uses only the join key, and several payments may match one intent. `with_intent_user`
    adds `intent_user_id`, which may differ from the payment's `user_id`.
    """
    renamed_intents = intents.withColumnsRenamed(
        {"user_id": "intent_user_id", "event_timestamp": "client_timestamp"}
    )
    joined = left_join_unique(payments, "ext_id", renamed_intents, "event_id", "tx_id")
    return reconcile_with_intent(
        joined, keep=["intent_user_id"] if with_intent_user else []
    )


def reconcile_with_intent(joined: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build reconciliation rows from staged payments already joined to their intents.

    `amount_delta` treats a missing intent as 0; `server_after_client` and `lag_minutes` are null
    for unmatched payments. Extra columns are dropped unless they are listed in `keep`.
    """
    reconciled = classify_payments(joined).withColumns(
        {
            "amount_delta": col("server_amount") - coalesce_zero("intent_value"),
            "server_after_client": col("tx_timestamp") >= col("client_timestamp"),
            "lag_minutes": minutes_between("client_timestamp", "tx_timestamp"),
        }
    )
    return reconciled.select(
        *[name for name in _COLUMNS if name in reconciled.columns], *keep
    )


def lookup_intents(raw_events: DataFrame, event_ids: DataFrame) -> DataFrame:
    """Return a superset of the current intents for `event_ids`.

    Avoids shuffling the feed when there are few ids.
    """
    return stage_intents(prefilter_by_keys(raw_events, "event_id", event_ids))


def revenue_measures() -> list[Column]:
    """Return payment count, ledger amount and declared value aggregates for reconciliation rows.

    `server_revenue` sums all ledger amounts, including failed payments; the revenue class indicates
    whether the money was received. An intent's value counts once per payment that references it.
    """
    return [
        count("*").alias("tx_count"),
        total("server_amount").alias("server_revenue"),
        total("intent_value").alias("client_declared_revenue"),
    ]


def with_revenue_delta(totals: DataFrame) -> DataFrame:
    """Add `revenue_delta`: server revenue minus client-declared revenue."""
    delta = col("server_revenue") - col("client_declared_revenue")
    return totals.withColumn("revenue_delta", delta)


def revenue_summary(reconciliation: DataFrame) -> DataFrame:
    """Aggregate by day and revenue class (including null), and add a `TOTAL` row per day."""
    date_col = "report_date"
    class_col = "reconciliation_status"
    class_totals = reconciliation.groupBy(date_col, class_col).agg(*revenue_measures())
    measures = class_totals.columns[2:]
    exploded = class_totals.withColumn(
        class_col, explode(array(class_col, lit(DAY_TOTAL)))
    )
    totals = exploded.groupBy(date_col, class_col).agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    return with_revenue_delta(totals)
