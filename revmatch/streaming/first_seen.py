"""Append-only jobs that keep the first delivery of each key and never update a written row."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from revmatch.functions.classes import is_intent, is_linked
from revmatch.functions.money import to_money
from revmatch.functions.times import HOUR
from revmatch.models.reconciliation import reconcile_with_intent
from revmatch.operators.dedup import dedup_earliest
from revmatch.operators.joins import left_join_unique
from revmatch.session import run_concurrently
from revmatch.sources.feeds import CLIENT_EVENTS, SERVER_LOGS
from revmatch.sources.scratch import materialize
from revmatch.sources.store import TableStore, Transaction
from revmatch.streaming.journal import WEIGHT_COLUMN, Changelog, net
from revmatch.streaming.runner import Batch, StreamJob

UNIQUE_EVENTS = "unique_events"
MATCHED_PAYMENTS = "matched_payments"

# Maximum time between a payment and its matching intent, in either direction.
MATCH_WINDOW = HOUR

_SEEN_EVENTS = "match_seen_events"
_SEEN_PAYMENTS = "match_seen_payments"
_PENDING_PAYMENTS = Changelog("match_waiting_payments", "ext_id")


def append_first_deliveries(
    transaction: Transaction, table: str, arrivals: DataFrame, key: str
) -> DataFrame:
    """Append the earliest row for each key not already in `table`, and return those rows."""
    transaction.declare(table, arrivals, sorted_by=key)
    existing = transaction.lookup(table, key, arrivals.select(key))
    new_rows = dedup_earliest(arrivals, [key]).join(existing, key, "left_anti")
    return transaction.append(table, new_rows)


def drop_redeliveries(transaction: Transaction, batch: Batch) -> None:
    """Deduplicate events by `event_id` within and across batches, and append the new ones."""
    append_first_deliveries(
        transaction, UNIQUE_EVENTS, batch[CLIENT_EVENTS.name], "event_id"
    )


def match_payments(transaction: Transaction, batch: Batch) -> None:
    """Append payments whose match result is final, and buffer the rest as pending.

    A result is final when the payment has no link or its linked event has arrived. Only payments
    that arrive before their event or have a dangling link remain pending.
    """
    append_unseen = partial(append_first_deliveries, transaction)
    new_events, new_payments = run_concurrently(
        transaction.spark,
        [
            partial(
                append_unseen,
                _SEEN_EVENTS,
                _select_event_state(batch[CLIENT_EVENTS.name]),
                "event_id",
            ),
            partial(append_unseen, _SEEN_PAYMENTS, batch[SERVER_LOGS.name], "tx_id"),
        ],
    )
    incoming = new_payments.withColumn(WEIGHT_COLUMN, lit(0).cast("long"))
    transaction.declare(
        _PENDING_PAYMENTS.name, incoming, sorted_by=_PENDING_PAYMENTS.key
    )
    buffered = _PENDING_PAYMENTS.lookup(transaction, new_events.select("event_id"))
    linked_events = transaction.lookup(
        _SEEN_EVENTS, "event_id", new_payments.select("ext_id")
    )
    joined = materialize(
        _join_payments_to_events(incoming, linked_events).unionByName(
            _join_payments_to_events(buffered, new_events)
        )
    )

    is_pending = is_linked() & col("event_id").isNull()
    pending_changes = joined.withColumn(
        WEIGHT_COLUMN, is_pending.cast("long") - col(WEIGHT_COLUMN)
    ).filter(col(WEIGHT_COLUMN) != 0)
    run_concurrently(
        transaction.spark,
        [
            partial(
                transaction.append,
                MATCHED_PAYMENTS,
                _build_match_results(joined.filter(~is_pending)),
            ),
            partial(
                _PENDING_PAYMENTS.record,
                transaction,
                pending_changes.select(*incoming.columns),
            ),
        ],
    )


def flush_pending_payments(store: TableStore) -> None:
    """Append all pending payments as unmatched. Call this once the input has ended."""
    with store.transaction() as transaction:
        if _PENDING_PAYMENTS.name in transaction:
            pending = net(transaction.read(_PENDING_PAYMENTS.name))
            flushed = _PENDING_PAYMENTS.record(
                transaction, pending.withColumn(WEIGHT_COLUMN, -col(WEIGHT_COLUMN))
            )
            empty_events = transaction.read(_SEEN_EVENTS).limit(0)
            transaction.append(
                MATCHED_PAYMENTS,
                _build_match_results(_join_payments_to_events(flushed, empty_events)),
            )


def _select_event_state(events: DataFrame) -> DataFrame:
    """Select the state needed for matching: every event's id, plus timestamp and value for intents."""
    return events.select(
        "event_id",
        when(is_intent(), col("event_timestamp")).alias("client_timestamp"),
        when(is_intent(), to_money("intent_value")).alias("intent_value"),
        "load_id",
    )


def _join_payments_to_events(payments: DataFrame, events: DataFrame) -> DataFrame:
    return left_join_unique(
        payments, "ext_id", events.drop("load_id"), "event_id", "tx_id"
    )


def _build_match_results(joined: DataFrame) -> DataFrame:
    """Build the output rows. Only intents within the match window count as matches."""
    paid_at = col("tx_timestamp")
    intent_at = col("client_timestamp")
    in_window = F.abs(paid_at - intent_at) <= lit(MATCH_WINDOW)
    client_columns = ["event_id", "client_timestamp", "intent_value"]
    matched = joined.withColumns(
        {name: when(in_window, col(name)) for name in client_columns}
    )
    return reconcile_with_intent(matched).drop("lag_minutes", "report_date")


DEDUP_JOB = StreamJob(
    "dedup", {CLIENT_EVENTS.name: CLIENT_EVENTS.columns}, drop_redeliveries
)

RECONCILE_JOB = StreamJob(
    "reconcile",
    {
        CLIENT_EVENTS.name: [
            "event_id",
            "event_name",
            "event_timestamp",
            "intent_value",
        ],
        SERVER_LOGS.name: SERVER_LOGS.columns,
    },
    match_payments,
)
