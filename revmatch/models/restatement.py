"""Find and recompute the reconciliation rows affected by an incremental load."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from revmatch.functions.money import to_money
from revmatch.models.reconciliation import reconcile
from revmatch.operators.dedup import upsert_by_key
from revmatch.operators.joins import having_key
from revmatch.sources.feeds import SERVER_LOGS
from revmatch.sources.scratch import materialize


class Restatement(NamedTuple):
    """The existing rows that a load may change, and all affected rows after recomputation."""

    before: DataFrame
    after: DataFrame


def restate(
    existing: DataFrame,
    new_payments: DataFrame,
    new_event_ids: DataFrame,
    get_current_intents: Callable[[DataFrame], DataFrame],
) -> Restatement:
    """Rerun reconciliation for payments that are newly loaded or reference a newly loaded event.

    `new_payments` are staged rows from later loads than any in `existing`. `get_current_intents`
    takes a DataFrame of event ids and returns a superset of their intents as of the new load.
    """
    matched_by_tx = having_key(existing, "tx_id", new_payments.select("tx_id"))
    matched_by_event = having_key(existing, "ext_id", new_event_ids)
    before = materialize(matched_by_tx.unionByName(matched_by_event).distinct())

    target = before.withColumnRenamed("server_amount", "amount").select(
        *SERVER_LOGS.columns
    )
    updates = new_payments.withColumn("amount", to_money("amount"))
    ext_ids = target.select("ext_id").union(updates.select("ext_id"))
    payments = upsert_by_key(target, updates, ["tx_id"], order=())
    return Restatement(before, reconcile(payments, get_current_intents(ext_ids)))


def changed_rows(restatement: Restatement) -> DataFrame:
    """Return inserted and updated rows, with their `change_type` and previous report date."""
    before, after = restatement
    previous = before.select("tx_id", struct(*after.columns).alias("previous"))
    return (
        after.join(previous, "tx_id", "left")
        .filter(~struct(*after.columns).eqNullSafe(col("previous")))
        .select(
            *after.columns,
            when(isnull("previous"), "inserted")
            .otherwise("updated")
            .alias("change_type"),
            col("previous.report_date").alias("previous_date"),
        )
    )
