"""Incrementally refresh the stored reconciliation and daily summary."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from revmatch.models.graph import Models
from revmatch.models.reconciliation import revenue_summary
from revmatch.models.restatement import changed_rows, restate
from revmatch.models.staging import stage_intents, stage_payments
from revmatch.operators.joins import having_key, anti_join_keys
from revmatch.plans.marts import INTENTS_LOAD, RECONCILED_LOAD, write_revenue_facts
from revmatch.sources.feeds import FEEDS
from revmatch.sources.scratch import materialize_all
from revmatch.sources.store import TOMBSTONE_COLUMN, TableStore, Transaction

CHANGES = "reconciliation_changes"

# The purchase intents as of the `INTENTS_LOAD` watermark.
CURRENT_INTENTS = "current_intents"


def full_refresh_as_of(
    raw: Mapping[str, DataFrame], store: TableStore, load_id: int
) -> None:
    """Fully rebuild the reconciliation and the daily summary from the loads up to `load_id`."""
    with store.transaction() as transaction:
        models = Models(
            _filter_up_to_load(raw, load_id),
            intents=_rebuild_intents_as_of(transaction, raw, load_id),
        )
        write_revenue_facts(transaction, models.fct_reconciliation)
        transaction.progress[RECONCILED_LOAD] = load_id


def apply_incremental_loads(
    raw: Mapping[str, DataFrame], store: TableStore, load_id: int
) -> DataFrame:
    """Apply pending loads up to `load_id` and return the changed rows.

    Only date partitions that contain or previously contained a changed payment are rewritten, and
    the changed rows are appended to the `CHANGES` log. A load must be complete in both feeds before
    it is applied. Reapplying it is idempotent: nothing is written and the same rows are returned.

    Historical raw rows are read only by the first incremental run after a full build, which stores
    the intents.
    """
    snapshot = store.snapshot()
    if RECONCILED_LOAD not in snapshot.progress:
        raise ValueError(
            f"{store.root} holds no reconciliation to advance; build one first"
        )
    last_load_id = snapshot.progress[RECONCILED_LOAD]
    if load_id > last_load_id or CHANGES not in snapshot:
        with store.transaction() as transaction:
            if transaction.progress.get(INTENTS_LOAD) != last_load_id:
                _rebuild_intents_as_of(transaction, raw, last_load_id)
            changes = _apply_loads_since(
                transaction, last_load_id, _filter_up_to_load(raw, load_id)
            )
            log_entries = changes.withColumn("load_id", lit(load_id).cast("long"))
            _overwrite_affected_partitions(
                transaction, transaction.append(CHANGES, log_entries)
            )
            watermark_keys = RECONCILED_LOAD, INTENTS_LOAD
            transaction.progress.update(
                dict.fromkeys(watermark_keys, max(last_load_id, load_id))
            )
    return (
        store.read(CHANGES)
        .filter(col("load_id") == load_id)
        .drop("previous_date", "load_id")
    )


def _rebuild_intents_as_of(
    transaction: Transaction, raw: Mapping[str, DataFrame], load_id: int
) -> DataFrame:
    transaction.progress[INTENTS_LOAD] = load_id
    return transaction.replace(
        CURRENT_INTENTS,
        stage_intents(_filter_up_to_load(raw, load_id)["client_events"]),
    )


def _apply_loads_since(
    transaction: Transaction, load_id: int, raw: Mapping[str, DataFrame]
) -> DataFrame:
    """Upsert the loads after `load_id` into the stored intents and return the changed payments."""
    events, payments = (
        raw[feed.name].filter(col("load_id") > load_id) for feed in FEEDS
    )
    # Materializing gives the new rows a known size; if it is small, no stored table is shuffled.
    new_payments, new_intents, new_event_ids = materialize_all(
        [stage_payments(payments), stage_intents(events), events.select("event_id")]
    )
    redelivered_intents = having_key(
        transaction.read(CURRENT_INTENTS), "event_id", new_event_ids
    )
    intent_changes = new_intents.withColumn(TOMBSTONE_COLUMN, lit(False)).join(
        redelivered_intents.select("event_id"), "event_id", "full"
    )
    transaction.upsert(
        CURRENT_INTENTS, intent_changes.fillna({TOMBSTONE_COLUMN: True}), ["event_id"]
    )

    lookup_intents = partial(having_key, transaction.read(CURRENT_INTENTS), "event_id")
    reconciliation = transaction.read("fct_reconciliation")
    return changed_rows(
        restate(reconciliation, new_payments, new_event_ids, lookup_intents)
    )


def _overwrite_affected_partitions(
    transaction: Transaction, changes: DataFrame
) -> None:
    """Rewrite the reconciliation and summary for affected dates, collecting only the date list."""
    changed_dates = changes.select(
        explode(array("report_date", "previous_date")).alias("day")
    )
    partition_dates = [row.day for row in changed_dates.dropna().distinct().collect()]
    if not partition_dates:
        return
    is_affected = col("report_date").isin(partition_dates)

    reconciliation = transaction.read("fct_reconciliation")
    unchanged_rows = anti_join_keys(
        reconciliation.filter(is_affected), "tx_id", changes.select("tx_id")
    )
    replacement_rows = unchanged_rows.unionByName(
        changes.select(*reconciliation.columns)
    )
    transaction.replace_days("fct_reconciliation", replacement_rows, partition_dates)

    recomputed_summary = revenue_summary(
        transaction.read("fct_reconciliation").filter(is_affected)
    )
    unchanged_summary = transaction.read("fct_revenue_summary").filter(~is_affected)
    transaction.replace(
        "fct_revenue_summary", unchanged_summary.unionByName(recomputed_summary)
    )


def _filter_up_to_load(
    raw: Mapping[str, DataFrame], load_id: int
) -> dict[str, DataFrame]:
    return {
        feed.name: raw[feed.name].filter(col("load_id") <= load_id) for feed in FEEDS
    }
