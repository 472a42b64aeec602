"""Fully rebuild the six marts and publish them in a single commit."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from revmatch.functions.money import total
from revmatch.models.graph import VIEWS, Models
from revmatch.models.reconciliation import revenue_summary
from revmatch.operators.joins import union_by_name, union_with_label
from revmatch.session import run_concurrently
from revmatch.sources.feeds import FEEDS
from revmatch.sources.store import TableStore, Transaction
from revmatch.vocabulary import DAY_TOTAL

# The two fact tables that grow with traffic are partitioned by date, so that each day can be read
# or reprocessed independently.
DAY_COLUMNS = {"fct_reconciliation": "report_date", "fct_user_journey": "activity_date"}

# Watermark that tells an incremental refresh which loads the reconciliation already includes.
RECONCILED_LOAD = "reconciled_load"

# Watermark for the intents that an incremental refresh stores. A full build may make them stale.
INTENTS_LOAD = "current_intents_load"


def newest_load(raw: Mapping[str, DataFrame] | Models) -> int:
    """Return the maximum `load_id` across both raw tables, or 0 if both are empty."""
    load_ids = union_by_name(raw[feed.name].select("load_id") for feed in FEEDS)
    return load_ids.agg(F.max("load_id")).first()[0] or 0


def publish_marts(models: Models, store: TableStore) -> Models:
    """Replace the stored marts, and return the models with those marts read from the store.

    Staging is computed once, then independent marts are built concurrently.
    Readers see the previous build until all six are written.
    """
    staged_models = models.staged_once()
    independent_marts = ("fct_user_journey", "dim_users", "dim_products", "dim_dates")
    with store.transaction() as transaction:

        def write_mart(name: str) -> DataFrame:
            return transaction.replace(name, staged_models[name], DAY_COLUMNS.get(name))

        jobs = [partial(write_mart, name) for name in independent_marts]
        jobs.append(
            partial(write_revenue_facts, transaction, staged_models.fct_reconciliation)
        )
        jobs.append(partial(newest_load, models))
        *written_marts, revenue_facts, load_id = run_concurrently(store.spark, jobs)
        transaction.progress[RECONCILED_LOAD] = load_id
        transaction.progress.pop(INTENTS_LOAD, None)
    return staged_models.using(
        **dict(zip(independent_marts, written_marts)), **revenue_facts
    )


def write_revenue_facts(
    transaction: Transaction, reconciliation: DataFrame
) -> dict[str, DataFrame]:
    """Write the reconciliation and the daily summary derived from it; return both stored tables."""
    detail_table = "fct_reconciliation"
    summary_table = "fct_revenue_summary"
    detail_df = transaction.replace(
        detail_table, reconciliation, DAY_COLUMNS[detail_table]
    )
    return {
        detail_table: detail_df,
        summary_table: transaction.replace(summary_table, revenue_summary(detail_df)),
    }


def register_views(models: Models, names: tuple[str, ...] = VIEWS) -> None:
    """Register the named models as temporary views for `spark.sql`."""
    for name in names:
        models[name].createOrReplaceTempView(name)


def control_totals(models: Models) -> DataFrame:
    """Return each mart's row count and control total, to verify no amount was lost between marts.

    The totals of the two revenue facts must match, as must those of `fct_user_journey` and
    `dim_users`.
    """
    totals = {
        "fct_reconciliation": total("server_amount"),
        "fct_revenue_summary": total(
            "server_revenue", col("reconciliation_status") == DAY_TOTAL
        ),
        "fct_user_journey": total("server_revenue"),
        "dim_users": total("total_revenue"),
        "dim_products": total("total_intent_value"),
        "dim_dates": lit(None),
    }
    totals_by_mart = {
        name: models[name].agg(
            count("*").alias("row_count"), amount.alias("control_total")
        )
        for name, amount in totals.items()
    }
    return union_with_label("mart", totals_by_mart)
