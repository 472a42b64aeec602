"""Dependency graph of the models and their input tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revmatch.models import dimensions, journey, reconciliation, staging
from revmatch.sources.scratch import materialize_all
from revmatch.sources.tables import TableFolder

VIEWS = (
    "stg_client_events",
    "stg_server_logs",
    "int_events_enriched",
    "int_user_transaction_summary",
)
MARTS = (
    "fct_reconciliation",
    "fct_revenue_summary",
    "fct_user_journey",
    "dim_users",
    "dim_products",
    "dim_dates",
)


class Models:
    """All models for one set of input tables, exposed as lazy DataFrames.

    A model passed in `prebuilt`, usually a stored table, overrides its definition, including for
    downstream models. `models[name]` looks up a model or an input table by name.
    """

    def __init__(self, tables: Mapping[str, DataFrame], **prebuilt: DataFrame):
        self._tables = tables
        self._built = prebuilt
        vars(self).update(prebuilt)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Models:
        """Create the models from the Parquet tables in `data_dir`."""
        return cls(TableFolder(spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name) if name in VIEWS + MARTS else self._tables[name]

    def using(self, **prebuilt: DataFrame) -> Models:
        """Return a copy with additional prebuilt models."""
        return Models(self._tables, **(self._built | prebuilt))

    def computed(self, *names: str) -> Models:
        """Materialize the named models concurrently, for a job that reads them several times."""
        missing = [name for name in names if name not in self._built]
        tables = materialize_all([getattr(self, name) for name in missing])
        return self.using(**dict(zip(missing, tables)))

    def staged_once(self) -> Models:
        """Materialize the staging models for a job that builds several marts.

        `url` is dropped because it is the feed's widest column and no mart reads it.
        """
        if "stg_client_events" in self._built:
            return self.computed("stg_server_logs")
        staged = self.stg_client_events.drop("url"), self.stg_server_logs
        events, payments = materialize_all(staged)
        return self.using(stg_client_events=events, stg_server_logs=payments)

    @cached_property
    def stg_client_events(self) -> DataFrame:
        """Client events, deduplicated to the latest version of each."""
        return staging.stage_events(self["client_events"])

    @cached_property
    def stg_server_logs(self) -> DataFrame:
        """Payments, deduplicated to the latest version of each."""
        return staging.stage_payments(self["server_logs"])

    @cached_property
    def intents(self) -> DataFrame:
        """Current purchase intents, with values rounded to cents."""
        if "stg_client_events" in self._built:
            return staging.purchase_intents(self.stg_client_events)
        return staging.stage_intents(self["client_events"])

    @cached_property
    def classified_payments(self) -> DataFrame:
        """Payments with their amount rounded to cents, revenue class and report date."""
        return staging.classify_payments(self.stg_server_logs)

    @cached_property
    def events_with_channel(self) -> DataFrame:
        """Events enriched with their marketing channel."""
        return staging.with_marketing_channel(
            self.stg_client_events, self["dim_traffic_sources"]
        )

    @cached_property
    def int_events_enriched(self) -> DataFrame:
        """Events enriched with their funnel stage and marketing channel."""
        return staging.enrich_events(
            self.stg_client_events, self["dim_event_types"], self["dim_traffic_sources"]
        )

    @cached_property
    def int_user_transaction_summary(self) -> DataFrame:
        """One row per user with at least one payment."""
        return dimensions.user_transaction_summary(self.stg_server_logs)

    @cached_property
    def fct_reconciliation(self) -> DataFrame:
        """One row per payment, left-joined to its intent."""
        return reconciliation.reconcile(self.stg_server_logs, self.intents)

    @cached_property
    def fct_revenue_summary(self) -> DataFrame:
        """One row per day and revenue class, plus a total row per day."""
        return reconciliation.revenue_summary(self.fct_reconciliation)

    @cached_property
    def fct_user_journey(self) -> DataFrame:
        """One row per user and active day."""
        return journey.user_journey(self.events_with_channel, self.stg_server_logs)

    @cached_property
    def dim_users(self) -> DataFrame:
        """One row per user in either feed."""
        return dimensions.users(
            self.stg_client_events, self.int_user_transaction_summary
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        """One row per product."""
        return dimensions.products(self.stg_client_events)

    @cached_property
    def dim_dates(self) -> DataFrame:
        """One row per day in the ledger's date range."""
        return dimensions.build_date_dimension(self.stg_server_logs)
