"""Entry points that compute one model from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from revmatch.functions.money import cast_decimals_to_double
from revmatch.models.graph import Models


def stg_client_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each client event."""
    return Models.from_folder(spark, data_dir).stg_client_events


def stg_server_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each payment."""
    return Models.from_folder(spark, data_dir).stg_server_logs


def int_events_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client events enriched with their funnel stage and marketing channel."""
    return Models.from_folder(spark, data_dir).int_events_enriched


def int_user_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user payment counts, settled revenue, mean amount and first/last payment times."""
    return cast_decimals_to_double(
        Models.from_folder(spark, data_dir).int_user_transaction_summary
    )


def fct_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its matching purchase intent and revenue class."""
    return cast_decimals_to_double(
        Models.from_folder(spark, data_dir).fct_reconciliation
    )


def fct_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of confirmed, client-overcounted and unattributed revenue."""
    return cast_decimals_to_double(
        Models.from_folder(spark, data_dir).fct_revenue_summary
    )


def fct_user_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view-to-payment funnel metrics and the primary traffic source per user and day."""
    return cast_decimals_to_double(Models.from_folder(spark, data_dir).fct_user_journey)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime browsing and payment metrics per user."""
    return cast_decimals_to_double(Models.from_folder(spark, data_dir).dim_users)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart adds, intents, distinct users and declared value per product."""
    return cast_decimals_to_double(Models.from_folder(spark, data_dir).dim_products)


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension covering the ledger's full date range."""
    return Models.from_folder(spark, data_dir).dim_dates
