"""Entry points that train models on the raw tables in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmatch.learning import failures, segments
from revmatch.models.graph import Models
from revmatch.sources.scratch import materialize, create_scratch_folder

SCORED_DAYS = 7


def payment_failure_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score the ledger's last seven days with a failure model trained only on earlier days."""
    models = Models.from_folder(spark, data_dir).computed("classified_payments")
    payments = models.classified_payments
    last_day = payments.agg(F.max("report_date")).first()[0] or date.max
    return failures.backtest(
        materialize(failures.build_payment_examples(models.intents, payments)),
        first_scored_day=last_day - timedelta(days=SCORED_DAYS - 1),
        model_path=model_path
        or f"{create_scratch_folder(spark, 'model')}/payment_failure",
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's funnel and payment counts and assign one of five behavioural segments."""
    models = Models.from_folder(spark, data_dir)
    behaviour = segments.aggregate_user_behaviour(
        models.stg_client_events, models.stg_server_logs
    )
    return segments.segment_users(behaviour)
