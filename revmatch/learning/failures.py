"""Predict whether a checkout's payment will fail, to discount client-side revenue in advance."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, log2, when

from revmatch.functions.classes import is_completed, is_failed, is_linked
from revmatch.functions.times import is_weekend
from revmatch.operators.joins import left_join_unique
from revmatch.sources.scratch import materialize
from revmatch.sources.tables import small_table

FEATURE_COLUMNS = (
    "log_amount",
    "is_retry",
    "at_night",
    "in_morning",
    "in_evening",
    "on_weekend",
)

# Amounts are binned on a log2 scale to keep feature cardinality low.
_AMOUNT_BINS_PER_DOUBLING = 4
_SCORE_DIGITS = 9


def build_payment_examples(
    intents: DataFrame, classified_payments: DataFrame
) -> DataFrame:
    """Build features and a `failed` label for each payment that has an intent.

    The label is null until the status is final. All features are known at payment time: the amount,
    the time, and whether an earlier payment referenced the same intent. None depends on any
    payment's status.
    """
    first_attempts = (
        classified_payments.filter(is_linked())
        .groupBy(col("ext_id").alias("event_id"))
        .agg(F.min("tx_timestamp").alias("first_attempt_at"))
        .join(intents, "event_id", "left_semi")
    )
    joined = left_join_unique(
        classified_payments, "ext_id", first_attempts, "event_id", "tx_id"
    )
    return joined.filter(col("event_id").isNotNull()).select(
        "tx_id",
        "report_date",
        when(is_completed() | is_failed(), is_failed()).alias("failed"),
        *[
            feature.cast("double").alias(name)
            for name, feature in zip(FEATURE_COLUMNS, _feature_expressions())
        ],
    )


def train_failure_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the labelled examples.

    The examples are scanned once and aggregated into weighted rows, one per combination of features
    and label. There are at most a few thousand combinations regardless of data volume. The solver
    iterates over them in a fixed order, which also makes training deterministic.
    """
    labelled = examples.filter(col("failed").isNotNull())
    counts = labelled.groupBy(
        *FEATURE_COLUMNS, col("failed").cast("double").alias("label")
    ).count()
    # One pseudo-example per class keeps the fit finite when history is short or has only one class.
    prior_rows = [(*[0.0] * len(FEATURE_COLUMNS), label, 1) for label in (0.0, 1.0)]
    prior = small_table(examples.sparkSession, prior_rows, counts.schema.toDDL())
    training_df = materialize(
        counts.union(prior).repartition(1).sortWithinPartitions(*counts.columns)
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features"),
        LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(training_df)


def score_payments(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Predict each example's `failure_probability`, clamped strictly between 0 and 1."""
    epsilon = 10.0**-_SCORE_DIGITS
    probability = F.round(vector_to_array("probability")[1], _SCORE_DIGITS)
    clamped = least(greatest(probability, lit(epsilon)), lit(1 - epsilon))
    return model.transform(examples).select(
        "tx_id", "failed", clamped.alias("failure_probability")
    )


def backtest(examples: DataFrame, first_scored_day: date, model_path: str) -> DataFrame:
    """Train on the days before `first_scored_day`, save the model and score the remaining days.

    `model_path` must not exist yet. Load the model with `PipelineModel.load` for `score_payments`.
    """
    is_holdout = col("report_date") >= first_scored_day
    model = train_failure_model(examples.filter(~is_holdout))
    model.save(model_path)
    return score_payments(
        model, examples.filter(is_holdout & col("failed").isNotNull())
    )


def _feature_expressions() -> list[Column]:
    log_amount = log2(1 + F.abs("server_amount").cast("double"))
    hour = F.hour("tx_timestamp")
    return [
        floor(log_amount * _AMOUNT_BINS_PER_DOUBLING) / _AMOUNT_BINS_PER_DOUBLING,
        col("tx_timestamp") > col("first_attempt_at"),
        hour < 6,
        hour.between(6, 11),
        hour >= 18,
        is_weekend(col("report_date")),
    ]
