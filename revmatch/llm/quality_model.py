"""A calibrated quality classifier using Gaussian kernel ridge regression on text statistics.

Random Fourier features approximate the kernel (Rahimi and Recht, 2007). This makes the fit linear,
so tasks only need to sum normal equations, whose size is independent of the number of labels.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from revmatch.llm.frames import AliasedFrame, stored
from revmatch.llm.text_statistics import STATISTIC_NAMES, text_statistics
from revmatch.sources.scratch import scratch_scope

_NUM_FOLDS = 3
_ROWS_PER_TASK = 20_000

# Ridge targets are 0 or 1. Raw scores are clipped to [-1, 2] and calibrated in bins of this width.
_BIN_WIDTH = 0.005

# Floor on the standard deviation used for scaling, so near-constant statistics are not amplified.
_MIN_SPREAD = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, scales: np.ndarray, n_features: int, seed: int) -> "FourierFeatures":
        """Sample random features for the kernel exp(-|(x - y) / scales|^2 / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(scales), n_features)) / scales[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve defined by `knots` and `levels`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Predict the probability of label 1 from a `text_statistics` column."""

        @arrow_udf("double")
        def predict_probability(batch: pa.Array) -> pa.Array:
            raw_scores = self.features(_to_feature_matrix(batch)) @ self.weights
            return pa.array(np.interp(raw_scores, self.knots, self.levels).round(9))

        return predict_probability(statistics)

    def to_json(self) -> str:
        """Serialise the model to JSON for reuse on other corpora."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "QualityModel":
        """Load a model serialised by `to_json`."""
        features, *params = json.loads(text).values()
        return cls(
            FourierFeatures(*map(np.array, features.values())), *map(np.array, params)
        )


@scratch_scope()
def fit_quality_model(
    examples: DataFrame,
    n_features: int = 256,
    bandwidth: float = 1.0,
    ridge: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the `statistics` and `label` columns, ignoring rows not labelled 0 or 1.

    `bandwidth` is the kernel width relative to the typical distance from the mean. Isotonic
    regression calibrates out-of-fold ridge scores to probabilities, with identical texts assigned
    to the same fold. If there are no labelled rows, the model always predicts 0.5.
    """
    fold = pmod(xxhash64("statistics"), lit(_NUM_FOLDS)).alias("fold")
    labelled = examples.filter(col("label").isin(0, 1))
    labelled = stored(labelled.select("statistics", col("label").cast("double"), fold))
    stddevs = [stddev_pop(col("statistics")[i]) for i in range(len(STATISTIC_NAMES))]
    n_rows, *stddevs = labelled.agg(count("*"), *stddevs).first()
    scales = np.array([max(stddev or 0, _MIN_SPREAD) for stddev in stddevs])
    features = FourierFeatures.draw(
        scales * bandwidth * np.sqrt(len(STATISTIC_NAMES)), n_features, seed
    )
    if not n_rows:
        return QualityModel(
            features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        )

    labelled = labelled.coalesce(-(-n_rows // _ROWS_PER_TASK))
    fold_equations = _compute_normal_equations(labelled, features)
    total = fold_equations.sum(axis=0)
    cv_weights = np.array(
        [_solve_ridge(total - held_out, ridge) for held_out in fold_equations]
    )
    knots, means, counts = _bin_scores(labelled, features, cv_weights)
    return QualityModel(
        features,
        _solve_ridge(total, ridge),
        knots,
        fit_isotonic_regression(means, counts),
    )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column in [0, 1] based only on `text`. Null text is treated as empty."""
    aliased = AliasedFrame(docs)
    return aliased.restore(
        aliased.rows, score=model.score(text_statistics(aliased["text"]))
    )


def fit_isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing sequence closest to `values` (pool adjacent violators algorithm)."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights):
        length = 1
        while pools and pools[-1][0] > mean:
            prev_mean, prev_weight, prev_length = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight, length = weight + prev_weight, length + prev_length
        pools.append((mean, weight, length))
    return np.array([mean for mean, _, length in pools for _ in range(length)])


def _compute_normal_equations(
    labelled: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for each fold."""
    n_weights = len(features.phases) + 1
    shape = (_NUM_FOLDS, n_weights, n_weights + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            augmented = np.column_stack(
                [features(_to_feature_matrix(batch["statistics"])), batch["label"]]
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = augmented[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch([np.arange(sums.size), sums.ravel()], ["place", "value"])

    partial_sums = labelled.mapInArrow(aggregate_partition, "place long, value double")
    totals = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("place")["value"].to_numpy().reshape(shape)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _bin_scores(
    labelled: DataFrame, features: FourierFeatures, weights_by_fold: np.ndarray
) -> np.ndarray:
    """Return the centres, mean labels and row counts of the non-empty score bins."""

    @arrow_udf("long")
    def assign_bin(batch: pa.Array, folds: pa.Array) -> pa.Array:
        raw_scores = (
            features(_to_feature_matrix(batch)) * weights_by_fold[folds.to_numpy()]
        ).sum(axis=1)
        return pa.array(np.rint(raw_scores.clip(-1, 2) / _BIN_WIDTH).astype(np.int64))

    bins = labelled.select(
        (assign_bin("statistics", "fold") * _BIN_WIDTH).alias("centre"), "label"
    )
    return np.array(
        sorted(bins.groupBy("centre").agg(avg("label"), count("*")).collect())
    ).T


def _to_feature_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))
