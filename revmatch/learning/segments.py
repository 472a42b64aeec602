"""Group users by behaviour with k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count, lit, log1p

from revmatch.functions.measures import FUNNEL_COUNTS, funnel_counts, payment_counts
from revmatch.models.staging import user_activity
from revmatch.sources.scratch import materialize

BEHAVIOUR_COLUMNS = (*FUNNEL_COUNTS, "completed_txns", "failed_txns")
NUM_SEGMENTS = 5

_POINTS_PER_PARTITION = 10_000
_MAX_ATTEMPTS = 10


def aggregate_user_behaviour(events: DataFrame, payments: DataFrame) -> DataFrame:
    """For each user in either feed, the counts in `BEHAVIOUR`."""
    per_user = user_activity(events, payments).groupBy("user_id")
    return per_user.agg(*funnel_counts(), *payment_counts()).select(
        "user_id", *BEHAVIOUR_COLUMNS
    )


def segment_users(behaviour: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each user's `segment`, numbered from the least active to the most active.

    Users are compared by ln(1 + count), so that a robot account does not claim a segment by sheer
    size. Many users have equal counts, so k-means runs on the distinct points, weighted. These are
    laid out by their values alone, which makes the seeded result the same on any cluster.
    """
    behaviour = materialize(behaviour)
    points = materialize(
        behaviour.groupBy(*BEHAVIOUR_COLUMNS).agg(count("*").alias("users"))
    )
    point_count = points.count()
    if point_count < 2:
        return behaviour.withColumn("segment", lit(0))

    partitions = 1 + point_count // _POINTS_PER_PARTITION
    laid_out = points.repartition(partitions, *BEHAVIOUR_COLUMNS).sortWithinPartitions(
        *BEHAVIOUR_COLUMNS
    )
    model = _fit_kmeans(_with_features(laid_out), min(segments, point_count))

    activity = [center.sum() for center in model.clusterCenters()]
    by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    segment = array_position(lit(by_activity), col("prediction")) - 1
    assigned = model.transform(_with_features(behaviour))
    return assigned.select(*behaviour.columns, segment.cast("int").alias("segment"))


def _with_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "features", array_to_vector(array(*map(log1p, BEHAVIOUR_COLUMNS)))
    )


def _fit_kmeans(points: DataFrame, segments: int) -> KMeansModel:
    """K-means can leave a segment empty; it is then tried again from a wider, different start."""
    for attempt in range(_MAX_ATTEMPTS):
        means = KMeans(
            k=segments, weightCol="users", seed=attempt, initSteps=2 + attempt, tol=0.01
        )
        model = means.setMaxIter(50).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == segments:
            return model
    raise RuntimeError(f"Found no grouping that fills all {segments} segments")
