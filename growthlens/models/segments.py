"""Behavioural segmentation using k-means on log-transformed count features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, count, log1p

from growthlens.plans.lineage import materialize

_POINTS_PER_TASK = 200_000


def _fit_centroids(
    profiles: DataFrame, count_cols: Sequence[str], k: int, seed: int
) -> list[list[float]]:
    """Fit k-means on distinct points weighted by user count, which greatly reduces the input."""
    points = profiles.groupBy(*count_cols).agg(count("*").alias("users"))
    num_points = points.count()
    if num_points < 2:
        return [[0.0] * len(count_cols)]
    # Seeded initialization depends on partitioning and row order, so make both deterministic.
    repartitioned = points.repartition(num_points // _POINTS_PER_TASK + 1, *count_cols)
    vectors = repartitioned.sortWithinPartitions(*count_cols).select(
        array_to_vector(array(*[log1p(name) for name in count_cols])).alias("features"),
        "users",
    )
    # Only the row solver handles the case where fewer than k centroids are found.
    estimator = KMeans(
        k=k, seed=seed, weightCol="users", maxIter=100, tol=1e-3, solver="row"
    )
    model = estimator.fit(vectors)
    centroids = [
        [round(float(value), 6) for value in centroid]
        for centroid in model.clusterCenters()
    ]
    return sorted(centroids, key=lambda centroid: (sum(centroid), centroid))


def segment(
    profiles: DataFrame, count_cols: Sequence[str], k: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` column, numbered from 0 (least active) to at most ``k - 1``."""
    materialized_df = materialize(profiles)
    distances = array(
        *[
            sum((log1p(name) - value) ** 2 for name, value in zip(count_cols, centroid))
            for centroid in _fit_centroids(materialized_df, count_cols, k, seed)
        ]
    )
    return materialized_df.withColumn(
        "segment", array_position(distances, array_min(distances)) - 1
    )
