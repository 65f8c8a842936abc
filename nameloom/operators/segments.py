"""Cluster buyers into behavioural segments with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.sources.scratch import materialize

_FEATURE_EXPRS = ("log1p(registrations)", "log1p(active_days)", "log1p(spend_eth)")
_POINTS_PER_TASK = 250_000


def with_segment(
    profiles: DataFrame, segment_count: int = 4, seed: int = 7
) -> DataFrame:
    """Add a ``segment`` column to ``buyer_profiles``, numbered from the least to the most active buyers.

    Identical feature vectors are deduplicated and weighted by count. They are partitioned and sorted by value,
    so the segments are deterministic regardless of input partitioning or row order.
    """
    profiles = materialize(profiles)
    buyer_count = profiles.count()
    if buyer_count == 0:
        return profiles.withColumn("segment", F.lit(0))
    weighted_points = (
        profiles.groupBy(F.expr(f"array({', '.join(_FEATURE_EXPRS)}) AS point"))
        .count()
        .repartition(1 + buyer_count // _POINTS_PER_TASK, "point")
        .sortWithinPartitions("point")
        .select(array_to_vector("point").alias("features"), "count")
    )
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=segment_count, seed=seed, weightCol="count", tol=1e-3, solver="row"
    ).fit(weighted_points)
    # Round away the floating-point noise caused by summing task results in completion order.
    centroids = sorted(
        (centroid.round(6).tolist() for centroid in model.clusterCenters()), key=sum
    )
    distances_sql = ", ".join(
        f"named_struct('distance', {_squared_distance(centroid)}, 'segment', {segment_id})"
        for segment_id, centroid in enumerate(centroids)
    )
    return profiles.withColumn(
        "segment", F.expr(f"array_min(array({distances_sql})).segment")
    )


def _squared_distance(centroid: list[float]) -> str:
    return " + ".join(
        f"pow({feature} - {value!r}D, 2)"
        for feature, value in zip(_FEATURE_EXPRS, centroid)
    )
