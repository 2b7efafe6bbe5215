"""K-means segmentation of manufacturers by their mix of drug classes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    isnotnull,
    max_by,
    struct,
)

from rxmirror.analytics.terms import DRUG_CLASS, DRUG_CLASSES, MANUFACTURER
from rxmirror.scratch import checkpoint_with_metrics

_SHARE_COLUMNS = [f"share_{drug_class}" for drug_class in DRUG_CLASSES]


def _assign_nearest_centroid(
    profiles_df: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the nearest centroid's index as ``segment``, and the squared ``distance`` to it."""

    # The profile's squared norm is the same for every centroid. Omitting it keeps ties exact.
    def partial_distance_sql(centroid: Sequence[float]) -> str:
        terms = (
            f"{c!r}D * ({c!r}D - 2 * {s})"
            for s, c in zip(_SHARE_COLUMNS, centroid, strict=True)
        )
        return " + ".join(terms)

    squared_norm = expr(" + ".join(f"{share} * {share}" for share in _SHARE_COLUMNS))
    min_partial_distance = array_min("remoteness")
    return (
        profiles_df.withColumn(
            "remoteness",
            expr(f"array({', '.join(map(partial_distance_sql, centroids))})"),
        )
        .withColumn(
            "segment",
            array_position("remoteness", min_partial_distance).cast("int") - 1,
        )
        .withColumn("distance", F.round(min_partial_distance + squared_norm, 12))
    )


def manufacturer_segments(
    registry: DataFrame,
    num_segments: int = 6,
    max_iterations: int = 10,
    tolerance: float = 0.02,
) -> DataFrame:
    """Cluster manufacturers by their drug class shares using k-means (k at least 4).

    Centroids are initialized to one one-hot vector per class, which groups manufacturers by their
    largest share, and no iteration increases the cost. Additional centroids are seeded from the
    farthest points of the highest-cost clusters. Iteration stops when the relative cost
    improvement falls below ``tolerance``.
    """
    shares = (
        avg((col(DRUG_CLASS) == n).cast("int")).alias(f"share_{n}")
        for n in DRUG_CLASSES
    )
    profiles_df = checkpoint_with_metrics(
        registry.where(isnotnull(MANUFACTURER) & col(DRUG_CLASS).isin(*DRUG_CLASSES))
        .groupBy(MANUFACTURER)
        .agg(count("*").alias("registrations"), *shares)
    ).rows

    centroids = [[float(i == j) for j in DRUG_CLASSES] for i in DRUG_CLASSES]
    previous_cost = float("inf")
    for _ in range(max_iterations):
        clusters = (
            _assign_nearest_centroid(profiles_df, centroids)
            .groupBy("segment")
            .agg(
                array(*map(avg, _SHARE_COLUMNS)).alias("mean"),
                F.sum("distance").alias("cost"),
                max_by(
                    array(*_SHARE_COLUMNS), struct("distance", *_SHARE_COLUMNS)
                ).alias("outlier"),
            )
            .collect()
        )
        cost = sum(cluster.cost for cluster in clusters)
        if not clusters:
            break
        clusters.sort(key=lambda cluster: (-cluster.cost, cluster.segment))
        outliers = [cluster.outlier for cluster in clusters if cluster.cost > 0]
        centroids = [cluster.mean for cluster in clusters] + outliers[
            : max(num_segments - len(clusters), 0)
        ]
        if cost >= (1 - tolerance) * previous_cost:
            break
        previous_cost = cost
    return _assign_nearest_centroid(profiles_df, centroids).select(
        *profiles_df.columns, "segment"
    )
