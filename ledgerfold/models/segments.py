"""K-means segmentation of owners by portfolio allocation."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import stable_sum
from ledgerfold.workspace import materialize

# Stop iterating once at most this fraction of owners would be reassigned to another segment.
CONVERGENCE_THRESHOLD = 0.005

Centroids = dict[int, Sequence[float]]


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    def build_distance_expr(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({name} - ({mean!r}D), 2)" for name, mean in zip(features, centroid)
        )

    candidates = (
        f"struct({build_distance_expr(centroid)}, {segment})"
        for segment, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).col2")


def _update_centroids(
    owners: DataFrame, means: Column, segment: Column, previous_segment: Column
) -> tuple[Centroids, float]:
    """Return each segment's centroid and the fraction of owners that were reassigned."""
    rows = (
        owners.withColumns({"segment": segment, "former": previous_segment})
        .groupBy("segment")
        .agg(
            F.expr("count(*) AS owners"),
            F.expr("count_if(segment != former) AS moved"),
            means,
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in rows) / max(
        sum(row.owners for row in rows), 1
    )
    return {row.segment: row.centre for row in rows}, reassigned_fraction


def segment_owners(weights: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign each owner a ``segment``: at most one per feature, plus one for mixed portfolios.

    Lloyd's algorithm is initialized by grouping owners by their largest weight. No iteration
    increases the sum of squared distances, so the result is never worse than that grouping and
    needs no random seed. Each iteration is one aggregation that returns a row per segment.
    """
    owners = materialize(weights)
    vector = F.array(*features)
    means = F.array(
        *(stable_sum(F.col(name)) / F.count("*") for name in features)
    ).alias("centre")
    segment = (F.array_position(vector, F.array_max(vector)) - 1).cast("int")
    centroids, _ = _update_centroids(owners, means, segment, segment)
    if not centroids:
        return owners.withColumn("segment", segment)

    centroids[len(features)] = [fmean(feature) for feature in zip(*centroids.values())]
    segment = _nearest_centroid(features, centroids)
    centroids, _ = _update_centroids(owners, means, segment, segment)
    while True:
        next_segment = _nearest_centroid(features, centroids)
        centroids, reassigned_fraction = _update_centroids(
            owners, means, next_segment, segment
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD:
            return owners.withColumn("segment", segment)
        segment = next_segment


def segment_centres(segmented_owners: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the owner count and mean feature weights of each segment."""
    return segmented_owners.groupBy("segment").agg(
        F.count("*").alias("owners"), *(F.avg(name).alias(name) for name in features)
    )
