"""Entity resolution: group asset ids into securities through shared tickers and ISINs."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.text import normalize_label
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.positions import with_values
from ledgerfold.workspace import materialize


def _build_identifier_edges(asset_ids: DataFrame) -> DataFrame:
    """Link each asset to the lowest id with the same identifier (a star graph, not all pairs)."""
    identifier_keys = ["field", "value"]
    identifiers = (
        asset_ids.unpivot("asset_id", ["ticker", "isin"], *identifier_keys)
        .withColumn("value", normalize_label("value"))
        .transform(with_values, "asset_id", "value")
    )
    hubs = identifiers.groupBy(*identifier_keys).agg(F.min("asset_id").alias("hub"))
    return (
        lookup(identifiers, hubs, identifier_keys)
        .select("asset_id", "hub")
        .toDF("left", "right")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.least("left", "right"), F.greatest("left", "right")
    ).toDF("left", "right")
    return materialize(endpoints.filter(F.col("left") != F.col("right")).distinct())


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the minimum-hash node among itself and its neighbours."""

    def with_hash(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("node")
        )

    endpoints = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.least(with_hash("left"), with_hash("right")).alias("best"),
    )
    return endpoints.groupBy("node").agg(
        F.min_by("best.node", "best.hash").alias("label")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup(df, labels.toDF(column, "new_label"), column, "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign every ``node`` that has an edge a ``label`` identifying its connected component.

    Contracting nodes in hash order shrinks any graph by a constant fraction per iteration, so even
    a long chain takes a logarithmic number of iterations, each on fewer edges than the last.
    """
    label_maps = []
    edges = _normalize_edges(edges)
    for seed in count():
        label_maps.append(_find_min_hash_neighbours(edges, seed))
        edges = _normalize_edges(
            _relabel(_relabel(edges, "left", label_maps[-1]), "right", label_maps[-1])
        )
        if edges.isEmpty():
            break
    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        labels = _relabel(label_map, "label", labels)
    return labels


def resolve_identity_groups(asset_ids: DataFrame) -> DataFrame:
    """Return each asset's ``group_id`` (the lowest asset id in its group) and ``group_size``."""
    assets = with_values(asset_ids, "asset_id").select(
        "asset_id", F.col("asset_id").alias("label")
    )
    labelled = materialize(
        _relabel(
            assets.distinct(),
            "label",
            connected_components(_build_identifier_edges(asset_ids)),
        )
    )
    groups = labelled.groupBy("label").agg(
        F.min("asset_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(labelled, groups, "label").select(
        "asset_id", "group_id", "group_size"
    )
