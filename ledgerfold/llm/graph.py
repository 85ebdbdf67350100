"""Connected components for skewed graphs, where one hub node may account for most edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.frames import compact_partitions, checkpoint_and_release_shuffles
from ledgerfold.operators.joins import lookup


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    left_hash, right_hash = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("left", "right")
    )
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.when(left_hash < right_hash, F.col("left"))
        .otherwise(F.col("right"))
        .alias("component"),
        F.least(left_hash, right_hash).alias("order"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("component", "order").alias("component")
    )


def relabel(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace node IDs in ``node_col`` with component IDs, leaving unmatched nodes unchanged."""
    joined_df = lookup(df, components.toDF(node_col, "replacement"), node_col, "left")
    return joined_df.withColumn(node_col, F.coalesce("replacement", node_col)).select(
        *df.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in a two-column edge list.

    A component is identified by one of its nodes. Self-loops and edges with a null endpoint are
    ignored.

    Each iteration contracts every node into a representative, removing a constant fraction of the
    nodes, so even a long chain converges in a logarithmic number of shrinking iterations. Each
    hash seed is used for two consecutive iterations, enough to collapse a star of any size. Hub
    nodes only go through partial aggregations and joins that Spark can split to handle skew.
    Partition counts scale with the remaining edges, and lineage is truncated after each iteration.
    """
    is_valid_edge = F.col("left") != F.col("right")
    edges = checkpoint_and_release_shuffles(
        edges.toDF("left", "right").filter(is_valid_edge)
    )
    iterations = []
    while num_edges := edges.count():
        labels = _find_min_hash_neighbours(
            compact_partitions(edges, num_edges), seed=len(iterations) // 2
        )
        labels = checkpoint_and_release_shuffles(compact_partitions(labels, num_edges))
        iterations.append((labels, num_edges))
        for endpoint in ("left", "right"):
            edges = relabel(compact_partitions(edges, num_edges), endpoint, labels)
        contracted_edges = compact_partitions(edges, num_edges).filter(is_valid_edge)
        canonical_edges = contracted_edges.select(
            F.least("left", "right"), F.greatest("left", "right")
        )
        edges = checkpoint_and_release_shuffles(
            compact_partitions(
                canonical_edges.toDF("left", "right").distinct(), num_edges
            )
        )
    components = iterations.pop()[0] if iterations else edges.toDF("node", "component")
    for labels, num_edges in reversed(iterations):
        components = checkpoint_and_release_shuffles(
            compact_partitions(relabel(labels, "component", components), num_edges)
        )
    return components
