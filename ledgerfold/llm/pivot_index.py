"""Exact maximum inner product search (MIPS) over an index of distances to pivots.

Vectors are sorted by their nearest pivot and their distance to it, then split into annuli. By the
triangle inequality, the distance from a query to an annulus is a lower bound on its distance to
any vector in that annulus. Since ``2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2``, a minimum score
implies a maximum distance. The search expands its radius in steps and stops once no vector outside
it can reach the current k-th best score. The choice of pivots affects performance, not results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegralType, StructType

from ledgerfold.llm.frames import checkpoint_and_release_shuffles
from ledgerfold.operators.joins import spread

NUM_PIVOTS = 64
SAMPLE_ROWS = 8_192
BLOCK_ROWS = 1_024

_CLUSTERING_STEPS = 8
# Fraction of the current maximum search radius to cover at each step.
_RADIUS_EXPANSIONS = (0.0, 0.25, 1.0)
# Radii are padded by this fraction of the vector norms, well above any floating-point error.
_TOLERANCE = 1e-6
_ANNULUS_SCHEMA = (
    "lane bigint, pivot bigint, inner double, outer double, norm double, "
    "ids array<bigint>, vectors array<double>"
)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors_df = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vectors_df.filter(F.col("vec_id").isNotNull() & is_finite)


def _has_integer_embeddings(df: DataFrame) -> bool:
    return isinstance(df.schema["embedding"].dataType.elementType, IntegralType)


def _to_padded_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Return a matrix with one vector per row, zero-padded to ``dimensions`` columns."""
    matrix = np.zeros((len(vectors), dimensions))
    mask = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix


def _compute_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms row by row, so a vector's norm never depends on other rows in the batch."""
    return np.sqrt(np.square(vectors).sum(axis=1))


def _find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return (np.square(pivots).sum(axis=1) - 2 * vectors @ pivots.T).argmin(axis=1)


def _fit_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = sample[:n_clusters].copy()
    for _ in range(_CLUSTERING_STEPS):
        assignments = _find_nearest_pivots(sample, centroids)
        for cluster in np.unique(assignments):
            centroids[cluster] = sample[assignments == cluster].mean(axis=0)
    return centroids


def _split_into_annuli(
    batches: Iterable[pa.RecordBatch], dimensions: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield one annulus row per block of a lane's sorted vectors, ordered by id within the block."""
    for batch in batches:
        lane_starts = np.flatnonzero(np.diff(batch["lane"].to_numpy(), prepend=-1))
        for lane_start, lane_end in zip(lane_starts, [*lane_starts[1:], len(batch)]):
            for offset in range(lane_start, lane_end, block_rows):
                block = batch.slice(offset, min(block_rows, lane_end - offset))
                sorted_by_id = block.sort_by("vec_id")
                vectors = _to_padded_matrix(sorted_by_id["vector"], dimensions)
                yield pa.record_batch(
                    {
                        "lane": block["lane"][:1],
                        "pivot": block["pivot"][:1],
                        "inner": block["distance"][:1],
                        "outer": block["distance"][-1:],
                        "norm": [_compute_norms(vectors).max()],
                        "ids": [sorted_by_id["vec_id"].to_numpy()],
                        "vectors": [vectors.ravel()],
                    }
                )


def _compute_search_radius[T: (np.ndarray, Column)](
    query_norm: T, max_norm: float, min_score: T
) -> T:
    """Return the maximum distance at which a vector with norm <= ``max_norm`` can score ``min_score``."""
    squared_radius = query_norm**2 + max_norm**2 - 2 * min_score
    clipped = (
        F.greatest(squared_radius, F.lit(0.0))
        if isinstance(squared_radius, Column)
        else squared_radius.clip(0)
    )
    return clipped**0.5 + _TOLERANCE * (query_norm + max_norm)


def _probe_lanes(
    block: pa.Table,
    lanes: list[dict[str, float]],
    pivots: np.ndarray,
    schema: pa.Schema,
) -> pa.Table:
    """Return a probe row for each lane within the search radius of any query in the block.

    Each probe holds the matching queries and the range of pivot distances they cover.
    """
    queries = block.drop_columns("block").to_struct_array().combine_chunks()
    vectors = _to_padded_matrix(queries.field("vector"), pivots.shape[1])
    query_norm, min_score, radius = (
        block[name].to_numpy() for name in ("length", "floor", "radius")
    )
    distances = [_compute_norms(vectors - pivot) for pivot in pivots]
    probes = []
    for lane in lanes:
        distance = distances[lane["pivot"]]
        lane_radius = np.minimum(
            radius, _compute_search_radius(query_norm, lane["norm"], min_score)
        )
        lane_radius = lane_radius + _TOLERANCE * (lane_radius + distance)
        low = distance - lane_radius
        high = distance + lane_radius
        overlaps = (low <= lane["outer"]) & (high >= lane["inner"])
        if overlaps.any():
            probe = {
                "lane": [lane["lane"]],
                "low": [low[overlaps].min()],
                "high": [high[overlaps].max()],
                "distances": [distance[overlaps]],
                "queries": pa.ListArray.from_arrays(
                    [0, overlaps.sum()], queries.filter(overlaps)
                ),
            }
            probes.append(pa.record_batch(probe).cast(schema))
    return pa.Table.from_batches(probes, schema)


def _compute_inner_products(
    queries: np.ndarray, vectors: np.ndarray, is_integer: bool
) -> np.ndarray:
    """Compute all pairwise inner products. Integer results are exact and saturate at int64 limits."""
    float_scores = queries @ vectors.T
    if not is_integer:
        return float_scores
    if _compute_norms(queries).max(initial=0) * _compute_norms(vectors).max() < 2**52:
        return float_scores.astype(np.int64)
    with np.errstate(invalid="ignore"):
        int_scores = queries.astype(np.int64) @ vectors.astype(np.int64).T
    limits = np.sign(float_scores).astype(np.int64) * np.iinfo(np.int64).max
    return np.where(np.abs(float_scores - int_scores) < 2**62, int_scores, limits)


def _search_annulus(
    tile: dict[str, pa.Scalar], k: int, exclude_own: bool, is_integer: bool
) -> pa.RecordBatch:
    """Return the top ``k`` hits in an annulus for each query that first reaches it in this step."""
    queries, distance = tile["queries"].values, tile["distances"].values.to_numpy()
    query_norm, min_score, prev_radius, radius = (
        queries.field(name).to_numpy()
        for name in ("length", "floor", "searched", "radius")
    )
    min_distance = np.maximum(
        tile["inner"].as_py() - distance, distance - tile["outer"].as_py()
    ).clip(0)
    is_newly_in_range = (prev_radius < min_distance) & (min_distance <= radius)
    queries = queries.filter(
        is_newly_in_range
        & (
            min_distance
            <= _compute_search_radius(query_norm, tile["norm"].as_py(), min_score)
        )
    )

    ids = tile["ids"].values.to_numpy()
    vectors = tile["vectors"].values.to_numpy().reshape(len(ids), -1)
    scores = _compute_inner_products(
        _to_padded_matrix(queries.field("vector"), vectors.shape[1]),
        vectors,
        is_integer,
    )
    is_candidate = scores >= queries.field("floor").to_numpy()[:, None]
    if exclude_own:
        is_candidate &= queries.field("query_id").to_numpy()[:, None] != ids
    mask_value = np.iinfo(np.int64).min if is_integer else -np.inf
    scores[~is_candidate] = mask_value

    hits = []
    candidate_counts = is_candidate.sum(axis=1)
    for rank in range(min(k, len(ids))):
        rows = np.flatnonzero(candidate_counts > rank)
        best_columns = scores[rows].argmax(axis=1)
        hits.append((rows, best_columns, scores[rows, best_columns]))
        scores[rows, best_columns] = mask_value
    rows, columns, hit_scores = map(np.concatenate, zip(*hits))
    query_keys = {
        name: queries.field(name).take(rows) for name in ("query", "query_id")
    }
    return pa.record_batch({**query_keys, "vec_id": ids[columns], "score": hit_scores})


@dataclass(frozen=True)
class PivotIndex:
    """Index of vectors grouped into ``annuli``, with a small list of metadata for their ``lanes``.

    A lane is the subset of one pivot's vectors in one partition. The lane count is therefore at
    most the pivot count plus the partition count, and a skewed pivot is spread over many tasks.
    """

    pivots: np.ndarray
    annuli: DataFrame
    lanes: list[dict[str, float]]
    block_rows: int
    is_whole: bool

    @classmethod
    def build(
        cls,
        df: DataFrame,
        n_pivots: int = NUM_PIVOTS,
        sample_rows: int = SAMPLE_ROWS,
        block_rows: int = BLOCK_ROWS,
    ) -> PivotIndex:
        """Index each ``embedding`` by ``vec_id``, fitting pivots on up to ``sample_rows`` rows.

        Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors
        are zero-padded to the largest dimension. Other columns are ignored.
        """
        vectors_df = _filter_valid_vectors(df)
        row_count, max_dimensions = vectors_df.agg(
            F.count("*"), F.max(F.array_size("vector"))
        ).first()
        dimensions = max_dimensions or 1
        sampled_df = vectors_df.sample(
            sample_rows / max(row_count, sample_rows), seed=0
        )
        sample = sampled_df.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()
        pivots = _fit_centroids(
            _to_padded_matrix(sample["vector"].combine_chunks(), dimensions), n_pivots
        )

        def assign_pivots(vectors: pa.Array) -> pa.Array:
            matrix = _to_padded_matrix(vectors, dimensions)
            nearest = _find_nearest_pivots(matrix, pivots)
            distance = _compute_norms(matrix - pivots[nearest])
            return pa.StructArray.from_arrays(
                [nearest, distance], ["pivot", "distance"]
            )

        pivot_key = F.arrow_udf(assign_pivots, "pivot bigint, distance double")(
            "vector"
        )
        keyed_df = vectors_df.withColumn("key", pivot_key).select(
            "key.*", "vec_id", "vector"
        )
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sort_keys = ["pivot", "distance", "vec_id"]
        lane_id = F.spark_partition_id().cast("long") * len(pivots) + F.col("pivot")
        sorted_df = keyed_df.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        split_batches = partial(
            _split_into_annuli, dimensions=dimensions, block_rows=block_rows
        )
        annuli_df = checkpoint_and_release_shuffles(
            sorted_df.withColumn("lane", lane_id).mapInArrow(
                split_batches, _ANNULUS_SCHEMA
            )
        )
        bound_exprs = [
            F.min("inner").alias("inner"),
            *(F.max(name).alias(name) for name in ("outer", "norm")),
        ]
        lanes_df = annuli_df.groupBy("lane", "pivot").agg(*bound_exprs)
        return cls(
            pivots,
            annuli_df,
            lanes_df.toArrow().to_pylist(),
            block_rows,
            _has_integer_embeddings(df),
        )

    def search(self, queries: DataFrame, k: int, exclude_own: bool = True) -> DataFrame:
        """Return each query's top ``k`` hits as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        ``queries`` has the same columns as the indexed data, and invalid rows are dropped the same
        way. Ties go to the smaller ``vec_id``, and ``exclude_own`` excludes hits with the query's own
        id. Neither queries nor indexed rows are deduplicated. Scores are exact longs if both sides
        have an integer type, and doubles otherwise. A query with fewer than ``k`` candidates returns
        all of them, so an empty index returns no rows.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1: {k}")
        max_norm = max((lane["norm"] for lane in self.lanes), default=0.0)
        vector = F.slice("vector", 1, self.pivots.shape[1])
        pending_df = checkpoint_and_release_shuffles(
            _filter_valid_vectors(queries).select(
                F.col("vec_id").alias("query_id"),
                vector.alias("vector"),
                F.sqrt(
                    F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)
                ).alias("length"),
                F.monotonically_increasing_id().alias("query"),
                F.lit(-math.inf).alias("floor"),
                F.lit(-1.0).alias("radius"),
            )
        )
        n_blocks = max(1, math.ceil(pending_df.count() / self.block_rows))
        query_norm = F.col("length")
        radius = F.col("radius")
        max_radius = _compute_search_radius(
            query_norm, max_norm, F.greatest("floor", -query_norm * max_norm)
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        )

        top_k_df = None
        for fraction in _RADIUS_EXPANSIONS:
            radius_cols = {
                "searched": radius,
                "radius": F.greatest(radius, fraction * max_radius),
            }
            pending_df = pending_df.filter(radius < max_radius).withColumns(radius_cols)
            hits_df = self._hits(
                pending_df,
                n_blocks,
                k,
                exclude_own,
                self.is_whole and _has_integer_embeddings(queries),
            )
            if top_k_df is not None:
                hits_df = hits_df.unionByName(top_k_df.drop("rank"))
            top_k_df = checkpoint_and_release_shuffles(
                hits_df.withColumn("rank", rank).filter(F.col("rank") <= k)
            )
            min_scores_df = top_k_df.filter(F.col("rank") == k).select(
                "query", F.col("score").alias("floor")
            )
            pending_df = pending_df.drop("floor").join(min_scores_df, "query", "left")
            pending_df = pending_df.withColumn(
                "floor", F.coalesce("floor", F.lit(-math.inf))
            )
        return top_k_df.select("query_id", "rank", "vec_id", "score")

    def _hits(
        self,
        queries: DataFrame,
        n_blocks: int,
        k: int,
        exclude_own: bool,
        is_integer: bool,
    ) -> DataFrame:
        """Join query blocks to the annuli between their previous and current radii and return hits."""

        def search_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tile in zip(*batch.columns):
                    yield _search_annulus(
                        dict(zip(batch.schema.names, tile)), k, exclude_own, is_integer
                    )

        schema = StructType.fromDDL(
            "lane bigint, low double, high double, distances array<double>"
        )
        schema = schema.add("queries", ArrayType(queries.schema)).toNullable()
        lanes = self.lanes
        pivots = self.pivots
        arrow_schema = to_arrow_schema(schema)
        query_blocks_df = queries.withColumn(
            "block", F.pmod(F.xxhash64("query"), F.lit(n_blocks))
        )
        probes_df = (
            spread(query_blocks_df, "block")
            .groupBy("block")
            .applyInArrow(
                lambda block: _probe_lanes(block, lanes, pivots, arrow_schema), schema
            )
        )
        tiles_df = spread(probes_df, "lane").join(self.annuli.hint("merge"), "lane")
        overlaps = (F.col("low") <= F.col("outer")) & (F.col("high") >= F.col("inner"))
        score_type = "bigint" if is_integer else "double"
        return tiles_df.filter(overlaps).mapInArrow(
            search_batches,
            f"query bigint, query_id bigint, vec_id bigint, score {score_type}",
        )
