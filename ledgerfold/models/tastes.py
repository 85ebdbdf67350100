"""Cluster owners by purchases with a multinomial mixture fitted by expectation-maximisation (EM).

Each iteration scans every purchase once, with no pairwise owner comparisons, so its cost is linear.
The model has a fixed number of clusters and a bounded number of features, regardless of ledger size.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.series import array_sum, array_literal, map_with_scalar
from ledgerfold.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

NUM_CLUSTERS = 64
STEPS = 14
# Beyond this many assets, rare assets share a feature index with more popular ones.
MAX_FEATURES = 1 << 15
# Smoothing prior: pseudo-count per cluster, distributed according to overall popularity.
PRIOR_PURCHASES = 20.0
# An owner with n assets has weight sqrt(n), and their likelihood is raised to this power.
INVERSE_TEMPERATURE = 1.8

_OWNER_BATCH_SIZE = 256
_SUM_COUNTS_EXPR = f"array({', '.join(f'sum(counts[{cluster}])' for cluster in range(NUM_CLUSTERS))}) AS counts"


def _compute_responsibilities(
    features: pa.ListArray, log_shares: np.ndarray
) -> np.ndarray:
    """Return each owner's cluster membership probabilities."""
    sizes = features.value_lengths().to_numpy()
    log_likelihoods = np.add.reduceat(
        log_shares[features.flatten().to_numpy()], np.cumsum(sizes) - sizes
    )
    scores = INVERSE_TEMPERATURE * log_likelihoods / np.sqrt(sizes)[:, None]
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _OWNER_BATCH_SIZE):
            yield batch.slice(start, _OWNER_BATCH_SIZE)


def _compute_expected_purchases(
    batches: Iterable[pa.RecordBatch], log_shares: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's weighted purchase ``counts`` per cluster for each ``feature``."""
    counts = np.zeros(log_shares.shape)
    for batch in _slice_batches(batches):
        features = batch["features"]
        sizes = features.value_lengths().to_numpy()
        weights = (
            _compute_responsibilities(features, log_shares) / np.sqrt(sizes)[:, None]
        )
        np.add.at(
            counts, features.flatten().to_numpy(), np.repeat(weights, sizes, axis=0)
        )
    observed_features = np.flatnonzero(counts.any(axis=1))
    offsets = np.arange(len(observed_features) + 1, dtype=np.int32) * NUM_CLUSTERS
    cluster_counts = pa.ListArray.from_arrays(
        offsets, counts[observed_features].ravel()
    )
    yield pa.record_batch({"feature": observed_features, "counts": cluster_counts})


def _run_em_step(owners: DataFrame, log_shares: np.ndarray) -> np.ndarray:
    """Run one EM iteration. Counts are aggregated in Spark; only the updated shares are collected."""
    e_step = partial(_compute_expected_purchases, log_shares=log_shares)
    partial_counts = owners.mapInArrow(e_step, "feature bigint, counts array<double>")
    feature_counts = materialize(
        partial_counts.groupBy("feature").agg(F.expr(_SUM_COUNTS_EXPR))
    )
    totals = feature_counts.selectExpr(_SUM_COUNTS_EXPR).first().counts
    if None in totals:
        return log_shares
    prior = PRIOR_PURCHASES * array_sum(F.col("counts")) / sum(totals)
    log_shares_col = F.zip_with(
        map_with_scalar(F.col("counts"), prior, operator.add),
        array_literal((total + PRIOR_PURCHASES for total in totals), "double"),
        lambda count, total: F.log(count / total).cast("float"),
    )
    features, shares = (
        feature_counts.select("feature", log_shares_col.alias("shares"))
        .toArrow()
        .columns
    )
    updated = log_shares.copy()
    updated[features.to_numpy()] = (
        shares.combine_chunks().flatten().to_numpy().reshape(-1, NUM_CLUSTERS)
    )
    return updated


def cluster_owners_by_purchases(ranked_purchases: DataFrame) -> DataFrame:
    """Return each owner's most likely cluster (``taste``) from their assets' popularity ``rank``."""
    feature = (F.col("rank") % MAX_FEATURES).cast("int")
    owners = materialize(
        ranked_purchases.groupBy("owner_id").agg(
            F.collect_set(feature).alias("features")
        )
    )
    shape = (
        owners.agg(F.max(F.array_max("features"))).first()[0] or 0
    ) + 1, NUM_CLUSTERS
    log_shares = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(STEPS):
        log_shares = _run_em_step(owners, log_shares)

    def assign_clusters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            cluster_ids = _compute_responsibilities(
                batch["features"], log_shares
            ).argmax(axis=1)
            yield pa.record_batch({"owner_id": batch["owner_id"], "taste": cluster_ids})

    return materialize(
        owners.mapInArrow(assign_clusters, "owner_id bigint, taste bigint")
    )
