"""Common factors of asset returns, from PCA of their correlation matrix.

The asset correlation matrix ``ZZ'`` is quadratic in the number of assets and is never materialized.
The Gram matrix ``Z'Z`` has the same non-zero eigenvalues but only one row and column per day, and
can be computed as a sum over assets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import zero_if_null
from ledgerfold.functions.series import array_literal, dot
from ledgerfold.operators.vectors import sum_vectors
from ledgerfold.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Eigenvalues below this are treated as zero; their eigenvectors cannot be recovered by projection.
ZERO_TOLERANCE = 1e-7


def _compute_partition_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's ``[1 Z]'[1 Z]``, which holds the count, column sums and ``Z'Z``."""
    moments = 0.0
    for batch in batches:
        returns = batch["unit_returns"].flatten().to_numpy().reshape(batch.num_rows, -1)
        augmented = np.column_stack([np.ones(batch.num_rows), returns])
        moments = moments + augmented.T @ augmented
    if np.ndim(moments):
        yield pa.RecordBatch.from_pydict({"moments": [moments.ravel()]})


def _build_null_space_loadings(
    returns: DataFrame, directions: list[np.ndarray], num_factors: int
) -> list[Column]:
    """Build unit vectors on the first ``num_factors`` assets, orthogonal to non-zero factors."""
    assets = returns.orderBy("asset_id").take(num_factors)
    factor_loadings = (
        np.array(directions) @ np.array([asset.unit_returns for asset in assets]).T
    )
    asset_ids = array_literal((asset.asset_id for asset in assets), "bigint")
    loadings = []
    for vector in np.linalg.svd(factor_loadings).Vh[len(directions) :]:
        values = array_literal(vector if vector.sum() >= 0 else -vector, "double")
        loadings.append(
            zero_if_null(
                F.try_element_at(F.map_from_arrays(asset_ids, values), "asset_id")
            )
        )
    return loadings


def compute_factor_loadings(returns: DataFrame, max_factors: int) -> DataFrame:
    """Compute each asset's ``loading`` on the top factors, signed so each factor sums to >= 0."""
    partition_moments = returns.select("unit_returns").mapInArrow(
        _compute_partition_moments, "moments array<double>"
    )
    flat_moments = np.array(
        sum_vectors(partition_moments, [], "moments").first().moments or [0.0]
    )
    moments = flat_moments.reshape(2 * [round(len(flat_moments) ** 0.5)])
    num_assets = round(moments[0, 0])
    column_sums = moments[0, 1:]
    num_factors = min(max_factors, num_assets)

    eigenvalues, eigenvectors = np.linalg.eigh(moments[1:, 1:])
    top_pairs = list(zip(eigenvalues[::-1], eigenvectors.T[::-1]))[:num_factors]
    nonzero_pairs = [
        (value, vector) for value, vector in top_pairs if value > ZERO_TOLERANCE
    ]
    directions = [
        np.copysign(value**-0.5, column_sums @ vector) * vector
        for value, vector in nonzero_pairs
    ]
    variance_ratios = [value / num_assets for value, _ in nonzero_pairs] + [0.0] * (
        num_factors - len(nonzero_pairs)
    )
    loadings = [
        dot(F.col("unit_returns"), array_literal(d, "double")) for d in directions
    ]
    if len(nonzero_pairs) < num_factors:
        loadings += _build_null_space_loadings(returns, directions, num_factors)

    index = F.col("index")
    exploded_loadings = F.posexplode(F.array(*loadings).cast("array<double>")).alias(
        "index", "loading"
    )
    return returns.select("asset_id", exploded_loadings).select(
        "asset_id",
        (index + 1).alias("factor_no"),
        F.get(array_literal(variance_ratios, "double"), index).alias("explained_share"),
        "loading",
    )
