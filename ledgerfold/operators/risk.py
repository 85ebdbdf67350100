"""Risk metrics for portfolios, individual assets and asset pairs, based on daily euro returns."""

from __future__ import annotations

import operator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import zero_if_null
from ledgerfold.functions.series import array_sum, dot, map_with_scalar
from ledgerfold.operators.joins import (
    SeriesTable,
    colocate,
    join_by_day,
    lookup,
    spread,
)
from ledgerfold.operators.performance import annual_volatility
from ledgerfold.operators.pricing import Market, growth_series
from ledgerfold.operators.vectors import daily_median
from ledgerfold.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

MIN_RETURN_DAYS = 60

_PAIRS_IN_MEMORY = 256


def _varies(col_name: str) -> Column:
    return F.max(col_name) > F.min(col_name)


def _correlation(left: str, right: str) -> Column:
    """Compute the Pearson correlation, returning null instead of raising for a constant column."""
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        _varies(left) & _varies(right),
        F.try_divide(F.covar_pop(left, right), stddev_product),
    )


def value_at_risk(
    valuations: DataFrame, market: Market, window_days: int, return_period_days: int
) -> DataFrame:
    """Compute historical VaR and expected shortfall for each owner's market-priced holdings.

    ``var_eur`` is the loss at tail probability ``1 / return_period_days``, and ``shortfall_eur``
    is the mean loss in that tail. A missing growth factor counts as zero loss.
    """
    num_days = max(min(window_days, len(market.calendar)), 1)
    tail_size = -(-num_days // return_period_days)
    growth = growth_series(market, market.calendar.last(num_days + 1)).select(
        "asset_id",
        F.slice(F.array_prepend("growth", 1.0), -num_days, num_days).alias("growth"),
    )
    holdings = lookup(
        valuations.filter(F.col("price_source") == "market"), growth, "asset_id"
    )
    tail_losses = F.slice(F.sort_array(F.collect_list("loss"), asc=False), 1, tail_size)
    min_tail_loss = F.array_min("worst")
    return (
        colocate(holdings, "owner_id")
        .select(
            "owner_id", "value_eur", F.posexplode_outer("growth").alias("day", "factor")
        )
        .groupBy("owner_id", "day")
        .agg(
            F.sum("value_eur").alias("exposure_eur"),
            zero_if_null(F.sum(F.col("value_eur") * (1.0 - F.col("factor")))).alias(
                "loss"
            ),
        )
        .groupBy("owner_id")
        .agg(F.max("exposure_eur").alias("exposure_eur"), tail_losses.alias("worst"))
        .select(
            "owner_id",
            "exposure_eur",
            F.lit(num_days).cast("long").alias("window_days"),
            min_tail_loss.alias("var_eur"),
            F.greatest(array_sum(F.col("worst")) / tail_size, min_tail_loss).alias(
                "shortfall_eur"
            ),
        )
    )


def asset_betas(market: Market) -> DataFrame:
    """Compute each asset's volatility, and its beta and R-squared against the daily median return."""
    series = growth_series(market, market.calendar).select("asset_id", "returns")
    returns = (
        materialize(spread(series, "asset_id"))
        .select("asset_id", F.posexplode("returns").alias("day", "own"))
        .filter(F.col("own").isNotNull())
    )
    medians = daily_median(returns, "own").withColumnRenamed("own", "market")
    beta = F.try_divide(F.covar_pop("own", "market"), F.var_pop("market"))
    return (
        join_by_day(returns, medians)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("return_days"),
            annual_volatility(F.col("own")).alias("volatility"),
            F.when(_varies("market"), beta).alias("beta"),
            (_correlation("own", "market") ** 2).alias("r_squared"),
        )
        .filter(F.col("return_days") >= MIN_RETURN_DAYS)
    )


def _correlate(left: pa.Array, right: pa.Array) -> pa.Array:
    """Correlate a batch of pairs in chunks, as intermediate arrays are much larger than the input."""
    chunk_size = _PAIRS_IN_MEMORY
    chunks = (
        (left.slice(i, chunk_size), right.slice(i, chunk_size))
        for i in range(0, len(left), chunk_size)
    )
    return pa.concat_arrays([_correlate_slice(*chunk) for chunk in chunks])


def _correlate_slice(left: pa.Array, right: pa.Array) -> pa.Array:
    """Count the overlapping days of each pair of equal-length series and correlate over them."""
    matrices = [
        series.flatten().to_numpy(False).reshape(len(series), -1)
        for series in (left, right)
    ]
    overlap_mask = ~np.isnan(matrices[0]) & ~np.isnan(matrices[1])
    common_days = overlap_mask.sum(axis=1)
    is_valid = common_days >= MIN_RETURN_DAYS
    centred = []
    for matrix in matrices:
        row_min = matrix.min(axis=1, where=overlap_mask, initial=np.inf)
        is_valid &= matrix.max(axis=1, where=overlap_mask, initial=-np.inf) > row_min
        means = matrix.sum(axis=1, where=overlap_mask) / common_days.clip(1)
        centred.append(np.where(overlap_mask, matrix - means[:, None], 0.0))
    norm_products = np.linalg.norm(centred, axis=2).prod(axis=0)
    correlations = pa.array(
        np.vecdot(*centred) / np.where(is_valid, norm_products, 1.0), mask=~is_valid
    )
    return pa.StructArray.from_arrays(
        [common_days, correlations], ["common_days", "correlation"]
    )


def with_correlations(pairs: DataFrame, market: Market, start: date) -> DataFrame:
    """Add ``common_days`` and the ``correlation`` of returns for each ``asset_a``, ``asset_b`` pair.

    The two return series are joined last and correlated as arrays, so pairs are never exploded.
    """
    calendar = market.calendar.since(start, lead_in=1)
    returns = growth_series(market, calendar).select("asset_id", "returns")
    returns_table = SeriesTable.measure(returns, bytes_per_row=9 * len(calendar) + 100)
    joined = spread(pairs, "asset_a", "asset_b")
    for side in "ab":
        columns = F.col("asset_id").alias(f"asset_{side}"), F.col("returns").alias(side)
        joined = returns_table.attach(joined, [f"asset_{side}"], *columns, how="left")

    null_series = F.array_repeat(F.lit(None).cast("double"), max(len(calendar) - 1, 0))
    correlate_udf = F.arrow_udf(_correlate, "common_days bigint, correlation double")
    pair_stats = correlate_udf(
        F.coalesce("a", null_series), F.coalesce("b", null_series)
    )
    return joined.withColumn("compared", pair_stats).select(
        *pairs.columns, "compared.*"
    )


def standardized_returns(market: Market, window_days: int) -> DataFrame:
    """Standardize the last ``window_days`` returns of assets with a complete, non-constant series.

    ``unit_returns`` is the mean-centred, L2-normalized series, so the dot product of two of them is
    their correlation. ``daily_volatility`` is the sample standard deviation of the returns.
    """
    is_complete = F.size(F.array_compact("returns")) == window_days
    mean = array_sum(F.col("returns")) / window_days
    return (
        materialize(growth_series(market, market.calendar.last(window_days + 1)))
        .filter(is_complete & (F.array_max("growth") > F.array_min("growth")))
        .withColumn("centred", map_with_scalar(F.col("returns"), mean, operator.sub))
        .withColumn("length", F.sqrt(dot(F.col("centred"), F.col("centred"))))
        .select(
            "asset_id",
            (F.col("length") / (window_days - 1) ** 0.5).alias("daily_volatility"),
            map_with_scalar(F.col("centred"), F.col("length"), F.try_divide).alias(
                "unit_returns"
            ),
        )
    )
