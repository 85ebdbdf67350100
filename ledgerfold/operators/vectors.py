"""Numeric aggregations whose state stays small regardless of row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.series import collect_sorted
from ledgerfold.operators.joins import join_by_day

_BRACKET_ACCURACY = 10_000


def sum_vectors(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Sum equal-length arrays element-wise per key, using partial aggregation."""
    return (
        df.select(*keys, F.posexplode_outer(column).alias("index", "element"))
        .filter(F.col("index").isNotNull())
        .groupBy(*keys, "index")
        .agg(F.sum("element").alias("element"))
        .groupBy(*keys)
        .agg(collect_sorted("index", "element")["element"].alias(column))
    )


def daily_median(df: DataFrame, column: str) -> DataFrame:
    """Compute the exact median per calendar ``day`` without holding a day's values in one task.

    Spark's ``median`` keeps a count for every distinct value. A first pass bounds the median using
    approximate percentiles with a known rank error. Clamping all values to those bounds preserves
    the median and leaves very few distinct values to count.
    """
    margin = 3 / _BRACKET_ACCURACY
    bounds = F.percentile_approx(
        column, [0.5 - margin, 0.5 + margin], _BRACKET_ACCURACY
    )
    daily_bounds = df.groupBy("day").agg(
        bounds[0].alias("low"), bounds[1].alias("high")
    )
    return (
        join_by_day(df.filter(F.col(column).isNotNull()), daily_bounds)
        .groupBy("day")
        .agg(F.median(F.least(F.greatest(column, "low"), "high")).alias(column))
    )
