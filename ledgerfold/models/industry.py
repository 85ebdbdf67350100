"""Industry classification of shares based on return co-movement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import clamp, zero_if_null
from ledgerfold.functions.series import dot, map_with_scalar
from ledgerfold.operators.joins import lookup, spread
from ledgerfold.operators.pricing import Market, growth_series
from ledgerfold.operators.vectors import sum_vectors
from ledgerfold.workspace import materialize

NUM_FOLDS = 5
MIN_RETURNS = 120
# Clip returns at this multiple of the share's median absolute return to limit bad ticks' impact.
MAX_STANDARDIZED_RETURN = 4.0


def _build_return_profiles(market: Market, asset_classes: DataFrame) -> DataFrame:
    """Scale each share's daily returns by its median non-zero absolute return; nulls become 0."""

    def standardize(value: Column, scale: Column) -> Column:
        return clamp(zero_if_null(F.try_divide(value, scale)), MAX_STANDARDIZED_RETURN)

    abs_returns = F.array_remove(
        F.transform(F.array_compact("returns"), lambda value: F.abs(value)), 0.0
    )
    median_abs_return = F.get(
        F.sort_array(abs_returns), F.shiftright(F.size(abs_returns), 1)
    )
    shares = asset_classes.filter(F.col("instrument") == "SHARE")
    return (
        growth_series(market, market.calendar)
        .join(shares, "asset_id")
        .transform(spread, "asset_id")
        .select(
            "asset_id",
            F.pmod("asset_id", F.lit(NUM_FOLDS)).cast("int").alias("fold"),
            "industry",
            F.size(F.array_compact("returns")).alias("return_days"),
            map_with_scalar(F.col("returns"), median_abs_return, standardize).alias(
                "profile"
            ),
        )
    )


def _remove_market_factor(shares: DataFrame) -> DataFrame:
    """Subtract each profile's projection onto the market factor (the sum of all profiles)."""
    profile = F.col("profile")
    market = F.col("market")
    beta = zero_if_null(F.try_divide(dot(profile, market), dot(market, market)))
    projection = map_with_scalar(market, beta, lambda value, weight: value * weight)
    return (
        shares.withColumn("market", sum_vectors(shares, [], "profile").scalar())
        .withColumn(
            "profile",
            F.zip_with(profile, projection, lambda actual, fitted: actual - fitted),
        )
        .drop("market")
    )


def predict_industries(market: Market, asset_classes: DataFrame) -> DataFrame:
    """Predict each share's industry from the nearest out-of-fold centroid by cosine similarity.

    The centroids a share is compared with exclude its entire fold, which prevents label leakage.
    """
    profiles = materialize(_build_return_profiles(market, asset_classes))
    shares = _remove_market_factor(profiles.filter(F.col("return_days") >= MIN_RETURNS))
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(NUM_FOLDS - 1)), F.col("fold")
    )
    training_set = shares.filter("industry IS NOT NULL").withColumn(
        "fold", F.explode(other_folds)
    )
    centroid = F.col("profile")
    centroids = sum_vectors(training_set, ["fold", "industry"], "profile").select(
        "fold",
        F.col("industry").alias("candidate"),
        map_with_scalar(centroid, F.sqrt(dot(centroid, centroid)), F.try_divide).alias(
            "direction"
        ),
    )
    scored_candidate = F.struct(
        zero_if_null(dot(F.col("profile"), F.col("direction"))), "candidate"
    )
    return (
        lookup(shares, centroids, "fold", "left")
        .select("asset_id", "fold", "industry", scored_candidate.alias("match"))
        .groupBy("asset_id", "fold", "industry")
        .agg(F.max("match")["candidate"].alias("predicted_industry"))
    )
