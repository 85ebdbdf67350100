"""Anomaly scores for trades, relative to owner and asset baselines.

Each score component is a robust z-score (distance from the median in robust standard deviations) or
a rarity measure on the same scale. Medians and quartiles come from mergeable quantile sketches, so
they are robust to outliers and scale to owners with very many trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.dates import month_start, utc_date
from ledgerfold.functions.numbers import zero_if_null
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.positions import HOLDING_DAY
from ledgerfold.operators.pricing import Market, with_market_price
from ledgerfold.operators.quality import MAX_QUOTE_AGE_DAYS
from ledgerfold.workspace import materialize

MIN_TRADES = 5
QUARTILE_ACCURACY = 1_000
IQR_TO_STDDEV_RATIO = 1.349

# Floor on the standard deviation of each log-scale metric, so that an owner with zero variance is
# not flagged for a minor deviation.
MIN_SPREADS = {"size": 0.5, "price": 0.05, "delay": 0.75}


def _approx_quartiles(metric: str) -> Column:
    """Compute a metric's approximate quartiles, or null with fewer than ``MIN_TRADES`` values."""
    quartiles = F.percentile_approx(metric, [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    return F.when(F.count(metric) >= MIN_TRADES, quartiles)


def _with_baselines(trades: DataFrame) -> DataFrame:
    """Join per-owner, per-asset and per-asset-month baseline statistics to each trade."""
    owner_stats = trades.groupBy("owner_id").agg(
        _approx_quartiles("size").alias("owner_size"),
        _approx_quartiles("delay").alias("owner_delay"),
        ((F.count_if("weekend") + 0.5) / (F.count("weekend") + 1)).alias(
            "weekend_share"
        ),
    )
    asset_stats = trades.groupBy("asset_id").agg(
        _approx_quartiles("size").alias("asset_size")
    )
    month_keys = ["asset_id", "month", "quoted"]
    monthly_stats = trades.groupBy(*month_keys).agg(
        _approx_quartiles("price").alias("month_price")
    )
    asset_baselines = lookup(monthly_stats, asset_stats, "asset_id")
    return lookup(
        lookup(trades, owner_stats, "owner_id", "left"),
        asset_baselines,
        month_keys,
        "left",
    )


def _robust_z_score(metric: str, baseline_col: str) -> Column:
    q1, median, q3 = (F.col(baseline_col)[index] for index in range(3))
    robust_stddev = (q3 - q1) / IQR_TO_STDDEV_RATIO
    return F.abs(F.col(metric) - median) / F.greatest(
        robust_stddev, F.lit(MIN_SPREADS[metric])
    )


def _compute_trade_metrics(ledger: DataFrame, market: Market) -> DataFrame:
    delay_days = F.datediff(utc_date("booked_at"), "trade_date")
    market_price = F.col("market_price_eur")
    return with_market_price(ledger, market, MAX_QUOTE_AGE_DAYS).select(
        "txn_seq",
        *HOLDING_DAY,
        zero_if_null(F.unix_date(month_start("trade_date"))).alias("month"),
        market_price.isNotNull().alias("quoted"),
        F.log(F.abs("amount")).alias("size"),
        (F.log("price_eur") - zero_if_null(F.log(market_price))).alias("price"),
        (F.signum(delay_days) * F.log1p(F.abs(delay_days))).alias("delay"),
        (F.weekday("trade_date") >= 5).alias("weekend"),
    )


def score_trades(ledger: DataFrame, market: Market) -> DataFrame:
    """Compute an anomaly score per ledger row; about 1 is typical and above 5 warrants review.

    * ``size_score``: the amount, compared with the owner's and the asset's other trades;
    * ``price_score``: the price relative to the market, compared with the asset's trades that
      month, so valid pre-split prices are not flagged. Without a quote the raw price is compared;
    * ``timing_score``: the booking delay compared with the owner's baseline, or the rarity of a
      weekend trade for that owner.

    A component that cannot be computed is 0. ``score`` is the Euclidean norm of the three, and
    ``main_reason`` names the largest.
    """
    owner_z = _robust_z_score("size", "owner_size")
    asset_z = _robust_z_score("size", "asset_size")
    market_deviation = F.when(F.col("quoted"), F.abs("price") / MIN_SPREADS["price"])
    weekend_score = F.when(F.col("weekend"), F.sqrt(-2.0 * F.log("weekend_share")))
    components = {
        "size": F.coalesce((owner_z + asset_z) / 2.0, owner_z, asset_z),
        "price": F.coalesce(_robust_z_score("price", "month_price"), market_deviation),
        "timing": F.greatest(_robust_z_score("delay", "owner_delay"), weekend_score),
    }
    score_names = [f"{reason}_score" for reason in components]
    scores = [
        zero_if_null(score).alias(name)
        for name, score in zip(score_names, components.values())
    ]
    max_score = F.greatest(*score_names)
    main_reason = F.lit(list(components))[
        F.array_position(F.array(*score_names), max_score) - 1
    ]
    return (
        _with_baselines(materialize(_compute_trade_metrics(ledger, market)))
        .select("txn_seq", *HOLDING_DAY, *scores)
        .withColumn("score", F.sqrt(sum(F.col(name) ** 2 for name in score_names)))
        .withColumn("main_reason", F.when(max_score > 0, main_reason))
    )
