"""Estimate daily EUR prices for assets without a usable price feed.

A single owner's last trade price can be months old. Across all owners an asset is traded far more
often, and between trades it tends to move with similar quoted assets. The proxy price is therefore
the latest consensus trade price, extrapolated using a peer group index.

Prices are compared in the asset's original (pre-split) units, so that splits do not appear as price
jumps. Output prices are converted back to the units in effect on each report date.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import clamp, zero_if_null
from ledgerfold.functions.series import forward_fill, collect_sorted
from ledgerfold.functions.text import is_non_empty
from ledgerfold.operators.books import expand_spans
from ledgerfold.operators.joins import join_by_day, lookup
from ledgerfold.operators.positions import with_values
from ledgerfold.operators.pricing import Market, growth_series, screen_tickers
from ledgerfold.operators.running import cumulative_window
from ledgerfold.operators.splits import asset_splits
from ledgerfold.workspace import materialize

MIN_PEERS = 3
# Weight of the all-asset mean in a group's daily mean return, as a number of additional peers.
PRIOR_PEERS = 5
# Larger daily returns indicate bad ticks or splits and are clamped to this limit.
MAX_ABS_RETURN = 0.1
# Drop a consensus price that deviates from the rolling median of the last RECENT_DAYS trade dates
# by more than OUTLIER_FACTOR, unless at least MIN_REFERENCE_PRICES owners agree on it.
RECENT_DAYS = 5
OUTLIER_FACTOR = 1.3
MIN_REFERENCE_PRICES = 2
# Weight of the prior that an asset's sensitivity to its index is 1, in units of squared returns.
PRIOR_MOVEMENT = 0.002

_ALL_ASSETS = "* / *"


def _peer_groups() -> Column:
    """Explode an asset into one row per peer group, from most to least specific."""
    instrument = F.col("instrument")
    industry = F.col("industry")
    groups = (
        F.concat(instrument, F.lit(" / "), industry),
        F.concat(F.lit("* / "), industry),
        F.concat(instrument, F.lit(" / *")),
        F.lit(_ALL_ASSETS),
    )
    return F.posexplode(F.array(*groups)).alias("distance", "peer_group")


def compute_peer_indexes(market: Market, asset_classes: DataFrame) -> DataFrame:
    """Compute index ``levels`` per peer group as the cumulative sum of its mean daily returns.

    Only quoted assets contribute. The mean of a small group is noisy, so it is shrunk towards the
    mean of all assets.
    """
    group_returns = materialize(
        growth_series(market, market.calendar)
        .join(asset_classes, "asset_id", "left")
        .select("returns", _peer_groups())
        .select("peer_group", F.posexplode_outer("returns").alias("day", "change"))
        .transform(with_values, "peer_group", "change")
        .withColumn("change", clamp(F.col("change"), MAX_ABS_RETURN))
        .groupBy("peer_group", "day")
        .agg(F.sum("change").alias("changes"), F.count("*").alias("peers"))
    )
    overall_returns = group_returns.filter(F.col("peer_group") == _ALL_ASSETS)
    shrunk_mean = (F.col("changes") + PRIOR_PEERS * F.col("overall")) / (
        F.col("peers") + PRIOR_PEERS
    )
    window = cumulative_window(Window.partitionBy("peer_group").orderBy("day"))
    return (
        join_by_day(
            group_returns,
            overall_returns.selectExpr("day", "changes / peers AS overall"),
        )
        .withColumns(
            {"slot": F.col("day") + 1, "level": F.sum(shrunk_mean).over(window)}
        )
        .groupBy("peer_group")
        .agg(
            collect_sorted("slot", "level").alias("levels"),
            F.max("peers").alias("peers"),
        )
        .filter(F.col("peers") >= MIN_PEERS)
        .withColumn(
            "levels", forward_fill("levels", "level", len(market.calendar), 0.0)
        )
    )


def _split_factor(as_of_date: Column) -> Column:
    """Return the cumulative ratio of the asset's ``splits`` up to and including ``as_of_date``."""
    ratios = F.filter("splits", lambda split: split["split_date"] <= as_of_date)[
        "ratio"
    ]
    return F.coalesce(
        F.aggregate(ratios, F.lit(1.0), lambda acc, ratio: acc * ratio), F.lit(1.0)
    )


def compute_consensus_prices(trades: DataFrame) -> DataFrame:
    """Compute the median price across owners per asset and trade date, excluding outliers.

    Outliers are detected against a rolling median. Each row also includes the asset's ``splits``
    and ``original_price``, the price per unit before any splits.
    """
    window = (
        Window.partitionBy("asset_id")
        .orderBy("trade_date")
        .rowsBetween(1 - RECENT_DAYS, 0)
    )
    rolling_median = F.get("recent", F.shiftright(F.size("recent") - 1, 1))
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    is_inlier = F.abs(F.log(F.col("original_price") / rolling_median)) <= math.log(
        OUTLIER_FACTOR
    )
    owners_agree = (F.col("owners") >= MIN_REFERENCE_PRICES) & (
        q3 <= q1 * OUTLIER_FACTOR
    )
    splits = asset_splits(trades).groupBy("asset_id")
    return (
        with_values(trades, "asset_id", "trade_date")
        .filter(F.col("price_eur") > 0)
        .groupBy("asset_id", "trade_date", "owner_id")
        .agg(F.percentile_approx("price_eur", 0.5, 1_000).alias("price_eur"))
        .groupBy("asset_id", "trade_date")
        .agg(
            F.percentile_approx("price_eur", [0.25, 0.5, 0.75], 1_000).alias(
                "quartiles"
            ),
            F.count("owner_id").alias("owners"),
        )
        .join(
            splits.agg(collect_sorted("split_date", "ratio").alias("splits")),
            "asset_id",
            "left",
        )
        .withColumn("trade_price_eur", median)
        .withColumn("original_price", median * _split_factor(F.col("trade_date")))
        .withColumn(
            "recent", F.sort_array(F.collect_list("original_price").over(window))
        )
        .filter(is_inlier | owners_agree)
        .drop("recent", "quartiles", "owners")
    )


def _select_closest_peer_group(
    assets: DataFrame, asset_classes: DataFrame, peer_indexes: DataFrame
) -> DataFrame:
    return (
        assets.join(asset_classes, "asset_id", "left")
        .select("asset_id", _peer_groups())
        .transform(lookup, peer_indexes, "peer_group")
        .groupBy("asset_id")
        .agg(F.min_by(F.struct("peer_group", "levels"), "distance").alias("closest"))
        .select("asset_id", "closest.*")
    )


def _with_sensitivity(days: DataFrame) -> DataFrame:
    """Add ``sensitivity``, the expanding-window beta of consensus returns to peer index returns."""
    window = Window.partitionBy("asset_id").orderBy("trade_date")
    asset_return = F.col("own_move")
    peer_return = F.col("peer_move")
    price = F.col("original_price")
    excess_return = F.log(price / F.lag(price).over(window)) - peer_return
    sum_products = (
        zero_if_null(F.sum(asset_return * peer_return).over(cumulative_window(window)))
        + PRIOR_MOVEMENT
    )
    sum_squares = (
        zero_if_null(F.sum(peer_return * peer_return).over(cumulative_window(window)))
        + PRIOR_MOVEMENT
    )
    return (
        days.withColumn("peer_move", F.col("level") - F.lag("level").over(window))
        .withColumn("own_move", peer_return + clamp(excess_return, MAX_ABS_RETURN))
        .withColumn("sensitivity", F.greatest(sum_products / sum_squares, F.lit(0.0)))
    )


def estimate_proxy_prices(
    ledger: DataFrame, market: Market, asset_classes: DataFrame, start: date
) -> DataFrame:
    """Estimate prices for traded assets without market prices on each report date from ``start``.

    ``sensitivity`` is the asset's beta to its ``peer_group`` index, fitted on earlier trades. Like
    the consensus price and the index, it uses no prices after the report date (no look-ahead).
    """
    calendar = market.calendar
    trade_date = F.col("trade_date")
    screened = screen_tickers(
        market.assets.filter(is_non_empty("fx_pair")), market, start
    )
    trades = lookup(ledger, screened.filter("status = 'ok'"), "asset_id", "left_anti")
    consensus = materialize(compute_consensus_prices(trades))
    assets = consensus.select("asset_id").distinct()
    peer_groups = _select_closest_peer_group(
        assets, asset_classes, compute_peer_indexes(market, asset_classes)
    )

    next_trade_date = F.lead(trade_date).over(
        Window.partitionBy("asset_id").orderBy(trade_date)
    )
    spans = (
        consensus.join(peer_groups, "asset_id", "left")
        .withColumn(
            "level", zero_if_null(F.get("levels", calendar.slot_until(trade_date)))
        )
        .drop("levels", "peer_group")
        .transform(_with_sensitivity)
        .withColumn("first", calendar.slot_from(F.greatest(trade_date, F.lit(start))))
        .withColumn("until", calendar.slot_from(next_trade_date))
        .filter("first < until")
        .join(peer_groups, "asset_id", "left")
    )
    drift = F.col("sensitivity") * (
        zero_if_null(F.get("levels", F.col("slot"))) - F.col("level")
    )
    report_date = calendar.date_at(F.col("slot"))
    return expand_spans(spans).select(
        "asset_id",
        report_date.alias("report_date"),
        (F.col("original_price") * F.exp(drift) / _split_factor(report_date)).alias(
            "price_eur"
        ),
        trade_date.alias("last_trade_date"),
        "trade_price_eur",
        "peer_group",
        "sensitivity",
    )
