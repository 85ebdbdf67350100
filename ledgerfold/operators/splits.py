"""Stock split detection. Splits appear in the ledger only as zero-price trades per holding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import positive_or_null, subtract_units
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.positions import (
    HOLDING_DAY,
    trade_date_window,
    complete_trades,
    daily_changes,
    with_closing_quantity,
    with_values,
)
from ledgerfold.operators.running import earlier, cumulative_window
from ledgerfold.sources.schemas import HOLDING
from ledgerfold.workspace import materialize

MIN_SPLIT_OWNERS = 3
SPLIT_GRACE_DAYS = 7


def _positions_with_implied_ratios(ledger: DataFrame) -> DataFrame:
    """Return end-of-day positions with zero-price units (``free``) and implied ``own_ratio``."""
    zero_price_units = (
        F.sum(F.when(F.col("price_eur") == 0, F.col("quantity")))
        .cast("double")
        .alias("free")
    )
    opening_quantity = positive_or_null(
        subtract_units(F.col("closing_quantity"), F.col("net_quantity"))
    )
    ratio = F.when(
        F.col("free") != 0,
        positive_or_null(1.0 + F.col("free") / opening_quantity.cast("double")),
    )
    daily_positions = with_closing_quantity(
        daily_changes(complete_trades(ledger), zero_price_units)
    )
    return daily_positions.withColumn("own_ratio", ratio)


def _group_split_events(daily_positions: DataFrame) -> DataFrame:
    """Sessionize each asset's split bookings into events, with the grace period as the maximum gap.

    An event spans ``first_day`` to ``last_day``. Its ``split_date`` is the date booked by the most
    owners, and its ``ratio`` is the median of those owners' implied ratios.
    """
    trade_date = F.col("trade_date")
    asset_window = Window.partitionBy("asset_id").orderBy(trade_date)
    is_new_event = (
        F.datediff(trade_date, F.lag(trade_date).over(asset_window)) > SPLIT_GRACE_DAYS
    )
    most_common = F.min(F.struct(-F.col("owners"), trade_date, "ratio"))
    bookings = with_values(daily_positions, "own_ratio")
    split_days = (
        bookings.groupBy("asset_id", trade_date)
        .agg(
            F.percentile_approx("own_ratio", 0.5).alias("ratio"),
            F.count("*").alias("owners"),
        )
        .withColumn("begins", is_new_event)
        .withColumn("event", F.count_if("begins").over(cumulative_window(asset_window)))
    )
    return (
        lookup(bookings, split_days, ["asset_id", "trade_date"])
        .groupBy("asset_id", "event")
        .agg(
            most_common["trade_date"].alias("split_date"),
            most_common["ratio"].alias("ratio"),
            F.count_distinct("owner_id").alias("booked_by"),
            F.min(trade_date).alias("first_day"),
            F.max(trade_date).alias("last_day"),
        )
    )


def asset_splits(ledger: DataFrame) -> DataFrame:
    """Return splits booked by at least ``MIN_SPLIT_OWNERS`` or a majority of an asset's traders."""
    daily_positions = materialize(
        _positions_with_implied_ratios(ledger).select(*HOLDING_DAY, "own_ratio")
    )
    trader_counts = daily_positions.groupBy("asset_id").agg(
        F.count_distinct("owner_id").alias("traders")
    )
    return (
        _group_split_events(daily_positions)
        .join(trader_counts, "asset_id")
        .filter(f"booked_by >= {MIN_SPLIT_OWNERS} OR 2 * booked_by > traders")
        .select("asset_id", "split_date", "ratio")
    )


def unbooked_splits(ledger: DataFrame) -> DataFrame:
    """Find holdings that were open when several owners booked a split but did not book it.

    A booking counts if it falls within the grace period before or after the other owners' bookings.
    """
    trade_date = F.col("trade_date")
    closing_quantity = F.col("closing_quantity")
    zero_price_date = F.when(F.col("free") != 0, trade_date)
    following_window = earlier(Window.partitionBy(*HOLDING).orderBy(trade_date.desc()))
    daily_positions = materialize(
        _positions_with_implied_ratios(ledger).select(
            *HOLDING_DAY,
            closing_quantity,
            "own_ratio",
            F.max(zero_price_date)
            .over(cumulative_window(trade_date_window()))
            .alias("last_free"),
            F.min(trade_date).over(following_window).alias("next_trade"),
            F.min(zero_price_date).over(following_window).alias("next_free"),
        )
    )
    splits = _group_split_events(daily_positions).filter(
        F.col("booked_by") >= MIN_SPLIT_OWNERS
    )
    missing_quantity = (closing_quantity.cast("double") * (F.col("ratio") - 1.0)).alias(
        "missing_quantity"
    )
    return (
        lookup(daily_positions.filter(closing_quantity > 0), splits, "asset_id")
        .filter("trade_date < split_date AND coalesce(split_date <= next_trade, true)")
        .filter(f"coalesce(datediff(first_day, last_free) > {SPLIT_GRACE_DAYS}, true)")
        .filter(f"coalesce(datediff(next_free, last_day) > {SPLIT_GRACE_DAYS}, true)")
        .select(
            *HOLDING,
            "split_date",
            "ratio",
            "booked_by",
            closing_quantity.alias("quantity"),
            missing_quantity,
        )
    )
