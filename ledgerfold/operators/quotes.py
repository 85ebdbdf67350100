"""Deduplication, FX rate lookups and resampling for the raw quote feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.dates import month_start
from ledgerfold.operators.joins import lookup
from ledgerfold.settings import DOLLAR_PAIR

BAR_KEY = ["ticker", "quote_date"]
RATE_KEY = ["fx_pair", "quote_date"]


def latest_fetched(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently fetched row for each key, even if it contains nulls.

    Rows with the same key and ``fetched_at`` are exact duplicates, so a per-column ``max_by``
    yields a consistent row while still using a hash aggregate. Duplicates are combined map-side,
    and after the shuffle each series has at most one row per day, so it is safe to window over.
    """
    value_cols = [name for name in quotes.columns if name not in (*keys, "fetched_at")]
    return quotes.groupBy(*keys).agg(
        *(F.max_by(name, "fetched_at").alias(name) for name in value_cols),
        F.max("fetched_at").alias("fetched_at"),
    )


def current_bars(bars: DataFrame) -> DataFrame:
    """Return the most recently fetched bar per ticker and date."""
    return latest_fetched(bars, BAR_KEY).drop("fetched_at")


def current_closes(bars: DataFrame) -> DataFrame:
    """Return the most recently fetched close, possibly null, per ticker and date."""
    return current_bars(bars.select(*BAR_KEY, "close_price", "fetched_at"))


def current_rates(rates: DataFrame) -> DataFrame:
    """Return the most recently fetched rate, possibly null, per FX pair and date."""
    return latest_fetched(rates, RATE_KEY).drop("fetched_at")


def held_bars(
    bars: DataFrame, active_assets: DataFrame, start: date, end: date
) -> DataFrame:
    """Return deduplicated bars for held tickers from ``start`` (inclusive) to ``end`` (exclusive)."""
    bars_in_range = bars.filter(
        (F.col("quote_date") >= start) & (F.col("quote_date") < end)
    )
    return current_bars(bars_in_range).join(
        active_assets.select("ticker").distinct(), "ticker", "left_semi"
    )


def with_trade_date_rate(
    ledger: DataFrame, register: DataFrame, rates: DataFrame
) -> DataFrame:
    """Add each trade's ``fx_pair`` and its ``rate`` on the exact trade date, or null if missing."""
    daily_rates = current_rates(rates).withColumnRenamed("quote_date", "trade_date")
    trades = lookup(ledger, register.select("asset_id", "fx_pair"), "asset_id", "left")
    return lookup(trades, daily_rates, ["fx_pair", "trade_date"], "left")


def with_latest_rate(trades: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the latest positive ``rate`` for each trade's ``fx_pair`` as of the trade date, or null.

    The forward-fill window runs over each pair's distinct dates rather than over the trade rows.
    """
    join_keys = ["fx_pair", "trade_date"]
    valid_rates = (
        current_rates(rates)
        .filter("rate > 0")
        .withColumnRenamed("quote_date", "trade_date")
    )
    by_pair_date = (
        trades.select(*join_keys)
        .unionByName(valid_rates, allowMissingColumns=True)
        .groupBy(*join_keys)
    )
    latest_rate = F.last("rate", ignorenulls=True).over(
        Window.partitionBy("fx_pair").orderBy(join_keys[1])
    )
    filled_rates = by_pair_date.agg(F.max("rate").alias("rate")).withColumn(
        "rate", latest_rate
    )
    return lookup(trades, filled_rates, join_keys, "left")


def invert_dollar_rate() -> Column:
    """Invert the dollar ``rate`` to euros per dollar for lookups; other rates stay per euro."""
    rate = F.col("rate")
    return F.when(
        F.col("fx_pair") == DOLLAR_PAIR, F.try_divide(F.lit(1.0), rate)
    ).otherwise(rate)


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Resample the deduplicated daily bars to calendar months, skipping null prices."""

    def date_if_not_null(col_name: str) -> Column:
        return F.when(F.col(col_name).isNotNull(), F.col("quote_date"))

    return (
        current_bars(bars)
        .groupBy("ticker", month_start("quote_date").alias("quote_month"))
        .agg(
            F.min_by("open_price", date_if_not_null("open_price")).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", date_if_not_null("close_price")).alias(
                "close_price"
            ),
            F.max(date_if_not_null("close_price")).alias("close_date"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bars"),
        )
    )
