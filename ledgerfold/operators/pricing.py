"""Daily euro prices derived from raw quotes, computed once per asset and shared across owners.

There are two pricing methods. *Screened* series feed the standard reports: they use only quotes
on report days from the start date onward, and never forward-fill FX rates. *As-of* series feed
everything else: each day uses the latest valid close and rate, with no staleness limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.dates import date_literal
from ledgerfold.functions.numbers import zero_if_null
from ledgerfold.functions.series import forward_fill, collect_sorted
from ledgerfold.functions.text import is_non_empty
from ledgerfold.operators.calendar import Calendar
from ledgerfold.operators.joins import lookup, portioned
from ledgerfold.operators.quotes import current_closes, current_rates
from ledgerfold.settings import DOLLAR_PAIR, EURO_PAIR, MAX_NULL_SHARE


@dataclass(frozen=True)
class Market:
    """Pricing inputs: quotable assets, price bars, FX rates and pricing settings."""

    assets: DataFrame
    bars: DataFrame
    rates: DataFrame
    calendar_pair: str = DOLLAR_PAIR
    max_null_share: float = MAX_NULL_SHARE

    @cached_property
    def calendar(self) -> Calendar:
        """The calendar of report days over the full history."""
        return Calendar.from_rates(self.rates, self.calendar_pair)

    @cached_property
    def bars_by_ticker(self) -> DataFrame:
        """The bars partitioned by ticker, to build all series in one shuffle with bounded tasks."""
        return portioned(self.bars, self.bars.count(), "ticker")


def _is_euro_pair() -> Column:
    return F.col("fx_pair") == EURO_PAIR


def screen_status(
    bar_count: Column, null_count: Column, max_null_share: float = MAX_NULL_SHARE
) -> Column:
    """Return ``no_data`` (no bars), ``too_sparse`` (null ratio exceeds the threshold) or ``ok``."""
    return (
        F.when(bar_count == 0, "no_data")
        .when(F.try_divide(null_count, bar_count) > max_null_share, "too_sparse")
        .otherwise("ok")
    )


def screen_tickers(tickers: DataFrame, market: Market, start: date) -> DataFrame:
    """Add each ticker's bar count, null close count, null ratio and status since ``start``."""
    counts = (
        current_closes(market.bars.filter(F.col("quote_date") >= start))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("bars"),
            F.count_if(F.col("close_price").isNull()).alias("null_closes"),
        )
    )
    bar_count = zero_if_null("bars")
    null_count = zero_if_null("null_closes")
    return lookup(tickers, counts, "ticker", "left").withColumns(
        {
            "bars": bar_count,
            "null_closes": null_count,
            "null_ratio": F.try_divide(null_count, bar_count),
            "status": screen_status(bar_count, null_count, market.max_null_share),
        }
    )


def unpriced_assets(market: Market, start: date) -> DataFrame:
    """Return the quotable assets that have no market prices, with the ``reason``."""
    status = F.col("status")
    reason = F.when(status != "ok", status).when(~is_non_empty("fx_pair"), "no_fx_pair")
    screened = screen_tickers(market.assets, market, start)
    return screened.select("asset_id", reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def _same_day_rates(rates: DataFrame, calendar: Calendar) -> DataFrame:
    """Build daily arrays per FX pair: ``quoted`` (whether a row exists) and ``rates`` (its rate)."""
    return (
        current_rates(rates)
        .withColumn("slot", calendar.slot_of(F.col("quote_date")))
        .filter("slot IS NOT NULL")
        .groupBy("fx_pair")
        .agg(collect_sorted("slot", "rate").alias("points"))
        .select(
            "fx_pair",
            forward_fill("points", "slot", len(calendar)).alias("last_slots"),
            forward_fill("points", "rate", len(calendar)).alias("last_rates"),
        )
        .withColumn(
            "quoted", F.expr("transform(last_slots, (last, slot) -> last <=> slot)")
        )
        .selectExpr(
            "fx_pair",
            "quoted",
            "zip_with(quoted, last_rates, (fresh, rate) -> IF(fresh, rate, NULL)) AS rates",
        )
    )


def screened_series(
    assets: DataFrame, market: Market, calendar: Calendar, min_date: date
) -> DataFrame:
    """Add four daily arrays to ``assets``, screening each asset from its own ``start_date``.

    The arrays are ``quoted`` (the FX pair has a row that day), ``closes`` (forward-filled, 0 before
    the first close), ``rates`` and ``prices`` (0 without a valid rate). ``quoted`` and ``prices``
    are null if the asset has no FX pair or fails the null-ratio screen. Every ``start_date`` must
    be on or after ``min_date``.
    """
    history = (
        current_closes(
            market.bars_by_ticker.filter(F.col("quote_date") >= date_literal(min_date))
        )
        .withColumn("slot", calendar.slot_of(F.col("quote_date")))
        .groupBy("ticker")
        .agg(collect_sorted("quote_date", "slot", "close_price").alias("history"))
    )
    bar_count = F.size("seen")
    num_days = len(calendar)
    status = screen_status(
        bar_count, bar_count - F.size("filled"), market.max_null_share
    )
    is_euro = _is_euro_pair()

    def resolve_fx_series(col_name: str, euro_value: Column, default: Column) -> Column:
        fx_series = F.coalesce(col_name, F.array_repeat(default, num_days))
        return F.when(is_euro, F.array_repeat(euro_value, num_days)).otherwise(
            fx_series
        )

    return (
        lookup(assets, history, "ticker", "left")
        .withColumn(
            "seen", F.expr("filter(history, bar -> bar.quote_date >= start_date)")
        )
        .withColumn(
            "filled", F.expr("filter(seen, bar -> bar.close_price IS NOT NULL)")
        )
        .select(
            *assets.columns,
            (
                is_non_empty("fx_pair") & F.col("seen").isNotNull() & (status == "ok")
            ).alias("priced"),
            F.expr("filter(filled, bar -> bar.slot IS NOT NULL)").alias("points"),
            calendar.slot_from(F.col("start_date")).alias("first_slot"),
        )
        .transform(lookup, _same_day_rates(market.rates, calendar), "fx_pair", "left")
        .withColumns(
            {
                "closes": forward_fill("points", "close_price", num_days, 0.0),
                "quoted": resolve_fx_series("quoted", F.lit(True), F.lit(False)),
                "rates": resolve_fx_series("rates", F.lit(1.0), F.lit(None)),
            }
        )
        .selectExpr(
            *assets.columns,
            "IF(priced, transform(quoted, (row, slot) -> row AND slot >= first_slot), NULL) quoted",
            "closes",
            "rates",
            "IF(priced, zip_with(closes, rates, (c, r) -> nvl(try_divide(c, r), 0)), NULL) prices",
        )
    )


def eur_prices(market: Market, start: date) -> DataFrame:
    """Explode the screened series to one row per asset and report day its FX pair is quoted."""
    calendar = market.calendar.since(start)
    assets = market.assets.withColumn("start_date", F.lit(start))
    slot = F.col("slot")
    return (
        screened_series(assets, market, calendar, start)
        .select("*", F.posexplode_outer("quoted").alias("slot", "is_quoted"))
        .filter("is_quoted")
        .select(
            "asset_id",
            calendar.date_at(slot).alias("report_date"),
            F.get("closes", slot).alias("close_price"),
            F.get("rates", slot).alias("rate"),
            F.get("prices", slot).alias("price_eur"),
        )
    )


def _collect_valid_quotes(
    quotes: DataFrame, key_col: str, value_col: str, calendar: Calendar
) -> DataFrame:
    """Collect positive quotes per key in date order, each with the first slot on or after its date."""
    return (
        quotes.filter(F.col(value_col) > 0)
        .withColumn("slot", calendar.slot_from(F.col("quote_date")))
        .groupBy(key_col)
        .agg(collect_sorted("quote_date", "slot", value_col).alias("points"))
    )


def asof_series(market: Market, calendar: Calendar) -> DataFrame:
    """Build the as-of arrays ``closes``, ``close_dates``, ``rates`` and ``prices`` per asset.

    ``calendar`` can be any subset of report days. Prices are null until both a valid close and a
    valid rate are available, and non-null from then on.
    """
    num_days = len(calendar)
    daily_closes = current_closes(market.bars_by_ticker)
    closes = _collect_valid_quotes(
        daily_closes, "ticker", "close_price", calendar
    ).select(
        "ticker",
        forward_fill("points", "close_price", num_days).alias("closes"),
        forward_fill("points", "quote_date", num_days).alias("close_dates"),
    )
    rates = _collect_valid_quotes(
        current_rates(market.rates), "fx_pair", "rate", calendar
    ).select("fx_pair", forward_fill("points", "rate", num_days).alias("rates"))
    euro_rates = F.array_repeat(F.lit(1.0), num_days)
    return (
        lookup(market.assets.filter(is_non_empty("fx_pair")), closes, "ticker")
        .transform(lookup, rates, "fx_pair", "left")
        .withColumn(
            "rates", F.when(_is_euro_pair(), euro_rates).otherwise(F.col("rates"))
        )
        .filter(F.col("rates").isNotNull())
        .withColumn(
            "prices", F.zip_with("closes", "rates", lambda close, rate: close / rate)
        )
        .select("asset_id", "closes", "close_dates", "rates", "prices")
    )


def asof_prices(market: Market) -> DataFrame:
    """Explode the full-history as-of series to daily rows, with the day-over-day growth factor."""
    calendar, slot = market.calendar, F.col("slot")
    return (
        asof_series(market, calendar)
        .select("*", F.posexplode_outer("prices").alias("slot", "price_eur"))
        .filter(F.col("price_eur").isNotNull())
        .select(
            "asset_id",
            calendar.date_at(slot).alias("report_date"),
            F.get("closes", slot).alias("close_price"),
            F.get("close_dates", slot).alias("close_date"),
            F.get("rates", slot).alias("rate"),
            "price_eur",
            F.try_divide("price_eur", F.get("prices", slot - 1)).alias("growth"),
        )
    )


def growth_series(market: Market, calendar: Calendar) -> DataFrame:
    """Build arrays of daily growth factors (``growth``) and log returns (``returns``) per asset.

    Element ``i`` is the change from slot ``i`` to ``i + 1``; it is null until the asset has a price.
    """
    num_returns = max(len(calendar) - 1, 0)
    growth = F.zip_with(
        F.slice("prices", 2, num_returns),
        F.slice("prices", 1, num_returns),
        lambda price, prev_price: F.try_divide(price, prev_price),
    )
    return (
        asof_series(market, calendar)
        .select("asset_id", growth.alias("growth"))
        .withColumn("returns", F.transform("growth", lambda factor: F.log(factor)))
    )


def latest_valid_quotes(
    quotes: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the latest row with a positive ``value_col`` per key, or nulls if there is none."""
    valid_date = F.when(F.col(value_col) > 0, F.col("quote_date"))
    non_key_cols = [name for name in quotes.columns if name not in keys]
    return quotes.groupBy(*keys).agg(
        *(F.max_by(name, valid_date).alias(name) for name in non_key_cols)
    )


def convert_latest(assets: DataFrame, closes: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``price_eur`` from one close per ticker and one rate per pair; null if either is missing."""
    rate = F.when(_is_euro_pair(), 1.0).when(is_non_empty("fx_pair"), F.col("rate"))
    return (
        lookup(assets, closes, "ticker", "left")
        .transform(lookup, rates, "fx_pair", "left")
        .withColumn("price_eur", F.try_divide("close_price", rate))
    )


def latest_prices(market: Market) -> DataFrame:
    """Return each asset's as-of price on the last report day, without building the full series."""
    days = market.calendar.days
    in_range = F.col("quote_date") <= date_literal(days[-1]) if days else F.lit(False)
    closes = latest_valid_quotes(
        current_closes(market.bars.filter(in_range)), ["ticker"], "close_price"
    )
    rates = latest_valid_quotes(
        current_rates(market.rates.filter(in_range)), ["fx_pair"], "rate"
    )
    priced_assets = convert_latest(
        market.assets, closes.drop("quote_date"), rates.drop("quote_date")
    )
    return priced_assets.select("asset_id", "price_eur")


def with_market_price(
    trades: DataFrame, market: Market, max_age_days: int
) -> DataFrame:
    """Add ``market_price_eur`` as of the trade date; null if the close is over ``max_age_days`` old."""
    series = asof_series(market, market.calendar).select(
        "asset_id", "close_dates", "prices"
    )
    slot = F.col("slot")
    age_days = F.datediff("trade_date", F.get("close_dates", slot))
    return (
        trades.withColumn("slot", market.calendar.slot_until(F.col("trade_date")))
        .transform(lookup, series, "asset_id", "left")
        .withColumn(
            "market_price_eur", F.when(age_days <= max_age_days, F.get("prices", slot))
        )
        .drop("slot", "close_dates", "prices")
    )
