"""Jobs that process the price and FX rate feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators import pricing, quotes
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.registers import asset_register
from ledgerfold.plans import inputs
from ledgerfold.settings import RUN_DATE, START_DATE, PricingRules, as_date
from ledgerfold.sources.schemas import HOLDING
from ledgerfold.sources.tables import Tables


def ohlcv_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Return the current OHLCV bars for each held ticker in ``[start_date, run_date)``."""
    tables = Tables(spark, data_dir)
    holdings = inputs.active_holdings(tables)
    return quotes.held_bars(
        tables.bars, holdings, as_date(start_date), as_date(run_date)
    )


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to monthly bars, giving each ticker's month-end price."""
    return quotes.monthly_bars(Tables(spark, data_dir).bars)


def price_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Validate each held ticker's price series and report which are rejected and why."""
    tables = Tables(spark, data_dir, rules=rules)
    holding_counts = (
        inputs.active_holdings(tables)
        .groupBy("ticker")
        .agg(F.count("*").alias("holdings"))
    )
    screened = pricing.screen_tickers(
        holding_counts, inputs.market(tables), as_date(start_date)
    )
    return screened.select(
        "ticker", "bars", "null_closes", "null_ratio", "status", "holdings"
    )


def unpriced_holdings(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Return active holdings whose valuation falls back to trade prices, with the reason."""
    tables = Tables(spark, data_dir, rules=rules)
    unpriced = pricing.unpriced_assets(inputs.market(tables), as_date(start_date))
    return lookup(inputs.active_holdings(tables), unpriced, "asset_id").select(
        *HOLDING, "ticker", "total_quantity", "reason"
    )


def eur_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Return each valid price series in EUR on the report calendar, shared by all owners."""
    tables = Tables(spark, data_dir, rules=rules)
    return pricing.eur_prices(inputs.market(tables), as_date(start_date))


def asof_prices(
    spark: SparkSession, data_dir: str, *, rules: PricingRules = PricingRules()
) -> DataFrame:
    """Compute each asset's daily EUR price and growth from forward-filled closes and FX rates."""
    return pricing.asof_prices(inputs.market(Tables(spark, data_dir, rules=rules)))


def fx_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each trade's FX rate by exact trade date, inverting USD rates to EUR per USD."""
    tables = Tables(spark, data_dir)
    register = asset_register(tables.asset_ids)
    return quotes.with_trade_date_rate(tables.ledger, register, tables.rates).select(
        "txn_seq", "trade_date", "fx_pair", quotes.invert_dollar_rate().alias("rate")
    )
