"""Daily portfolio valuation jobs.

The standard rules, and the five known issues that the corrected rules fix, are described in
:mod:`ledgerfold.operators.books`.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators import books, exposure, valuation
from ledgerfold.operators.registers import asset_classes
from ledgerfold.plans import inputs
from ledgerfold.settings import START_DATE, PricingRules, as_date
from ledgerfold.sources.schemas import HOLDING
from ledgerfold.sources.tables import Tables

_HOLDING_DAY = ["owner_id", "report_date", "asset_id"]
_METRIC_COLUMNS = [
    "quantity",
    "price_eur",
    "price_source",
    "value_eur",
    "total_eur",
    "weight_pct",
]


def portfolio_valuation(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    owners: Collection[int] | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Compute the daily quantity, EUR value and percentage weight of each active holding."""
    book = inputs.book(
        Tables(spark, data_dir, owners, rules=rules), start_date
    ).materialized()
    return valuation.valuation(book).select(
        *_HOLDING_DAY, "asset_name", *_METRIC_COLUMNS
    )


def corrected_valuation(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    owners: Collection[int] | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Compute the daily valuation under the corrected rules.

    Uses end-of-day positions and forward-filled FX rates, has no lag, and includes sold holdings.
    """
    tables = Tables(spark, data_dir, owners, rules=rules)
    book = inputs.book(tables, start_date, corrected=True).materialized()
    return valuation.valuation(book).select(*_HOLDING_DAY, *_METRIC_COLUMNS)


def market_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    owners: Collection[int] | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Return validated daily EUR market prices for each owner's holdings."""
    start = as_date(start_date)
    tables = Tables(spark, data_dir, owners, rules=rules)
    book = books.price_book(tables.ledger, inputs.market(tables), start)
    return valuation.holding_days(book).select(*HOLDING, "report_date", "price_eur")


def fallback_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    owners: Collection[int] | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Derive daily prices from the owner's trades for holdings without a valid price series."""
    book = inputs.book(Tables(spark, data_dir, owners, rules=rules), start_date)
    daily_holdings = valuation.holding_days(
        book.filter(~F.col("priced")).without_prices()
    )
    return daily_holdings.select(*HOLDING, "report_date", "price_eur")


def daily_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    owners: Collection[int] | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Return each active holding's quantity per report date, with its as-of (anchor) date."""
    tables = Tables(spark, data_dir, owners, rules=rules)
    return valuation.daily_positions(inputs.book(tables, start_date))


def portfolio_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    owners: Collection[int] | None = None,
    corrected: bool = False,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Compute each owner's total value per report date, avoiding the cost of per-holding rows."""
    book = inputs.book(
        Tables(spark, data_dir, owners, rules=rules), start_date, corrected
    )
    return valuation.daily_totals(book).select("owner_id", "report_date", "total_eur")


def valuation_differences(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Measure how often and by how much each owner's standard and corrected daily totals differ."""
    start = as_date(start_date)
    tables = Tables(spark, data_dir, rules=rules)
    market = inputs.market(tables)
    corrected = books.corrected_book(tables.ledger, market, start)
    standard = books.standard_book(tables.ledger, market, start)
    return valuation.total_differences(
        valuation.daily_totals(corrected),
        valuation.daily_totals(standard),
        corrected.days,
    )


def month_end_valuation(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    owners: Collection[int] | None = None,
    corrected: bool = False,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Value each holding on the last report date of each month and of the previous month."""
    book = inputs.book(
        Tables(spark, data_dir, owners, rules=rules), start_date, corrected
    )
    return valuation.month_end_valuation(book)


def instrument_mix_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    owners: Collection[int] | None = None,
    corrected: bool = False,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Pivot daily portfolio value by instrument type, with the same columns for all owners."""
    tables = Tables(spark, data_dir, owners, rules=rules)
    book = inputs.book(tables, start_date, corrected)
    return exposure.compute_daily_instrument_mix(book, asset_classes(tables.asset_info))
