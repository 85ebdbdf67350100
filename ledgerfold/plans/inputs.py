"""Common job inputs derived from the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgerfold.operators import books, exposure, positions, registers
from ledgerfold.operators.pricing import Market
from ledgerfold.settings import as_date
from ledgerfold.sources.tables import Tables

VALUATION_TABLES = ("asset_transactions", "asset_ids", "price_bars", "fx_rates")


def market(tables: Tables) -> Market:
    """Build a :class:`Market` from the quotable assets, price bars and FX rates."""
    assets = registers.quotable_assets(tables.asset_ids)
    rules = tables.rules
    return Market(
        assets, tables.bars, tables.rates, rules.calendar_pair, rules.max_null_share
    )


def active_holdings(tables: Tables) -> DataFrame:
    """Return the open positions in assets that have a ticker."""
    return positions.active_assets(
        tables.ledger, registers.quotable_assets(tables.asset_ids)
    )


def book(tables: Tables, start_date: date | str, corrected: bool = False) -> books.Book:
    """Build the standard or corrected book from ``start_date`` onward."""
    start = as_date(start_date)
    build_book = books.corrected_book if corrected else books.standard_book
    return build_book(tables.ledger, market(tables), start)


def current_values(tables: Tables) -> DataFrame:
    """Value every open holding at its latest price."""
    return exposure.compute_current_values(tables.ledger, market(tables))
