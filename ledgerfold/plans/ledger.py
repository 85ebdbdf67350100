"""Jobs that read the trade ledger: statements, summaries and positions."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.operators import gains, ledger, positions
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.registers import quotable_assets
from ledgerfold.plans import inputs
from ledgerfold.settings import RUN_DATE, START_DATE, as_date
from ledgerfold.sources.schemas import HOLDING, TRADE_COLUMNS
from ledgerfold.sources.sql import run_select
from ledgerfold.sources.tables import Tables

MONTHLY_REGISTERED_TRADING = """
WITH by_holding AS (
    SELECT owner_id, asset_id, trunc(trade_date, 'month') AS trade_month,
           IF(quantity > 0, 'buy', 'sell') AS side, count(*) AS trades, sum(amount) AS amount
    FROM asset_transactions
    WHERE trade_date BETWEEN :start AND :end AND quantity <> 0
    GROUP BY ALL
)
SELECT trade_month, side, sum(trades) AS trades, count(DISTINCT owner_id) AS owners,
       sum(amount) AS total_amount
FROM by_holding
LEFT SEMI JOIN (SELECT DISTINCT owner_id, asset_id FROM asset_owner) USING (owner_id, asset_id)
GROUP BY ALL
"""


def sql_query(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    end_date: date | str = RUN_DATE,
) -> DataFrame:
    """Aggregate monthly buys and sells in registered holdings using a parameterized SQL query."""
    parameters = {"start": as_date(start_date), "end": as_date(end_date)}
    return run_select(Tables(spark, data_dir), MONTHLY_REGISTERED_TRADING, parameters)


def owner_transactions(
    spark: SparkSession, data_dir: str, *, owners: Collection[int] | None = None
) -> DataFrame:
    """Return each owner's full ledger as a statement, with lines numbered in date order."""
    return ledger.build_owner_statements(Tables(spark, data_dir, owners).ledger)


def preview_trades(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return each owner's latest ``count`` trades as a deterministic preview."""
    return ledger.get_latest_trades(Tables(spark, data_dir).ledger, count)


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each owner's ledger: size, date range and number of active assets."""
    tables = Tables(spark, data_dir)
    return ledger.profile_ledger(tables.ledger, quotable_assets(tables.asset_ids))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade count and net amount per asset across all owners."""
    return ledger.summarize_transactions(Tables(spark, data_dir).ledger)


def monthly_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's monthly inflows, outflows and cumulative net investment."""
    return ledger.compute_monthly_cash_flows(Tables(spark, data_dir).ledger)


def trading_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each owner's annual trading fees, which are excluded from gains and returns."""
    return ledger.estimate_trading_fees(Tables(spark, data_dir).ledger)


def approx_trading_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct owners trading each asset per month, per year and overall."""
    return ledger.approx_trading_owners(Tables(spark, data_dir).ledger)


def approx_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of each asset's trade sizes in euros."""
    return ledger.approx_trade_sizes(Tables(spark, data_dir).ledger)


def net_positions(
    spark: SparkSession, data_dir: str, *, owners: Collection[int] | None = None
) -> DataFrame:
    """Return every positive balance in the ledger, including those in unregistered assets."""
    return positions.open_positions(Tables(spark, data_dir, owners).ledger)


def active_assets(
    spark: SparkSession, data_dir: str, *, owners: Collection[int] | None = None
) -> DataFrame:
    """Return each owner's active holdings: positive balances in assets that have a ticker."""
    return inputs.active_holdings(Tables(spark, data_dir, owners))


def active_transactions(
    spark: SparkSession, data_dir: str, *, owners: Collection[int] | None = None
) -> DataFrame:
    """Return the ledger rows of active holdings with their ticker, as used by the daily reports."""
    tables = Tables(spark, data_dir, owners)
    holdings = inputs.active_holdings(tables).select(*HOLDING, "ticker")
    return lookup(tables.ledger, holdings, HOLDING).select(
        "txn_seq", *TRADE_COLUMNS, "ticker"
    )


def running_quantity(
    spark: SparkSession, data_dir: str, *, owners: Collection[int] | None = None
) -> DataFrame:
    """Compute the running position after each trade, for auditing a holding's history."""
    return positions.running_quantity(Tables(spark, data_dir, owners).ledger)


def trade_day_positions(
    spark: SparkSession, data_dir: str, *, owners: Collection[int] | None = None
) -> DataFrame:
    """Compute the net change, peak position and first price per holding and trade date."""
    dated_trades = positions.with_values(
        Tables(spark, data_dir, owners).ledger, "trade_date"
    )
    return positions.peak_positions(dated_trades)


def position_history(
    spark: SparkSession, data_dir: str, *, owners: Collection[int] | None = None
) -> DataFrame:
    """Return each active holding's position on every trade date in its owner's full history."""
    tables = Tables(spark, data_dir, owners)
    return positions.position_history(tables.ledger, quotable_assets(tables.asset_ids))


def holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the holding periods for each owner and asset, including closed positions."""
    return ledger.find_holding_periods(
        positions.closing_positions(Tables(spark, data_dir).ledger)
    )


def split_adjusted_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate trades in post-split units to match the split-adjusted price feed."""
    return gains.split_adjusted_trades(Tables(spark, data_dir).ledger)
