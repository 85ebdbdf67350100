"""Price trend jobs: simple and exponential moving averages."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators import trends
from ledgerfold.operators.backtest import backtest_rules
from ledgerfold.operators.joins import spread
from ledgerfold.operators.quality import with_spike_reason
from ledgerfold.operators.quotes import BAR_KEY, current_closes, held_bars
from ledgerfold.operators.reports import ASSETS_PER_FILE
from ledgerfold.plans import inputs
from ledgerfold.settings import (
    PERIODS,
    RUN_DATE,
    START_DATE,
    as_date,
    validate_periods,
    resolve_run_timestamp,
)
from ledgerfold.sources.files import raise_on_write_error
from ledgerfold.sources.schemas import HOLDING
from ledgerfold.sources.tables import Tables
from ledgerfold.workspace import materialize, output_folder


def moving_averages(
    spark: SparkSession, data_dir: str, *, periods: Iterable[int] = PERIODS
) -> DataFrame:
    """Compute simple moving averages over the full history of every ticker, held or not."""
    return trends.moving_averages(current_closes(Tables(spark, data_dir).bars), periods)


def exponential_averages(
    spark: SparkSession, data_dir: str, *, periods: Iterable[int] = PERIODS
) -> DataFrame:
    """Compute each ticker's exponential moving averages without resetting at missing closes."""
    return trends.exponential_averages(
        current_closes(Tables(spark, data_dir).bars), periods
    )


def holding_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    run_date: date | str = RUN_DATE,
    periods: Iterable[int] = PERIODS,
    output_dir: str | None = None,
    owners: Collection[int] | None = None,
    stamp: str | None = None,
    assets_per_file: int = ASSETS_PER_FILE,
) -> DataFrame:
    """Write and return trend chart data (closes and moving averages) for each active holding.

    Averages are computed once per ticker, over the bars in ``[start_date, run_date)``.
    Each owner's series are written to ``owner_<id>/Trends_<stamp>.csv.gz``. An owner with more than
    ``assets_per_file`` series instead gets one such file per ``owner_<id>/part_<i>_of_<n>/``.
    """
    start = as_date(start_date)
    end = as_date(run_date)
    periods = validate_periods(periods)
    suffix = f"_{resolve_run_timestamp(stamp)}.csv.gz"
    tables = Tables(spark, data_dir, owners)
    holdings = materialize(
        inputs.active_holdings(tables).select(*HOLDING, "asset_name", "ticker")
    )
    closes = held_bars(tables.bars, holdings, start, end).select(
        *BAR_KEY, "close_price"
    )
    series = trends.trend_series(closes, periods, (end - start).days)

    output_path = output_folder(spark, output_dir, "trends")
    raise_on_write_error(
        trends.write_trends(holdings, series, output_path, suffix, assets_per_file)
    )
    return trends.held_trends(holdings, series)


def trend_crossovers(
    spark: SparkSession, data_dir: str, *, short: int = 50, long: int = 200
) -> DataFrame:
    """Find each ticker's short/long moving average crossovers, with its number of owners."""
    tables = Tables(spark, data_dir)
    holdings_by_ticker = inputs.active_holdings(tables).groupBy("ticker")
    owner_counts = holdings_by_ticker.agg(F.count_distinct("owner_id").alias("owners"))
    crossovers = trends.crossovers(current_closes(tables.bars), short, long)
    return crossovers.join(owner_counts, "ticker", "left").fillna({"owners": 0})


def trend_backtest(
    spark: SparkSession, data_dir: str, *, periods: Iterable[int] = PERIODS
) -> DataFrame:
    """Backtest each moving average pair's trading rules against buy-and-hold for every ticker."""
    closes = spread(current_closes(Tables(spark, data_dir).bars), "ticker")
    valid_closes = with_spike_reason(closes).filter("reason IS NULL")
    return backtest_rules(valid_closes.select(*closes.columns), periods)
