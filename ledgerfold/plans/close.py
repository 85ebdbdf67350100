"""Daily close job: quarantine invalid trades and bars, value holdings, and publish atomically."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import zero_if_null
from ledgerfold.operators import exposure, positions, quality, reports, trends
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.quotes import BAR_KEY, current_closes, held_bars
from ledgerfold.operators.registers import asset_register
from ledgerfold.plans import inputs
from ledgerfold.settings import (
    PERIODS,
    RUN_DATE,
    START_DATE,
    PricingRules,
    as_date,
    validate_periods,
)
from ledgerfold.sources.files import raise_on_write_error, write_text_files
from ledgerfold.sources.paths import create_marker, list_names_descending
from ledgerfold.sources.schemas import HOLDING
from ledgerfold.sources.tables import Tables
from ledgerfold.workspace import materialize, output_folder


def published_close(
    spark: SparkSession, output_dir: str, run_date: date | str
) -> str | None:
    """Return the directory of the latest completed run for a date, or ``None`` if there is none."""
    date_dir = f"{output_dir}/{as_date(run_date)}"
    latest_marker = next(list_names_descending(spark, f"{date_dir}/published"), None)
    return latest_marker and f"{date_dir}/{latest_marker.partition('.')[2]}"


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def daily_close(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    run_date: date | str = RUN_DATE,
    periods: Iterable[int] = PERIODS,
    output_dir: str | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Quarantine invalid trades and bars, value holdings, and publish statements and trends.

    Only rows dated before the run date are included. A run writes ``quarantined_trades``,
    ``quarantined_bars`` and ``owners/owner_<id>/`` to a new directory in ``<output>/<run date>/``,
    then adds a commit marker to that date's ``published/``. Once committed, it supersedes the
    date's earlier runs in :func:`published_close`; a run that fails before then publishes nothing.
    Each owner's files are ``Statement.csv`` and ``Trends.csv.gz``.
    """
    start = as_date(start_date)
    end = as_date(run_date)
    periods = validate_periods(periods)
    tables = Tables(spark, data_dir, dated_until=end - timedelta(1), rules=rules)
    tables.verify(*inputs.VALUATION_TABLES)
    date_dir = f"{output_folder(spark, output_dir, 'daily-close')}/{end}"
    run_id = f"run-{uuid.uuid4().hex}"

    register = asset_register(tables.asset_ids)
    invalid_trades = quality.with_failed_checks(tables.ledger, register).filter(
        quality.has_error()
    )
    quarantined_trades = _materialize(
        invalid_trades, f"{date_dir}/{run_id}/quarantined_trades"
    )
    spikes = quality.price_spikes(current_closes(tables.bars)).select(
        *BAR_KEY, "reason"
    )
    quarantined_bars = _materialize(
        lookup(tables.bars, spikes, BAR_KEY), f"{date_dir}/{run_id}/quarantined_bars"
    )
    valid_trades = tables.ledger.join(quarantined_trades, "txn_seq", "left_anti")
    valid_bars = lookup(
        tables.bars, quarantined_bars.select(*BAR_KEY).distinct(), BAR_KEY, "left_anti"
    )

    market = replace(inputs.market(tables), bars=valid_bars)
    values = materialize(exposure.compute_current_values(valid_trades, market))
    holdings = materialize(positions.active_assets(valid_trades, market.assets))
    closes = held_bars(valid_bars, holdings, start, end).select(*BAR_KEY, "close_price")
    trend_table = trends.trend_series(closes, periods, (end - start).days)
    last_bar_by_ticker = trend_table.series.select(
        "ticker", F.element_at("series", -1).alias("bar")
    )
    last_bar_by_asset = lookup(market.assets, last_bar_by_ticker, "ticker").select(
        "asset_id", "bar"
    )
    statements = materialize(
        lookup(exposure.with_weights(values, values), register, "asset_id")
        .transform(lookup, last_bar_by_asset, "asset_id", "left")
        .join(quarantined_trades.groupBy(*HOLDING).count(), HOLDING, "left")
        .select(
            *HOLDING,
            "asset_name",
            *values.drop(*HOLDING).columns,
            "weight",
            "bar.*",
            zero_if_null("count").alias("quarantined_trades"),
        )
    )

    owners_dir = f"{date_dir}/{run_id}/owners"
    statement_files = reports.owner_tables(statements, "Statement")
    raise_on_write_error(
        write_text_files(statement_files, owners_dir, {"text": ".csv"})
    )
    raise_on_write_error(
        trends.write_trends(
            holdings, trend_table, owners_dir, ".csv.gz", reports.ASSETS_PER_FILE
        )
    )
    published_count = sum(
        1 for _ in list_names_descending(spark, f"{date_dir}/published")
    )
    create_marker(spark, f"{date_dir}/published/{published_count:06d}.{run_id}")
    return statements
