"""Jobs for inspecting the raw input tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.settings import as_date
from ledgerfold.sources.tables import Tables


def scan_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str,
    owners: Collection[int] | None = None,
    assets: Collection[int] | None = None,
    start_date: date | str | None = None,
    end_date: date | str | None = None,
) -> DataFrame:
    """Read a raw table, optionally filtered by owner, asset or inclusive date range."""
    df = Tables(spark, data_dir, owners, assets).read(table)
    date_col = F.col("trade_date" if "trade_date" in df.columns else "quote_date")
    if start_date is not None:
        df = df.filter(date_col >= as_date(start_date))
    if end_date is not None:
        df = df.filter(date_col <= as_date(end_date))
    return df


def preview_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "asset_transactions",
    count: int = 5,
) -> DataFrame:
    """Return a table's first ``count`` rows, sorted by all columns for a deterministic preview."""
    df = Tables(spark, data_dir).read(table)
    return df.orderBy(*map(F.asc_nulls_last, df.columns)).limit(count)
