"""Jobs that process a table of requests and log the rejected ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators import requests, trends
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.quotes import current_closes
from ledgerfold.plans import inputs
from ledgerfold.settings import (
    PERIODS,
    RUN_DATE,
    START_DATE,
    as_date,
    resolve_run_timestamp,
)
from ledgerfold.sources.schemas import HOLDING
from ledgerfold.sources.tables import Tables
from ledgerfold.workspace import materialize, output_folder


def _accept_and_report(validated: DataFrame, output_path: str) -> DataFrame:
    """Append rejected requests and reasons to ``rejected_requests``; return accepted requests."""
    rejected = requests.filter_rejected(validated).withColumn(
        "run", F.lit(resolve_run_timestamp())
    )
    rejected.write.mode("append").csv(f"{output_path}/rejected_requests", header=True)
    return requests.accepted(validated)


def scan_transactions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the ledger rows matching each request's owner and optional asset and date filters."""
    tables = Tables(spark, data_dir)
    validated = requests.check_scan_requests(tables.requests)
    accepted = _accept_and_report(
        validated, output_folder(spark, output_dir, "scan-transactions")
    )
    return requests.requested_trades(accepted, tables.ledger)


def requested_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | str = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the latest moving averages of holdings using each request's owner and parameters."""
    tables = Tables(spark, data_dir)
    closes = current_closes(tables.bars.filter(F.col("quote_date") < as_date(run_date)))
    validated = requests.check_trend_requests(tables.requests, START_DATE, PERIODS)
    accepted = _accept_and_report(
        validated, output_folder(spark, output_dir, "requested-trends")
    )
    requested_holdings = lookup(
        inputs.active_holdings(tables).select(*HOLDING, "ticker"), accepted, "owner_id"
    )
    return trends.latest_averages(materialize(requested_holdings), closes).select(
        "request_id",
        "asset_id",
        "period",
        "quote_date",
        "close_price",
        "moving_average",
        "points",
    )
