"""Validation of report requests and retrieval of the requested ledger rows.

Validation adds a ``problem`` column instead of raising, so an invalid request never fails the batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.dates import parse_iso_date
from ledgerfold.functions.series import array_literal
from ledgerfold.operators.joins import salted_join
from ledgerfold.sources.schemas import HOLDING, TRADE_COLUMNS

REQUESTS_PER_SALT = 50


def _missing_owner_error() -> Column:
    return F.when(F.col("owner_id").isNull(), "owner_id is missing")


def _invalid_date_error(col_name: str) -> Column:
    raw_date = F.col(col_name)
    return F.when(
        raw_date.isNotNull() & parse_iso_date(raw_date).isNull(),
        f"{col_name} is not a real date written YYYY-MM-DD",
    )


def _start_date_or_default(default: date) -> Column:
    return F.coalesce(parse_iso_date(F.col("start_date")), F.lit(default)).alias(
        "start_date"
    )


def accepted(checked_requests: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return checked_requests.filter(F.col("problem").isNull()).drop("problem")


def filter_rejected(checked_requests: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their error messages."""
    return checked_requests.filter(F.col("problem").isNotNull()).select(
        "request_id", "owner_id", "problem"
    )


def check_analysis_requests(requests: DataFrame, default_start: date) -> DataFrame:
    """Validate valuation requests: an owner is required, and any start date must be valid."""
    error = F.coalesce(_missing_owner_error(), _invalid_date_error("start_date"))
    return requests.select(
        "request_id",
        "owner_id",
        _start_date_or_default(default_start),
        error.alias("problem"),
    )


def check_trend_requests(
    requests: DataFrame, default_start: date, default_periods: Sequence[int]
) -> DataFrame:
    """Validate moving-average requests: the owner, the start date and periods of at least 1."""
    periods = F.coalesce("ma_periods", array_literal(default_periods, "int"))
    has_invalid_period = F.exists(
        periods, lambda period: period.isNull() | (period < 1)
    )
    error = F.coalesce(
        _missing_owner_error(),
        _invalid_date_error("start_date"),
        F.when(has_invalid_period, "a period is missing or below 1"),
    )
    return requests.select(
        "request_id",
        "owner_id",
        _start_date_or_default(default_start),
        F.array_distinct(periods).alias("periods"),
        error.alias("problem"),
    )


def check_scan_requests(requests: DataFrame) -> DataFrame:
    """Validate ledger scan requests: an owner is required, and any dates must be valid and ordered."""
    start = parse_iso_date(F.col("start_date"))
    end = parse_iso_date(F.col("end_date"))
    error = F.coalesce(
        _missing_owner_error(),
        _invalid_date_error("start_date"),
        _invalid_date_error("end_date"),
        F.when(end < start, "end_date is before start_date"),
    )
    return requests.select(
        "request_id",
        *HOLDING,
        start.alias("start_date"),
        end.alias("end_date"),
        error.alias("problem"),
    )


def requested_trades(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ledger rows matching each accepted request; both date bounds are inclusive.

    Single-asset requests join on the holding key, which skips the owner's other rows. The rest use
    a salted join to mitigate skew, as each one fans out to the owner's entire ledger.
    """
    trade_date = F.col("trade_date")
    start = F.col("start_date")
    end = F.col("end_date")
    has_asset_id = F.col("asset_id").isNotNull()
    portfolio_requests = requests.filter(~has_asset_id).drop("asset_id")
    return (
        ledger.join(requests.filter(has_asset_id), HOLDING)
        .unionByName(
            salted_join(portfolio_requests, ledger, ["owner_id"], REQUESTS_PER_SALT)
        )
        .filter(
            (start.isNull() | (trade_date >= start))
            & (end.isNull() | (trade_date <= end))
        )
        .select("request_id", "txn_seq", *TRADE_COLUMNS)
    )
