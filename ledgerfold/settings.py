"""Default values and validation for job arguments."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime

START_DATE = date(2025, 1, 1)
RUN_DATE = date(2025, 12, 31)
PERIODS = (20, 50, 200)

# The FX pair whose quote dates define the report calendar, and the sentinel for "already in EUR".
DOLLAR_PAIR = "EURUSD=X"
EURO_PAIR = "EUREUR=X"

# A price series is rejected when its fraction of null closes exceeds this threshold.
MAX_NULL_SHARE = 0.8

TRADING_DAYS_PER_YEAR = 252
RISK_WINDOW_DAYS = 250

TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"


@dataclass(frozen=True)
class PricingRules:
    """The FX pair that defines the report calendar, and the null threshold for price series."""

    calendar_pair: str = DOLLAR_PAIR
    max_null_share: float = MAX_NULL_SHARE

    def __post_init__(self) -> None:
        if not 0 <= self.max_null_share <= 1:
            raise ValueError(f"a share must lie between 0 and 1: {self.max_null_share}")


def as_date(value: date | str) -> date:
    """Convert a date, datetime or strict ``YYYY-MM-DD`` string to a date."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    error_message = f"not a real date written YYYY-MM-DD: {value!r}"
    if not isinstance(value, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
        raise ValueError(error_message)
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(error_message) from error


def validate_periods(periods: Iterable[int]) -> tuple[int, ...]:
    """Deduplicate moving average periods and check that each is a positive integer."""
    unique_periods = tuple(dict.fromkeys(periods))
    for period in unique_periods:
        if not isinstance(period, int) or period < 1:
            raise ValueError(
                f"a period must be a whole number of at least 1: {period!r}"
            )
    return unique_periods


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def resolve_run_timestamp(timestamp: str | None = None) -> str:
    """Return the timestamp for file names: that of a resumed run, or the current UTC time."""
    if timestamp is None:
        return datetime.now(UTC).strftime(TIMESTAMP_FORMAT)
    if not re.fullmatch(r"[0-9]{8}_[0-9]{6}", timestamp):
        raise ValueError(f"not a run stamp written YYYYMMDD_HHMMSS: {timestamp!r}")
    return timestamp
