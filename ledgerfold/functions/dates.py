"""Date expressions that do not depend on the session's time zone or parser policy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def date_literal(day: date) -> Column:
    """Build a literal for any date found in the data; ``lit`` fails on years before 1000."""
    return F.expr(f"DATE '{day.isoformat()}'")


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` as a strict ``YYYY-MM-DD`` date, returning null for anything else."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` holding ``timestamp``."""
    micros = F.unix_micros(timestamp)
    width = F.lit(seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, width), width)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / float(MICROS_PER_SECOND)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")
