"""String expressions for normalizing manually entered labels and formatting CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"


def is_non_empty(col_name: str) -> Column:
    """Check that a column is neither null nor empty. Whitespace-only text counts as non-empty."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def normalize_label(label: Column | str) -> Column:
    """Trim and uppercase a label, returning null if the result is empty."""
    return F.nullif(F.upper(F.trim(label)), F.lit(""))


def unknown_if_null(label: Column | str) -> Column:
    """Replace null with ``UNKNOWN``."""
    return F.coalesce(label, F.lit(UNKNOWN))


def csv_text(text: Column) -> Column:
    """Format text as a CSV field, quoting it if a parser could otherwise split or trim it."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]|^\s|\s$'), quoted).otherwise(
        F.coalesce(text, F.lit(""))
    )


def format_csv_number(number: Column) -> Column:
    """Format a number as a CSV field, using an empty string for null."""
    return F.coalesce(number.cast("string"), F.lit(""))
