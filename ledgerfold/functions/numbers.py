"""Deterministic arithmetic for monetary amounts and quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY_TYPE = "decimal(38,8)"
REPORT_QUANTITY_TYPE = "decimal(38,2)"
ONE_CENT = 0.01

_STABLE_SUM_SCALE = 4096.0


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"IF(abs({col_name}) < double('Infinity'), {col_name}, NULL)")


def positive_or_null(value: Column) -> Column:
    """Replace zero and negative values with null."""
    return F.when(value > 0, value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def to_cents(value: Column) -> Column:
    """Convert a double to whole cents, rounding half away from zero."""
    cents = value * 100.0
    rounded = F.rint(cents)
    return F.when(
        F.abs(cents - rounded) == 0.5, cents + F.signum(cents) * 0.5
    ).otherwise(rounded)


def round_cents(value: Column) -> Column:
    """Round a double to two decimal places using :func:`to_cents`.

    Spark's ``round`` uses the value's decimal string representation instead. That is slower, and
    it rounds 1.005 to 1.01 even though the underlying double is below the midpoint.
    """
    # Adding zero normalizes -0.0 to 0.0.
    return to_cents(value) / 100.0 + 0.0


def stable_sum(value: Column) -> Column:
    """Sum doubles so that row order cannot change the result at cent precision.

    Each value is split into a multiple of 1/4096, which sums exactly up to two trillion, and a
    remainder small enough that its accumulated rounding error is negligible.
    """
    quantized = F.rint(value * _STABLE_SUM_SCALE) / _STABLE_SUM_SCALE
    return F.sum(quantized) + F.sum(value - quantized)


def add_units(left: Column, right: Column) -> Column:
    """Add quantities exactly. At maximum precision, Spark would reduce scale to fit the carry."""
    return left.cast("decimal(37,8)") + right.cast("decimal(37,8)")


def subtract_units(left: Column, right: Column) -> Column:
    """Subtract quantities exactly; see :func:`add_units`."""
    return left.cast("decimal(37,8)") - right.cast("decimal(37,8)")


def round_units(quantity: Column) -> Column:
    """Round a quantity to two decimal places for reporting, with ties away from zero."""
    return quantity.cast(REPORT_QUANTITY_TYPE)
