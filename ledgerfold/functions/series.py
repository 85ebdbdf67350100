"""Helpers for daily time series stored in array columns.

A series has at most one element per day, so its length is bounded by the date range rather than
the input row count. An asset's price history therefore fits in one row, and the join to its
holdings can be deferred until just before they are exploded into daily rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    text = ",".join(map(str, values))
    elements = F.split(F.lit(text), ",") if text else F.array()
    return elements.cast(f"array<{element_type}>")


def collect_sorted(*fields: Column | str) -> Column:
    """Collect a bounded group into an array of structs, sorted by ``fields`` in order."""
    return F.sort_array(F.collect_list(F.struct(*fields)))


def forward_fill(
    points_col: str, field: str, length: int, initial_value: float | None = None
) -> Column:
    """Forward-fill ``field`` from sparse points into a dense array of ``length`` slots.

    ``points_col`` must hold structs sorted by ``slot``. If several share a slot, the last is used.
    Slots before the first point are filled with ``initial_value``.
    """
    return F.expr(f"""concat(
            array_repeat({"NULL" if initial_value is None else f"{initial_value}D"},
                         coalesce(get({points_col}, 0).slot, {length})),
            flatten(transform({points_col}, (point, i) -> array_repeat(
                point.{field}, coalesce(get({points_col}, i + 1).slot, {length}) - point.slot
            )))
        )""")


def array_sum(values: Column) -> Column:
    """Sum an array of doubles, returning null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(F.zip_with(left, right, lambda x, y: x * y))


def map_with_scalar(
    values: Column, scalar: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each element and ``scalar``, without recomputing the scalar per element."""
    scalars = F.array_repeat(scalar, F.size(values))
    return F.zip_with(values, scalars, lambda x, y: func(x, y))


def search_sorted_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    bits = F.sequence(F.ceil(F.log2(F.size(sorted_array))).cast("int"), F.lit(0))
    return F.when(
        F.size(sorted_array) > 0, F.aggregate(bits, F.lit(0), search_step)
    ).otherwise(0)


def sorted_median(sorted_array: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty.

    For an even-length array, this is the mean of the two middle elements.
    """
    size = F.size(sorted_array)
    lower = F.shiftright(size - 1, 1)
    upper = F.shiftright(size, 1)
    return (F.get(sorted_array, lower) + F.get(sorted_array, upper)) / 2.0
