"""Skew-resistant running aggregates.

A window partitioned by holding or owner would send all rows for a key to one task. Instead, each
group is split into ordered slices. One window runs within each slice, a second runs over the
per-slice aggregates, and the two are combined. The result is exact regardless of slice boundaries.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import add_units
from ledgerfold.operators.joins import lookup
from ledgerfold.workspace import materialize

MIN_ENTRY_BLOCK_BITS = 20
MAX_ENTRY_BLOCKS = 8_192
ASSET_BLOCK_BITS = 12
# Groups up to this size are not sliced, as a single task sorts them in a fraction of a second.
MAX_WHOLE_GROUP_ROWS = 100_000
_MAX_BROADCAST_GROUPS = 1_000_000

# The columns :func:`with_slices` uses to split skewed groups, and a predicate matching their rows.
SLICE = ("slice_day", "slice_block")
IS_SLICED = "slice_block IS NOT NULL"


class AssociativeAggregate(NamedTuple):
    """An associative aggregate function and the function that merges two partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = AssociativeAggregate(F.sum, operator.add)
UNIT_SUM = AssociativeAggregate(F.sum, add_units)
PRODUCT = AssociativeAggregate(F.product, operator.mul)
LEAST = AssociativeAggregate(F.min, F.least)
GREATEST = AssociativeAggregate(F.max, F.greatest)


def with_entry_block(ledger: DataFrame) -> DataFrame:
    """Add ``entry_block``, which buckets ``txn_seq`` into equal-width ranges.

    Blocks distribute the rows of a high-volume day across tasks. Their width grows with the ledger,
    so a group has at most about ``MAX_ENTRY_BLOCKS`` partial aggregates per day. A few ``txn_seq``
    outliers do not increase the width. An existing ``entry_block`` column is preserved, so it can
    be computed before an expensive transformation.
    """
    if "entry_block" in ledger.columns:
        return ledger
    full_range_bits = "log2(double(max(txn_seq)) - min(txn_seq))"
    # Average integers so that block assignment is deterministic across evaluations.
    typical_range_bits = "avg(ceil(log2(abs(double(txn_seq)) + 1))) + 2"
    width_bits = (
        f"least({full_range_bits}, {typical_range_bits}) - log2({MAX_ENTRY_BLOCKS})"
    )
    shift = ledger.selectExpr(
        f"greatest(int(ceil({width_bits})), {MIN_ENTRY_BLOCK_BITS})"
    ).scalar()
    return ledger.withColumn(
        "entry_block", F.call_function("shiftright", F.col("txn_seq"), shift)
    )


def asset_block() -> Column:
    """Bucket consecutive asset IDs into blocks, each with at most 4,096 holdings per owner."""
    return F.shiftright("asset_id", ASSET_BLOCK_BITS).alias("asset_block")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def top_rows(
    df: DataFrame, window: WindowSpec, limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows of each window partition, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so skewed groups need no slicing.
    """
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    sort_levels: Sequence[Sequence[str]],
    aggregator: AssociativeAggregate,
    value_col: str,
    result: str,
    *,
    descending: bool = False,
) -> DataFrame:
    """Add ``result``: the aggregate of ``value_col`` over preceding rows with the same ``keys``.

    ``sort_levels`` groups the sort columns into levels, coarse to fine. The window is partitioned
    by the keys and all levels but the last. Keys and sort columns must not be null. Null values are
    skipped, and the result is null if there is no preceding value.
    """
    *outer_levels, sort_cols = sort_levels
    partition_cols = [*keys, *(name for level in outer_levels for name in level)]
    window = Window.partitionBy(*partition_cols).orderBy(
        *map(F.desc if descending else F.asc, sort_cols)
    )
    windowed = df.withColumn(
        result, aggregator.aggregate(value_col).over(earlier(window))
    )
    if not outer_levels:
        return windowed

    partial_aggs = df.groupBy(*partition_cols).agg(
        aggregator.aggregate(value_col).alias(value_col)
    )
    prefix_aggs = aggregate_preceding(
        partial_aggs,
        keys,
        outer_levels,
        aggregator,
        value_col,
        result,
        descending=descending,
    )
    combined = aggregator.combine(F.col("carried_in"), F.col(result))
    return (
        windowed.join(
            prefix_aggs.select(*partition_cols, F.col(result).alias("carried_in")),
            partition_cols,
        )
        .withColumn(result, F.coalesce(combined, "carried_in", result))
        .drop("carried_in")
    )


def with_slices(
    df: DataFrame, keys: Sequence[str], date_col: str, max_rows: int
) -> DataFrame:
    """Split groups with more than ``max_rows`` rows into slices by ``date_col`` and entry block.

    Most groups have only one or two rows per day, so pre-aggregating would not reduce their size.
    Rows are therefore counted per key first to find the few skewed groups. Every other group is a
    single slice with null ``SLICE`` columns. If no group is skewed, those columns are not added.
    """
    skewed_counts = df.groupBy(*keys).count().filter(F.col("count") > max_rows)
    skewed_keys = materialize(
        skewed_counts.select(*keys, F.lit(True).alias("is_large"))
    )
    num_skewed = skewed_keys.count()
    if not num_skewed:
        return df
    skewed_keys = skewed_keys.hint(
        "broadcast" if num_skewed <= _MAX_BROADCAST_GROUPS else "merge"
    )
    slice_exprs = (
        F.when(F.col("is_large"), F.col(name)) for name in (date_col, "entry_block")
    )
    flagged = lookup(with_entry_block(df), skewed_keys, keys, "left")
    return flagged.select(
        *df.columns, *(expr.alias(name) for expr, name in zip(slice_exprs, SLICE))
    )


def slice_columns(df: DataFrame) -> list[str]:
    """Return the columns that :func:`with_slices` added to ``df``, ordered coarse to fine."""
    return [name for name in SLICE if name in df.columns]


def aggregate_preceding_entries(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    aggregator: AssociativeAggregate,
    value_col: str,
    result: str,
    *,
    descending: bool = False,
) -> DataFrame:
    """Aggregate preceding rows like :func:`aggregate_preceding`, by ``date_col`` and ``txn_seq``.

    All rows go through a single window. Only skewed groups are split by :func:`with_slices` and
    need their partial aggregates joined back.
    """
    sliced = with_slices(df, keys, date_col, MAX_WHOLE_GROUP_ROWS)
    slice_cols = slice_columns(sliced)
    partition_cols = [*keys, *slice_cols]
    direction = F.desc if descending else F.asc
    window = Window.partitionBy(*partition_cols).orderBy(
        direction(date_col), direction("txn_seq")
    )
    windowed = sliced.withColumn(
        result, aggregator.aggregate(value_col).over(earlier(window))
    )
    if not slice_cols:
        return windowed

    skewed_rows = sliced.filter(IS_SLICED)
    partial_aggs = skewed_rows.groupBy(*partition_cols).agg(
        aggregator.aggregate(value_col).alias(value_col)
    )
    prefix_aggs = aggregate_preceding(
        partial_aggs,
        keys,
        [slice_cols],
        aggregator,
        value_col,
        "carried_in",
        descending=descending,
    )
    combined = aggregator.combine(F.col("carried_in"), F.col(result))
    joined = windowed.join(prefix_aggs.drop(value_col), partition_cols, "left")
    return joined.select(
        *sliced.columns, F.coalesce(combined, "carried_in", result).alias(result)
    )
