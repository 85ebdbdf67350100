"""Position calculations: total and running sums of the ledger's signed quantities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import QUANTITY_TYPE, add_units, zero_if_null
from ledgerfold.operators.joins import find_skewed_keys, lookup, portioned, with_summary
from ledgerfold.operators.running import (
    UNIT_SUM,
    earlier,
    aggregate_preceding_entries,
    cumulative_window,
    with_entry_block,
)
from ledgerfold.sources.schemas import HOLDING
from ledgerfold.workspace import materialize

HOLDING_DAY = [*HOLDING, "trade_date"]


def trade_date_window(*tiebreakers: str) -> WindowSpec:
    """Return a per-holding window ordered by trade date, nulls last. Use only on daily aggregates."""
    return Window.partitionBy(*HOLDING).orderBy(
        F.asc_nulls_last("trade_date"), *tiebreakers
    )


def with_values(rows: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any given column, using a filter that supports predicate pushdown."""
    return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in names))


def complete_trades(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows with a non-null holding key, trade date and quantity."""
    return with_values(ledger, *HOLDING_DAY, "quantity")


def net_positions(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each holding's exact all-time ``total_quantity`` and any extra aggregates."""
    return (
        with_values(ledger, *HOLDING)
        .groupBy(*HOLDING)
        .agg(F.sum("quantity").alias("total_quantity"), *extra_aggs)
    )


def open_positions(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return positive net positions, excluding closed and short holdings."""
    return net_positions(ledger, *extra_aggs).filter(F.col("total_quantity") > 0)


def active_assets(ledger: DataFrame, quotable_assets: DataFrame) -> DataFrame:
    """Return open positions in assets that have a ticker, joined to their register identifiers."""
    return lookup(open_positions(ledger), quotable_assets, "asset_id").select(
        *HOLDING, "asset_name", "ticker", "total_quantity", "fx_pair"
    )


def with_positions(trades: DataFrame) -> DataFrame:
    """Add ``position_before`` and ``position_after`` to trades with a non-null holding and date.

    A null quantity gives a null ``position_after`` and does not affect later positions.
    """
    running_totals = aggregate_preceding_entries(
        trades, HOLDING, "trade_date", UNIT_SUM, "quantity", "position_before"
    )
    before = zero_if_null("position_before")
    return running_totals.withColumns(
        {
            "position_before": before,
            "position_after": add_units(before, F.col("quantity")),
        }
    )


def running_quantity(ledger: DataFrame) -> DataFrame:
    """Return the position after each dated ledger row, accumulated by date and ``txn_seq``."""
    return with_positions(with_values(ledger, *HOLDING_DAY)).select(
        "txn_seq",
        *HOLDING_DAY,
        "quantity",
        F.col("position_after").alias("cumulative_quantity"),
    )


def daily_changes(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the number of ``trades`` and their ``net_quantity`` per holding and trade date."""
    return ledger.groupBy(*HOLDING_DAY).agg(
        F.count("*").alias("trades"),
        F.sum("quantity").alias("net_quantity"),
        *extra_aggs,
    )


def with_closing_quantity(changes: DataFrame) -> DataFrame:
    """Add the end-of-day position to the output of :func:`daily_changes`."""
    closing_quantity = zero_if_null(
        F.sum("net_quantity").over(cumulative_window(trade_date_window()))
    )
    return changes.withColumn("closing_quantity", closing_quantity)


def closing_positions(ledger: DataFrame) -> DataFrame:
    """Return each holding's end-of-day position on each of its trade dates."""
    return with_closing_quantity(daily_changes(complete_trades(ledger)))


def peak_positions(ledger: DataFrame, row_count: int | None = None) -> DataFrame:
    """Compute the metrics used by the standard reports, per holding and trade date.

    ``peak_quantity`` is the maximum running position over the day's rows, and ``first_price_eur``
    is the price of the day's first entry. Undated rows form a final group with a null date, which
    matters only for ``net_quantity``. Rows are pre-aggregated by day and entry block, so the
    per-holding window never processes the raw rows of a skewed holding. The partition count scales
    with ``row_count``, a bound on the ledger's size; if it is omitted, the ledger is counted.
    """
    row_count = ledger.count() if row_count is None else row_count
    block_keys = [*HOLDING_DAY, "entry_block"]
    block_window = cumulative_window(Window.partitionBy(*block_keys).orderBy("txn_seq"))
    running_sum = F.when(
        F.col("quantity").isNotNull(), F.sum("quantity").over(block_window)
    )
    block_aggs = (
        with_values(with_entry_block(ledger), *HOLDING)
        .transform(portioned, row_count, *block_keys)
        .withColumn("moved", running_sum)
        .groupBy(*block_keys)
        .agg(
            F.sum("quantity").alias("net_quantity"),
            F.max("moved").alias("rise"),
            F.min_by("price_eur", "txn_seq").alias("first_price_eur"),
        )
    )
    opening_quantity = zero_if_null(
        F.sum("net_quantity").over(earlier(trade_date_window("entry_block")))
    )
    return (
        portioned(block_aggs, row_count, *HOLDING)
        .withColumn("peak_quantity", add_units(opening_quantity, F.col("rise")))
        .groupBy(*HOLDING_DAY)
        .agg(
            F.sum("net_quantity").alias("net_quantity"),
            F.max("peak_quantity").alias("peak_quantity"),
            F.min_by("first_price_eur", "entry_block").alias("first_price_eur"),
        )
    )


def forward_fill(name: str) -> Column:
    """Forward-fill a column by trade date within each holding, with no staleness limit."""
    return F.last(name, ignorenulls=True).over(cumulative_window(trade_date_window()))


def position_history(ledger: DataFrame, quotable_assets: DataFrame) -> DataFrame:
    """Return each active holding's peak position on every date its owner traded an active holding."""

    def make_interval(start: Column, end: Column, quantity: Column) -> Column:
        return F.struct(
            start.alias("since"), end.alias("until"), quantity.alias("quantity")
        )

    def collect_trade_dates(holdings: DataFrame) -> DataFrame:
        return (
            holdings.select("owner_id", F.explode("steps.since").alias("trade_date"))
            .groupBy("owner_id")
            .agg(F.sort_array(F.collect_set("trade_date")).alias("dates"))
        )

    trade_date = F.col("trade_date")
    row_count = ledger.count()
    interval = make_interval(
        trade_date,
        F.lead(trade_date).over(trade_date_window()),
        forward_fill("peak_quantity"),
    )
    holdings = materialize(
        peak_positions(ledger, row_count)
        .withColumn("step", F.when(trade_date.isNotNull(), interval))
        .groupBy(*HOLDING)
        .agg(
            F.sum("net_quantity").alias("total"), F.collect_list("step").alias("steps")
        )
        .filter(F.col("total") > 0)
        .transform(lookup, quotable_assets, "asset_id", "left_semi")
    )
    holdings_with_dates = with_summary(
        holdings,
        ["owner_id"],
        summarize=collect_trade_dates,
        partition=lambda rows: portioned(rows, row_count, "owner_id"),
        large=find_skewed_keys(holdings, ["owner_id"], F.size("steps")),
    )

    leading_interval = make_interval(
        F.get("dates", 0), F.array_min("steps.since"), F.lit(None).cast(QUANTITY_TYPE)
    )
    start_idx = F.array_position("dates", F.col("since"))
    end_idx = F.coalesce(F.array_position("dates", F.col("until")), F.size("dates") + 1)
    interval_dates = F.slice(
        "dates", start_idx.cast("int"), (end_idx - start_idx).cast("int")
    )
    intervals = holdings_with_dates.select(
        *HOLDING, "dates", F.inline(F.concat(F.array(leading_interval), "steps"))
    )
    return intervals.select(
        *HOLDING, F.explode(interval_dates).alias("trade_date"), "quantity"
    )
