"""Daily holder statistics per asset, aggregated across all owners."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.dates import date_literal
from ledgerfold.functions.numbers import zero_if_null
from ledgerfold.operators.calendar import Calendar
from ledgerfold.operators.joins import colocate
from ledgerfold.operators.positions import trade_date_window, closing_positions
from ledgerfold.operators.pricing import Market, asof_series


def _build_position_intervals(ledger: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate holders per asset and constant-position slot interval ``[first, until)``.

    ``top`` is the minimum (negated position, owner) pair, which identifies the largest holder. Each
    asset has at most one row per pair of days, regardless of how many owners it has.
    """
    position = F.col("closing_quantity")
    date_window = trade_date_window()
    prev_position, next_position = (
        offset_fn(position).over(date_window) for offset_fn in (F.lag, F.lead)
    )
    return (
        closing_positions(ledger)
        .withColumn("first", calendar.slot_from(F.col("trade_date")))
        .withColumn("until", F.lead("first", 1, len(calendar)).over(date_window))
        .filter("first < until")
        .withColumns(
            {"opens": zero_if_null(prev_position) <= 0, "closes": next_position <= 0}
        )
        .filter(position > 0)
        .groupBy("asset_id", "first", "until")
        .agg(
            F.count("*").alias("holders"),
            F.count_if("opens").alias("opened"),
            F.count_if("closes").alias("closed"),
            F.sum(position).alias("quantity"),
            F.min(F.struct((-position).alias("negated"), "owner_id")).alias("top"),
        )
    )


def compute_holder_history(ledger: DataFrame, market: Market, start: date) -> DataFrame:
    """Compute total, new and lost holders, units held and the top holder per asset and report day."""
    calendar = market.calendar.since(start, lead_in=1)
    slot = F.col("slot")
    is_active = slot < F.col("until")
    daily_stats = (
        colocate(_build_position_intervals(ledger, calendar), "asset_id")
        .selectExpr(
            "*", "explode(sequence(first, IF(closed > 0, until, until - 1))) AS slot"
        )
        .filter(calendar.date_at(slot) >= date_literal(start))
        .groupBy("asset_id", "slot")
        .agg(
            zero_if_null(F.sum(F.when(is_active, F.col("holders")))).alias("holders"),
            zero_if_null(F.sum(F.when(slot == F.col("first"), F.col("opened")))).alias(
                "new_holders"
            ),
            zero_if_null(F.sum(F.when(~is_active, F.col("closed")))).alias(
                "lost_holders"
            ),
            zero_if_null(F.sum(F.when(is_active, F.col("quantity")))).alias("quantity"),
            F.min(F.when(is_active, F.col("top"))).alias("top"),
        )
    )
    prices = asof_series(market, calendar).select("asset_id", "prices").hint("merge")
    return daily_stats.join(prices, "asset_id", "left").select(
        "asset_id",
        calendar.date_at(slot).alias("report_date"),
        "holders",
        "new_holders",
        "lost_holders",
        "quantity",
        (F.col("quantity").cast("double") * F.get("prices", slot)).alias("value_eur"),
        F.col("top.owner_id").alias("top_owner_id"),
        (-F.col("top.negated")).alias("top_quantity"),
    )
