"""Portfolio performance: time- and money-weighted returns, and performance attribution."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.dates import month_start
from ledgerfold.functions.numbers import zero_if_null, stable_sum
from ledgerfold.functions.series import forward_fill, collect_sorted, array_literal
from ledgerfold.operators.calendar import Calendar
from ledgerfold.operators.joins import colocate, lookup, spread
from ledgerfold.operators.positions import complete_trades, with_values
from ledgerfold.operators.pricing import Market, asof_series
from ledgerfold.operators.running import cumulative_window
from ledgerfold.settings import TRADING_DAYS_PER_YEAR
from ledgerfold.sources.schemas import HOLDING
from ledgerfold.workspace import materialize

LOWEST_RATE, HIGHEST_RATE = -0.99, 10.0
RATE_TOLERANCE = 1e-7
DAYS_PER_YEAR = 365


def _build_holding_series(
    ledger: DataFrame, market: Market, calendar: Calendar
) -> DataFrame:
    """Build end-of-day ``quantities`` per holding of a quoted asset, joined to its as-of series."""
    position = F.sum("moved").over(
        cumulative_window(Window.partitionBy(*HOLDING).orderBy("slot"))
    )
    position_changes = (
        complete_trades(ledger)
        .groupBy(*HOLDING, calendar.slot_from(F.col("trade_date")).alias("slot"))
        .agg(F.sum("quantity").alias("moved"))
        .withColumn("quantity", position.cast("double"))
        .groupBy(*HOLDING)
        .agg(collect_sorted("slot", "quantity").alias("changes"))
    )
    with_prices = lookup(position_changes, asof_series(market, calendar), "asset_id")
    return colocate(with_prices, "owner_id").withColumn(
        "quantities", forward_fill("changes", "quantity", len(calendar), 0.0)
    )


def _explode_held_periods(series: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode to one ``quantity`` per holding and ``slot``, skipping unpriced and final slots."""
    slot = F.col("slot")
    return series.select(
        "*", F.posexplode_outer("quantities").alias("slot", "quantity")
    ).filter((slot + 1 < len(calendar)) & F.get("prices", slot).isNotNull())


def portfolio_returns(ledger: DataFrame, market: Market, start_date: date) -> DataFrame:
    """Compute each owner's daily growth factor on overnight positions, and its running product."""
    calendar = market.calendar.since(start_date, lead_in=1)
    slot, quantity = F.col("slot"), F.col("quantity")
    running_window = cumulative_window(
        Window.partitionBy("owner_id").orderBy("report_date")
    )
    return (
        _explode_held_periods(_build_holding_series(ledger, market, calendar), calendar)
        .filter(quantity > 0)
        .groupBy("owner_id", "slot")
        .agg(
            F.sum(quantity * F.get("prices", slot)).alias("opening_eur"),
            F.sum(quantity * F.get("prices", slot + 1)).alias("closing_eur"),
        )
        .select(
            "owner_id",
            calendar.date_at(slot + 1).alias("report_date"),
            "opening_eur",
            F.try_divide("closing_eur", "opening_eur").alias("growth"),
        )
        .withColumn("growth_index", F.product("growth").over(running_window))
    )


def annual_volatility(log_return: Column) -> Column:
    """Return the annualized sample standard deviation of daily log returns."""
    return F.stddev_samp(log_return) * math.sqrt(TRADING_DAYS_PER_YEAR)


def drawdowns(returns: DataFrame) -> DataFrame:
    """Compute each owner's total growth, volatility, and maximum and current drawdown."""
    running_window = cumulative_window(
        Window.partitionBy("owner_id").orderBy("report_date")
    )
    peak = F.greatest(F.lit(1.0), F.max("growth_index").over(running_window))
    return (
        returns.withColumn("drawdown", 1.0 - F.col("growth_index") / peak)
        .groupBy("owner_id")
        .agg(
            F.count("*").alias("return_days"),
            F.max_by("growth_index", "report_date").alias("total_growth"),
            annual_volatility(F.log("growth")).alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
            F.max_by("drawdown", "report_date").alias("current_drawdown"),
        )
    )


def value_change_attribution(ledger: DataFrame, market: Market) -> DataFrame:
    """Decompose each owner's value change between month ends into price, FX and trading effects."""
    calendar = market.calendar.month_ends()
    slot = F.col("slot")
    (q0, q1), (c0, c1), (r0, r1) = (
        (F.get(name, slot), F.get(name, slot + 1))
        for name in ("quantities", "closes", "rates")
    )
    terms = {
        "start_eur": q0 * c0 / r0,
        "price_effect_eur": q0 * (c1 - c0) / r0,
        "fx_effect_eur": q0 * c1 * (1.0 / r1 - 1.0 / r0),
        "trading_effect_eur": (q1 - q0) * c1 / r1,
        "end_eur": q1 * c1 / r1,
    }
    return (
        _explode_held_periods(_build_holding_series(ledger, market, calendar), calendar)
        .filter((q0 != 0) | (q1 != 0))
        .groupBy(
            "owner_id", month_start(calendar.date_at(slot + 1)).alias("report_month")
        )
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    )


def benchmark_attribution(
    ledger: DataFrame, market: Market, classifications: DataFrame
) -> DataFrame:
    """Decompose each owner's monthly excess return over a benchmark of all portfolios combined.

    ``allocation_effect`` is the excess return had the owner earned the benchmark's return in each
    of their industries. ``selection_effect`` is the remainder, due to their choice of assets.
    """
    calendar = market.calendar.month_ends()
    slot = F.col("slot")
    quantity = F.col("quantity")
    industries = classifications.select("asset_id", "industry")
    holdings = lookup(
        _build_holding_series(ledger, market, calendar), industries, "asset_id", "left"
    )
    start_price = F.get("prices", slot)
    end_price = F.get("prices", slot + 1)
    exposures = materialize(
        _explode_held_periods(holdings.fillna({"industry": ""}), calendar)
        .filter(quantity > 0)
        .groupBy("owner_id", "slot", "industry")
        .agg(
            F.sum(quantity * start_price).alias("stake"),
            F.sum(quantity * (end_price - start_price)).alias("gain"),
        )
    )
    period_return = F.try_divide(F.sum("gain"), F.sum("stake"))
    industry_returns = exposures.groupBy("slot", "industry").agg(
        period_return.alias("pooled")
    )
    benchmark = exposures.groupBy("slot").agg(period_return.alias("benchmark_return"))
    allocation_return = F.try_divide(
        F.sum(F.col("stake") * F.col("pooled")), F.sum("stake")
    )
    return (
        lookup(exposures, industry_returns, ["slot", "industry"])
        .groupBy("owner_id", "slot")
        .agg(period_return.alias("owner_return"), allocation_return.alias("as_pooled"))
        .transform(lookup, benchmark, "slot")
        .select(
            "owner_id",
            month_start(calendar.date_at(slot + 1)).alias("report_month"),
            "owner_return",
            "benchmark_return",
            F.expr("as_pooled - benchmark_return AS allocation_effect"),
            F.expr("owner_return - as_pooled AS selection_effect"),
        )
    )


def money_weighted_return(
    ledger: DataFrame, final_totals: DataFrame, end_date: date
) -> DataFrame:
    """Compute each owner's internal rate of return (IRR) by bisection in a single expression.

    Cash flows are netted per day first, so each owner's array is bounded by the history length.
    """
    years = (F.datediff(F.lit(end_date), "trade_date") / DAYS_PER_YEAR).alias("years")
    cash_flows = (
        with_values(ledger, "owner_id", "amount")
        .filter(F.col("trade_date") <= end_date)
        .groupBy("owner_id", "trade_date")
        .agg(F.count("*").alias("flows"), stable_sum(F.col("amount")).alias("amount"))
        .transform(spread, "owner_id")
        .groupBy("owner_id")
        .agg(
            F.sum("flows").alias("flows"), collect_sorted(years, "amount").alias("days")
        )
        .join(final_totals, "owner_id", "left")
        .withColumn("final_value_eur", zero_if_null("total_eur"))
    )

    def npv_sign(rate: Column) -> Column:
        # Discounting to the first flow preserves the sign and avoids overflow on a mistyped year.
        offset = F.when(rate > 0, F.element_at("days", -1)["years"]).otherwise(0.0)
        npv = F.aggregate(
            "days",
            -F.col("final_value_eur") * F.pow(1.0 + rate, -offset),
            lambda acc, flow: acc
            + flow["amount"] * F.pow(1.0 + rate, flow["years"] - offset),
        )
        return F.signum(npv)

    def update_lower_bound(low: Column, step: Column) -> Column:
        return F.when(npv_sign(low + step) == F.col("low_sign"), low + step).otherwise(
            low
        )

    width = HIGHEST_RATE - LOWEST_RATE
    steps = [
        width / 2**n for n in range(1, math.ceil(math.log2(width / RATE_TOLERANCE)) + 1)
    ]
    root = F.aggregate(
        array_literal(steps, "double"), F.lit(LOWEST_RATE), update_lower_bound
    )
    return (
        cash_flows.withColumn("low_sign", npv_sign(F.lit(LOWEST_RATE)))
        .withColumn("solved", F.col("low_sign") * npv_sign(F.lit(HIGHEST_RATE)) < 0)
        .select(
            "owner_id",
            "flows",
            "final_value_eur",
            F.when(F.col("solved"), "solved").otherwise("no_bracket").alias("status"),
            F.when(F.col("solved"), root + steps[-1] / 2).alias("annual_rate"),
        )
    )
