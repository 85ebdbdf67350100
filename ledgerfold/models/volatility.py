"""Forecast each ticker's next-month volatility with a mean-reversion model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.dates import month_start
from ledgerfold.functions.numbers import clamp, zero_if_null
from ledgerfold.functions.series import sorted_median
from ledgerfold.operators.running import cumulative_window
from ledgerfold.operators.trends import quote_date_window
from ledgerfold.workspace import materialize

MIN_RETURNS = 15
# A monthly log deviation from baseline volatility beyond this limit indicates a bad tick.
# Deviations are clamped to the limit, both as features and as training targets.
MAX_ABS_RETURN = 1.0
# Fraction of a deviation that persists into the next month, used when there is no history to fit.
DEFAULT_PERSISTENCE = 0.5


def compute_monthly_volatility(closes: DataFrame) -> DataFrame:
    """Return the root mean square of each ticker's daily log returns, for months with enough data."""
    log_return = F.log(
        F.col("close_price") / F.lag("close_price").over(quote_date_window())
    )
    return (
        closes.filter(F.col("close_price") > 0)
        .withColumn("change", log_return)
        .groupBy("ticker", month_start("quote_date").alias("quote_month"))
        .agg(
            F.count("change").alias("returns"),
            F.sqrt(F.avg(F.col("change") * F.col("change"))).alias("volatility"),
        )
        .filter((F.col("returns") >= MIN_RETURNS) & (F.col("volatility") > 0))
    )


def forecast_volatility(closes: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the months from ``cutoff`` on with a regression fitted on the months before it.

    A ticker's baseline is the median volatility of its earlier months. A linear regression pooled
    across tickers estimates how much of last month's deviation from the baseline persists.
    """
    month_window = Window.partitionBy("ticker").orderBy("quote_month")
    month = F.col("quote_month")
    baseline = F.col("usual")
    history = F.sort_array(
        F.collect_list("volatility").over(cumulative_window(month_window))
    )
    months = materialize(
        compute_monthly_volatility(closes)
        .withColumn("history", history)
        .select(
            "ticker",
            month,
            F.lag(month).over(month_window).alias("previous_month"),
            F.lag(sorted_median(F.col("history"))).over(month_window).alias("usual"),
            F.lag("volatility").over(month_window).alias("previous_volatility"),
            F.col("volatility").alias("actual_volatility"),
        )
        .filter(F.add_months("previous_month", 1) == month)
    )
    prev_deviation, deviation = (
        clamp(F.log(F.col(name) / baseline), MAX_ABS_RETURN)
        for name in ("previous_volatility", "actual_volatility")
    )
    drift = zero_if_null(F.regr_intercept(deviation, prev_deviation))
    persistence = F.coalesce(
        F.regr_slope(deviation, prev_deviation), F.lit(DEFAULT_PERSISTENCE)
    )
    coefficients = months.filter(F.add_months(month, 1) <= cutoff).agg(
        F.struct(drift.alias("drift"), persistence.alias("persistence"))
    )
    predicted_deviation = clamp(
        F.col("line.drift") + F.col("line.persistence") * prev_deviation, MAX_ABS_RETURN
    )
    return (
        months.filter(month >= cutoff)
        .withColumn("line", coefficients.scalar())
        .select(
            "ticker",
            month,
            "previous_volatility",
            "actual_volatility",
            (baseline * F.exp(predicted_deviation)).alias("forecast_volatility"),
        )
    )
