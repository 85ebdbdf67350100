"""Backtest moving-average trading rules on each ticker's price history."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.operators.trends import (
    CROSSOVER_TOLERANCE,
    quote_date_window,
    moving_averages,
)
from ledgerfold.settings import validate_periods


def backtest_rules(closes: DataFrame, periods: Iterable[int]) -> DataFrame:
    """Compare each "hold while the fast average is above the slow" rule with buy-and-hold growth.

    ``closes`` must be positive. Period 1 is the close price itself. A rule trades on the bar after
    its signal, and all rules are tested on the same days: those after the longest warm-up period.
    """
    periods, date_window = sorted({1, *validate_periods(periods)}), quote_date_window()
    if len(periods) < 2:
        raise ValueError("a rule needs a period above 1")
    rules = {
        f"in_{fast}_{slow}": (fast, slow) for fast, slow in combinations(periods, 2)
    }
    margin = 1 + CROSSOVER_TOLERANCE
    signals = {
        name: F.lag(F.col(f"ma_{fast}") > margin * F.col(f"ma_{slow}")).over(
            date_window
        )
        for name, (fast, slow) in rules.items()
    }
    outcomes = (
        F.struct(
            F.lit(fast).alias("fast_period"),
            F.lit(slow).alias("slow_period"),
            F.col(name).alias("invested"),
            (F.col(name) & ~F.lag(name, 1, False).over(date_window)).alias("enters"),
        )
        for name, (fast, slow) in rules.items()
    )
    growth = F.col("close_price") / F.lag("close_price").over(date_window)
    return (
        moving_averages(closes, periods)
        .withColumns(
            {**signals, "growth": growth, "bar_no": F.row_number().over(date_window)}
        )
        .filter(F.col("bar_no") > periods[-1])
        .withColumn("outcomes", F.array(*outcomes))
        .select("ticker", "growth", F.inline("outcomes"))
        .groupBy("ticker", "fast_period", "slow_period")
        .agg(
            F.count("*").alias("test_days"),
            F.count_if("invested").alias("invested_days"),
            F.count_if("enters").alias("entries"),
            F.product(F.expr("IF(invested, growth, 1)")).alias("rule_growth"),
            F.product("growth").alias("hold_growth"),
        )
    )
