"""Portfolio performance jobs: realised gains, returns and attribution."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.operators import gains, performance
from ledgerfold.operators.exposure import compute_owner_totals
from ledgerfold.operators.registers import asset_classes
from ledgerfold.plans import inputs
from ledgerfold.settings import RUN_DATE, START_DATE, PricingRules, as_date
from ledgerfold.sources.tables import Tables


def fifo_realized_gains(
    spark: SparkSession, data_dir: str, *, owners: Collection[int] | None = None
) -> DataFrame:
    """Compute the realised gain on each sale using FIFO lot matching."""
    return gains.fifo_realized_gains(Tables(spark, data_dir, owners).ledger)


def average_cost_basis(
    spark: SparkSession,
    data_dir: str,
    *,
    owners: Collection[int] | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Compute the moving-average cost basis and current value of each open holding."""
    tables = Tables(spark, data_dir, owners, rules=rules)
    return gains.compute_cost_basis(inputs.current_values(tables), tables.ledger)


def portfolio_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    owners: Collection[int] | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Compute each owner's daily time-weighted return, which excludes cash flow effects."""
    tables = Tables(spark, data_dir, owners, rules=rules)
    return performance.portfolio_returns(
        tables.ledger, inputs.market(tables), as_date(start_date)
    )


def portfolio_drawdowns(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    owners: Collection[int] | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Compute each owner's cumulative growth, volatility and maximum drawdown."""
    returns = portfolio_returns(
        spark, data_dir, start_date=start_date, owners=owners, rules=rules
    )
    return performance.drawdowns(returns)


def money_weighted_return(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | str = RUN_DATE,
    as_of: date | str | None = None,
    owners: Collection[int] | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Compute each owner's annualised internal rate of return (IRR) from actual cash flows.

    By default, the period ends on ``run_date`` and uses current holdings. If ``as_of`` is given,
    the period ends on that date and uses the holdings and prices as of that date.
    """
    cutoff_date = None if as_of is None else as_date(as_of)
    tables = Tables(spark, data_dir, owners, dated_until=cutoff_date, rules=rules)
    totals = compute_owner_totals(inputs.current_values(tables))
    return performance.money_weighted_return(
        tables.ledger, totals, cutoff_date or as_date(run_date)
    )


def value_change_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    owners: Collection[int] | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Attribute each owner's monthly change in value to price, FX and trading effects."""
    tables = Tables(spark, data_dir, owners, rules=rules)
    return performance.value_change_attribution(tables.ledger, inputs.market(tables))


def benchmark_attribution(
    spark: SparkSession, data_dir: str, *, rules: PricingRules = PricingRules()
) -> DataFrame:
    """Attribute each owner's monthly excess return to industry allocation and asset selection.

    The benchmark is the return across all owners.
    """
    tables = Tables(spark, data_dir, rules=rules)
    classes = asset_classes(tables.asset_info)
    return performance.benchmark_attribution(
        tables.ledger, inputs.market(tables), classes
    )
