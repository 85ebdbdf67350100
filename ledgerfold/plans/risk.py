"""Jobs that compute asset and portfolio risk metrics."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.operators import exposure, overlap, parity, risk
from ledgerfold.plans import inputs
from ledgerfold.settings import RISK_WINDOW_DAYS, START_DATE, PricingRules, as_date
from ledgerfold.sources.tables import Tables


def value_at_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    window_days: int = RISK_WINDOW_DAYS,
    breach_interval_days: int = 20,
    owners: Collection[int] | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Compute one-day historical value at risk (VaR) and expected shortfall of current holdings.

    The default of one expected breach every 20 days corresponds to a 95% confidence level.
    """
    tables = Tables(spark, data_dir, owners, rules=rules)
    market = inputs.market(tables)
    current_values = exposure.compute_current_values(tables.ledger, market)
    return risk.value_at_risk(current_values, market, window_days, breach_interval_days)


def asset_betas(
    spark: SparkSession, data_dir: str, *, rules: PricingRules = PricingRules()
) -> DataFrame:
    """Compute each asset's volatility and market beta."""
    return risk.asset_betas(inputs.market(Tables(spark, data_dir, rules=rules)))


def co_held_correlations(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    min_owners: int = 3,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Compute return correlations between co-held assets to assess diversification."""
    start = as_date(start_date)
    tables = Tables(spark, data_dir, rules=rules)
    pairs = overlap.find_co_held_assets(inputs.active_holdings(tables), min_owners)
    return risk.with_correlations(pairs, inputs.market(tables), start)


def risk_parity_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    window_days: int = RISK_WINDOW_DAYS,
    owners: Collection[int] | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Compute equal risk contribution weights for each owner's quoted holdings."""
    tables = Tables(spark, data_dir, owners, rules=rules)
    returns = risk.standardized_returns(inputs.market(tables), window_days)
    return parity.risk_parity_weights(inputs.active_holdings(tables), returns)
