"""Jobs that value current holdings and break down exposure by asset, classification and bank."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.operators import exposure, holders, overlap, registers
from ledgerfold.plans import inputs
from ledgerfold.settings import START_DATE, PricingRules, as_date
from ledgerfold.sources.tables import Tables
from ledgerfold.workspace import materialize


def _valued_holdings(tables: Tables) -> DataFrame:
    return exposure.select_valued_holdings(inputs.current_values(tables))


def current_holdings(
    spark: SparkSession,
    data_dir: str,
    *,
    owners: Collection[int] | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Return the latest value and weight of every open holding, with or without a ticker."""
    values = materialize(
        inputs.current_values(Tables(spark, data_dir, owners, rules=rules))
    )
    return exposure.with_weights(values, values)


def allocation_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    owners: Collection[int] | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Compute each owner's current exposure by currency, instrument, region and industry."""
    tables = Tables(spark, data_dir, owners, rules=rules)
    classes = registers.asset_classes(tables.asset_info)
    return exposure.compute_allocation_breakdown(
        materialize(_valued_holdings(tables)), classes
    )


def custody_rollup(
    spark: SparkSession, data_dir: str, *, rules: PricingRules = PricingRules()
) -> DataFrame:
    """Roll up current value and owners by bank and account type, with subtotals and grand total."""
    tables = Tables(spark, data_dir, rules=rules)
    custody = registers.custody_register(tables.asset_owner)
    return exposure.compute_custody_rollup(_valued_holdings(tables), custody)


def portfolio_concentration(
    spark: SparkSession, data_dir: str, *, rules: PricingRules = PricingRules()
) -> DataFrame:
    """Measure how concentrated each portfolio is in its largest holdings."""
    tables = Tables(spark, data_dir, rules=rules)
    return exposure.compute_concentration(materialize(_valued_holdings(tables)))


def capped_rebalance(
    spark: SparkSession,
    data_dir: str,
    *,
    cap: float = 0.2,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Compute target values that cap each holding's weight and redistribute the excess."""
    tables = Tables(spark, data_dir, rules=rules)
    return exposure.compute_capped_rebalance(materialize(_valued_holdings(tables)), cap)


def similar_portfolios(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.6, min_assets: int = 5
) -> DataFrame:
    """Find pairs of owners whose asset sets meet the similarity threshold."""
    holdings = inputs.active_holdings(Tables(spark, data_dir))
    return overlap.find_similar_portfolios(
        holdings, Fraction(threshold).limit_denominator(), min_assets
    )


def asset_holder_history(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Compute daily metrics per asset: holders gained and lost, units, value and largest holder."""
    tables = Tables(spark, data_dir, rules=rules)
    return holders.compute_holder_history(
        tables.ledger, inputs.market(tables), as_date(start_date)
    )
