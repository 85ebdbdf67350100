"""Machine learning jobs: segmentation, recommendations, forecasting and anomaly scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.models import (
    anomalies,
    factors,
    industry,
    proxies,
    recommendations,
    segments,
    volatility,
)
from ledgerfold.operators import exposure
from ledgerfold.operators.quotes import current_closes
from ledgerfold.operators.registers import asset_classes
from ledgerfold.operators.risk import standardized_returns
from ledgerfold.plans import inputs
from ledgerfold.settings import RISK_WINDOW_DAYS, START_DATE, PricingRules, as_date
from ledgerfold.sources.tables import Tables
from ledgerfold.workspace import output_folder

# Train/test split: models are trained on data before this date and evaluated on the rest.
CUTOFF_DATE = date(2025, 7, 1)


def owner_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Cluster owners by instrument weights and write the centroids to ``segment_centres``."""
    tables = Tables(spark, data_dir, rules=rules)
    values = exposure.select_valued_holdings(inputs.current_values(tables))
    weights = exposure.compute_instrument_weights(
        values, asset_classes(tables.asset_info)
    )
    feature_cols = weights.drop("owner_id").columns
    segmented = segments.segment_owners(weights, feature_cols)
    folder = output_folder(spark, output_dir, "owner-segments")
    segments.segment_centres(segmented, feature_cols).write.parquet(
        f"{folder}/segment_centres"
    )
    return segmented


def asset_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff_date: date | str = CUTOFF_DATE,
    choices: int = 10,
) -> DataFrame:
    """Recommend new assets based on similar owners' purchases, evaluated on later purchases."""
    return recommendations.recommend(
        Tables(spark, data_dir).ledger, as_date(cutoff_date), choices
    )


def industry_prediction(
    spark: SparkSession, data_dir: str, *, rules: PricingRules = PricingRules()
) -> DataFrame:
    """Predict each stock's industry from its returns, to impute or validate its classification."""
    tables = Tables(spark, data_dir, rules=rules)
    return industry.predict_industries(
        inputs.market(tables), asset_classes(tables.asset_info)
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, *, cutoff_date: date | str = CUTOFF_DATE
) -> DataFrame:
    """Forecast each ticker's volatility one month ahead, alongside the realized volatility."""
    closes = current_closes(Tables(spark, data_dir).bars)
    return volatility.forecast_volatility(closes, as_date(cutoff_date))


def return_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 3,
    window_days: int = RISK_WINDOW_DAYS,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Compute the top common factors of asset returns and each asset's factor loadings."""
    returns = standardized_returns(
        inputs.market(Tables(spark, data_dir, rules=rules)), window_days
    )
    return factors.compute_factor_loadings(returns, count)


def proxy_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Estimate daily euro prices of assets without a feed, from all trades and quoted peers."""
    tables = Tables(spark, data_dir, rules=rules)
    classes = asset_classes(tables.asset_info)
    return proxies.estimate_proxy_prices(
        tables.ledger, inputs.market(tables), classes, as_date(start_date)
    )


def unusual_trades(
    spark: SparkSession, data_dir: str, *, rules: PricingRules = PricingRules()
) -> DataFrame:
    """Score each trade for anomalies in size, price and timing, to prioritize review."""
    tables = Tables(spark, data_dir, rules=rules)
    return anomalies.score_trades(tables.ledger, inputs.market(tables))
