"""Data quality jobs for the ledger, the registers and the price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators import quality, splits
from ledgerfold.operators.quotes import current_closes
from ledgerfold.operators.registers import asset_register
from ledgerfold.plans import inputs
from ledgerfold.settings import PricingRules
from ledgerfold.sources.tables import Tables
from ledgerfold.workspace import output_folder


def ledger_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate the ledger on load, quarantine rows that cannot be valued and return all findings.

    A single write partitions the rows, with their failed checks, into ``verdict=accepted`` and
    ``verdict=quarantine``. The output directory must not already exist.
    """
    tables = Tables(spark, data_dir)
    tables.verify("asset_transactions", "asset_ids")
    output_path = output_folder(spark, output_dir, "validated-ledger")
    register = asset_register(tables.asset_ids)
    verdict = F.when(quality.has_error(), "quarantine").otherwise("accepted")
    validated = quality.with_failed_checks(tables.ledger, register).withColumn(
        "verdict", verdict
    )
    validated.write.partitionBy("verdict").parquet(output_path)
    return quality.findings(spark.read.schema(validated.schema).parquet(output_path))


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ledger holdings against the ownership register and return the mismatches."""
    tables = Tables(spark, data_dir)
    return quality.registry_reconciliation(tables.ledger, tables.asset_owner)


def trade_price_check(
    spark: SparkSession, data_dir: str, *, rules: PricingRules = PricingRules()
) -> DataFrame:
    """Find off-market trade prices, such as typos, missed FX conversions and pre-split prices."""
    tables = Tables(spark, data_dir, rules=rules)
    return quality.off_market_trades(tables.ledger, inputs.market(tables))


def conversion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose EUR conversion is missing, over 5% off, or has no reference FX rate.

    Dates without a valid rate use the latest earlier rate. The check needs no market price, so it
    also covers assets valued at trade prices.
    """
    tables = Tables(spark, data_dir)
    register = asset_register(tables.asset_ids)
    return quality.misconverted_trades(tables.ledger, register, tables.rates)


def unbooked_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owners who did not book a stock split that other owners booked.

    The affected valuations are off by the split ratio.
    """
    return splits.unbooked_splits(Tables(spark, data_dir).ledger)


def price_gaps(
    spark: SparkSession, data_dir: str, *, rules: PricingRules = PricingRules()
) -> DataFrame:
    """Find ranges of report dates over which a ticker's price is forward-filled."""
    tables = Tables(spark, data_dir, rules=rules)
    return quality.price_gaps(
        current_closes(tables.bars), inputs.market(tables).calendar
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers that pass the null check but would distort valuations and averages."""
    return quality.price_spikes(current_closes(Tables(spark, data_dir).bars))


def identifier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names, tickers and ISINs shared by multiple assets, and count the affected owners."""
    tables = Tables(spark, data_dir)
    register = asset_register(tables.asset_ids)
    return quality.identifier_conflicts(register, inputs.active_holdings(tables))
