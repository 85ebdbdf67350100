"""Jobs that query the asset and ownership registers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.operators import identity, registers
from ledgerfold.sources.tables import Tables


def asset_register(
    spark: SparkSession, data_dir: str, *, assets: Collection[int] | None = None
) -> DataFrame:
    """Return each asset's name, ticker, FX pair and ISIN, flagging conflicting source rows."""
    return registers.asset_register(Tables(spark, data_dir, assets=assets).asset_ids)


def quotable_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered assets that have a ticker. Only these can appear in daily reports."""
    return registers.quotable_assets(Tables(spark, data_dir).asset_ids)


def asset_classes(
    spark: SparkSession, data_dir: str, *, assets: Collection[int] | None = None
) -> DataFrame:
    """Return each asset's currency, instrument, area and industry, normalised to upper case."""
    return registers.asset_classes(Tables(spark, data_dir, assets=assets).asset_info)


def custody_register(
    spark: SparkSession, data_dir: str, *, assets: Collection[int] | None = None
) -> DataFrame:
    """Return custody details, with one row per holding, bank and account."""
    return registers.custody_register(
        Tables(spark, data_dir, assets=assets).asset_owner
    )


def portfolio_assets(
    spark: SparkSession, data_dir: str, *, owners: Collection[int] | None = None
) -> DataFrame:
    """Return each owner's registered assets with ticker, FX pair and instrument, at any balance."""
    tables = Tables(spark, data_dir, owners)
    return registers.portfolio_assets(
        tables.asset_owner, tables.asset_ids, tables.asset_info
    )


def asset_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each classified asset's name and currency to its registered owners and banks."""
    tables = Tables(spark, data_dir)
    return registers.asset_ownership(tables.asset_info, tables.asset_owner)


def asset_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group asset IDs that refer to one security, linked by ticker or ISIN across relistings."""
    return identity.resolve_identity_groups(Tables(spark, data_dir).asset_ids)
