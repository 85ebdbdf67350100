"""Manually maintained reference data: the asset identifier, classification and custody registers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.text import normalize_label, is_non_empty, unknown_if_null
from ledgerfold.operators.joins import lookup
from ledgerfold.sources.schemas import HOLDING

CLASS_COLUMNS = ("currency", "instrument", "geographical_area", "industry")


def _deduplicate_assets(df: DataFrame, record: Column) -> DataFrame:
    """Keep the maximum ``record`` per asset, preferring populated values to empty or null ones."""
    return (
        df.filter(F.col("asset_id").isNotNull())
        .select("asset_id", record.alias("version"))
        .groupBy("asset_id")
        .agg(
            F.max("version").alias("winner"),
            F.count("*").alias("source_rows"),
            (F.max("version") != F.min("version")).alias("conflicting"),
        )
        .select("asset_id", "winner.*", "source_rows", "conflicting")
    )


def asset_register(asset_ids: DataFrame) -> DataFrame:
    """Deduplicate identifiers to one unmodified source row per asset, flagging conflicts."""
    register = _deduplicate_assets(
        asset_ids, F.struct("ticker", "fx_pair", "asset_name", "isin")
    )
    return register.select(
        "asset_id",
        "asset_name",
        "ticker",
        "fx_pair",
        "isin",
        "source_rows",
        "conflicting",
    )


def quotable_assets(asset_ids: DataFrame) -> DataFrame:
    """Return the registered assets that have a ticker for price lookups."""
    register = asset_register(asset_ids).filter(is_non_empty("ticker"))
    return register.select("asset_id", "asset_name", "ticker", "fx_pair")


def asset_classes(asset_info: DataFrame) -> DataFrame:
    """Normalize classification labels, then deduplicate by asset and flag conflicts."""
    labels = F.struct(*(normalize_label(name).alias(name) for name in CLASS_COLUMNS))
    return _deduplicate_assets(asset_info, labels)


def custody_register(asset_owner: DataFrame) -> DataFrame:
    """Return one row per holding and normalized bank and account, with the holding's account count."""
    accounts = (
        asset_owner.dropna(subset=HOLDING)
        .withColumns(
            {
                name: unknown_if_null(normalize_label(name))
                for name in ("bank", "account")
            }
        )
        .groupBy(*HOLDING, "bank", "account")
        .agg(F.count("*").alias("source_rows"))
    )
    return lookup(
        accounts, accounts.groupBy(*HOLDING).agg(F.count("*").alias("places")), HOLDING
    )


def portfolio_assets(
    asset_owner: DataFrame, asset_ids: DataFrame, asset_info: DataFrame
) -> DataFrame:
    """Join the raw registers to list each owner's assets; duplicate rows cause join fan-out."""
    return (
        asset_owner.select(*HOLDING)
        .dropna()
        .join(asset_ids, "asset_id")
        .transform(
            lookup, asset_info.select("asset_id", "instrument"), "asset_id", "left"
        )
        .select(*HOLDING, "asset_name", "ticker", "fx_pair", "instrument")
    )


def asset_ownership(asset_info: DataFrame, asset_owner: DataFrame) -> DataFrame:
    """Join classified assets to their raw ownership records; duplicate rows cause join fan-out."""
    ownership = asset_owner.select("asset_id", "owner_id", "bank")
    return asset_info.join(ownership, "asset_id").select(
        "asset_name", "asset_id", "currency", "owner_id", "bank"
    )
