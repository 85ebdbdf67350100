"""Valuation, allocation and concentration of owners' current holdings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import zero_if_null, stable_sum, to_cents
from ledgerfold.functions.series import array_sum, collect_sorted
from ledgerfold.functions.text import unknown_if_null
from ledgerfold.operators.books import PORTFOLIO, Book
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.positions import open_positions
from ledgerfold.operators.pricing import Market, latest_prices
from ledgerfold.operators.registers import CLASS_COLUMNS
from ledgerfold.operators.running import top_rows
from ledgerfold.operators.valuation import day_total, holding_days
from ledgerfold.sources.schemas import HOLDING

# Instrument types with a dedicated report column; all the rest are grouped as "other".
NAMED_INSTRUMENTS = ("share", "etf", "fund", "bond")
INSTRUMENT_KINDS = (*NAMED_INSTRUMENTS, "other")


def compute_current_values(ledger: DataFrame, market: Market) -> DataFrame:
    """Value each open holding at the latest market price, falling back to its last trade price."""
    is_valid_trade = F.col("trade_date").isNotNull() & (F.col("price_eur") > 0)
    last_trade = F.max(
        F.when(is_valid_trade, F.struct("trade_date", "txn_seq", "price_eur"))
    )
    holdings = open_positions(ledger, last_trade["price_eur"].alias("trade_price"))
    price = F.coalesce("price_eur", "trade_price")
    source = (
        F.when(F.col("price_eur").isNotNull(), "market")
        .when(F.col("trade_price").isNotNull(), "trade")
        .otherwise("none")
    )
    return lookup(holdings, latest_prices(market), "asset_id", "left").select(
        *HOLDING,
        F.col("total_quantity").alias("quantity"),
        price.alias("price_eur"),
        source.alias("price_source"),
        (F.col("total_quantity").cast("double") * price).alias("value_eur"),
    )


def select_valued_holdings(values: DataFrame) -> DataFrame:
    """Select the key columns and ``value_eur`` of holdings with a non-null value."""
    return values.filter(F.col("value_eur").isNotNull()).select(*HOLDING, "value_eur")


def compute_owner_totals(values: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``total_eur`` and any additional aggregates per owner."""
    total = stable_sum(F.col("value_eur")).alias("total_eur")
    return values.groupBy("owner_id").agg(total, *extra_aggs)


def with_weights(allocations: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``weight``: each row's ``value_eur`` as a fraction of its owner's total in ``values``."""
    joined = lookup(allocations, compute_owner_totals(values), "owner_id")
    return joined.withColumn("weight", F.try_divide("value_eur", "total_eur")).drop(
        "total_eur"
    )


def compute_allocation_breakdown(
    values: DataFrame, asset_classes: DataFrame
) -> DataFrame:
    """Aggregate valued holdings by owner, classification dimension and label."""
    allocations = (
        lookup(values, asset_classes, "asset_id", "left")
        .unpivot(["owner_id", "value_eur"], list(CLASS_COLUMNS), "dimension", "label")
        .groupBy("owner_id", "dimension", unknown_if_null("label").alias("label"))
        .agg(
            F.count("*").alias("holdings"),
            stable_sum(F.col("value_eur")).alias("value_eur"),
        )
    )
    return with_weights(allocations, values)


def with_instrument_kind(holdings: DataFrame, asset_classes: DataFrame) -> DataFrame:
    """Add ``kind``: the index of the asset's instrument type in ``INSTRUMENT_KINDS``."""
    instrument_names = F.array(*(F.lit(name.upper()) for name in NAMED_INSTRUMENTS))
    position = F.nullif(
        F.array_position(instrument_names, F.col("instrument")), F.lit(0)
    )
    kinds = asset_classes.select("asset_id", (position - 1).cast("int").alias("kind"))
    return lookup(holdings, kinds, "asset_id", "left").fillna(
        {"kind": len(NAMED_INSTRUMENTS)}
    )


def _pivot_by_kind(value_column: str) -> dict[str, Column]:
    return {
        name: F.when(F.col("kind") == kind, F.col(value_column))
        for kind, name in enumerate(INSTRUMENT_KINDS)
    }


def compute_instrument_weights(
    values: DataFrame, asset_classes: DataFrame
) -> DataFrame:
    """Compute ``<kind>_weight`` per owner: the fraction of value held in each instrument type."""
    sums = (
        stable_sum(value).alias(name)
        for name, value in _pivot_by_kind("value_eur").items()
    )
    weights = (
        zero_if_null(F.try_divide(name, "total_eur")).alias(f"{name}_weight")
        for name in INSTRUMENT_KINDS
    )
    return compute_owner_totals(
        with_instrument_kind(values, asset_classes), *sums
    ).select("owner_id", *weights)


def compute_daily_instrument_mix(book: Book, asset_classes: DataFrame) -> DataFrame:
    """Compute ``<kind>_eur`` for each instrument type, and the total, per owner and report day."""
    classified = replace(
        book, holdings=with_instrument_kind(book.holdings, asset_classes)
    )
    sums = [
        (F.sum(cents) / 100.0).alias(f"{name}_eur")
        for name, cents in _pivot_by_kind("cents").items()
    ]

    def aggregate_daily_mix(sub_book: Book) -> DataFrame:
        return (
            holding_days(sub_book)
            .withColumn("cents", to_cents(F.col("exact_value")))
            .groupBy(*PORTFOLIO, "report_date")
            .agg(*sums, day_total())
        )

    return classified.per_portfolio(aggregate_daily_mix).drop("start_date")


def compute_custody_rollup(values: DataFrame, custody: DataFrame) -> DataFrame:
    """Roll up value, owner count and holding count by account, by bank and overall.

    A holding in several custody accounts is split equally among them. Distinct counts are aggregated
    in stages (holding, owner, custody location), so the grand total is never a single skewed group.
    """
    allocations = values.join(custody, HOLDING, "left").select(
        *HOLDING,
        unknown_if_null("bank").alias("bank"),
        unknown_if_null("account").alias("account"),
        (F.col("value_eur") / F.coalesce("places", F.lit(1))).alias("value_eur"),
    )
    grain = F.array(F.lit("account"), F.lit("bank"), F.lit("all"))[
        (F.grouping("bank") + F.grouping("account")).cast("int")
    ]
    grouping_sets = [[*HOLDING, "bank", "account"], [*HOLDING, "bank"], HOLDING]
    rollup_keys = ["grain", "bank", "account"]
    value_sum = stable_sum(F.col("value_eur")).alias("value_eur")
    return (
        allocations.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(grain.alias("grain"), value_sum)
        .groupBy(*rollup_keys, "owner_id")
        .agg(F.count("*").alias("holdings"), value_sum)
        .groupBy(*rollup_keys)
        .agg(
            F.count("*").alias("owners"), F.sum("holdings").alias("holdings"), value_sum
        )
        .fillna("*", ["bank", "account"])
    )


def _collect_top_holdings(values: DataFrame, count: int) -> DataFrame:
    """Collect each owner's top ``count`` holdings by value into the sorted array ``largest``."""
    value_window = Window.partitionBy("owner_id").orderBy(
        F.desc("value_eur"), "asset_id"
    )
    return (
        top_rows(values, value_window, count)
        .groupBy("owner_id")
        .agg(collect_sorted("place", "asset_id", "value_eur").alias("largest"))
    )


def compute_concentration(values: DataFrame) -> DataFrame:
    """Compute each owner's top-holding weight, top-five weight and effective number of holdings."""
    value = F.col("value_eur")
    total = F.col("total_eur")
    sum_of_squares = F.sum(value * value).alias("squares")
    totals = compute_owner_totals(
        values, F.count("*").alias("holdings"), sum_of_squares
    )
    top_holding = F.col("largest")[0]
    effective_count = F.try_divide(total * total, "squares")
    return totals.join(_collect_top_holdings(values, 5), "owner_id").select(
        "owner_id",
        "holdings",
        "total_eur",
        top_holding["asset_id"].alias("top_asset_id"),
        F.try_divide(top_holding["value_eur"], total).alias("top_weight"),
        F.try_divide(array_sum(F.col("largest.value_eur")), total).alias("top5_weight"),
        F.least(
            F.greatest(effective_count, F.lit(1.0)), F.col("holdings").cast("double")
        ).alias("effective_holdings"),
    )


def compute_capped_rebalance(values: DataFrame, cap: float) -> DataFrame:
    """Compute target weights of at most ``cap``, or equal weights if there are too few holdings.

    Fewer than ``1 / cap`` holdings can be capped. If the k largest are, the rest are scaled to sum
    to ``1 - k * cap``, and the correct k maximises the scale factor. This needs only the top
    holdings and the sum of the rest, avoiding a full portfolio sort or iteration.
    """
    if not 0 < cap <= 1:
        raise ValueError(f"the cap must be above 0 and at most 1: {cap}")
    value = F.col("value_eur")
    top_holdings = _collect_top_holdings(values, int(1 / cap) + 1)
    is_small = ~F.array_contains("largest.asset_id", F.col("asset_id"))
    owner_totals = compute_owner_totals(
        lookup(values, top_holdings, "owner_id"),
        F.count("*").alias("holdings"),
        zero_if_null(stable_sum(F.when(is_small, value))).alias("small_eur"),
    ).join(top_holdings, "owner_id")

    def compute_scale(_: Column, num_capped: Column) -> Column:
        uncapped = F.slice("largest.value_eur", num_capped + 1, F.size("largest"))
        return F.try_divide(
            1.0 - num_capped * cap, array_sum(uncapped) + F.col("small_eur")
        )

    scale = F.array_max(F.transform("largest", compute_scale))
    scales = owner_totals.select(
        "owner_id", "holdings", "total_eur", scale.alias("scale")
    )
    equal_weight = 1.0 / F.col("holdings")
    target = F.when(equal_weight >= cap, equal_weight).otherwise(
        F.least(F.lit(cap), F.col("scale") * value)
    )
    return lookup(values, scales, "owner_id").select(
        *HOLDING,
        F.try_divide(value, "total_eur").alias("weight"),
        target.alias("target_weight"),
        (target * F.col("total_eur")).alias("target_eur"),
    )
