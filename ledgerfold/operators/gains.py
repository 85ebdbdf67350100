"""Cost basis and gain calculations that depend on the exact order of a holding's trades.

The standard algorithms process a holding row by row. Here they are expressed as running sums and
products, so that a heavily traded holding can be distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import (
    QUANTITY_TYPE,
    add_units,
    zero_if_null,
    subtract_units,
)
from ledgerfold.functions.series import search_sorted_right
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.positions import HOLDING_DAY, complete_trades, with_positions
from ledgerfold.operators.running import (
    IS_SLICED,
    PRODUCT,
    SLICE,
    earlier,
    aggregate_preceding_entries,
    slice_columns,
    cumulative_window,
    with_slices,
)
from ledgerfold.sources.schemas import HOLDING
from ledgerfold.workspace import materialize

TRADES_PER_CHUNK = 50_000
# Chunks exceed TRADES_PER_CHUNK if a holding would otherwise need more boundaries than this.
MAX_BOUNDARIES = 1_024

_HOLDING_SLICE = [*HOLDING, *SLICE]
_ENTRY_ORDER = ["trade_date", "txn_seq"]


def _select_priced_trades(ledger: DataFrame) -> DataFrame:
    return complete_trades(ledger).select(
        "txn_seq", *HOLDING_DAY, "quantity", "price_eur"
    )


def split_adjusted_trades(ledger: DataFrame) -> DataFrame:
    """Restate trades in current units using the product of their holding's later split ratios.

    A split is a zero-price row with a positive position before and after it. Only holdings with a
    zero-price row need their trades sorted; the others pass through unadjusted.
    """
    trades = _select_priced_trades(ledger)
    split_candidates = (
        trades.filter(F.col("price_eur") == 0).select(*HOLDING).distinct()
    )
    before = F.col("position_before")
    after = F.col("position_after")
    is_split = (F.col("price_eur") == 0) & (before > 0) & (after > 0)
    trades_with_ratios = materialize(
        with_positions(lookup(trades, split_candidates, HOLDING, "left_semi"))
        .withColumn(
            "ratio", F.when(is_split, after.cast("double") / before.cast("double"))
        )
        .drop("position_before", "position_after", *SLICE)
    )
    adjusted = aggregate_preceding_entries(
        trades_with_ratios,
        HOLDING,
        "trade_date",
        PRODUCT,
        "ratio",
        "split_factor",
        descending=True,
    ).filter(F.col("ratio").isNull())

    unadjusted = lookup(trades, split_candidates, HOLDING, "left_anti")
    factor = F.coalesce("split_factor", F.lit(1.0))
    return adjusted.unionByName(unadjusted, allowMissingColumns=True).select(
        "txn_seq",
        *HOLDING_DAY,
        factor.alias("split_factor"),
        (F.col("quantity").cast("double") * factor).alias("adjusted_quantity"),
        F.try_divide("price_eur", factor).alias("adjusted_price_eur"),
    )


def _compute_opening_balances(trades: DataFrame, trades_per_stretch: int) -> DataFrame:
    """Compute each slice's opening balances and its holding's chunk boundaries (``cuts``).

    At regular trade-count intervals, the cumulative units bought and consumed each become a
    boundary. This keeps each chunk to about that many trades, however skewed the quantities are.
    """
    holding_window = Window.partitionBy(*HOLDING).orderBy(*SLICE)
    full_window = holding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunk_size = F.greatest(
        F.lit(trades_per_stretch),
        F.ceil(F.sum("trades").over(full_window) / MAX_BOUNDARIES),
    )
    opening_position = F.col("position_in")
    bought = F.col("bought_in")
    min_position = F.min(add_units(opening_position, F.col("dip"))).over(
        earlier(holding_window)
    )
    consumed = subtract_units(
        bought, subtract_units(opening_position, F.col("lowest_in"))
    )
    boundaries = F.collect_list(
        F.when(F.col("is_mark"), F.array(bought, consumed).cast("array<double>"))
    )
    return (
        trades.groupBy(*_HOLDING_SLICE)
        .agg(
            F.count("*").alias("trades"),
            F.sum("purchase").alias("purchase"),
            F.sum("quantity").alias("quantity"),
            F.min("position").alias("dip"),
        )
        .withColumns(
            {
                "bought_in": zero_if_null(
                    F.sum("purchase").over(earlier(holding_window))
                ),
                "position_in": zero_if_null(
                    F.sum("quantity").over(earlier(holding_window))
                ),
                "is_mark": F.sum("trades").over(cumulative_window(holding_window))
                % chunk_size
                < F.col("trades"),
            }
        )
        .withColumn("lowest_in", F.least(min_position, F.lit(0)))
        .withColumn("cuts", F.sort_array(F.flatten(boundaries.over(full_window))))
        .select(*_HOLDING_SLICE, "bought_in", "position_in", "lowest_in", "cuts")
    )


def _with_opening_balances(trades: DataFrame, trades_per_stretch: int) -> DataFrame:
    """Join :func:`_compute_opening_balances`. Single-slice holdings get zeros and empty ``cuts``."""
    defaults = dict.fromkeys(
        ("bought_in", "position_in", "lowest_in"), F.lit(0).cast(QUANTITY_TYPE)
    )
    defaults["cuts"] = F.array().cast("array<double>")
    if not slice_columns(trades):
        return trades.withColumns(defaults)
    opening_balances = _compute_opening_balances(
        trades.filter(IS_SLICED), trades_per_stretch
    )
    joined = trades.join(opening_balances, _HOLDING_SLICE, "left")
    return joined.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def _assign_fifo_unit_ranges(trades: DataFrame, trades_per_stretch: int) -> DataFrame:
    """Number a holding's units in purchase order and assign each trade the range ``start..end``.

    A purchase covers the units it adds. A sale covers the oldest units in inventory. Inventory is
    the running position plus any unmatched short sales, which total the furthest the position has
    fallen below zero.
    """
    quantity = F.col("quantity")
    inventory = F.col("stock")
    sliced = with_slices(trades, HOLDING, "trade_date", trades_per_stretch)
    slice_window = Window.partitionBy(*HOLDING, *slice_columns(sliced)).orderBy(
        *_ENTRY_ORDER
    )
    running_totals = (
        sliced.withColumn("purchase", F.when(quantity > 0, quantity).otherwise(0))
        .withColumns(
            {
                "bought": F.sum("purchase").over(cumulative_window(slice_window)),
                "position": F.sum(quantity).over(cumulative_window(slice_window)),
            }
        )
        .withColumn("lowest", F.min("position").over(earlier(slice_window)))
    )
    opening_position = F.col("position_in")
    is_sale = quantity < 0
    bought = add_units(F.col("bought_in"), F.col("bought"))
    position_before = subtract_units(
        add_units(opening_position, F.col("position")), quantity
    )
    min_position = F.least("lowest_in", add_units(opening_position, F.col("lowest")))
    return (
        _with_opening_balances(running_totals, trades_per_stretch)
        .withColumn("stock", subtract_units(position_before, min_position))
        .withColumn(
            "start",
            subtract_units(bought, F.when(is_sale, inventory).otherwise(quantity)),
        )
        .withColumn(
            "units",
            F.when(is_sale, F.least(inventory, F.abs(quantity))).otherwise(quantity),
        )
        .withColumn("end", add_units(F.col("start"), F.col("units")))
        .select(*trades.columns, "start", "units", "end", "cuts")
    )


def fifo_realized_gains(
    ledger: DataFrame, trades_per_stretch: int = TRADES_PER_CHUNK
) -> DataFrame:
    """Compute the cost, proceeds and gain of every sale using FIFO lot matching.

    A sale matches the purchases whose unit ranges overlap its own. A holding's units are
    partitioned into chunks. Within a chunk, sorting purchase and sale ranges by their start finds
    each overlap exactly once: at the start of the later range.
    """
    is_sale = F.col("quantity") < 0
    units = F.col("units")
    overlap = F.col("overlap")

    def get_chunk_id(unit_column: str) -> Column:
        # A fully unmatched sale needs no purchases, so it gets its own negative chunk id.
        unmatched_chunk_id = F.bitwise_not(F.shiftrightunsigned("txn_seq", 1))
        chunk_id = search_sorted_right(F.col("cuts"), F.col(unit_column).cast("double"))
        return F.when(units > 0, chunk_id).otherwise(unmatched_chunk_id)

    chunk_window = cumulative_window(
        Window.partitionBy(*HOLDING, "stretch").orderBy("start", is_sale)
    )
    sale = F.struct("txn_seq", "trade_date", "quantity", "price_eur", "units", "end")
    overlap_units = subtract_units(F.least("sale.end", "lot.end"), F.col("start"))
    cost = F.when(overlap > 0, overlap * F.col("lot.price_eur")).otherwise(0.0)
    overlaps = (
        _assign_fifo_unit_ranges(
            _select_priced_trades(ledger).filter("quantity != 0"), trades_per_stretch
        )
        .withColumns({"home": get_chunk_id("start"), "last": get_chunk_id("end")})
        .withColumn("stretch", F.explode(F.sequence("home", "last")))
        .withColumns(
            {
                "sale": F.last(F.when(is_sale, sale), True).over(chunk_window),
                "lot": F.last(
                    F.when(~is_sale, F.struct("price_eur", "end")), True
                ).over(chunk_window),
            }
        )
        .withColumn("overlap", overlap_units.cast("double"))
        .filter("stretch = home AND sale IS NOT NULL")
        .filter(is_sale | (overlap > 0))
        .select(*HOLDING, "sale.*", cost.alias("cost"))
    )

    proceeds = units.cast("double") * F.col("price_eur") + 0.0
    return (
        overlaps.groupBy("txn_seq", *HOLDING_DAY, "quantity", "price_eur", "units")
        .agg(F.when(F.count("cost") == F.count("*"), F.sum("cost")).alias("cost_eur"))
        .select(
            "txn_seq",
            *HOLDING_DAY,
            units.cast(QUANTITY_TYPE).alias("matched_quantity"),
            subtract_units(F.abs("quantity"), units).alias("unmatched_quantity"),
            "cost_eur",
            proceeds.alias("proceeds_eur"),
            (proceeds - F.col("cost_eur")).alias("gain_eur"),
        )
    )


def _compose_average_updates(
    updates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compose each group's moving-average updates into a single update of the same form.

    An update maps an average to ``kept * average + added``. If ``resets`` is set, the previous
    average is discarded first. If there is no previous average, ``first_price`` is used instead.
    """
    following_window = earlier(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    )
    return (
        updates.withColumns(
            {
                "forgotten": F.coalesce(
                    F.max("resets").over(following_window), F.lit(False)
                ),
                "surviving": F.coalesce(
                    F.product("kept").over(following_window), F.lit(1.0)
                ),
                "age": F.when(
                    F.col("first_price").isNotNull(),
                    F.count("*").over(following_window),
                ),
            }
        )
        .filter(~F.col("forgotten"))
        .groupBy(*keys)
        .agg(
            F.max("resets").alias("resets"),
            F.max_by("first_price", "age").alias("first_price"),
            F.product("kept").alias("kept"),
            F.sum(F.col("added") * F.col("surviving")).alias("added"),
        )
    )


def average_costs(ledger: DataFrame) -> DataFrame:
    """Return each holding's final moving-average purchase price, or null if it has none.

    Only priced purchases update the average, and it resets when the position drops to zero or below.
    """
    after = F.col("position_after")
    price = F.col("price_eur")
    updates_average = (F.col("quantity") > 0) & price.isNotNull() & (after > 0)
    held_units = F.greatest("position_before", F.lit(0)).cast("double")
    new_units = F.least("quantity", after).cast("double")
    updates = with_positions(_select_priced_trades(ledger)).withColumns(
        {
            "resets": after <= 0,
            "first_price": F.when(updates_average, price),
            "kept": F.when(
                updates_average, held_units / after.cast("double")
            ).otherwise(1.0),
            "added": F.when(
                updates_average, new_units / after.cast("double") * price
            ).otherwise(0.0),
        }
    )
    slice_keys = slice_columns(updates)
    composed = _compose_average_updates(updates, [*HOLDING, *slice_keys], _ENTRY_ORDER)
    if slice_keys:
        composed = _compose_average_updates(composed, HOLDING, slice_keys)
    average = F.col("kept") * F.col("first_price") + F.col("added")
    return composed.select(*HOLDING, average.alias("average_cost_eur"))


def compute_cost_basis(values: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return open holdings with their current value, average cost basis and unrealized gain."""
    cost = F.col("quantity").cast("double") * F.col("average_cost_eur")
    return values.join(average_costs(ledger), HOLDING, "left").select(
        *HOLDING,
        "quantity",
        "value_eur",
        "average_cost_eur",
        cost.alias("cost_eur"),
        (F.col("value_eur") - cost).alias("unrealized_gain_eur"),
    )
