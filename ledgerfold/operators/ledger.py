"""Owner statements and summary aggregations over the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.dates import month_start
from ledgerfold.functions.numbers import (
    ONE_CENT,
    zero_if_null,
    positive_or_null,
    stable_sum,
)
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.positions import HOLDING_DAY, trade_date_window, with_values
from ledgerfold.operators.running import (
    SUM,
    aggregate_preceding_entries,
    cumulative_window,
    top_rows,
)
from ledgerfold.sources.schemas import HOLDING, TRADE_COLUMNS

# 2^14 HyperLogLog registers give a 0.8% standard error; accuracy 1,000 gives a 0.1% rank error.
SKETCH_BITS = 14
PERCENTILE_ACCURACY = 1_000
SIZE_PERCENTILES = (50, 90, 99)

MAX_FLAT_FEE_EUR = 25.0
MAX_FEE_SHARE = 0.03

_NULL_DATE_SORT_KEY = 2**31


def build_owner_statements(ledger: DataFrame) -> DataFrame:
    """Assign each owner's rows a ``line_no``, ordered by date (nulls last) and entry number."""
    day_no = F.coalesce(
        F.unix_date("trade_date").cast("long"), F.lit(_NULL_DATE_SORT_KEY)
    )
    entries = with_values(ledger, "owner_id").withColumns(
        {"day_no": day_no, "lines": F.lit(1)}
    )
    return aggregate_preceding_entries(
        entries, ["owner_id"], "day_no", SUM, "lines", "lines_before"
    ).select(
        (zero_if_null("lines_before") + 1).alias("line_no"), "txn_seq", *TRADE_COLUMNS
    )


def get_latest_trades(ledger: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` trades for each owner, ranking null dates last."""
    recency_window = Window.partitionBy("owner_id").orderBy(
        F.desc_nulls_last("trade_date"), F.desc("txn_seq")
    )
    return top_rows(
        with_values(ledger, "owner_id"), recency_window, limit, "recency"
    ).select(
        "owner_id", "recency", "txn_seq", "asset_id", "trade_date", "quantity", "amount"
    )


def profile_ledger(ledger: DataFrame, quotable_assets: DataFrame) -> DataFrame:
    """Compute each owner's trade count, date range and active asset count in a single scan."""
    holdings = (
        with_values(ledger, "owner_id")
        .groupBy(*HOLDING)
        .agg(
            F.count("*").alias("trades"),
            F.min("trade_date").alias("first_trade_date"),
            F.max("trade_date").alias("last_trade_date"),
            F.sum("quantity").alias("total_quantity"),
        )
    )
    is_active = (F.col("total_quantity") > 0) & F.col("ticker").isNotNull()
    return (
        lookup(holdings, quotable_assets, "asset_id", "left")
        .groupBy("owner_id")
        .agg(
            F.sum("trades").alias("trades"),
            F.min("first_trade_date").alias("first_trade_date"),
            F.max("last_trade_date").alias("last_trade_date"),
            F.count_if(is_active).alias("active_count"),
        )
    )


def summarize_transactions(ledger: DataFrame) -> DataFrame:
    """Compute the transaction count and net amount per asset; null assets form their own group."""
    return ledger.groupBy("asset_id").agg(
        F.count("*").alias("transaction_count"),
        stable_sum(F.col("amount")).alias("total_amount"),
    )


def cash_flow_aggregates() -> list[Column]:
    """Return aggregates for ``trades``, ``paid_eur`` (amount > 0) and ``received_eur`` (< 0)."""
    amount = F.col("amount")
    return [
        F.count("*").alias("trades"),
        zero_if_null(stable_sum(positive_or_null(amount))).alias("paid_eur"),
        zero_if_null(stable_sum(positive_or_null(-amount))).alias("received_eur"),
    ]


def compute_monthly_cash_flows(ledger: DataFrame) -> DataFrame:
    """Compute each owner's monthly cash flows and running net total, filling in inactive months."""
    month_window = Window.partitionBy("owner_id").orderBy("active_month")
    net_invested = F.sum(F.col("paid_eur") - F.col("received_eur")).over(
        cumulative_window(month_window)
    )
    gap_end = F.coalesce(
        F.add_months(F.lead("active_month").over(month_window), -1), "active_month"
    )
    months = F.sequence("active_month", "last_idle", F.expr("INTERVAL 1 MONTH"))
    is_active = F.col("trade_month") == F.col("active_month")
    return (
        with_values(ledger, "owner_id", "trade_date", "amount")
        .groupBy("owner_id", month_start("trade_date").alias("active_month"))
        .agg(*cash_flow_aggregates())
        .withColumns({"net_invested_eur": net_invested, "last_idle": gap_end})
        .withColumn("trade_month", F.explode(months))
        .select(
            "owner_id",
            "trade_month",
            *(
                F.when(is_active, F.col(name)).otherwise(0).alias(name)
                for name in ("trades", "paid_eur", "received_eur")
            ),
            "net_invested_eur",
        )
    )


def estimate_trading_fees(ledger: DataFrame) -> DataFrame:
    """Estimate fees (amount minus quantity times price) and turnover per owner and year.

    A difference outside the plausible fee range suggests a data entry error. Such rows are counted
    separately and excluded from the sums.
    """
    gross = F.col("quantity").cast("double") * F.col("price_eur")
    fee = F.col("amount") - gross
    notional = F.abs(gross)
    # Prices are entered to the cent, so allow a rounding error of half a cent per unit.
    tolerance = ONE_CENT * (1 + F.abs("quantity").cast("double") / 2)
    is_fee = F.col("is_fee")
    return (
        with_values(ledger, "owner_id", "trade_date", "amount")
        .filter(gross != 0)
        .withColumn(
            "is_fee",
            fee.between(
                -tolerance, tolerance + MAX_FLAT_FEE_EUR + MAX_FEE_SHARE * notional
            ),
        )
        .groupBy("owner_id", F.year("trade_date").alias("trade_year"))
        .agg(
            F.count_if(is_fee).alias("trades"),
            F.count_if(~is_fee).alias("unexplained_trades"),
            zero_if_null(stable_sum(F.when(is_fee, notional))).alias("turnover_eur"),
            zero_if_null(stable_sum(F.when(is_fee, fee))).alias("fees_eur"),
        )
        .withColumn("fee_share", F.try_divide("fees_eur", "turnover_eur"))
    )


def find_holding_periods(closing_positions: DataFrame) -> DataFrame:
    """Find each holding's continuous periods with a positive end-of-day position."""
    is_held = F.col("held")
    was_held = F.col("was_held")
    return (
        closing_positions.withColumn("held", F.col("closing_quantity") > 0)
        .withColumn("was_held", F.lag(is_held, 1, False).over(trade_date_window()))
        .filter(is_held | was_held)
        .withColumn(
            "opened_on",
            F.max(F.when(~was_held, F.col("trade_date"))).over(
                cumulative_window(trade_date_window())
            ),
        )
        .groupBy(*HOLDING, "opened_on")
        .agg(
            F.max(F.when(~is_held, F.col("trade_date"))).alias("closed_on"),
            F.max("closing_quantity").alias("peak_quantity"),
            F.sum("trades").alias("trades"),
        )
        .select(
            *HOLDING,
            "opened_on",
            "closed_on",
            F.datediff("closed_on", "opened_on").alias("days_held"),
            "peak_quantity",
            "trades",
        )
    )


def approx_trading_owners(ledger: DataFrame) -> DataFrame:
    """Estimate distinct owners per asset by month, year and overall from monthly HLL sketches."""
    sketch = F.hll_sketch_agg("owner_id", SKETCH_BITS).alias("sketch")
    periods = [
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy"),
        F.lit("all"),
    ]
    return (
        with_values(ledger, *HOLDING_DAY)
        .groupBy("asset_id", month_start("trade_date").alias("month"))
        .agg(F.count("*").alias("trades"), sketch)
        .withColumn("period", F.explode(F.array(*periods)))
        .groupBy("asset_id", "period")
        .agg(
            F.sum("trades").alias("trades"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("owners"),
        )
    )


def approx_trade_sizes(ledger: DataFrame) -> DataFrame:
    """Compute sketch-based percentiles and the maximum of the absolute amount for each asset."""
    quantiles = [percentile / 100 for percentile in SIZE_PERCENTILES]
    sizes = F.percentile_approx("size", quantiles, PERCENTILE_ACCURACY)
    return (
        with_values(ledger, "asset_id")
        .select("asset_id", F.abs("amount").alias("size"))
        .filter(F.col("size") > 0)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("trades"),
            *(
                sizes[index].alias(f"p{rank}_eur")
                for index, rank in enumerate(SIZE_PERCENTILES)
            ),
            F.max("size").alias("max_eur"),
        )
    )
