"""Alerts on the stream of bookings. Batches must arrive in ``booked_at`` order.

Each job commits a batch's alerts before updating the state used to compute them. When a batch is
replayed after a restart, either its alerts are already committed or that state is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.dates import SECONDS_PER_HOUR, seconds_between, time_bucket
from ledgerfold.functions.numbers import add_units, zero_if_null
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.positions import with_values
from ledgerfold.operators.quality import with_original_entry
from ledgerfold.operators.running import (
    GREATEST,
    UNIT_SUM,
    aggregate_preceding,
    with_entry_block,
)
from ledgerfold.operators.upkeep import add_to_balances, balance_store
from ledgerfold.sources.schemas import HOLDING, SCHEMAS, TRADE_COLUMNS
from ledgerfold.sources.stored import StoredTable
from ledgerfold.streaming.runner import Pace, read_stream, run_stream
from ledgerfold.workspace import materialize, output_folder

_WITHIN_HOUR_ORDER = (("booked_at", "entry_block"), ("txn_seq",))


def _with_booking_order(df: DataFrame) -> DataFrame:
    return with_entry_block(df).withColumn(
        "hour", time_bucket("booked_at", SECONDS_PER_HOUR)
    )


def duplicate_bookings(trades: DataFrame, within_seconds: int) -> DataFrame:
    """Return rows booked within ``within_seconds`` of the last row with the same trade values."""
    bookings = with_original_entry(trades).select(
        "original_seq", "txn_seq", *HOLDING, "booked_at"
    )
    duplicates = materialize(with_values(bookings, "original_seq"))
    ordered = _with_booking_order(duplicates).withColumn(
        "booking", F.struct("booked_at", "txn_seq")
    )
    order_by = (("hour",), *_WITHIN_HOUR_ORDER)
    return (
        aggregate_preceding(
            ordered, ["original_seq"], order_by, GREATEST, "booking", "previous"
        )
        .select(
            "txn_seq",
            *HOLDING,
            F.col("previous.txn_seq").alias("previous_txn_seq"),
            seconds_between("previous.booked_at", "booked_at").alias("gap_seconds"),
        )
        .filter(F.col("gap_seconds") <= within_seconds)
    )


def stream_double_bookings(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: int = 600,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Alert on duplicate trades booked within ``within_seconds`` and return all alerts.

    State between batches holds only the latest booking of each trade from the last
    ``within_seconds`` (ten minutes by default).
    """
    folder = output_folder(spark, store_dir, "stream-double-bookings")
    alerts = StoredTable(
        spark,
        f"{folder}/alerts",
        "txn_seq bigint, owner_id bigint, asset_id bigint, previous_txn_seq bigint,"
        " gap_seconds double",
    )
    recent_bookings = StoredTable(
        spark, f"{folder}/recent", SCHEMAS["asset_transactions"].toDDL()
    )

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        trades = batch_df.unionByName(recent_bookings.read())
        alerts.write(version, duplicate_bookings(trades, within_seconds))
        age_seconds = seconds_between(
            "booked_at", trades.agg(F.max("booked_at")).scalar()
        )
        latest_bookings = (
            trades.filter(age_seconds <= within_seconds)
            .groupBy(*TRADE_COLUMNS)
            .agg(F.max(F.struct("booked_at", "txn_seq")).alias("last"))
        )
        recent_bookings.replace(
            version, latest_bookings.select(*TRADE_COLUMNS, "last.*")
        )

    run_stream(
        read_stream(spark, data_dir, "asset_transactions", pace),
        folder,
        apply_batch,
        pace,
    )
    return alerts.read()


def oversold_bookings(trades: DataFrame, balances: DataFrame) -> DataFrame:
    """Return trades that turn a non-negative position negative, starting from ``balances``.

    Hourly aggregates identify the few hours in which a position could go negative, and only their
    rows are sorted. Hourly totals are accumulated within each day, so the per-holding window
    processes only one row per day.
    """
    bookings = _with_booking_order(trades)
    quantity = F.col("quantity")
    hour_key = [*HOLDING, "hour"]
    hourly_totals = materialize(
        bookings.groupBy(
            *hour_key, time_bucket("booked_at", 24 * SECONDS_PER_HOUR).alias("day")
        ).agg(
            F.sum(quantity).alias("net"),
            F.sum(F.when(quantity < 0, quantity)).alias("sold"),
        )
    )
    candidate_hours = (
        aggregate_preceding(
            hourly_totals, HOLDING, (("day",), ("hour",)), UNIT_SUM, "net", "moved"
        )
        .transform(lookup, balances, HOLDING, "left")
        .withColumn(
            "opening", add_units(zero_if_null("total_quantity"), zero_if_null("moved"))
        )
        .filter(add_units(F.col("opening"), F.col("sold")) < 0)
        .select(*hour_key, "opening")
    )
    candidates = materialize(lookup(bookings, candidate_hours, hour_key))
    return (
        aggregate_preceding(
            candidates, hour_key, _WITHIN_HOUR_ORDER, UNIT_SUM, "quantity", "moved"
        )
        .withColumn(
            "position_before", add_units(F.col("opening"), zero_if_null("moved"))
        )
        .withColumn("position_after", add_units(F.col("position_before"), quantity))
        .filter((F.col("position_before") >= 0) & (F.col("position_after") < 0))
        .select("txn_seq", *HOLDING, "position_before", "position_after")
    )


def stream_oversold_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Alert on bookings that take a position below zero and return all alerts."""
    folder = output_folder(spark, store_dir, "stream-oversold-alerts")
    balances = balance_store(spark, f"{folder}/balances")
    alerts = StoredTable(
        spark,
        f"{folder}/alerts",
        "txn_seq bigint, owner_id bigint, asset_id bigint, position_before decimal(38,8),"
        " position_after decimal(38,8)",
    )

    def apply_batch(trades: DataFrame, version: int) -> None:
        opening_balances = balances.read(among=trades.select(*HOLDING))
        alerts.write(version, oversold_bookings(trades, opening_balances))
        add_to_balances(balances, trades, version)

    ledger = read_stream(spark, data_dir, "asset_transactions", pace)
    position_changes = ledger.select("txn_seq", *HOLDING, "quantity", "booked_at")
    run_stream(
        with_values(position_changes, *HOLDING, "quantity"), folder, apply_batch, pace
    )
    return alerts.read()
