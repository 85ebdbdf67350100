"""Incremental load jobs for stored tables. Reuse a ``store_dir`` to update an existing table."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators import upkeep, valuation
from ledgerfold.operators.calendar import get_calendar_days
from ledgerfold.operators.joins import lookup
from ledgerfold.plans import inputs
from ledgerfold.settings import START_DATE, PricingRules, as_date
from ledgerfold.sources.stored import StoredTable
from ledgerfold.sources.tables import Tables
from ledgerfold.workspace import output_folder

PUBLISHED_ON = date(2025, 10, 1)


def _batch_end_times(df: DataFrame, arrival_col: str, batches: int) -> list[int]:
    """Split the arrival time range into equal intervals; return end times in epoch microseconds."""
    if batches < 1:
        raise ValueError(f"at least one batch is needed: {batches}")
    min_ts, max_ts = df.agg(
        *(F.unix_micros(agg(arrival_col)) for agg in (F.min, F.max))
    ).first()
    if min_ts is None:
        return []
    return sorted(
        {min_ts + (max_ts - min_ts) * i // batches for i in range(1, batches + 1)}
    )


def _load_downloads(
    store: StoredTable, downloads: DataFrame, batches: int
) -> DataFrame:
    for batch_end in _batch_end_times(downloads, "fetched_at", batches):
        in_batch = F.col("fetched_at") <= F.timestamp_micros(F.lit(batch_end))
        upkeep.upsert_downloads(store, downloads.filter(in_batch))
        downloads = downloads.filter(~in_batch)
    return store.read()


def load_price_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert downloads, including duplicate, late and revised ones, and return the current bars."""
    store = upkeep.bar_store(spark, output_folder(spark, store_dir, "current-bars"))
    return _load_downloads(store, Tables(spark, data_dir).bars, batches)


def load_fx_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert downloads and return the current FX rates, flagging dates on the report calendar."""
    store = upkeep.rate_store(spark, output_folder(spark, store_dir, "current-rates"))
    rates = _load_downloads(store, Tables(spark, data_dir).rates, batches)
    report_days = get_calendar_days(rates).withColumn("on_calendar", F.lit(True))
    flagged_rates = lookup(rates, report_days, "quote_date", "left").fillna(
        {"on_calendar": False}
    )
    return flagged_rates.select(*rates.columns, "on_calendar")


def incremental_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Apply new and backdated bookings to the stored end-of-day positions and return the result.

    Each batch is committed separately, so an interrupted run can resume. Rows may arrive out of
    ``booked_at`` order. If the ledger is a copy in which existing entries have new booking
    timestamps, processed rows cannot be distinguished from new ones, so positions are rebuilt.
    """
    store = upkeep.PositionStore(spark, output_folder(spark, store_dir, "positions"))
    ledger = Tables(spark, data_dir).ledger
    is_incremental = store.positions.version() is not None
    if store.is_restamped(ledger):
        logging.getLogger(__name__).warning(
            "the ledger was stamped anew; rebuilding the positions"
        )
        store.rebuild(ledger)
    for batch_end in _batch_end_times(store.unapplied(ledger), "booked_at", batches):
        store.apply(ledger, batch_end)
    if is_incremental:
        store.apply_overtaken(ledger)
    return store.positions.read()


def valuation_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    published_on: date | str = PUBLISHED_ON,
    store_dir: str | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Refresh the stored daily totals and return published totals restated by late-arriving data.

    An empty store is first seeded with the totals known at 00:00 UTC on ``published_on``. Totals
    from that date onwards are also stored, but count as new data rather than restatements.
    """
    publication_date = as_date(published_on)
    store = upkeep.total_store(spark, output_folder(spark, store_dir, "daily-totals"))

    def compute_totals(known_before: datetime | None) -> DataFrame:
        tables = Tables(spark, data_dir, known_before=known_before, rules=rules)
        return valuation.daily_totals(inputs.book(tables, start_date))

    if store.version() is None:
        store.replace(
            0, compute_totals(datetime.combine(publication_date, time.min, UTC))
        )
    changes = upkeep.refresh_totals(store, compute_totals(None))
    return upkeep.material_changes(
        changes.filter(F.col("report_date") < publication_date)
    )
