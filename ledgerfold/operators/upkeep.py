"""Incremental updates of stored quotes, balances, end-of-day positions and published totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.dates import SECONDS_PER_HOUR, time_bucket
from ledgerfold.functions.numbers import round_cents
from ledgerfold.operators.joins import lookup, portioned
from ledgerfold.operators.positions import (
    HOLDING_DAY,
    trade_date_window,
    closing_positions,
    complete_trades,
    daily_changes,
    net_positions,
    with_closing_quantity,
)
from ledgerfold.operators.quotes import BAR_KEY, RATE_KEY, latest_fetched
from ledgerfold.operators.running import cumulative_window
from ledgerfold.operators.valuation import MATERIAL_GAP_EUR
from ledgerfold.sources.schemas import HOLDING, SCHEMAS
from ledgerfold.sources.stored import StoredTable
from ledgerfold.workspace import materialize

_ENTRY_COLUMNS = ("txn_seq", "booked_at")


def bar_store(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that stores the latest price bar per ticker and day."""
    return StoredTable(
        spark, folder, SCHEMAS["price_bars"].toDDL(), BAR_KEY, "quote_date"
    )


def rate_store(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that stores the latest FX rate per currency pair and day."""
    return StoredTable(
        spark, folder, SCHEMAS["fx_rates"].toDDL(), RATE_KEY, "quote_date"
    )


def balance_store(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that stores each holding's net quantity, even if zero or negative."""
    schema = "owner_id bigint, asset_id bigint, total_quantity decimal(38,8)"
    return StoredTable(spark, folder, schema, HOLDING, "owner_id")


def total_store(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that stores the published total per owner and report date."""
    schema = "owner_id bigint, report_date date, total_eur double"
    return StoredTable(
        spark, folder, schema, ["owner_id", "report_date"], "report_date"
    )


def newer_downloads(store: StoredTable, downloads: DataFrame) -> DataFrame:
    """Return the latest download per key if the key is new or its stored row is older.

    Only the months that have quotes in the batch are read from the store.
    """
    latest = latest_fetched(downloads, store.key)
    if store.version() is None:
        return latest
    stored = store.read(among=downloads.select("quote_date"))
    stored_timestamps = stored.select(
        *store.key, F.col("fetched_at").alias("stored_at")
    )
    is_newer = F.coalesce(F.col("fetched_at") > F.col("stored_at"), F.lit(True))
    return (
        latest.join(stored_timestamps, list(store.key), "left")
        .filter(is_newer)
        .drop("stored_at")
    )


def upsert_downloads(store: StoredTable, downloads: DataFrame) -> None:
    """Upsert a batch of quotes idempotently. Batches may arrive in any order."""
    store.write(store.next_version(), newer_downloads(store, downloads))


def add_to_balances(balances: StoredTable, trades: DataFrame, version: int) -> None:
    """Add a batch's trade quantities to the balances of the affected holdings."""
    deltas = trades.select(*HOLDING, "quantity")
    stored = balances.read(among=deltas.select(*HOLDING))
    balances.write(version, net_positions(deltas.union(stored)))


def _count_entries_by_hour(ledger: DataFrame) -> DataFrame:
    """Count ledger ``entries`` per booking ``hour``."""
    hour = time_bucket("booked_at", SECONDS_PER_HOUR).alias("hour")
    return ledger.groupBy(hour).agg(F.count("*").alias("entries"))


def _merge_hourly_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        left.unionByName(right).groupBy("hour").agg(F.sum("entries").alias("entries"))
    )


class PositionStore:
    """End-of-day positions, with a checkpoint of how much of the ledger has been applied.

    The checkpoint lists the entries at the watermark (the latest applied booking time), because
    more may arrive with that timestamp, plus the entry with the lowest ``txn_seq``. Hourly counts
    of applied entries reveal late rows behind the watermark. Both are written ahead of each
    positions version and tagged with it, so a run that fails in between has applied nothing.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        positions_schema = (
            "owner_id bigint, asset_id bigint, trade_date date, trades bigint,"
            " net_quantity decimal(38,8), closing_quantity decimal(38,8)"
        )
        self.positions = StoredTable(
            spark, folder, positions_schema, HOLDING_DAY, "owner_id"
        )
        checkpoint_schema = "txn_seq bigint, booked_at timestamp, applied_in bigint"
        self._record = StoredTable(spark, f"{folder}/applied", checkpoint_schema)
        counts_schema = "hour bigint, entries bigint, applied_in bigint"
        self._tally = StoredTable(spark, f"{folder}/tally", counts_schema)

    def unapplied(self, ledger: DataFrame) -> DataFrame:
        """Return the ledger rows at or after the watermark that have not been applied yet."""
        if self.positions.version() is None:
            return ledger
        checkpoint_entries = self._entries()
        watermark_micros = checkpoint_entries.agg(
            F.unix_micros(F.max("booked_at"))
        ).first()[0]
        if watermark_micros is None:
            return ledger
        booked_at = F.col("booked_at")
        watermark = F.timestamp_micros(F.lit(watermark_micros))
        new_at_watermark = ledger.filter(booked_at == watermark).join(
            checkpoint_entries, "txn_seq", "left_anti"
        )
        return ledger.filter(booked_at > watermark).unionByName(new_at_watermark)

    def is_restamped(self, ledger: DataFrame) -> bool:
        """Return whether applied entries reappear in the ledger with a later booking time."""
        if self.positions.version() is None:
            return False
        return (
            not self.unapplied(ledger)
            .join(self._entries(), "txn_seq", "left_semi")
            .isEmpty()
        )

    def rebuild(self, ledger: DataFrame) -> None:
        """Overwrite the positions with a full recompute from the given ledger."""
        self.positions.replace(
            self._announce(ledger, _count_entries_by_hour(ledger)),
            closing_positions(ledger),
        )

    def apply(self, ledger: DataFrame, cutoff_micros: int) -> None:
        """Merge the unapplied rows booked at or before ``cutoff_micros``.

        Only the traded holdings are recomputed, and each is rewritten only from its earliest trade
        date in the batch.
        """
        is_within_cutoff = F.col("booked_at") <= F.timestamp_micros(
            F.lit(cutoff_micros)
        )
        pending = self.unapplied(ledger).filter(is_within_cutoff)
        batch = complete_trades(pending)
        stored = self.positions.read(among=batch.select(*HOLDING)).drop(
            "closing_quantity"
        )
        row_count = batch.count() + self.positions.stored_rows(
            among=batch.select(*HOLDING)
        )
        daily_positions = (
            daily_changes(batch)
            .withColumn("traded", F.lit(True))
            .unionByName(stored.withColumn("traded", F.lit(False)))
            .transform(portioned, row_count, *HOLDING)
            .groupBy(*HOLDING_DAY)
            .agg(
                F.sum("trades").alias("trades"),
                F.sum("net_quantity").alias("net_quantity"),
                F.max("traded").alias("traded"),
            )
            .transform(with_closing_quantity)
            .withColumn(
                "changed", F.max("traded").over(cumulative_window(trade_date_window()))
            )
        )
        applied = pending.select(*_ENTRY_COLUMNS).union(
            self._entries().select(*_ENTRY_COLUMNS)
        )
        version = self._announce(
            applied,
            _merge_hourly_counts(self._hours(), _count_entries_by_hour(pending)),
        )
        self.positions.write(version, daily_positions.filter("changed"))

    def apply_overtaken(self, ledger: DataFrame) -> None:
        """Apply late-arriving rows that were booked before the watermark.

        Call this when :meth:`unapplied` is empty. It reads only ``booked_at`` unless an hour has
        more entries than were applied. Holdings booked in those hours are then recomputed from the
        ledger, so a ledger that is missing applied entries raises ``ValueError``.
        """
        hourly_counts = materialize(_count_entries_by_hour(ledger))
        count_diffs = _merge_hourly_counts(
            hourly_counts, self._hours().withColumn("entries", -F.col("entries"))
        )
        min_diff, max_diff = count_diffs.agg(F.min("entries"), F.max("entries")).first()
        if max_diff is None or max_diff <= 0:
            return
        if min_diff < 0:
            raise ValueError(
                "the ledger has late rows but lacks applied ones; pass all of it"
            )
        holding_hours = ledger.select(
            *HOLDING, time_bucket("booked_at", SECONDS_PER_HOUR).alias("hour")
        )
        affected_holdings = lookup(
            holding_hours, count_diffs.filter("entries > 0"), "hour", "left_semi"
        )
        trades = lookup(
            ledger, affected_holdings.select(*HOLDING).distinct(), HOLDING, "left_semi"
        )
        self.positions.write(
            self._announce(self._entries(), hourly_counts), closing_positions(trades)
        )

    def _current(self, table: StoredTable) -> DataFrame:
        return table.read().filter(F.col("applied_in") == self.positions.version())

    def _entries(self) -> DataFrame:
        return self._current(self._record)

    def _hours(self) -> DataFrame:
        return self._current(self._tally).drop("applied_in")

    def _announce(self, applied: DataFrame, hours: DataFrame) -> int:
        """Write the checkpoint and hourly counts for the next version, and return that version."""
        version = self.positions.next_version()
        is_latest = F.col("booked_at") == applied.agg(F.max("booked_at")).scalar()
        is_min_seq = F.col("txn_seq") == applied.agg(F.min("txn_seq")).scalar()
        checkpoint_entries = applied.filter(is_latest | is_min_seq).select(
            *_ENTRY_COLUMNS
        )
        for table, df in ((self._record, checkpoint_entries), (self._tally, hours)):
            versioned = df.withColumn("applied_in", F.lit(version))
            table.replace(
                table.next_version(), self._current(table).unionByName(versioned)
            )
        return version


def refresh_totals(store: StoredTable, totals: DataFrame) -> DataFrame:
    """Sync the store to ``totals`` with inserts, updates and deletes, and return the changes."""
    old = store.read().withColumnRenamed("total_eur", "old_total_eur")
    new = totals.select(*store.key, F.col("total_eur").alias("new_total_eur"))
    row_count = store.stored_rows()
    old, new = (portioned(df, row_count, *store.key) for df in (old, new))
    is_unchanged = F.col("old_total_eur").eqNullSafe(F.col("new_total_eur"))
    changes = materialize(old.join(new, list(store.key), "full").filter(~is_unchanged))
    if not changes.isEmpty():
        updates = changes.withColumnRenamed("new_total_eur", "total_eur")
        store.write(store.next_version(), updates, deleted=F.col("total_eur").isNull())
    return changes


def material_changes(changes: DataFrame) -> DataFrame:
    """Return the refreshed totals that were added, removed, or changed by at least one euro."""
    old = F.col("old_total_eur")
    new = F.col("new_total_eur")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(F.abs(round_cents(new - old)) >= MATERIAL_GAP_EUR, "changed")
    )
    classified = changes.select(
        "owner_id", "report_date", change_type.alias("change_type"), old, new
    )
    return classified.filter(F.col("change_type").isNotNull())
