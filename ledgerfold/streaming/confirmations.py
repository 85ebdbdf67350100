"""Confirm booked trades against the closing price for their trade date once it is downloaded.

Each stream must arrive in event-time order, but either may run ahead of the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.dates import SECONDS_PER_HOUR, seconds_between, time_bucket
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.positions import with_values
from ledgerfold.operators.registers import quotable_assets
from ledgerfold.operators.running import LEAST, aggregate_preceding
from ledgerfold.sources.stored import StoredTable
from ledgerfold.sources.tables import Tables
from ledgerfold.streaming.runner import Pace, read_stream, run_stream
from ledgerfold.workspace import materialize, output_folder

# An event is a booking if it has a txn_seq, and otherwise a download.
_EVENT_SCHEMA = "txn_seq bigint, ticker string, trade_date date, close_price double, happened_at timestamp"
_OUTCOME_SCHEMA = "txn_seq bigint, ticker string, trade_date date, close_price double, wait_seconds double"
_WATERMARK_SCHEMA = "booked_at timestamp, fetched_at timestamp"
_BAR_JOIN_KEY = ["ticker", "trade_date"]
_FINAL_VERSION = 2**62


def _is_booking() -> Column:
    return F.col("txn_seq").isNotNull()


def _with_next_download(events: DataFrame) -> DataFrame:
    """Add ``match`` to each booking: the first ``download`` of its bar at or after the booking.

    This forward as-of join merges bookings and downloads into one timeline per bar, so its cost
    scales with the sum of their row counts rather than the product, as a range join would.
    """
    event_key = [*_BAR_JOIN_KEY, "happened_at"]
    timeline = (
        events.groupBy(*event_key)
        .agg(F.min("download").alias("download"))
        .withColumn("hour", time_bucket("happened_at", SECONDS_PER_HOUR))
    )
    order_by = (("hour",), ("happened_at",))
    next_downloads = aggregate_preceding(
        timeline, _BAR_JOIN_KEY, order_by, LEAST, "download", "later", descending=True
    )
    matches = next_downloads.select(
        *event_key, F.coalesce("download", "later").alias("match")
    )
    return lookup(events.filter(_is_booking()), matches, event_key)


def match_downloads(events: DataFrame, max_wait_seconds: int) -> DataFrame:
    """Match each booking to its bar's first close downloaded 0 to ``max_wait_seconds`` later.

    Nearly all bookings precede their bar's first download or follow its last, so an aggregate
    resolves them. Only those in between need the as-of join.
    """
    event_time = F.col("happened_at")
    booking_cols = ["txn_seq", *_BAR_JOIN_KEY, "happened_at"]
    downloads = events.filter(~_is_booking()).withColumn(
        "download", F.struct(event_time, "close_price")
    )
    download_bounds = downloads.groupBy(*_BAR_JOIN_KEY).agg(
        F.min("download").alias("match"), F.max(event_time).alias("last")
    )
    bookings = materialize(
        lookup(events.filter(_is_booking()), download_bounds, _BAR_JOIN_KEY, "left")
    )
    needs_asof_join = F.expr(
        "coalesce(happened_at > match.happened_at AND happened_at <= last, false)"
    )

    unresolved = bookings.filter(needs_asof_join).select(*booking_cols)
    candidates = lookup(
        downloads,
        unresolved.select(*_BAR_JOIN_KEY).distinct(),
        _BAR_JOIN_KEY,
        "left_semi",
    )
    asof_matches = _with_next_download(
        materialize(unresolved.unionByName(candidates, allowMissingColumns=True))
    )
    wait_seconds = seconds_between(event_time, "match.happened_at")
    is_on_time = wait_seconds.between(0, max_wait_seconds)
    return (
        bookings.filter(~needs_asof_join)
        .unionByName(asof_matches, allowMissingColumns=True)
        .select(
            *booking_cols,
            F.when(is_on_time, F.col("match.close_price")).alias("close_price"),
            F.when(is_on_time, wait_seconds).alias("wait_seconds"),
        )
    )


def _as_events(batch_df: DataFrame, assets: DataFrame) -> DataFrame:
    """Build events from dated bookings of assets with a ticker and from downloads with a close."""
    bookings = with_values(batch_df, "txn_seq", "trade_date").drop("ticker")
    event_time = F.coalesce("booked_at", "fetched_at").alias("happened_at")
    return (
        lookup(bookings, assets.select("asset_id", "ticker"), "asset_id")
        .unionByName(with_values(batch_df, "close_price"))
        .select("txn_seq", *_BAR_JOIN_KEY, "close_price", event_time)
    )


class _Confirmations:
    """Join state: finalized trades, events buffered between batches, and per-stream watermarks."""

    def __init__(self, tables: Tables, folder: str, max_wait_seconds: int) -> None:
        self.tables = tables
        self.max_wait = max_wait_seconds
        self.outcomes = StoredTable(tables.spark, f"{folder}/outcomes", _OUTCOME_SCHEMA)
        self.carried = StoredTable(tables.spark, f"{folder}/carried", _EVENT_SCHEMA)
        self.clocks = StoredTable(tables.spark, f"{folder}/clocks", _WATERMARK_SCHEMA)

    def is_closed(self) -> bool:
        return self.outcomes.has(_FINAL_VERSION)

    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        if self.is_closed():
            raise RuntimeError(
                f"new rows arrived after the final run of {self.outcomes.folder}"
            )
        ledger_watermark, feed_watermark = self._advance_clocks(batch_df, version)
        assets = quotable_assets(self.tables.read("asset_ids"))
        events = _as_events(batch_df, assets).union(self.carried.read())

        trades = materialize(match_downloads(events, self.max_wait))
        is_expired = seconds_between("happened_at", feed_watermark) > self.max_wait
        is_finalized = F.col("close_price").isNotNull() | F.coalesce(
            is_expired, F.lit(False)
        )
        self.outcomes.write(version, trades.filter(is_finalized))

        # Future bookings never precede the ledger watermark, so older downloads can be evicted.
        retain_download = ~_is_booking() & F.coalesce(
            F.col("happened_at") >= ledger_watermark, F.lit(True)
        )
        pending_trades = trades.filter(~is_finalized).select(*events.columns)
        self.carried.replace(
            version, pending_trades.union(events.filter(retain_download))
        )

    def close(self) -> None:
        self.outcomes.write(_FINAL_VERSION, self._waiting())

    def read(self) -> DataFrame:
        finalized_trades = self.outcomes.read()
        return (
            finalized_trades
            if self.is_closed()
            else finalized_trades.union(self._waiting())
        )

    def _waiting(self) -> DataFrame:
        bookings = self.carried.read().filter(_is_booking()).drop("happened_at")
        return bookings.withColumn("wait_seconds", F.lit(None).cast("double"))

    def _advance_clocks(self, batch_df: DataFrame, version: int) -> list[Column]:
        time_cols = ["booked_at", "fetched_at"]
        timestamps = batch_df.select(*time_cols).union(self.clocks.read())
        self.clocks.replace(
            version, timestamps.agg(*(F.max(c).alias(c) for c in time_cols))
        )
        watermarks = self.clocks.read().select(*map(F.unix_micros, time_cols)).first()
        return [F.timestamp_micros(F.lit(micros).cast("long")) for micros in watermarks]


def stream_trade_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    max_wait_hours: int = 48,
    store_dir: str | None = None,
    final: bool = False,
    pace: Pace = Pace(),
) -> DataFrame:
    """Match each trade to its day's close, or to null if none arrives within ``max_wait_hours``.

    Each trade is written once, when its close arrives or the feed watermark passes its deadline.
    Pending trades are also returned, with a null close. A ``final`` run writes them as well and
    ends the job. A run without a ``store_dir`` cannot be resumed, so it is always final.
    """
    folder = output_folder(spark, store_dir, "stream-trade-quotes")
    state = _Confirmations(
        Tables(spark, data_dir), folder, max_wait_hours * SECONDS_PER_HOUR
    )
    bookings = read_stream(spark, data_dir, "asset_transactions", pace).select(
        "txn_seq", "asset_id", "trade_date", "booked_at"
    )
    downloads = read_stream(spark, data_dir, "price_bars", pace).selectExpr(
        "ticker", "quote_date AS trade_date", "close_price", "fetched_at"
    )
    combined_stream = bookings.unionByName(downloads, allowMissingColumns=True)
    run_stream(combined_stream, folder, state.apply_batch, pace)
    if final or store_dir is None:
        state.close()
    return state.read()
