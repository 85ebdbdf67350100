"""Tests that streaming jobs match their batch results across micro-batches and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerfold.cli import discover_jobs
from ledgerfold.definitions import build_sql_definition
from ledgerfold.sources.tables import table_path
from ledgerfold.streaming import alerts, confirmations, holdings
from ledgerfold.streaming.runner import Pace
from tests.builders import as_table, asset, at, bar, rate, read_tables, trade
from tests.comparison import assert_rows, assert_same_rows, run_sql

DAY = date(2025, 3, 3)
ARRIVAL_COLUMNS = {
    "asset_transactions": "booked_at",
    "price_bars": "fetched_at",
    "fx_rates": "fetched_at",
}

# Maps each job to whether it requires time-ordered input and which of its tables are left
# uncommitted by the simulated crash.
STREAMS = {
    "stream_active_assets": (False, ["holdings"]),
    "stream_daily_turnover": (False, []),
    "stream_portfolio_values": (False, ["quotes", "owners"]),
    "stream_feed_health": (False, ["days"]),
    "stream_moving_averages": (False, []),
    "stream_double_bookings": (True, ["recent"]),
    "stream_oversold_alerts": (True, ["balances"]),
    "stream_trade_quotes": (True, ["carried"]),
}


def write_input_batch(input_dir: Path, batch_id: int, **tables):
    """Append one file to each table; its modification time determines the processing order."""
    for name, rows in tables.items():
        path = Path(table_path(input_dir, name)) / f"batch-{batch_id}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        staging_path = path.with_name(f".{path.name}")
        pq.write_table(as_table(name, rows), staging_path)
        os.utime(staging_path, (1_000 + batch_id, 1_000 + batch_id))
        staging_path.rename(path)


def simulate_crash_before_commit(store_dir: Path, batch_id: int, tables: list[str]):
    """Simulate a crash by deleting the batch's commit files for ``tables`` and the checkpoint."""
    checkpoint_files = [
        f"progress/commits/{batch_id}",
        f"progress/commits/.{batch_id}.crc",
    ]
    for pattern in checkpoint_files + [
        f"{table}/commits/0*.{batch_id}.*" for table in tables
    ]:
        (path,) = store_dir.rglob(pattern)
        path.unlink()


def run_batches_with_restart(job_name, spark, data_dir):
    in_time_order, uncommitted_tables = STREAMS[job_name]
    input_dir = Path(data_dir, job_name, "inbox")
    store_dir = Path(data_dir, job_name, "store")
    tables = read_tables(data_dir)

    def get_batch_rows(table, batch_id):
        rows = sorted(
            tables[table],
            key=lambda row: (row[ARRIVAL_COLUMNS[table]], row.get("txn_seq")),
        )
        size = len(rows) // 3 + 1
        return (
            rows[batch_id * size : (batch_id + 1) * size][::-1]
            if in_time_order
            else rows[batch_id::3]
        )

    run = partial(
        discover_jobs()[job_name],
        spark,
        str(input_dir),
        store_dir=store_dir,
        pace=Pace(files_per_batch=1),
    )
    write_input_batch(input_dir, 0, asset_ids=tables["asset_ids"])
    for batch_id in (0, 1):
        write_input_batch(
            input_dir,
            batch_id,
            **{table: get_batch_rows(table, batch_id) for table in ARRIVAL_COLUMNS},
        )
    run()
    simulate_crash_before_commit(store_dir, 1, uncommitted_tables)
    write_input_batch(
        input_dir, 2, **{table: get_batch_rows(table, 2) for table in ARRIVAL_COLUMNS}
    )
    return run()


def withdrawn_close_and_sold_holding(spark, data_dir):
    input_dir = Path(data_dir, "withdrawn")
    next_day = DAY + timedelta(1)
    write_input_batch(
        input_dir,
        0,
        asset_ids=[asset(1, "A"), asset(2, "B", "EURUSD=X"), asset(3, "C")],
        asset_transactions=[trade(owner, owner, owner, DAY, 10) for owner in (1, 2, 3)],
        price_bars=[bar("A", DAY, 5), bar("A", next_day, 6), bar("B", DAY, 8)],
        fx_rates=[rate("EURUSD=X", DAY, 1)],
    )
    write_input_batch(
        input_dir,
        1,
        asset_transactions=[trade(4, 3, 3, DAY, -10)],
        price_bars=[bar("A", next_day, None, hours=50)],
        fx_rates=[rate("EURUSD=X", next_day, 2)],
    )
    return holdings.stream_portfolio_values(
        spark, str(input_dir), pace=Pace(files_per_batch=1)
    )


@pytest.mark.job(run=withdrawn_close_and_sold_holding)
def test_revalues_portfolios_on_quote_updates_and_drops_closed_portfolios(result):
    assert_rows(result, [(1, 1, 0, 50.0), (2, 1, 0, 40.0)])


def twins_across_batches(spark, data_dir):
    input_dir = Path(data_dir, "twins")
    duplicates = [
        trade(seq, 1, 1, DAY, 5, booked_at=at(DAY) + timedelta(seconds=seconds))
        for seq, seconds in enumerate((3_000, 3_000, 3_600, 4_201))
    ]
    write_input_batch(input_dir, 0, asset_transactions=duplicates[:2])
    write_input_batch(input_dir, 1, asset_transactions=duplicates[2:])
    return alerts.stream_double_bookings(
        spark, str(input_dir), pace=Pace(files_per_batch=1)
    )


@pytest.mark.job(run=twins_across_batches)
def test_duplicate_detection_window_is_exactly_ten_minutes(result):
    assert_rows(result, [(1, 1, 1, 0, 0.0), (2, 1, 1, 1, 600.0)])


def feed_ahead_of_the_ledger(spark, data_dir):
    input_dir = Path(data_dir, "ahead", "inbox")
    store_dir = Path(data_dir, "ahead", "store")
    run = partial(
        confirmations.stream_trade_quotes, spark, str(input_dir), store_dir=store_dir
    )
    write_input_batch(
        input_dir,
        0,
        asset_ids=[asset(1, "A")],
        asset_transactions=[],
        price_bars=[
            bar("A", DAY, None, hours=13),
            bar("A", DAY, 5),
            bar("A", DAY, 6, hours=30),
        ],
    )
    trades = [trade(1, 1, 1, DAY, 1), trade(2, 1, 1, DAY + timedelta(1), 1)]
    trades.append(trade(3, 1, 1, DAY, 1, booked_at=at(DAY, 27)))
    write_input_batch(input_dir, 1, asset_transactions=trades)
    result_df = run(final=True, pace=Pace(files_per_batch=1))
    write_input_batch(input_dir, 2, price_bars=[bar("A", DAY + timedelta(1), 7)])
    with pytest.raises(StreamingQueryException, match="after the final run"):
        run()
    return result_df


@pytest.mark.job(run=feed_ahead_of_the_ledger)
def test_buffers_quotes_for_lagging_ledger_and_flushes_on_final_run(result):
    confirmed = [(1, "A", DAY, 5.0, 14 * 3600.0), (3, "A", DAY, 6.0, 3 * 3600.0)]

    assert_rows(result, [*confirmed, (2, "A", DAY + timedelta(1), None, None)])


def running_until_stopped(spark, data_dir):
    input_dir = Path(data_dir, "running", "inbox")
    store_dir = Path(data_dir, "running", "store")
    session = spark.newSession()
    options = {"store_dir": store_dir, "pace": Pace(interval="1 second")}
    write_input_batch(
        input_dir, 0, asset_transactions=[trade(0, 1, 1, DAY, 1, amount=5.0)]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            holdings.stream_daily_turnover, session, str(input_dir), **options
        )
        while (
            not (store_dir / "progress" / "commits" / "0").exists()
            and not future.done()
        ):
            time.sleep(0.2)
        (query,) = session.streams.active
        try:
            write_input_batch(
                input_dir, 1, asset_transactions=[trade(1, 1, 1, DAY, -1, amount=-7.0)]
            )
            while (
                not (store_dir / "progress" / "commits" / "1").exists()
                and not future.done()
            ):
                time.sleep(0.2)
        finally:
            query.stop()
    return future.result()


@pytest.mark.job(run=running_until_stopped)
def test_interval_trigger_ingests_files_until_stopped(result):
    assert_rows(result, [(1, DAY, 2, 5.0, 7.0, 0)])


@pytest.mark.job(run=holdings.stream_active_assets, tables="sf0.01")
def test_streams_from_single_file_table(result, data_dir):
    assert_same_rows(
        result, run_sql(build_sql_definition("stream_active_assets"), data_dir)
    )
