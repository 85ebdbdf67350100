"""Stored tables stay correct regardless of batch boundaries, ordering and replays."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerfold.definitions import build_sql_definition
from ledgerfold.operators import upkeep
from ledgerfold.plans.upkeep import (
    PUBLISHED_ON,
    incremental_positions,
    valuation_restatement,
)
from ledgerfold.sources.stored import StoredTable
from ledgerfold.sources.tables import Tables
from tests.builders import at, read_tables, trade, write_tables
from tests.comparison import assert_rows, assert_same_rows, reference_rows, run_sql

DAY = date(2025, 3, 3)
LATER_DAY = date(2025, 3, 5)


def snapshot_at_publication(data_dir, snapshot_name):
    """Copy the tables, excluding rows that arrived on or after the publication date."""

    def is_known_at_publication(row):
        arrived_at = row.get("booked_at") or row.get("fetched_at")
        return arrived_at is None or arrived_at < at(PUBLISHED_ON)

    tables = {
        table_name: list(filter(is_known_at_publication, rows))
        for table_name, rows in read_tables(data_dir).items()
    }
    return write_tables(Path(data_dir, snapshot_name), **tables)


def test_stored_table_upserts_deletes_compacts_and_recovers_from_failed_write(
    spark, tmp_path
):
    table = StoredTable(
        spark, str(tmp_path), "id int, label string", ["id"], compact_after=2
    )

    def write_and_read_back(version, values_sql):
        changes_df = spark.sql(f"FROM VALUES {values_sql} AS changes(id, label)")
        table.write(version, changes_df, deleted=F.col("label").eqNullSafe("gone"))
        return dict(StoredTable.open(spark, table.folder).read().collect())

    assert table.version() is None and table.read().collect() == []
    assert write_and_read_back(0, "(1, 'a'), (2, 'b'), (3, 'c')") == {
        1: "a",
        2: "b",
        3: "c",
    }
    with pytest.raises(PySparkException):
        table.write(
            5, spark.range(2).select("id", F.raise_error("lost").alias("label"))
        )
    assert write_and_read_back(5, "(1, NULL), (2, 'gone')") == {1: None, 3: "c"}
    assert write_and_read_back(5, "(1, 'replayed')") == {1: None, 3: "c"}
    assert write_and_read_back(10, "(2, 'back'), (3, 'gone')") == {1: None, 2: "back"}
    assert table.version() == 10
    assert all(".10.whole." in path for path in table.read().inputFiles())


def test_batch_reads_and_compacts_only_affected_partitions(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), "day date, n int", ["day"], "day", compact_after=2
    )
    table.write(
        0, spark.range(365).selectExpr("DATE '2025-01-01' + int(id) AS day", "0 AS n")
    )
    initial_files = set(table.read().inputFiles())

    batch_keys_df = spark.sql("SELECT DATE '2025-03-09' AS day")
    for version in (1, 2):
        table.write(
            version, table.read(among=batch_keys_df).withColumn("n", F.col("n") + 1)
        )

    (compacted_file,) = table.read(among=batch_keys_df).inputFiles()
    assert ".2.whole." in compacted_file and "=202503/" in compacted_file
    assert all(
        "=202503/" in path for path in initial_files ^ set(table.read().inputFiles())
    )
    assert tuple(table.read().agg(F.count("*"), F.sum("n")).first()) == (365, 2)


def test_table_without_key_compacts_each_row_once(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint", compact_after=1)

    for version in range(5):
        table.write(version, spark.range(2))

    dir_prefixes = {
        Path(path).parent.name.rsplit(".", 1)[0] for path in table.read().inputFiles()
    }
    assert dir_prefixes == {"rows.1.whole", "rows.3.whole", "rows.4.changes"}
    assert table.read().count() == 10


def newest_first_and_twice(spark, data_dir):
    store = upkeep.bar_store(spark, f"{data_dir}/bar-store")
    bars_df = Tables(spark, data_dir).bars
    is_revision = F.datediff("fetched_at", "quote_date") > 1
    for batch_df in (
        bars_df.filter(is_revision),
        bars_df.filter(~is_revision),
        bars_df,
    ):
        upkeep.upsert_downloads(store, batch_df)
    (last_write_dir,) = Path(store.folder, "data").glob("*.2.changes.*")
    assert not list(last_write_dir.rglob("*.parquet"))
    return store.read()


@pytest.mark.job(run=newest_first_and_twice)
def test_upsert_ignores_stale_and_duplicate_downloads(result, data_dir):
    assert_same_rows(result, run_sql(build_sql_definition("load_price_bars"), data_dir))


def positions_in_three_runs(spark, data_dir):
    options = {"store_dir": f"{data_dir}/position-store", "batches": 1}
    incremental_positions(
        spark, snapshot_at_publication(data_dir, "early-ledger"), **options
    )
    incremental_positions(spark, data_dir, **options)
    return incremental_positions(spark, data_dir, **options)


@pytest.mark.job(run=positions_in_three_runs)
def test_positions_resume_without_applying_a_trade_twice(result, data_dir):
    assert_same_rows(
        result, run_sql(build_sql_definition("incremental_positions"), data_dir)
    )


def positions_cut_within_an_instant(spark, data_dir):
    trades = [trade(5, 1, 1, DAY, 10), trade(2, 1, 1, DAY, 7), trade(9, 1, 1, DAY, 1)]
    for trade_count in (1, 2, 3):
        input_dir = write_tables(
            Path(data_dir, f"instant-{trade_count}"),
            asset_transactions=trades[:trade_count],
        )
        positions_df = incremental_positions(
            spark, input_dir, store_dir=f"{data_dir}/instant-store"
        )
    return positions_df


@pytest.mark.job(run=positions_cut_within_an_instant, tables="empty")
def test_trades_booked_at_watermark_are_applied_exactly_once(result):
    assert_rows(result, [(1, 1, DAY, 3, 18, 18)])


def positions_with_overtaken_rows(spark, data_dir):
    """Simulate late arrivals: trades 3 and 4 are booked before trade 2 but arrive after it is applied."""
    initial_trades = [trade(1, 1, 1, DAY, 10), trade(2, 1, 1, LATER_DAY, 5)]
    late_trades = [
        trade(3, 1, 1, DAY, 7),
        trade(4, 2, 1, DAY, 2, booked_at=at(DAY, 15)),
    ]
    all_trades = [
        *initial_trades,
        *late_trades,
        trade(5, 1, 1, LATER_DAY, 1, booked_at=at(LATER_DAY, 20)),
    ]
    store = upkeep.PositionStore(spark, f"{data_dir}/overtaken-store")

    def run_incremental_load(run_name, trades):
        input_dir = write_tables(
            Path(data_dir, f"overtaken-{run_name}"), asset_transactions=trades
        )
        return incremental_positions(
            spark, input_dir, store_dir=store.positions.folder, batches=1
        )

    run_incremental_load("known", initial_trades)
    with pytest.raises(ValueError, match="lacks applied"):
        run_incremental_load("alone", late_trades)
    run_incremental_load("whole", all_trades)
    positions_df = run_incremental_load("again", all_trades)
    assert store.positions.version() == 2
    return positions_df


@pytest.mark.job(run=positions_with_overtaken_rows, tables="empty")
def test_late_arriving_trades_are_applied_exactly_once(result):
    assert_rows(
        result,
        [(1, 1, DAY, 2, 17, 17), (1, 1, LATER_DAY, 2, 6, 23), (2, 1, DAY, 1, 2, 2)],
    )


def restated_twice(spark, data_dir):
    changes_df = valuation_restatement(
        spark, data_dir, store_dir=f"{data_dir}/total-store"
    )
    assert valuation_restatement(
        spark, data_dir, store_dir=f"{data_dir}/total-store"
    ).isEmpty()
    return changes_df


@pytest.mark.job(run=restated_twice)
def test_restatement_lists_changed_totals_and_refreshes_the_store(
    spark, result, data_dir
):
    old_totals, new_totals = (
        {(row["owner_id"], row["report_date"]): row["total_eur"] for row in rows}
        for rows in (
            reference_rows(
                "portfolio_totals", snapshot_at_publication(data_dir, "published")
            ),
            reference_rows("portfolio_totals", data_dir),
        )
    )
    expected = []
    for key in old_totals.keys() | new_totals.keys():
        change_type = (
            "added"
            if key not in old_totals
            else "removed" if key not in new_totals else "changed"
        )
        if key[1] < PUBLISHED_ON and (
            change_type != "changed"
            or abs(round(new_totals[key] - old_totals[key], 2)) >= 1
        ):
            expected.append(
                (*key, change_type, old_totals.get(key), new_totals.get(key))
            )

    assert expected
    assert_rows(result, expected)
    store = upkeep.total_store(spark, f"{data_dir}/total-store")
    assert store.version() == 1
    assert_rows(
        store.read().toArrow(), [(*key, total) for key, total in new_totals.items()]
    )
