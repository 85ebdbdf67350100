"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerfold.definitions import build_sql_definition
from ledgerfold.operators import gains, running
from ledgerfold.operators.joins import lookup, salted_join
from ledgerfold.operators.running import MAX_ENTRY_BLOCKS, with_entry_block
from ledgerfold.plans import ledger, prices, risk, trends, valuation
from ledgerfold.sources.tables import Tables
from tests.comparison import assert_rows, assert_same_rows, run_sql


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def large_scale(spark):
    """Return a session that treats every table as too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


def test_lookup_triggers_aqe_skew_join_where_plain_join_does_not(large_scale):
    df = large_scale.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) key", "hash(id) n"
    )
    totals_df = df.groupBy("key").agg(F.sum("n").alias("total"))

    def uses_skew_join(joined_df):
        assert len(joined_df.collect()) == 30_000
        return "skew=true" in get_executed_plan(joined_df)

    assert uses_skew_join(lookup(df, totals_df, "key"))
    assert uses_skew_join(lookup(df, totals_df, "key").groupBy("key", "n").max("total"))
    assert not uses_skew_join(df.join(totals_df, "key"))


def test_salted_join_distributes_hot_key_regardless_of_byte_size(spark):
    skewed_df = spark.range(3_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(1, 3_001).selectExpr("id - 1 AS key", "id AS successor")

    joined_df = salted_join(skewed_df, lookup_df, ["key"], 20).withColumn(
        "task", F.spark_partition_id()
    )

    rows = joined_df.collect()
    assert sorted(row.id for row in rows if row.successor == row.key + 1) == list(
        range(3_000)
    )
    assert max(Counter(row.task for row in rows).values()) < 600


def test_filters_and_projections_are_pushed_down(large_scale, data_dir):
    holdings_plan = get_executed_plan(
        ledger.active_assets(large_scale, data_dir, owners=[10, 20])
    )
    bars_plan = get_executed_plan(prices.ohlcv_range(large_scale, data_dir))

    assert "In(owner_id, [10,20])" in holdings_plan
    assert (
        "ReadSchema: struct<asset_id:bigint,owner_id:bigint,quantity:decimal(28,8)>"
        in holdings_plan
    )
    assert "GreaterThanOrEqual(quote_date,2025-01-01)" in bars_plan


@pytest.mark.parametrize(
    "job",
    [ledger.running_quantity, ledger.owner_transactions, ledger.trade_day_positions],
)
def test_windows_over_large_groups_are_partitioned_by_block(
    large_scale, data_dir, job, monkeypatch
):
    monkeypatch.setattr(running, "MAX_WHOLE_GROUP_ROWS", 100)
    df = job(large_scale, data_dir)
    windows = re.findall(r"windowspecdefinition\((.*?)specified", get_executed_plan(df))
    txn_windows = [window for window in windows if "txn_seq" in window]

    assert txn_windows and all(
        re.search(r"_block#\d+L, ", window) for window in txn_windows
    )
    assert_same_rows(df, run_sql(build_sql_definition(job.__name__), data_dir))


def test_running_quantity_shuffles_once_without_large_holdings(large_scale, data_dir):
    assert (
        get_executed_plan(ledger.running_quantity(large_scale, data_dir)).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize("costs", [gains.fifo_realized_gains, gains.average_costs])
def test_cost_basis_shuffles_once_without_large_holdings(large_scale, data_dir, costs):
    assert (
        get_executed_plan(costs(Tables(large_scale, data_dir).ledger)).count("Exchange")
        == 1
    )


def test_slicing_large_holdings_preserves_average_costs(spark, data_dir, monkeypatch):
    trades_df = Tables(spark, data_dir).ledger
    unsliced_df = gains.average_costs(trades_df)
    monkeypatch.setattr(running, "MAX_WHOLE_GROUP_ROWS", 10)
    sliced_df = gains.average_costs(trades_df)

    assert "slice_block" in get_executed_plan(
        sliced_df
    ) and "slice_block" not in get_executed_plan(unsliced_df)
    assert_rows(sliced_df.toArrow(), list(map(tuple, unsliced_df.collect())))


def test_split_adjustment_slices_only_large_holdings(spark, data_dir, monkeypatch):
    unsliced_df = ledger.split_adjusted_trades(spark, data_dir)
    monkeypatch.setattr(running, "MAX_WHOLE_GROUP_ROWS", 5)
    sliced_df = ledger.split_adjusted_trades(spark, data_dir)

    assert "slice_block" in get_executed_plan(
        sliced_df
    ) and "slice_block" not in get_executed_plan(unsliced_df)
    assert_same_rows(
        sliced_df, run_sql(build_sql_definition("split_adjusted_trades"), data_dir)
    )


def test_outlier_txn_seq_does_not_widen_entry_blocks(spark):
    entries_df = spark.range(1_000).selectExpr(
        "IF(id = 0, 9e18, id * 1e5)::bigint AS txn_seq"
    )

    assert with_entry_block(entries_df).select("entry_block").distinct().count() > 90


@pytest.mark.parametrize("job", [trends.holding_trends, risk.co_held_correlations])
def test_results_match_reference_when_series_are_too_large_to_broadcast(
    large_scale, data_dir, job
):
    assert_same_rows(
        job(large_scale, data_dir),
        run_sql(build_sql_definition(job.__name__), data_dir),
    )


def test_entry_block_count_is_bounded_for_sparse_txn_seq(spark):
    entries_df = spark.range(100_000).selectExpr("xxhash64(id) AS txn_seq")

    block_count = with_entry_block(entries_df).select("entry_block").distinct().count()

    assert MAX_ENTRY_BLOCKS / 2 <= block_count <= MAX_ENTRY_BLOCKS + 1


def test_valuation_explodes_to_daily_rows_after_last_shuffle(large_scale, data_dir):
    plan = get_executed_plan(valuation.portfolio_valuation(large_scale, data_dir))

    assert plan.index("Generate explode") < plan.index("Exchange")
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Window", plan)


def test_preview_applies_window_group_limit_before_shuffle(large_scale, data_dir):
    plan = get_executed_plan(ledger.preview_trades(large_scale, data_dir))

    assert re.search(r"WindowGroupLimit .*Partial", plan)
