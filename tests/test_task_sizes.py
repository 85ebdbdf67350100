"""Tests that task count, not task size, grows with the input and that series are not shuffled."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerfold.definitions import build_sql_definition
from ledgerfold.operators import joins
from ledgerfold.operators import upkeep as stores
from ledgerfold.plans import inputs, ledger, upkeep, valuation
from ledgerfold.settings import START_DATE
from ledgerfold.sources.stored import StoredTable
from ledgerfold.sources.tables import Tables
from tests.builders import asset, bar, rate, trade, write_tables
from tests.comparison import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("alone")

DAYS = [date(2025, 9, 24) + timedelta(offset) for offset in range(10)]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write input tables in which owner n holds assets 1 to n and asset 4 has no quotes."""
    holdings = [
        (owner, asset_id) for owner in range(1, 5) for asset_id in range(1, owner + 1)
    ]
    entries = [(*holding, day) for day in DAYS[::3] for holding in holdings]
    return write_tables(
        tmp_path_factory.mktemp("portfolios"),
        asset_transactions=[
            trade(seq, *entry, seq + 1, 9.5) for seq, entry in enumerate(entries)
        ],
        asset_ids=[
            asset(asset_id, f"T{asset_id}", name=f"Fund {asset_id}")
            for asset_id in range(1, 5)
        ],
        price_bars=[
            bar(f"T{asset_id}", day, asset_id + day.day / 8)
            for asset_id in (1, 2, 3)
            for day in DAYS
        ],
        fx_rates=[rate("EURUSD=X", day, 1.1) for day in DAYS],
        report_requests=[
            {"request_id": request_id, "owner_id": 4} for request_id in range(5)
        ],
    )


@pytest.fixture
def narrow(spark, monkeypatch):
    """Return a session with one shuffle partition; the ledger needs 4 tasks and daily rows 5."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(joins, "DAYS_PER_TASK", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partitionings(df) -> set[str]:
    """The keys and the number of tasks of each shuffle, as in ``owner_id, asset_id, 4``."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*)\), [A-Z]", get_executed_plan(df)
    )
    return {re.sub(r"#\d+L?", "", shuffle) for shuffle in shuffles}


def spy_on_shuffles(monkeypatch, target, name: str, position: int = 0) -> set[str]:
    """Patch a function and return a set that records its DataFrame argument's shuffles."""
    shuffles, original = set(), getattr(target, name)

    def spy(*args, **kwargs):
        shuffles.update(get_shuffle_partitionings(args[position]))
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return shuffles


def checked(job, session, data_dir):
    df = job(session, data_dir)
    assert_same_rows(
        df.select("*"), run_sql(build_sql_definition(job.__name__), data_dir)
    )
    return df


def test_incremental_positions_scale_merge_and_read_partitions(
    narrow, tables, monkeypatch
):
    merge_shuffles = spy_on_shuffles(monkeypatch, StoredTable, "write", position=2)

    df = checked(upkeep.incremental_positions, narrow, tables)

    assert "owner_id, asset_id, 4" in merge_shuffles
    assert get_shuffle_partitionings(df) == {"owner_id, asset_id, trade_date, 4"}


def test_portfolio_totals_do_not_shuffle_daily_rows(narrow, tables):
    shuffles = get_shuffle_partitionings(
        checked(valuation.portfolio_totals, narrow, tables)
    )

    assert "owner_id, start_date, 5" in shuffles and not any(
        "slot" in shuffle for shuffle in shuffles
    )


def test_valuation_restatement_scales_comparison_partitions(
    narrow, tables, monkeypatch, tmp_path
):
    comparison_shuffles = spy_on_shuffles(monkeypatch, stores, "materialize")

    upkeep.valuation_restatement(narrow, tables, store_dir=tmp_path)

    assert "owner_id, report_date, 3" in comparison_shuffles
    stored_df = stores.total_store(narrow, str(tmp_path)).read()
    assert_same_rows(
        stored_df, run_sql(build_sql_definition("portfolio_totals"), tables)
    )


def test_month_end_comparison_reuses_valuation_partitioning(narrow, tables):
    df = checked(valuation.month_end_valuation, narrow, tables)

    assert get_shuffle_partitionings(df) == {"owner_id, start_date, 5"}


def test_valuation_differences_combine_both_totals_in_one_shuffle(narrow, tables):
    shuffles = get_shuffle_partitionings(
        checked(valuation.valuation_differences, narrow, tables)
    )

    assert "owner_id, 5" in shuffles and not re.search(
        "slot|report_date", " ".join(shuffles)
    )


def test_instrument_mix_does_not_shuffle_daily_rows(narrow, tables):
    shuffles = get_shuffle_partitionings(
        checked(valuation.instrument_mix_wide, narrow, tables)
    )

    assert "owner_id, start_date, 5" in shuffles and not any(
        "report_date" in shuffle for shuffle in shuffles
    )


def test_position_history_scales_ledger_aggregation_partitions(
    narrow, tables, monkeypatch
):
    shuffles = spy_on_shuffles(monkeypatch, ledger.positions, "materialize")

    checked(ledger.position_history, narrow, tables)

    assert {
        "owner_id, asset_id, trade_date, entry_block, 4",
        "owner_id, asset_id, 4",
    } <= shuffles


def test_trade_day_positions_scale_shuffle_partitions(narrow, tables):
    shuffles = get_shuffle_partitionings(
        checked(ledger.trade_day_positions, narrow, tables)
    )

    assert shuffles == {
        "owner_id, asset_id, trade_date, entry_block, 4",
        "owner_id, asset_id, 4",
    }


def test_only_the_prices_of_rarely_held_assets_are_shuffled(
    narrow, tables, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SERIES_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "POPULAR_SERIES_BYTES", 400)
    book = inputs.book(Tables(narrow, tables), START_DATE, corrected=True)

    rare_holdings_df = book.arranged(lambda df: df).holdings.filter(
        F.col("rare_prices").isNotNull()
    )

    assert {row.asset_id for row in rare_holdings_df.collect()} == {3}
    checked(valuation.corrected_valuation, narrow, tables)


def test_daily_positions_scale_partitions_and_skip_price_join(
    narrow, tables, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SERIES_BROADCAST_BYTES", 0)

    df = checked(valuation.daily_positions, narrow, tables)

    assert {
        shuffle for shuffle in get_shuffle_partitionings(df) if "owner_id" in shuffle
    } == {"owner_id, start_date, 5"}
    assert "LeftOuter" not in get_executed_plan(df)


def test_price_join_for_rarely_held_assets_scales_partitions(
    narrow, tables, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SERIES_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "POPULAR_SERIES_BYTES", 400)

    shuffles = get_shuffle_partitionings(
        checked(valuation.portfolio_totals, narrow, tables)
    )

    assert "asset_id, start_date, route, 5" in shuffles


def test_asset_names_are_joined_to_holdings_without_shuffle(
    narrow, tables, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SERIES_BROADCAST_BYTES", 600)

    book = inputs.book(Tables(narrow, tables), START_DATE)

    assert not book.assets.is_small and "quoted" not in book.holdings.columns
    assert "SortMergeJoin [asset_id" not in get_executed_plan(book.holdings)
    checked(valuation.portfolio_valuation, narrow, tables)


def test_fallback_prices_scale_bar_filter_partitions_and_skip_price_join(
    narrow, tables, monkeypatch
):
    shuffles = spy_on_shuffles(monkeypatch, joins, "materialize")

    df = checked(valuation.fallback_prices, narrow, tables)

    assert "ticker, 3" in shuffles and "LeftOuter" not in get_executed_plan(df)


def test_position_history_scales_date_union_partitions(narrow, tables):
    df = checked(ledger.position_history, narrow, tables)

    assert "owner_id, 4" in get_shuffle_partitionings(
        df
    ) and "Union" in get_executed_plan(df)


def test_corrected_holdings_and_bars_are_each_shuffled_once(
    narrow, tables, monkeypatch
):
    series_shuffles = spy_on_shuffles(monkeypatch, joins, "materialize")

    book = inputs.book(Tables(narrow, tables), START_DATE, corrected=True)

    assert "ticker, 3" in series_shuffles and "REBALANCE" not in get_executed_plan(
        book.holdings
    )
    df = checked(valuation.corrected_valuation, narrow, tables)
    assert get_shuffle_partitionings(df) == {"owner_id, start_date, 5"}
