"""Test the valuation rules on a portfolio small enough to verify by hand."""

from datetime import date
from functools import partial

import pytest

from ledgerfold.definitions import build_sql_definition
from ledgerfold.plans import prices, valuation
from tests.builders import asset, bar, rate, trade, write_tables
from tests.comparison import assert_same_rows, group_rows, run_sql

START = "2024-01-04"


def january(day):
    return date(2024, 1, day)


@pytest.fixture(scope="module")
def portfolio(tmp_path_factory):
    """Write the input tables for a sample portfolio.

    January 6 is a Saturday, EUR/DKK has no rate on January 10, and assets 3 and 4
    have no market prices.
    """
    closes_by_ticker = {
        "AAA.HE": {4: 10, 5: 11, 9: 12, 10: 13},
        "BBB": {5: 75, 8: 90, 9: None, 10: 105},
    }
    return write_tables(
        tmp_path_factory.mktemp("portfolio"),
        asset_ids=[
            asset(1, "AAA.HE", name="A.a"),
            asset(2, "BBB", "EURDKK=X", name="total"),
            asset(3, "CCC.F", name="C"),
            asset(4, "DDD", name="D"),
        ],
        price_bars=[
            bar(ticker, january(day), close)
            for ticker, series in closes_by_ticker.items()
            for day, close in series.items()
        ],
        fx_rates=[rate("EURUSD=X", january(day), 1.25) for day in (4, 5, 8, 9, 10)]
        + [rate("EURDKK=X", january(day), 7.5) for day in (4, 5, 8, 9)],
        asset_transactions=[
            trade(1, 10, 1, january(2), 10, 9),
            trade(2, 10, 2, january(5), 4, 10),
            trade(3, 10, 3, january(6), 2.506, 20),
            trade(4, 10, 4, january(8), 5, 3),
            trade(5, 10, 1, january(9), 5, 12),
            trade(6, 10, 1, january(9), -3, 12),
            trade(7, 10, 4, january(10), -5, 4),
        ],
    )


def group_by_day(df):
    rows = sorted(
        df.toArrow().to_pylist(), key=lambda row: (row["report_date"], row["asset_id"])
    )
    return {
        report_date.day: holdings
        for report_date, holdings in group_rows(rows, "report_date").items()
    }


def get_daily_column_values(holdings_by_day, column):
    return [
        [None if row[column] is None else float(row[column]) for row in holdings]
        for holdings in holdings_by_day.values()
    ]


def test_standard_rules(spark, portfolio):
    holdings_by_day = group_by_day(
        valuation.portfolio_valuation(spark, portfolio, start_date=START)
    )

    assert list(holdings_by_day) == [4, 5, 8, 9, 10]
    assert get_daily_column_values(holdings_by_day, "quantity") == [
        [0, 0, 0],
        *[[10, 4, 0]] * 2,
        *[[15, 4, 2.51]] * 2,
    ]
    assert get_daily_column_values(holdings_by_day, "price_eur") == [
        [10, 0, None],
        [11, 10, None],
        [11, 12, None],
        [12, 12, 20],
        [13, 0, 20],
    ]
    assert get_daily_column_values(holdings_by_day, "weight_pct") == [
        [None, None, None],
        [73.33, 26.67, None],
        [69.62, 30.38, None],
        [64.70, 17.25, 18.04],
        [79.53, 0, 20.47],
    ]
    assert [
        totals[0] for totals in get_daily_column_values(holdings_by_day, "total_eur")
    ] == [0, 150, 158, 278.2, 245.2]
    assert [row["price_source"] for row in holdings_by_day[9]] == [
        "market",
        "market",
        "trade",
    ]


def test_corrected_rules(spark, portfolio):
    totals_df = valuation.portfolio_totals(
        spark, portfolio, start_date=START, corrected=True
    )

    assert [row.total_eur for row in sorted(totals_df.collect())] == [
        100,
        150,
        223.2,
        257.2,
        262.2,
    ]


def test_price_quality_allows_exactly_80_percent_nulls_and_ignores_near_zero_positions(
    spark, tmp_path
):
    null_counts = {"KEPT": 4, "SPARSE": 5}
    input_dir = write_tables(
        tmp_path,
        asset_ids=[
            asset(1, "KEPT"),
            asset(2, "SPARSE"),
            asset(3, "ABSENT"),
            asset(4, "CLOSED"),
        ],
        asset_transactions=[
            trade(asset_id, 10, asset_id, None, 1) for asset_id in (1, 2, 3)
        ]
        + [
            trade(seq, 10, 4, None, quantity)
            for seq, quantity in ((4, 0.1), (5, 0.2), (6, -0.3))
        ],
        price_bars=[
            bar(ticker, january(4 + day_offset), None if day_offset else 1.0)
            for ticker, null_count in null_counts.items()
            for day_offset in range(null_count + 1)
        ],
    )

    quality_rows = prices.price_quality(spark, input_dir, start_date=START).collect()

    assert {row.ticker: row.status for row in quality_rows} == {
        "KEPT": "ok",
        "SPARSE": "too_sparse",
        "ABSENT": "no_data",
    }


@pytest.mark.job(run=partial(valuation.portfolio_valuation, owners=[1, 20]))
def test_owner_valuation_is_independent_of_other_owners(result, data_dir):
    query = f"{build_sql_definition('portfolio_valuation')} WHERE owner_id IN (1, 20)"

    assert_same_rows(result, run_sql(query, data_dir))
