"""Test order-dependent metrics against row-by-row reference implementations."""

from collections import deque

import pytest

from ledgerfold.operators import gains
from ledgerfold.plans import performance, trends
from ledgerfold.settings import PERIODS, RUN_DATE
from ledgerfold.sources.schemas import HOLDING
from ledgerfold.sources.tables import Tables
from tests.comparison import assert_rows, reference_rows, group_rows


def trades_by_holding(data_dir):
    rows = sorted(
        reference_rows("ordered_trades", data_dir), key=lambda row: row["trade_no"]
    )
    return group_rows(rows, *HOLDING)


def multiply_or_none(quantity, price):
    return None if price is None else float(quantity) * price


def subtract_or_none(left, right):
    return None if left is None or right is None else left - right


def reference_fifo_sales(trades):
    lots = deque()
    for row in trades:
        if row["quantity"] > 0:
            lots.append([row["quantity"], row["price_eur"]])
        elif row["quantity"] < 0:
            unmatched_qty, costs = -row["quantity"], []
            while unmatched_qty and lots:
                consumed_qty = min(unmatched_qty, lots[0][0])
                costs.append(multiply_or_none(consumed_qty, lots[0][1]))
                unmatched_qty, lots[0][0] = (
                    unmatched_qty - consumed_qty,
                    lots[0][0] - consumed_qty,
                )
                if not lots[0][0]:
                    lots.popleft()
            matched_qty = -row["quantity"] - unmatched_qty
            cost = None if None in costs else sum(costs)
            proceeds = multiply_or_none(matched_qty, row["price_eur"])
            sale = (row["txn_seq"], row["owner_id"], row["asset_id"], row["trade_date"])
            yield *sale, matched_qty, unmatched_qty, cost, proceeds, subtract_or_none(
                proceeds, cost
            )


def fifo_in_short_stretches(spark, data_dir):
    return gains.fifo_realized_gains(
        Tables(spark, data_dir).ledger, trades_per_stretch=3
    )


@pytest.mark.parametrize(
    "stretches",
    [
        pytest.param(
            "long", marks=pytest.mark.job(run=performance.fifo_realized_gains)
        ),
        pytest.param("short", marks=pytest.mark.job(run=fifo_in_short_stretches)),
    ],
)
def test_realized_gains_consume_lots_in_fifo_order(stretches, result, data_dir):
    holdings = trades_by_holding(data_dir).values()
    sales = [sale for trades in holdings for sale in reference_fifo_sales(trades)]

    assert any(sale[4] and sale[5] for sale in sales), stretches
    assert_rows(result, sales)


def final_average_cost(trades):
    avg_cost = None
    for row in trades:
        quantity = row["quantity"]
        price = row["price_eur"]
        position_after = row["position_after"]
        position_before = float(position_after - quantity)
        if quantity > 0 and price is not None:
            is_new_basis = position_before <= 0 or avg_cost is None
            avg_cost = (
                price
                if is_new_basis
                else (position_before * avg_cost + multiply_or_none(quantity, price))
                / float(position_after)
            )
        if position_after <= 0:
            avg_cost = None
    return avg_cost


@pytest.mark.job(run=performance.average_cost_basis)
def test_average_cost_updates_on_purchases_and_resets_when_position_closes(
    result, data_dir
):
    trades, expected = trades_by_holding(data_dir), []
    for holding, (row,) in group_rows(
        reference_rows("current_holdings", data_dir), *HOLDING
    ).items():
        avg_cost = final_average_cost(trades.get(holding, []))
        value = row["value_eur"]
        cost = multiply_or_none(row["quantity"], avg_cost)
        expected.append(
            (
                *holding,
                row["quantity"],
                value,
                avg_cost,
                cost,
                subtract_or_none(value, cost),
            )
        )

    assert_rows(result, expected)


@pytest.mark.job(run=performance.money_weighted_return)
def test_money_weighted_return_finds_root_when_bracketed(result, data_dir):
    def compute_residual(rate, cash_flows, final_value):
        days = [(RUN_DATE - row["trade_date"]).days for row in cash_flows]
        return (
            sum(
                row["amount"] * (1 + rate) ** (d / 365)
                for row, d in zip(cash_flows, days)
            )
            - final_value
        )

    valid_rows = [
        row
        for row in reference_rows("finite_ledger", data_dir)
        if None not in (row["owner_id"], row["amount"], row["trade_date"])
        and row["trade_date"] <= RUN_DATE
    ]
    flows_by_owner = group_rows(valid_rows, "owner_id")
    holdings_by_owner = group_rows(
        reference_rows("current_holdings", data_dir), "owner_id"
    )

    assert sorted(result["owner_id"].to_pylist()) == sorted(flows_by_owner)
    for row in result.to_pylist():
        owner_flows = flows_by_owner[row["owner_id"]]
        final_value = sum(
            holding["value_eur"] or 0
            for holding in holdings_by_owner.get(row["owner_id"], [])
        )
        assert (row["flows"], row["final_value_eur"]) == (
            len(owner_flows),
            pytest.approx(final_value),
        )
        if (
            compute_residual(-0.99, owner_flows, final_value)
            * compute_residual(10, owner_flows, final_value)
            < 0
        ):
            rate = row["annual_rate"]
            assert row["status"] == "solved"
            assert (
                compute_residual(rate - 1e-6, owner_flows, final_value)
                * compute_residual(rate + 1e-6, owner_flows, final_value)
                <= 0
            )
        else:
            assert (row["status"], row["annual_rate"]) == ("no_bracket", None)


@pytest.mark.job(run=trends.exponential_averages)
def test_exponential_averages_match_ema_recurrence(result, data_dir):
    bars = sorted(
        reference_rows("load_price_bars", data_dir), key=lambda row: row["quote_date"]
    )
    emas_by_ticker, expected = {}, []
    for row in bars:
        ticker, close = row["ticker"], row["close_price"]
        if close is not None:
            previous = zip(PERIODS, emas_by_ticker.get(ticker, [close] * len(PERIODS)))
            emas_by_ticker[ticker] = [
                ema + (close - ema) * 2 / (period + 1) for period, ema in previous
            ]
            expected.append((ticker, row["quote_date"], close, *emas_by_ticker[ticker]))

    assert_rows(result, expected)
