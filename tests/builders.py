"""Builders for small test input tables. All names, identifiers and values are synthetic."""

from __future__ import annotations

import math
import os
import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerfold.operators.running import MIN_ENTRY_BLOCK_BITS
from ledgerfold.sources.schemas import SCHEMAS
from ledgerfold.sources.tables import table_path

Rows = list[dict]


def sample_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(day: date, hours: float = 0) -> datetime:
    return datetime.combine(day, time.min, UTC) + timedelta(hours=hours)


def trade(txn_seq, owner_id, asset_id, day, quantity, price=None, **overrides) -> dict:
    return {
        "txn_seq": txn_seq,
        "owner_id": owner_id,
        "asset_id": asset_id,
        "trade_date": day,
        "quantity": None if quantity is None else Decimal(str(quantity)),
        "price_eur": price,
        "booked_at": at(day or date(2025, 1, 1), 12),
        **overrides,
    }


def bar(ticker, day, close, hours: float = 26, **overrides) -> dict:
    base_row = {"ticker": ticker, "quote_date": day, "fetched_at": at(day, hours)}
    return {**base_row, "close_price": close, **overrides}


def rate(pair, day, value, hours: float = 26) -> dict:
    return {
        "fx_pair": pair,
        "quote_date": day,
        "rate": value,
        "fetched_at": at(day, hours),
    }


def asset(asset_id, ticker, pair="EUREUR=X", name=None, isin=None) -> dict:
    return dict(
        asset_id=asset_id, ticker=ticker, fx_pair=pair, asset_name=name, isin=isin
    )


def as_table(name: str, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables to ``data_dir``. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(as_table(name, tables.get(name, [])), table_path(data_dir, name))
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, Rows]:
    return {
        name: pq.read_table(table_path(data_dir, name)).to_pylist() for name in SCHEMAS
    }


_DAYS = [date(2024, 10, 1) + timedelta(offset) for offset in range(460)]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]
_EDGE_CASE_ASSETS = [
    asset(-7, "NEG", name="total"),
    asset(1, "TWIN", name="Twin", isin="XX01"),
    asset(2, "TWIN", "EURUSD=X", name="Twin"),
    asset(3, "ODD", "EURODD=X", name='Odd, "quoted"\n2025-01-02,1\r\n', isin=" xx01 "),
    asset(4, "ODD", "EURNONE=X", name=" Ärtig "),
    asset(5, "NEG", None, name="date"),
    asset(6, "SPARSE", name=""),
    asset(5_000, " ", name=None),
    asset(5_001, "", name="No ticker"),
    asset(9_000, "LATE", "EURODD=X", name="Late"),
    asset(9_000, None, "EURODD=X", name="Late"),
    asset(9_001, "FLAT", name="Flat"),
    asset(2**40, "BIG", "EURUSD=X", name="Big id"),
    asset(None, "TWIN", name="No id"),
]
_EDGE_CASE_OWNERS = {
    -1: [row["asset_id"] for row in _EDGE_CASE_ASSETS] + [404],
    1: [3, 9_000, 6],
    2: [4, 6],
    3: [5_001, 404],
    **{owner: [-7, 1, 2, 3, 9_001, 2**40][: 5 + owner % 2] for owner in range(4, 9)},
    None: [1],
}


def _make_edge_case_quotes(rng: random.Random) -> tuple[Rows, Rows]:
    bars, rates = [], []
    for ticker in ("NEG", "TWIN", "ODD", "SPARSE", "LATE", "FLAT", "BIG"):
        close = 20.0
        corruption_rate = {"TWIN": 0.0, "ODD": 0.1}.get(ticker, 0.005)
        for index, day in enumerate(_DAYS[250 if ticker == "LATE" else 0 :]):
            if ticker != "FLAT":
                close *= rng.lognormvariate(math.sin(index / 25) / 99, 0.02)
            if rng.random() < 0.15:
                continue
            reported_close = (
                None if ticker == "SPARSE" and rng.random() < 0.9 else close
            )
            copies = rng.choice([1, 2])
            bars += [
                bar(ticker, day, reported_close, open_price=close, volume=index)
            ] * copies
            if rng.random() < corruption_rate:
                bars.append(
                    bar(
                        ticker,
                        day,
                        rng.choice(_EDGE_CASE_NUMBERS),
                        rng.choice([13, 900]),
                    )
                )
    for day in _DAYS[30:]:
        if rng.random() < 0.7:
            rates.append(rate("EURODD=X", day, rng.uniform(7, 8)))
        if rng.random() < 0.1:
            rates.append(rate("EURODD=X", day, rng.choice(_EDGE_CASE_NUMBERS), 700))
    return bars, rates


def _make_partially_booked_split() -> Rows:
    """Build trades for five owners who buy at an unconverted price before a stock split.

    Three book the split on time, one books it late and one never books it.
    """
    buys = [
        trade(0, owner, 9_000, _DAYS[299], owner, 70, price_fx=70)
        for owner in range(11, 16)
    ]
    split_dates = {11: _DAYS[320], 12: _DAYS[320], 13: _DAYS[320], 14: _DAYS[327]}
    mispriced_trade = trade(0, 15, 9_001, _DAYS[300], 1, 2_000, price_fx=20)
    splits = [
        trade(0, owner, 9_000, day, 2 * owner, 0) for owner, day in split_dates.items()
    ]
    return [*buys, *splits, mispriced_trade]


def _make_edge_case_trades(rng: random.Random) -> Rows:
    """Build skewed trades: a third belong to one holding, on a few days spanning many entry blocks."""
    rows = []
    for i in range(900):
        owner = rng.choice(list(_EDGE_CASE_OWNERS))
        holding = (owner, rng.choice(_EDGE_CASE_OWNERS[owner]))
        day = rng.choice([*_DAYS, None])
        if i % 3 == 0:
            holding, day = (-1, 6), rng.choice(_DAYS[88:100])
        quantity = Decimal(rng.randint(-7 * 10**8, 10**9)).scaleb(-8)
        price = (
            rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < 0.1 else rng.uniform(5, 40)
        )
        amount = (
            rng.choice(_EDGE_CASE_NUMBERS) if price is None else float(quantity) * price
        )
        quantity = rng.choice([None, 0]) if rng.random() < 0.05 else quantity
        booking_lag_hours = rng.choice([-22, 12, 12, 12, 12.1, 26, 2_000])
        booked_at = at(day or _DAYS[200], booking_lag_hours)
        rows.append(
            trade(0, *holding, day, quantity, price, amount=amount, booked_at=booked_at)
        )
        while rng.random() < 0.1:
            booked_at += timedelta(seconds=rng.choice([0, 0.5, 600, 601]))
            rows.append({**rows[-1], "booked_at": booked_at})
    rows += _make_partially_booked_split()
    rng.shuffle(rows)
    seq_step = 2**MIN_ENTRY_BLOCK_BITS // 128
    return [
        {**row, "txn_seq": index * seq_step}
        for index, row in enumerate(rows, start=-50)
    ]


def make_edge_case_rows() -> dict[str, Rows]:
    """Build rows for every table with nulls, duplicates and deliberately corrupt values."""
    rng = random.Random(7)
    bars, rates = _make_edge_case_quotes(rng)
    instruments = [None, "", " share", "Share", "ETF ", "bond", "Warrant"]
    start_dates = [None, "2024-11-09", "2025-07-01"]
    start_dates += ["2025-02-30", "2025-7-1", "2025-07-01\n", "2031-01-01"]
    periods = [None, [], [1, 3, 3], [2**31 - 1], [0], [5, None]]
    return {
        "asset_transactions": _make_edge_case_trades(rng),
        "price_bars": bars,
        "fx_rates": rates,
        "asset_ids": _EDGE_CASE_ASSETS + _EDGE_CASE_ASSETS[:2],
        "asset_info": [
            {
                "asset_id": row["asset_id"],
                "instrument": rng.choice(instruments),
                "industry": "Öl",
            }
            for row in _EDGE_CASE_ASSETS[1:] * 2
        ],
        "asset_owner": [
            {
                "owner_id": owner,
                "asset_id": asset_id,
                "bank": rng.choice([None, "", " Åby", "*"]),
            }
            for owner, asset_ids in _EDGE_CASE_OWNERS.items()
            for asset_id in [*asset_ids[1:], 77] * 2
        ],
        "report_requests": [
            {
                "request_id": -index,
                "owner_id": rng.choice([-1, -1, 1, 1, 2, 3, 4, 999, None]),
                "asset_id": rng.choice([None, None, 6]),
                "start_date": rng.choice(start_dates + start_dates[:3]),
                "end_date": rng.choice([None, None, "2025-01-05", "soon"]),
                "ma_periods": rng.choice(periods),
            }
            for index in range(1, 60)
        ]
        + [{"request_id": -60, "owner_id": 1, "start_date": "0001-01-01"}],
    }
