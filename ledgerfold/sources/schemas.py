"""Declared schemas of the input tables.

Ingestion populates ``txn_seq`` and ``booked_at`` on ledger rows, and the series key, date and
``fetched_at`` on quotes. All other columns are nullable, and any row may be duplicated.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HOLDING = ["owner_id", "asset_id"]


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "asset_transactions": _schema(
        txn_seq=LongType(),
        event_type=StringType(),
        asset_id=LongType(),
        owner_id=LongType(),
        asset_name=StringType(),
        trade_date=DateType(),
        quantity=DecimalType(28, 8),
        price_fx=DoubleType(),
        price_eur=DoubleType(),
        amount=DoubleType(),
        booked_at=TimestampType(),
    ),
    "asset_ids": _schema(
        asset_id=LongType(),
        asset_name=StringType(),
        ticker=StringType(),
        fx_pair=StringType(),
        isin=StringType(),
    ),
    "asset_info": _schema(
        asset_id=LongType(),
        asset_name=StringType(),
        currency=StringType(),
        instrument=StringType(),
        geographical_area=StringType(),
        industry=StringType(),
    ),
    "asset_owner": _schema(
        asset_id=LongType(),
        owner_id=LongType(),
        asset_name=StringType(),
        bank=StringType(),
        account=StringType(),
    ),
    "price_bars": _schema(
        ticker=StringType(),
        quote_date=DateType(),
        open_price=DoubleType(),
        high_price=DoubleType(),
        low_price=DoubleType(),
        close_price=DoubleType(),
        volume=LongType(),
        fetched_at=TimestampType(),
    ),
    "fx_rates": _schema(
        fx_pair=StringType(),
        quote_date=DateType(),
        rate=DoubleType(),
        fetched_at=TimestampType(),
    ),
    "report_requests": _schema(
        request_id=LongType(),
        owner_id=LongType(),
        asset_id=LongType(),
        start_date=StringType(),
        end_date=StringType(),
        ma_periods=ArrayType(IntegerType()),
    ),
}

# The user-entered ledger columns, excluding ingestion metadata.
TRADE_COLUMNS = [
    name
    for name in SCHEMAS["asset_transactions"].names
    if name not in ("txn_seq", "booked_at")
]
