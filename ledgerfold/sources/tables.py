"""Readers for the input tables, each stored as a ``<table>.parquet`` file or directory."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerfold.functions.dates import date_literal
from ledgerfold.functions.numbers import finite_or_null
from ledgerfold.settings import PricingRules
from ledgerfold.sources.schemas import SCHEMAS

_ARRIVAL_COLUMNS = ("booked_at", "fetched_at")
_DAY_COLUMNS = ("trade_date", "quote_date")


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of table ``name`` under ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null so downstream operators need not handle them."""
    double_cols = [field.name for field in df.schema if field.dataType == DoubleType()]
    return (
        df.withColumns({name: finite_or_null(name) for name in double_cols})
        if double_cols
        else df
    )


@dataclass(frozen=True)
class Tables:
    """Reads the tables in ``folder`` with their declared schemas.

    The optional filters are pushed down to the Parquet scan of every table that has the column:
    ``owners`` and ``assets`` filter by ID, ``known_before`` keeps rows booked or fetched before
    that timestamp, and ``dated_until`` drops trades and quotes with a later date. ``rules``
    controls how quotes are interpreted.
    """

    spark: SparkSession
    folder: str
    owners: Collection[int] | None = None
    assets: Collection[int] | None = None
    known_before: datetime | None = None
    dated_until: date | None = None
    rules: PricingRules = PricingRules()

    def read(self, name: str) -> DataFrame:
        """Read a table by name, applying the filters and replacing non-finite values with null."""
        if name not in SCHEMAS:
            raise ValueError(f"no table {name!r}; there are {', '.join(SCHEMAS)}")
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            table_path(self.folder, name)
        )
        return nullify_non_finite(self.filtered(df))

    def filtered(self, df: DataFrame) -> DataFrame:
        """Apply each configured filter whose column exists in ``df``."""
        schema = df.schema
        for column, allowed_ids in (
            ("owner_id", self.owners),
            ("asset_id", self.assets),
        ):
            if allowed_ids is not None and column in schema.names:
                df = df.filter(F.col(column).isin(list(allowed_ids)))
        for column in _ARRIVAL_COLUMNS:
            if self.known_before is not None and column in schema.names:
                df = df.filter(F.col(column) < self.known_before)
        for column in _DAY_COLUMNS:
            if self.dated_until is not None and column in schema.names:
                date_col = F.col(column)
                df = df.filter(
                    date_col.isNull() | (date_col <= date_literal(self.dated_until))
                )
        return df

    def verify(self, *names: str) -> None:
        """Validate that each table is readable and has all of its declared columns.

        A missing column would otherwise be silently read as null.
        """
        for name in names:
            actual_cols = self.spark.read.parquet(table_path(self.folder, name)).columns
            missing = sorted(
                set(SCHEMAS[name].names) - {column.lower() for column in actual_cols}
            )
            if missing:
                raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.read("asset_transactions")

    @cached_property
    def asset_ids(self) -> DataFrame:
        return self.read("asset_ids")

    @cached_property
    def asset_info(self) -> DataFrame:
        return self.read("asset_info")

    @cached_property
    def asset_owner(self) -> DataFrame:
        return self.read("asset_owner")

    @cached_property
    def bars(self) -> DataFrame:
        return self.read("price_bars")

    @cached_property
    def rates(self) -> DataFrame:
        return self.read("fx_rates")

    @cached_property
    def requests(self) -> DataFrame:
        return self.read("report_requests")
