"""Helpers for comparing job results against their reference SQL definitions."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable
from operator import itemgetter
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold.definitions import build_sql_definition
from ledgerfold.sources.schemas import SCHEMAS
from ledgerfold.sources.tables import table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def _sorted(table: pa.Table) -> pa.Table:
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_columns(result: pa.Table, schema_ddl: str) -> None:
    """Assert that the column names and types exactly match a DDL schema."""
    expected = to_arrow_schema(StructType.fromDDL(schema_ddl))
    assert [(f.name, f.type) for f in result.schema] == [
        (f.name, f.type) for f in expected
    ]


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sorted(actual), _sorted(expected.cast(actual.schema))
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if left.equals(right):
            continue
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-7
            )
            is_equal |= left.is_null().to_numpy() & right.is_null().to_numpy()
        else:
            is_equal = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def reference_rows(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL definition and return its rows."""
    return run_sql(build_sql_definition(name), data_dir).to_pylist()


def group_rows(rows: Iterable[dict], *keys: str) -> dict[Any, list[dict]]:
    """Group rows by a single key or a tuple of keys, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return dict(groups)


def assert_rows(result: pa.Table, expected: Iterable[tuple]) -> None:
    """Like :func:`assert_same_rows`, with the expected rows given as tuples."""
    rows = [dict(zip(result.column_names, row, strict=True)) for row in expected]
    assert_same_rows(result, pa.Table.from_pylist(rows, result.schema))
