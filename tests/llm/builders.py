"""Builders for small test corpora. All text, words and addresses in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold.llm.definitions import build_sql_definition
from ledgerfold.sources.tables import table_path

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "version",
    "stretches",
    "found",
    "address",
    "class",
    "count",
    "a.b",
)

SYLLABLES = {
    "north": "sk ar bj orn ul fr ey kv".split(),
    "nordic": "sk ar bj orn ul fr øy hv".split(),
    "south": "la mi co ta ne zio gli ra".split(),
    "sunny": "la mi co ta ne ção lha ra".split(),
}


def job(run: Callable[[SparkSession, str], DataFrame], tables: str = "empty"):
    """Mark a test's job to run in an isolated session, since the operators change session config."""
    return pytest.mark.job(
        run=lambda spark, data_dir: run(spark.newSession(), data_dir), tables=tables
    )


def make_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(result: pa.Table) -> None:
    assert all(
        set(result[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMNS
    )


def to_tuples(result: pa.Table, *columns: str) -> list[tuple]:
    return list(
        zip(*(result[name].to_pylist() for name in columns or result.column_names))
    )


def prose(seed: int, num_words: int, lang: str = "south") -> str:
    rng = random.Random(seed)
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def reference_table(name: str, data_dir: str) -> pa.Table:
    """Run a corpus job's SQL definition in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(build_sql_definition(name)).to_arrow_table()


def assert_native(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
