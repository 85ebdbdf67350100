"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerfold.operators.joins import ROWS_PER_TASK
from ledgerfold.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_FETCH = 150


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark delete its upstream shuffle files.

    Those files are never needed again, so a job's peak disk usage is that of its largest step
    rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def compact_partitions(df: DataFrame, num_rows: int) -> DataFrame:
    """Coalesce to enough partitions for about ``num_rows`` narrow rows, or one per core if more.

    Spark retains metadata for every task, which adds up in loops over many near-empty partitions.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(parallelism, -(-num_rows // ROWS_PER_TASK)))


def first_rows(
    df: DataFrame, order_by: Sequence[str], num_rows: int
) -> list[dict[str, pa.Scalar]]:
    """Collect the first ``num_rows`` rows, sorted by ``order_by``, in small Arrow batches.

    The batches are never concatenated. A single large batch would be copied in full several times
    during transfer to Python.
    """
    top_df = df.orderBy(*order_by).limit(num_rows)
    table = top_df.repartition(num_rows // _ROWS_PER_FETCH + 1).toArrow()
    sorted_indices = pc.sort_indices(
        table, [(name, "ascending") for name in order_by]
    ).to_pylist()
    columns = dict(zip(table.column_names, table.columns))
    return [
        {name: column[i] for name, column in columns.items()} for i in sorted_indices
    ]


def wrap_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(n) for n, c in columns.items())
    )


def unwrap_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the struct created by :func:`wrap_row`, adding or replacing ``columns`` by name."""
    row = reduce(
        lambda acc, field: acc.withField(*field), columns.items(), F.col("row")
    )
    return df.select(row.alias("row")).select("row.*")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on a UDF result without predicate pushdown, which would evaluate the UDF twice."""
    pushdown_barrier = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.select(F.struct("*").alias("row"), pushdown_barrier).select("row.*")


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom value in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def apply_text_udf(
    func: Callable[[bytes], Any], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes using an Arrow UDF, treating null as empty."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py() or b"") for value in texts], arrow_type)

    column = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(apply, spark_type)(column.cast("binary"))
