"""Join and partitioning helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.workspace import materialize

MAX_SERIES_BROADCAST_BYTES = 64 << 20
POPULAR_SERIES_BYTES = 32 << 20
# Target task size for sorts and aggregations, in narrow rows or in total days of series data.
ROWS_PER_TASK = 500_000
DAYS_PER_TASK = 3_000_000


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and the next operator does not rely on the join's partitioning. A table aggregated by
    the join key violates the first condition, and a downstream ``groupBy`` the second. Wrapping
    the keys in a no-op expression hides both partitionings from the optimizer. Spark then
    broadcasts the table if its runtime size is small, and otherwise splits the skewed partitions
    of ``rows`` across tasks.
    """
    keys = [on] if isinstance(on, str) else list(on)
    noop_keys = {key: F.expr(f"greatest({key}, {key})") for key in keys}
    return rows.join(table.withColumns(noop_keys), keys, how).withColumns(noop_keys)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Join small, distinct ``rows`` to ``table`` on salted keys, for joins that are costly per row.

    AQE detects skew by size in bytes, so it would miss this case. Each key gets one salt value per
    ``rows_per_salt`` rows, so only the hot keys of the table are replicated.
    ``rows`` is read more than once.
    """
    salt_counts = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("salts")
    )
    salt = F.pmod(F.xxhash64(*rows.columns), F.col("salts"))
    salted = lookup(rows, salt_counts, keys).withColumn("salt", salt).drop("salts")
    replicated = lookup(table, salt_counts, keys).selectExpr(
        "*", "explode(sequence(0, salts - 1)) AS salt"
    )
    joined = spread(salted, *keys, "salt").join(
        replicated.hint("merge"), [*keys, "salt"]
    )
    return joined.drop("salt", "salts")


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], size: Column
) -> DataFrame | None:
    """Return keys whose total ``size``, in narrow rows, exceeds ``ROWS_PER_TASK``, or ``None``."""
    key_sizes = rows.groupBy(*keys).agg(F.sum(size).alias("size"))
    skewed_keys = materialize(
        key_sizes.filter(F.col("size") > ROWS_PER_TASK).drop("size")
    )
    return None if skewed_keys.isEmpty() else skewed_keys


def with_summary(
    rows: DataFrame,
    keys: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    partition: Callable[[DataFrame], DataFrame],
    large: DataFrame | None,
) -> DataFrame:
    """Join ``rows`` to the single aggregate row that ``summarize`` computes for each key.

    The aggregation and the join both reuse the partitioning from ``partition``. Rows with one of
    the few ``large`` keys, which are too big for a single task, use :func:`lookup` instead.
    """

    # Spark greatly underestimates the size of rows with arrays and would broadcast the summaries.
    def join_copartitioned(df: DataFrame) -> DataFrame:
        partitioned = partition(df)
        return partitioned.join(summarize(partitioned).hint("merge"), list(keys))

    if large is None:
        return join_copartitioned(rows)
    unskewed, skewed = (
        lookup(rows, large, large.columns, how) for how in ("left_anti", "left_semi")
    )
    return join_copartitioned(unskewed).unionByName(
        lookup(skewed, summarize(skewed).hint("merge"), keys)
    )


@dataclass(frozen=True)
class SeriesTable:
    """A lookup table of daily series, joined to many narrow rows as late as possible.

    Spark's size estimates count an array as one element, so it would broadcast the wrong side.
    The table is therefore sized explicitly: it is broadcast if ``is_small`` and shuffled otherwise.
    For a large table, the series with ``popular`` keys can still be broadcast. The rest use a
    shuffle join whose partition count is based on ``days``, the total across all joined rows.
    """

    series: DataFrame
    is_small: bool
    bytes_per_row: int
    popular: DataFrame | None = None
    days: int = 0

    @classmethod
    def measure(cls, series: DataFrame, bytes_per_row: int) -> SeriesTable:
        """Materialize and size the table. ``is_small`` is false if auto-broadcast is disabled."""
        return cls._sized(materialize(series), bytes_per_row)

    def without(self, column: str, bytes_per_row: int) -> SeriesTable:
        """Drop ``column`` and re-estimate the size, since the rest may fit in a broadcast."""
        return self._sized(self.series.drop(column), bytes_per_row)

    @classmethod
    def _sized(cls, series: DataFrame, bytes_per_row: int) -> SeriesTable:
        fits_broadcast = series.count() * bytes_per_row <= MAX_SERIES_BROADCAST_BYTES
        return cls(
            series, fits_broadcast and _is_auto_broadcast_enabled(series), bytes_per_row
        )

    def used_by(
        self, rows: DataFrame, keys: Sequence[str], days: int = 0
    ) -> SeriesTable:
        """Return the table with the most frequent keys of ``rows`` that fit in a broadcast."""
        if self.is_small or not _is_auto_broadcast_enabled(rows):
            return self
        key_counts = rows.groupBy(*keys).count().orderBy(F.desc("count"), *keys)
        popular_keys = key_counts.limit(
            POPULAR_SERIES_BYTES // self.bytes_per_row
        ).select(*keys)
        return replace(self, popular=F.broadcast(materialize(popular_keys)), days=days)

    def attach(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *columns: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``rows`` to the selected ``columns`` of the table, which must include ``keys``."""
        table = self.series.select(*columns).hint(
            "broadcast" if self.is_small else "merge"
        )
        return lookup(rows, table, keys, how)

    def before_shuffle(
        self, rows: DataFrame, keys: Sequence[str], column: str
    ) -> DataFrame:
        """Join ``rows`` to only the series that :meth:`after_shuffle` cannot broadcast."""
        if self.is_small or f"rare_{column}" in rows.columns:
            return rows
        rare_series = self.series.select(*keys, F.col(column).alias(f"rare_{column}"))
        if self.popular is None:
            return lookup(rows, rare_series.hint("merge"), keys, "left")
        # Salt rows with a popular key, as they need no match here. No other key can be skewed.
        id_cols = [name for name, dtype in rows.dtypes if dtype == "bigint"]
        key_hash = F.hash(*keys)
        join_keys = [*keys, "route"]
        rare_series = rare_series.join(
            self.popular, list(keys), "left_anti"
        ).withColumn("route", key_hash)
        flagged = rows.join(
            self.popular.withColumn("is_popular", F.lit(True)), list(keys), "left"
        )
        route = F.when(F.col("is_popular"), F.hash(*keys, *id_cols)).otherwise(key_hash)
        partitioned = spread(
            flagged.withColumn("route", route).drop("is_popular"),
            *join_keys,
            days=self.days,
        )
        return partitioned.join(rare_series.hint("merge"), join_keys, "left").drop(
            "route"
        )

    def after_shuffle(
        self, rows: DataFrame, keys: Sequence[str], column: str
    ) -> DataFrame:
        """Add ``column`` to all ``rows``; output of :meth:`before_shuffle` is not reshuffled."""
        table = self.series.select(*keys, column)
        rare_col = f"rare_{column}"
        if self.is_small:
            return rows.join(F.broadcast(table), list(keys), "left")
        rows = self.before_shuffle(rows, keys, column)
        if self.popular is None:
            return rows.withColumnRenamed(rare_col, column)
        table = table.join(self.popular, list(keys), "left_semi")
        joined = rows.join(F.broadcast(table), list(keys), "left")
        return joined.withColumn(column, F.coalesce(column, rare_col)).drop(rare_col)


def _is_auto_broadcast_enabled(rows: DataFrame) -> bool:
    return not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def join_by_day(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Broadcast join on ``day``; with one row per calendar day, the table is always small."""
    return rows.join(F.broadcast(days), "day")


def colocate(rows: DataFrame, *keys: str) -> DataFrame:
    """Rebalance rows by ``keys``, keeping each key in one partition unless it is skewed.

    Rows exploded downstream can then be partially aggregated by key before the next shuffle.
    """
    return rows.hint("rebalance", *keys)


def spread(rows: DataFrame, *keys: Column | str, days: int = 0) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions before expensive per-row work.

    The number of rows per key must be bounded. By default Spark sizes tasks by input bytes, and
    would give a single task a few compact rows that each explode into thousands. If ``days``, the
    total the rows represent, is given, partitions are added to stay within ``DAYS_PER_TASK``.
    """
    return _repartition(rows, -(-days // DAYS_PER_TASK), keys)


def portioned(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition up to ``count`` rows by ``keys``, with a partition per ``ROWS_PER_TASK`` rows.

    The number of rows per key must be bounded. This replaces the shuffle of a downstream window,
    aggregation or join, whose partitions would otherwise grow with the table. Input that fits in
    one task is returned unchanged.
    """
    return (
        rows
        if count <= ROWS_PER_TASK
        else _repartition(rows, -(-count // ROWS_PER_TASK), keys)
    )


def _repartition(
    rows: DataFrame, min_partitions: int, keys: Sequence[Column | str]
) -> DataFrame:
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(min_partitions, shuffle_partitions), *keys)
