"""Price feed metrics, updated incrementally as new, late and revised bars arrive in any order."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.dates import utc_date
from ledgerfold.functions.series import array_sum, collect_sorted
from ledgerfold.operators.pricing import screen_status
from ledgerfold.operators.quotes import BAR_KEY, latest_fetched
from ledgerfold.settings import PERIODS, START_DATE, as_date, validate_periods
from ledgerfold.sources.stored import StoredTable
from ledgerfold.streaming.runner import Pace, read_stream, run_stream
from ledgerfold.workspace import materialize, output_folder

# A bar is on time if it is first downloaded no more than this many days after its date.
ON_TIME_DAYS = 1

_CLOSES = [*BAR_KEY, "close_price", "fetched_at"]
_COUNTS = ("bars", "null_closes", "revised_bars", "late_bars")


def _count_deltas(bars: DataFrame, weight: int) -> DataFrame:
    """Return each bar's contribution to its ticker's counts. A ``weight`` of -1 retracts it."""
    conditions = (
        F.lit(True),
        F.col("close_price").isNull(),
        F.col("fetched_at") != F.col("first_fetched_at"),
        F.datediff(utc_date("first_fetched_at"), "quote_date") > ON_TIME_DAYS,
    )
    deltas = (
        F.when(cond, weight).otherwise(0).alias(name)
        for name, cond in zip(_COUNTS, conditions)
    )
    return bars.select("ticker", *deltas, F.col("quote_date").alias("last_quote_date"))


def _feed_health(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _COUNTS)
    totals = counts.groupBy("ticker").agg(
        *sums, F.max("last_quote_date").alias("last_quote_date")
    )
    return totals.withColumn(
        "status", screen_status(F.col("bars"), F.col("null_closes"))
    )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = START_DATE,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track null closes, revisions and late arrivals per ticker from ``start_date`` onward.

    Each batch retracts the previous counts of its bars and adds their new counts, which avoids
    reaggregating a ticker's full history.
    """
    start = as_date(start_date)
    folder = output_folder(spark, store_dir, "stream-feed-health")
    bars_table = StoredTable(
        spark,
        f"{folder}/days",
        "ticker string, quote_date date, close_price double, fetched_at timestamp,"
        " first_fetched_at timestamp",
        BAR_KEY,
        "quote_date",
    )
    health_table = StoredTable(
        spark,
        f"{folder}/tickers",
        "ticker string, bars bigint, null_closes bigint, revised_bars bigint, late_bars bigint,"
        " last_quote_date date, status string",
        ["ticker"],
    )

    def apply_batch(bars: DataFrame, version: int) -> None:
        existing_bars = materialize(bars_table.read(among=bars.select(*BAR_KEY)))
        merged_bars = (
            bars.withColumn("first_fetched_at", F.col("fetched_at"))
            .unionByName(existing_bars)
            .groupBy(*BAR_KEY)
            .agg(
                F.max_by("close_price", "fetched_at").alias("close_price"),
                F.max("fetched_at").alias("fetched_at"),
                F.min("first_fetched_at").alias("first_fetched_at"),
            )
        )
        previous_counts = health_table.read(among=bars.select("ticker")).drop("status")
        deltas = _count_deltas(merged_bars, 1).union(_count_deltas(existing_bars, -1))
        # Commit the counts first: once the bars are updated, a replay cannot retract old counts.
        health_table.write(version, _feed_health(previous_counts.union(deltas)))
        bars_table.write(version, merged_bars)

    stream = read_stream(spark, data_dir, "price_bars", pace).filter(
        F.col("quote_date") >= start
    )
    run_stream(stream.select(*_CLOSES), folder, apply_batch, pace)
    return health_table.read()


def stream_moving_averages(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Iterable[int] = PERIODS,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the latest close and moving averages for each ticker.

    Besides the results, each ticker's state holds only as many bars as the longest period needs.
    Dates are never deleted, so a bar evicted from that window cannot affect later results.
    """
    periods = validate_periods(periods)
    folder = output_folder(spark, store_dir, "stream-moving-averages")
    folder = f"{folder}/periods_{'_'.join(map(str, periods))}"
    columns = [
        "ticker string, quote_date date, close_price double",
        *(f"ma_{period} double" for period in periods),
        "tail array<struct<quote_date: date, close_price: double, fetched_at: timestamp>>",
    ]
    averages_table = StoredTable(
        spark, f"{folder}/tickers", ", ".join(columns), ["ticker"]
    )

    def compute_moving_average(period: int) -> Column:
        total = array_sum(F.slice("bars.close_price", -period, period))
        return F.when(F.size("bars") >= period, total / period).alias(f"ma_{period}")

    def apply_batch(bars: DataFrame, version: int) -> None:
        buffered_bars = averages_table.read(among=bars.select("ticker")).select(
            "ticker", F.inline("tail")
        )
        window_size = F.least(F.size("bars"), F.lit(max(periods, default=1)))
        updated_averages = (
            latest_fetched(bars.unionByName(buffered_bars), BAR_KEY)
            .groupBy("ticker")
            .agg(
                collect_sorted("quote_date", "close_price", "fetched_at").alias("bars")
            )
            .select(
                "ticker",
                F.element_at("bars.quote_date", -1).alias("quote_date"),
                F.element_at("bars.close_price", -1).alias("close_price"),
                *map(compute_moving_average, periods),
                F.slice("bars", -window_size, window_size).alias("tail"),
            )
        )
        averages_table.write(version, updated_averages)

    stream = read_stream(spark, data_dir, "price_bars", pace).select(*_CLOSES)
    run_stream(stream, folder, apply_batch, pace)
    return averages_table.read().drop("tail")
