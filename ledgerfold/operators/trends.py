"""Moving averages of close prices, in the trading currency and over each ticker's trading days.

Every input here has one row per ticker and day, so a ticker's window is bounded by its history.
"""

from __future__ import annotations

import gzip
import math
import operator
from collections.abc import Iterable
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import zero_if_null
from ledgerfold.functions.series import array_sum, collect_sorted
from ledgerfold.functions.text import format_csv_number, csv_text
from ledgerfold.operators.joins import SeriesTable, lookup, salted_join, spread
from ledgerfold.operators.reports import with_owner_stem
from ledgerfold.operators.running import cumulative_window
from ledgerfold.settings import validate_periods
from ledgerfold.sources.files import shared_texts, write_shared_texts
from ledgerfold.sources.schemas import HOLDING
from ledgerfold.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Relative tolerance within which two averages are treated as equal.
CROSSOVER_TOLERANCE = 1e-9

HOLDERS_PER_SALT = 200

# Estimated size of one series value, either including array offsets or as compressed text.
_CELL_BYTES = 12


def quote_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by quote date."""
    return Window.partitionBy("ticker").orderBy("quote_date")


def moving_averages(closes: DataFrame, periods: Iterable[int]) -> DataFrame:
    """Add ``ma_<n>``: the mean of the last n closes, or null unless all n bars have a close.

    Spark recomputes a sliding frame's sum for every row, so only short blocks are summed that way.
    Each period combines whole blocks and a remainder: about 2 sqrt(n) additions instead of n.
    Nothing is subtracted, so an outlier cannot cause precision loss after it leaves the window.
    """
    periods, ticker_window = validate_periods(periods), quote_date_window()
    block_size = math.isqrt(max(periods, default=1))

    def rolling_sum(num_bars: int) -> Column:
        return F.sum("close_or_nan").over(ticker_window.rowsBetween(1 - num_bars, 0))

    def rolling_mean(period: int) -> Column:
        remainder = period % block_size
        block_sums = [
            F.lag("block_sum", offset).over(ticker_window)
            for offset in range(remainder, period, block_size)
        ]
        total = reduce(
            operator.add,
            [*block_sums, rolling_sum(remainder)] if remainder else block_sums,
        )
        return F.when(F.col("bar_no") >= period, F.nanvl(total / period, F.lit(None)))

    # Sums skip nulls but propagate NaN, so use NaN to mark a missing close.
    return (
        spread(closes, "ticker")
        .withColumn("close_or_nan", F.coalesce("close_price", F.lit(math.nan)))
        .withColumns(
            {
                "bar_no": F.row_number().over(ticker_window),
                "block_sum": rolling_sum(block_size),
            }
        )
        .select(
            *closes.columns,
            *(rolling_mean(period).alias(f"ma_{period}") for period in periods),
        )
    )


def exponential_averages(closes: DataFrame, periods: Iterable[int]) -> DataFrame:
    """Add ``ema_<n>`` to the bars with a non-null close, using a smoothing factor of 2/(n+1).

    Each value depends on the previous one, which a window frame cannot express, so the recurrence
    runs in pandas, one ticker at a time.
    """
    spans = validate_periods(periods)

    def add_emas(bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("quote_date")
        close = bars["close_price"]
        return bars.assign(
            **{f"ema_{n}": close.ewm(span=n, adjust=False).mean() for n in spans}
        )

    schema_fields = ["ticker string", "quote_date date", "close_price double"]
    schema_fields += [f"ema_{n} double" for n in spans]
    return (
        spread(closes.filter(F.col("close_price").isNotNull()), "ticker")
        .groupBy("ticker")
        .applyInPandas(add_emas, ", ".join(schema_fields))
    )


def trend_series(
    closes: DataFrame, periods: Iterable[int], max_days: int
) -> SeriesTable:
    """Collect each ticker's bars and moving averages into a ``series`` sized for ``max_days``."""
    averages = moving_averages(closes, periods)
    fields = [name for name in averages.columns if name != "ticker"]
    series = averages.groupBy("ticker").agg(collect_sorted(*fields).alias("series"))
    return SeriesTable.measure(series, max_days * len(fields) * _CELL_BYTES)


def with_series(holdings: DataFrame, series: DataFrame) -> DataFrame:
    """Join each holding to its ticker's series, salting the key to limit skew on popular tickers."""
    return salted_join(holdings, series, ["ticker"], HOLDERS_PER_SALT)


def held_trends(holdings: DataFrame, trends: SeriesTable) -> DataFrame:
    """Explode :func:`trend_series` into one row per holding and bar, with the asset name."""
    if trends.is_small:
        joined = trends.attach(
            spread(holdings, *HOLDING), ["ticker"], "ticker", "series"
        )
    else:
        joined = with_series(holdings, trends.series)
    return joined.select(*HOLDING, "asset_name", F.inline("series"))


def _compress(texts: pa.Array) -> pa.Array:
    return pa.array(
        (gzip.compress(text.as_buffer(), 6, mtime=0) for text in texts), pa.binary()
    )


def write_trends(
    holdings: DataFrame,
    trends: SeriesTable,
    folder: str,
    suffix: str,
    assets_per_file: int,
) -> DataFrame:
    """Write :func:`held_trends` as one gzipped CSV file per owner, or several for a large owner.

    Concatenated gzip streams form a valid file, so each asset's lines are formatted and compressed
    once for all its owners and are never shuffled. Returns each file's ``stem`` and ``error``.
    """
    fields = trends.series.schema["series"].dataType.elementType.names
    num_days = trends.bytes_per_row // (len(fields) * _CELL_BYTES)
    asset_count, holding_count = holdings.agg(
        F.count_distinct("asset_id"), F.count("*")
    ).first()

    assets = holdings.select("asset_id", "asset_name", "ticker").distinct()
    asset_series = trends.attach(assets, ["ticker"], "ticker", "series")
    line_prefix = F.format_string("%d,%s,", "asset_id", csv_text(F.col("asset_name")))
    lines = F.transform(
        "series",
        lambda bar: F.concat_ws(
            ",", *(format_csv_number(bar[name]) for name in fields)
        ),
    )
    body = F.call_function("array_join", lines, F.concat(F.lit("\n"), line_prefix))
    compressed = F.arrow_udf(_compress, "binary")(
        F.concat(line_prefix, body, F.lit("\n"))
    )
    partitioned_series = spread(
        asset_series, "asset_id", days=asset_count * num_days * len(fields)
    )
    header = gzip.compress(
        f"asset_id,asset_name,{','.join(fields)}\n".encode(), mtime=0
    )
    is_last = (
        F.lead("asset_id").over(Window.partitionBy("stem").orderBy("asset_id")).isNull()
    )

    with shared_texts(
        partitioned_series.select("asset_id", compressed.alias("text"))
    ) as text_locations:
        quoted_holdings = lookup(holdings.select(*HOLDING), text_locations, "asset_id")
        chunks = with_owner_stem(quoted_holdings, "Trends", assets_per_file)
        ordered_chunks = spread(
            chunks, "stem", days=holding_count * num_days
        ).withColumn("is_last", is_last)
        return write_shared_texts(ordered_chunks, folder, suffix, header)


def latest_averages(requests: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute the latest averages for each request of ``ticker``, ``start_date`` and ``periods``.

    For each period, adds the last bar, its ``moving_average`` over bars since the start date, and
    the number of bars with an average (``points``). A bar's run length of non-null closes shows
    whether it has an average for any period and start, so no full series is averaged per request.
    """
    running_window = cumulative_window(quote_date_window())
    last_null_bar = F.max(F.when(F.col("close_price").isNull(), F.col("bar_no"))).over(
        running_window
    )
    history = (
        closes.withColumn("bar_no", F.row_number().over(quote_date_window()))
        .withColumn("streak", F.col("bar_no") - zero_if_null(last_null_bar))
        .groupBy("ticker")
        .agg(collect_sorted("quote_date", "close_price", "streak").alias("bars"))
        .select(
            "ticker",
            F.col("bars.quote_date").alias("dates"),
            F.col("bars.close_price").alias("closes"),
            F.col("bars.streak").alias("streaks"),
        )
    )
    period = F.col("period")
    bars_in_range = F.col("in_range")
    has_enough_bars = period <= bars_in_range
    num_windows = bars_in_range - period + 1
    complete_windows = F.filter(
        F.slice("streaks", -num_windows, num_windows), lambda streak: streak >= period
    )
    average = array_sum(F.slice("closes", -period, period)) / period
    return (
        with_series(requests, history)
        .withColumn(
            "in_range",
            F.size(F.filter("dates", lambda day: day >= F.col("start_date"))),
        )
        .withColumn("quote_date", F.element_at("dates", -1))
        .filter(F.col("quote_date") >= F.col("start_date"))
        .withColumn("period", F.explode("periods"))
        .withColumns(
            {
                "close_price": F.element_at("closes", -1),
                "moving_average": F.when(has_enough_bars, average),
                "points": F.when(has_enough_bars, F.size(complete_windows))
                .otherwise(0)
                .cast("long"),
            }
        )
        .drop("dates", "closes", "streaks", "in_range", "periods")
    )


def crossovers(closes: DataFrame, short_period: int, long_period: int) -> DataFrame:
    """Return the bars where the short moving average crosses above or below the long one."""
    short_ma = F.col(f"ma_{short_period}")
    long_ma = F.col(f"ma_{long_period}")
    exceeds_tolerance = F.abs(short_ma - long_ma) > CROSSOVER_TOLERANCE * F.greatest(
        F.abs(short_ma), F.abs(long_ma)
    )
    return (
        moving_averages(closes, (short_period, long_period))
        .filter(exceeds_tolerance)
        .withColumn("direction", F.when(short_ma > long_ma, "above").otherwise("below"))
        .withColumn("previous", F.lag("direction").over(quote_date_window()))
        .filter(F.col("direction") != F.col("previous"))
        .select("ticker", "quote_date", "direction", "close_price", short_ma, long_ma)
    )
