"""Test edge cases of column expressions and the calendar."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerfold.functions import dates, numbers, text
from ledgerfold.operators.calendar import Calendar
from ledgerfold.operators.trends import moving_averages


def evaluate(spark, column_fn, values):
    df = spark.range(1).select(F.explode(F.lit(values)).alias("value"))
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_round_cents_rounds_double_value_half_away_from_zero(spark):
    values = [1.005, 0.125, -0.125, 0.135, -0.001, 1e300, None]

    rounded = evaluate(spark, numbers.round_cents, values)

    assert rounded == [1.0, 0.13, -0.13, 0.14, 0.0, 1e300, None]
    assert math.copysign(1, rounded[4]) == 1


def test_stable_sum_is_independent_of_partitioning(spark):
    def compute_sum(n_partitions):
        df = spark.range(0, 5_000, 1, n_partitions)
        return df.agg(numbers.stable_sum(F.col("id") * 0.1 + 1e6)).first()[0]

    assert (
        compute_sum(1)
        == compute_sum(7)
        == math.fsum(index * 0.1 + 1e6 for index in range(5_000))
    )


def test_add_units_preserves_eight_decimal_places(spark):
    def add_to_self(value):
        return numbers.add_units(
            value.cast(numbers.QUANTITY_TYPE), value.cast(numbers.QUANTITY_TYPE)
        )

    assert evaluate(spark, add_to_self, ["99999999999999999999.00000001"]) == [
        Decimal("199999999999999999998.00000002")
    ]


def test_parse_iso_date_rejects_invalid_and_malformed_dates(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-3-01",
        " 2025-03-01",
        "2025-03-01\n",
        "0000-01-01",
        "2025",
        "",
    ]

    parsed = evaluate(spark, dates.parse_iso_date, ["2024-02-29", *invalid_dates])

    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_csv_text_quotes_only_when_needed(spark):
    cells = evaluate(
        spark, text.csv_text, ["Plain name", 'a,"b"', " padded", "two\nlines", None]
    )

    assert cells == ["Plain name", '"a,""b"""', '" padded"', '"two\nlines"', ""]


def test_calendar_maps_dates_to_slots(spark):
    calendar = Calendar((date(2025, 1, 31), date(2025, 2, 3), date(2025, 2, 4)))
    days = [date(2025, 1, 30) + timedelta(offset) for offset in (0, 1, 2, 5, 6)] + [
        None
    ]

    def get_slots(day):
        return F.array(
            calendar.slot_until(day), calendar.slot_of(day), calendar.slot_from(day)
        )

    assert evaluate(spark, get_slots, days) == [
        [-1, None, 0],
        [0, 0, 0],
        [0, None, 1],
        [2, 2, 2],
        [2, None, 3],
        [None, None, 3],
    ]
    assert calendar.month_ends().days == calendar.days[::2]
    assert calendar.since(date(2025, 2, 4), lead_in=1) == calendar.last(2)


def test_calendar_expression_stays_small_with_outlier_dates(spark):
    calendar = Calendar(
        (date(1900, 1, 1), date(2025, 1, 2), date(2025, 1, 3), date.max)
    )
    days = [
        date(1899, 1, 1),
        date(1950, 1, 1),
        date(2025, 1, 3),
        date(5000, 1, 1),
        date.max,
    ]

    assert evaluate(spark, calendar.slot_from, days) == [0, 1, 2, 3, 3]
    assert evaluate(spark, calendar.slot_until, days) == [-1, 0, 2, 2, 3]
    assert len(str(calendar.slot_from(F.col("day")))) < 100_000


def test_moving_average_requires_full_window_and_recovers_after_outlier(spark):
    prices_df = spark.sql(
        """SELECT 'A' AS ticker, DATE '2025-01-01' + pos AS quote_date, col AS close_price
           FROM posexplode(array(1e300, 1, 2, 3, NULL, 5, 6, 7))"""
    )

    rows = sorted(moving_averages(prices_df, [3, 9]).collect())

    outlier_avg = pytest.approx(1e300 / 3)
    assert [row.ma_3 for row in rows] == [
        None,
        None,
        outlier_avg,
        2,
        None,
        None,
        None,
        6,
    ]
    assert [row.ma_9 for row in rows] == [None] * 8
