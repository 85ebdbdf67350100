"""The report calendar, derived from the quote dates of one currency pair."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.series import array_literal
from ledgerfold.settings import DOLLAR_PAIR

_EPOCH = date(1970, 1, 1)
_PAGE_BITS = 9
_PAGE_DAYS = 1 << _PAGE_BITS


def get_calendar_days(rates: DataFrame, pair: str = DOLLAR_PAIR) -> DataFrame:
    """Return the distinct quote dates for ``pair``, regardless of the rate's value."""
    return rates.filter(F.col("fx_pair") == pair).select("quote_date").distinct()


@dataclass(frozen=True)
class Calendar:
    """Report days in ascending order. A day's zero-based index is its *slot* in every series.

    The number of distinct dates depends on the length of the history (about 260 a year), not on
    table size, so the calendar is embedded in the query plan as a literal and needs no join.
    """

    days: tuple[date, ...]

    @classmethod
    def from_rates(cls, rates: DataFrame, pair: str = DOLLAR_PAIR) -> Calendar:
        """Build a calendar from the full quote history of ``pair``."""
        return cls(
            tuple(
                sorted(
                    row.quote_date for row in get_calendar_days(rates, pair).collect()
                )
            )
        )

    def __len__(self) -> int:
        return len(self.days)

    def since(self, start: date, lead_in: int = 0) -> Calendar:
        """Return the days from ``start`` onwards, plus up to ``lead_in`` preceding days."""
        return Calendar(self.days[max(bisect_left(self.days, start) - lead_in, 0) :])

    def last(self, count: int) -> Calendar:
        """Return the last ``count`` days, or all days if there are fewer."""
        return Calendar(self.days[max(len(self) - count, 0) :])

    def month_ends(self) -> Calendar:
        """Return the last report day of each month, including a partial month."""
        return Calendar(
            tuple({(day.year, day.month): day for day in self.days}.values())
        )

    def left_in_month(self, slot: Column) -> Column:
        """Return the number of slots after ``slot`` in the same month."""
        months = (
            list(days)
            for _, days in groupby(self.days, lambda day: (day.year, day.month))
        )
        remaining = (count for days in months for count in reversed(range(len(days))))
        return F.get(array_literal(remaining, "int"), slot)

    def date_at(self, slot: Column) -> Column:
        """Return the date at ``slot``, or null if it is out of range."""
        return F.date_from_unix_date(F.get(self._epoch_days, slot))

    def slot_from(self, day: Column) -> Column:
        """Return the first slot on or after ``day``; ``len(self)`` if none or ``day`` is null."""
        return self._days_before(F.datediff(day, F.lit(self._origin)))

    def slot_until(self, day: Column) -> Column:
        """Return the last slot on or before ``day``; -1 if none, or null if ``day`` is null."""
        next_offset = F.datediff(day, F.lit(self._origin)) + 1
        return F.when(day.isNotNull(), self._days_before(next_offset) - 1)

    def slot_of(self, day: Column) -> Column:
        """Return the slot that exactly matches ``day``, or null if it is not in the calendar."""
        slot = self.slot_from(day)
        return F.when(self.date_at(slot) == day, slot)

    def _days_before(self, offset: Column) -> Column:
        clamped_offset = F.greatest(F.least(offset, F.lit(self._span)), F.lit(0))
        shifts, ranks = self._rank_pages
        return F.get(
            ranks,
            clamped_offset + F.get(shifts, F.shiftright(clamped_offset, _PAGE_BITS)),
        )

    @property
    def _origin(self) -> date:
        return self.days[0] if self.days else _EPOCH

    @property
    def _span(self) -> int:
        return (self.days[-1] - self._origin).days + 1 if self.days else 0

    @cached_property
    def _epoch_days(self) -> Column:
        return array_literal(((day - _EPOCH).days for day in self.days), "int")

    @cached_property
    def _rank_pages(self) -> tuple[Column, Column]:
        """Paged lookup table: each page's index shift and each date's count of earlier report days.

        Consecutive empty pages are deduplicated, so an outlier quote in the year 9999 adds two
        pages rather than three million dates.
        """
        offsets = [(day - self._origin).days for day in self.days]
        shifts, ranks, page_positions = [], [], {}
        for start in range(0, self._span + 1, _PAGE_DAYS):
            page = range(start, start + _PAGE_DAYS)
            slot_range = bisect_left(offsets, page.start), bisect_left(
                offsets, page.stop
            )
            if slot_range not in page_positions:
                page_positions[slot_range] = len(ranks)
                ranks += [bisect_left(offsets, offset) for offset in page]
            shifts.append(page_positions[slot_range] - start)
        return array_literal(shifts, "int"), array_literal(ranks, "int")
