"""The trailing one-year date window of a run, under the four supported conventions.

``before_day``   the year up to the day before the given one
``through_day``  the year up to and including the given day
``month_end``    the year up to the end of the given day's month
``last_365``     the 365 days up to and including the given day

All except ``last_365`` exclude 29 February, so that every year has the same hours.
"""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.clock import is_leap_day

_DAY = timedelta(days=1)
_LEAP_DAY = (2, 29)


def _subtract_year(day: date) -> date:
    non_leap_day = day - _DAY if (day.month, day.day) == _LEAP_DAY else day
    return non_leap_day.replace(year=day.year - 1)


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date
    keeps_leap_day: bool = False

    @classmethod
    def before_day(cls, day: date) -> "DateWindow":
        """Return the one-year window ending the day before ``day``."""
        return cls(_subtract_year(day), day - _DAY)

    @classmethod
    def through_day(cls, day: date) -> "DateWindow":
        """Return the one-year window ending on ``day``."""
        return cls(_subtract_year(day) + _DAY, day)

    @classmethod
    def month_end(cls, day: date) -> "DateWindow":
        """Return the one-year window ending on the last day of the month containing ``day``."""
        return cls.through_day(day.replace(day=monthrange(day.year, day.month)[1]))

    @classmethod
    def last_365(cls, day: date) -> "DateWindow":
        """Return the 365-day window ending on ``day``."""
        return cls(day - 364 * _DAY, day, keeps_leap_day=True)

    def with_leap_day(self) -> "DateWindow":
        """Return a copy of the window that includes leap days, as required for billing."""
        return DateWindow(self.first, self.last, keeps_leap_day=True)

    def days(self) -> list[date]:
        """Return the window's dates in ascending order."""
        all_days = (
            self.first + offset * _DAY
            for offset in range((self.last - self.first).days + 1)
        )
        return [
            day
            for day in all_days
            if self.keeps_leap_day or (day.month, day.day) != _LEAP_DAY
        ]

    def months(self) -> list[str]:
        """Return the months that overlap the window, as 'yyyy-MM', in ascending order."""
        return sorted({f"{day:%Y-%m}" for day in self.days()})

    def as_array(self) -> Column:
        """Return the window's dates as a constant array column."""
        return F.split(F.lit(",".join(map(str, self.days()))), ",").cast("array<date>")

    def day_at(self, index: Column) -> Column:
        """Return the date at a zero-based index in the window."""
        return F.get(self.as_array(), index)

    def month_spans(self) -> Column:
        """Return a constant array of each month's label, window offset, and first and last date."""
        spans = []
        for month, group in groupby(
            enumerate(self.days()), lambda entry: f"{entry[1]:%Y-%m}"
        ):
            offsets, days = zip(*group)
            spans.append(
                f"struct('{month}' AS cal_month, {offsets[0]} AS month_offset,"
                f" DATE '{days[0]}' AS month_first, DATE '{days[-1]}' AS month_last)"
            )
        return F.expr(f"array({', '.join(spans)})")


def expand_trailing_years(dates: DataFrame) -> DataFrame:
    """Expand each ``as_of`` date into one row per convention and day of its trailing window.

    Adds ``convention``, ``cal_date`` and ``day_no``, the day's one-based position in the window.
    """

    def sequence_without_leap_day(start: Column, end: Column) -> Column:
        return F.filter(F.sequence(start, end), lambda day: ~is_leap_day(day))

    as_of = F.col("as_of")
    month_end = F.last_day(as_of)
    windows = {
        "before_day": sequence_without_leap_day(F.add_months(as_of, -12), as_of - 1),
        "through_day": sequence_without_leap_day(F.add_months(as_of, -12) + 1, as_of),
        "month_end": sequence_without_leap_day(
            F.add_months(month_end, -12) + 1, month_end
        ),
        "last_365": F.sequence(as_of - 364, as_of),
    }
    return (
        dates.withColumns(windows)
        .unpivot(dates.columns, list(windows), "convention", "days")
        .select(
            *dates.columns,
            "convention",
            F.posexplode("days").alias("index", "cal_date"),
        )
        .withColumn("day_no", F.col("index") + 1)
        .drop("index")
    )
