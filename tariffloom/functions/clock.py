"""Date and wall-clock time functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffloom.functions import bitsets

HOURS_PER_DAY = 24
PERIODS_PER_DAY = 48
MINUTES_PER_PERIOD = 30
ALL_HOURS = (1 << HOURS_PER_DAY) - 1


def format_year_month(day: Column | str) -> Column:
    """Format a date as 'yyyy-MM'."""
    return F.date_format(day, "yyyy-MM")


def format_month(day: Column | str) -> Column:
    """Format a date's month as '01' to '12'."""
    return zero_pad(F.month(day))


def month_day(day: Column) -> Column:
    """Format a date as 'MM-dd'."""
    return F.date_format(day, "MM-dd")


def format_hour(hour: Column) -> Column:
    """Format an hour as '00' to '23' using a lookup, which is cheaper than per-row formatting."""
    return F.get(F.lit([f"{h:02}" for h in range(HOURS_PER_DAY)]), hour)


def zero_pad(number: Column) -> Column:
    """Format a number below 100 as a zero-padded, two-digit string."""
    return F.lpad(number.cast("string"), 2, "0")


def is_weekend(day: Column) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def is_leap_day(day: Column) -> Column:
    """Check whether a date is 29 February."""
    return (F.month(day) == 2) & (F.dayofmonth(day) == 29)


def count_distinct_days_in_month(day: Column | str) -> Column:
    """Count the distinct dates in a group. All dates must fall in the same month.

    This aggregate avoids the extra shuffle of a general distinct count.
    """
    return F.bit_count(F.bit_or(bitsets.singleton_bitset(F.dayofmonth(day)))).cast(
        "bigint"
    )


def hour_start(day: Column, hour: Column) -> Column:
    """Return the start timestamp of an hour on ``day``. Hour 24 is the next midnight."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def period_start(day: Column, period_index: Column) -> Column:
    """Return the start timestamp of a zero-based half-hour period. Index 48 is next midnight."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(
        mins=period_index * MINUTES_PER_PERIOD
    )


def wall_clock_diff(start: str, end: str, unit: str) -> Column:
    """Count whole ``unit`` intervals (e.g. '30 MINUTE') between two wall-clock SQL expressions.

    ``timestampdiff`` would convert both via the session time zone, shifting times in a DST gap.
    """
    return F.expr(f"({end} - {start}) div INTERVAL {unit}")


def hour_of_period(period_index: Column) -> Column:
    """Convert a zero-based half-hour period index to the hour of day."""
    return F.shiftright(period_index, 1)
