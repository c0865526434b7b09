"""Energy unit conversions and operations on daily meter readings.

A meter day is an array of 48 half-hourly readings, with null for a missing reading. Sums use
integer watt-hours, which are as exact as decimal kWh but faster to add.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffloom.functions import bitsets
from tariffloom.functions.binding import let
from tariffloom.functions.clock import hour_of_period

WH_PER_KWH = 1000
READING_KWH = "decimal(12,3)"
TOTAL_KWH = "decimal(22,3)"


def to_wh(kwh: Column) -> Column:
    """Convert kilowatt-hours with three decimal places to integer watt-hours."""
    return (kwh * WH_PER_KWH).cast("bigint")


def to_kwh(wh: Column, data_type: str = TOTAL_KWH) -> Column:
    """Convert integer watt-hours to kilowatt-hours using exact decimal arithmetic."""
    return (wh * F.lit(Decimal(1) / WH_PER_KWH)).cast(data_type)


def total(values: Column | str) -> Column:
    """Sum an array of watt-hours, treating null elements as zero."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(values, zero, lambda acc, wh: acc + F.coalesce(wh, zero))


def filter_readings_by_hours(readings: Column, hours: Column) -> Column:
    """Return a day's non-null readings that fall within the ``hours`` bitset."""

    def apply_mask(mask: Column) -> Column:
        return F.filter(
            readings,
            lambda wh, idx: wh.isNotNull()
            & bitsets.contains(mask, hour_of_period(idx)),
        )

    return let(hours, apply_mask)


def demand_watts(in_kva: Column) -> Column:
    """Compute half-hourly demand from ``wh`` and ``varh`` in watts, or rounded VA if ``in_kva``."""
    apparent_power = F.zip_with(
        "wh", "varh", lambda wh, varh: F.floor(2 * F.hypot(wh, varh) + 0.5)
    )
    return F.when(in_kva, apparent_power).otherwise(
        F.transform("wh", lambda wh: 2 * wh)
    )
