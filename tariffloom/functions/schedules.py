"""Set operations on schedules.

A *schedule* defines when a component applies, as an array with one 24-bit hour mask per day in a
date window. A year takes 365 integers in one row instead of 8,760 rows, so components can be
compared, matched and counted without exploding them into hourly rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffloom.functions import bitsets


def empty(num_days: int) -> Column:
    """Return a schedule of ``num_days`` days with no active hours."""
    return F.array_repeat(F.lit(0), num_days)


def intersection(left: Column | str, right: Column | str) -> Column:
    """Return the hours that are active in both schedules."""
    return F.zip_with(left, right, lambda a, b: a.bitwiseAND(b))


def difference(schedule: Column | str, removed: Column | str) -> Column:
    """Subtract the hours in ``removed`` from ``schedule``, treating a null ``removed`` as empty."""
    return F.coalesce(F.zip_with(schedule, removed, bitsets.difference), schedule)


def union(left: Column | str, right: Column | str) -> Column:
    """Return the hours that are active in either schedule, treating a null ``left`` as empty."""
    return F.coalesce(F.zip_with(left, right, lambda a, b: a.bitwiseOR(b)), right)


def union_all(schedules: Column) -> Column:
    """Return the union of an array of schedules."""
    return F.aggregate(schedules, F.lit(None).cast("array<int>"), union)


def cover(schedules: Column, num_days: int) -> Column:
    """Reduce an array of schedules to a struct of union (``any``) and overlap (``several``)."""

    def merge(acc: Column, schedule: Column) -> Column:
        overlap = union(acc["several"], intersection(acc["any"], schedule))
        return F.struct(
            union(acc["any"], schedule).alias("any"), overlap.alias("several")
        )

    initial = empty(num_days)
    return F.aggregate(
        schedules, F.struct(initial.alias("any"), initial.alias("several")), merge
    )


def hour_count(schedule: Column | str) -> Column:
    """Count the active hours in a schedule."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        schedule, zero, lambda acc, hour_mask: acc + F.bit_count(hour_mask)
    )


def day_count(schedule: Column | str) -> Column:
    """Count the days in a schedule with at least one active hour."""
    return F.size(F.array_remove(schedule, 0)).cast("bigint")


def fingerprint(value: Column) -> Column:
    """Hash a struct or array of schedules with SHA-256 to get a compact key for equality checks."""
    return F.sha2(F.to_json(value), 256)
