"""Validate meter readings and deduplicate them to one version per half hour.

The *latest* reading for a meter and half hour is the valid row with the latest ``received_at``,
with ties broken by the highest ``reading_id``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffloom.functions import bitsets
from tariffloom.functions.clock import (
    MINUTES_PER_PERIOD,
    PERIODS_PER_DAY,
    wall_clock_diff,
    period_start,
)
from tariffloom.functions.energy import to_wh, total
from tariffloom.functions.vectors import divide
from tariffloom.operators.registers import METER_KEY
from tariffloom.operators.relational import last_per_key, estimate_partition_count

DAY_KEY = [*METER_KEY, "read_date"]
DATE_ORDER = ["read_date", *METER_KEY]
PERIOD_KEY = [*DAY_KEY, "period_no"]
VERSION_ORDER = ["received_at", "reading_id"]
LATEST_READING_COLUMNS = [
    *PERIOD_KEY,
    "reading_id",
    "kwh",
    "kvarh",
    "quality",
    "received_at",
]

VALID = "valid"
HAS_DAY_KEY = " AND ".join(f"{name} IS NOT NULL" for name in DAY_KEY)
HAS_PERIOD = f"period_no BETWEEN 1 AND {PERIODS_PER_DAY}"

# Conditions a valid row must satisfy, keyed by rejection reason, in order of precedence.
_VALIDATION_RULES = {
    "missing_key": HAS_DAY_KEY,
    "bad_period": HAS_PERIOD,
    "missing_value": "kwh IS NOT NULL",
    "negative_value": "kwh >= 0",
}


def verdict() -> Column:
    """Return the name of the first validation rule a raw row fails, or 'valid'."""
    when_clauses = (
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in _VALIDATION_RULES.items()
    )
    return F.expr(f"CASE {' '.join(when_clauses)} ELSE '{VALID}' END")


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the valid rows, using predicates that can be pushed down to the file scan."""
    return readings.where(" AND ".join(_VALIDATION_RULES.values()))


def filter_rejected_readings(readings: DataFrame) -> DataFrame:
    """Return the invalid rows, with the rejection reason in ``verdict``."""
    return readings.withColumn("verdict", verdict()).where(F.col("verdict") != VALID)


def latest_versions(valid: DataFrame) -> DataFrame:
    """Deduplicate valid rows to the latest version for each meter and half hour."""
    return last_per_key(valid, PERIOD_KEY, VERSION_ORDER)


def aggregate_per_period(aggregate_sql: str) -> Column:
    """Apply a SQL aggregate to each ``period_no`` separately, returning a 48-element array."""
    periods = range(1, PERIODS_PER_DAY + 1)
    elements_sql = ", ".join(
        f"{aggregate_sql} FILTER (WHERE period_no = {period})" for period in periods
    )
    return F.expr(f"array({elements_sql})")


def meter_days(
    readings: DataFrame, *, split_by: str | None = None, kwh: Column | None = None
) -> DataFrame:
    """Return a row per meter and day, with each period's latest reading (or null) in ``wh``.

    A single fixed-size aggregate deduplicates versions and packs the day into an array. A day's
    rows are mostly colocated, so the shuffle and all downstream joins handle up to 48 times fewer
    rows, and each task emits a heavily duplicated row only once.

    ``split_by`` names an extra grouping column, and ``kwh`` overrides the value that is packed.
    No further per-period values fit: Spark's codegen supports aggregates of up to 100 fields.
    """
    return _aggregate_latest_values(
        readings, to_wh(F.col("kwh") if kwh is None else kwh), split_by
    )


def demand_days(readings: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return :func:`meter_days` plus ``varh``: each reading's absolute reactive energy, or 0.

    ``extra_aggs`` are additional aggregates over each day's valid rows.
    """
    # Wh and varh each fit in twelve digits, so they are packed into one value per half hour.
    scale = f"{10**12}BD"
    varh = F.abs(F.coalesce(to_wh(F.col("kvarh")), F.lit(0)))
    packed = to_wh(F.col("kwh")) * F.expr(scale) + varh
    return _aggregate_latest_values(readings, packed, **extra_aggs).selectExpr(
        *DAY_KEY,
        *extra_aggs,
        f"transform(wh, pair -> pair DIV {scale}) AS wh",
        f"transform(wh, pair -> bigint(pair % {scale})) AS varh",
    )


def build_meter_days_with_revision(readings: DataFrame) -> DataFrame:
    """Return :func:`meter_days` plus a ``revision`` that increments per valid row of the day."""
    return _aggregate_latest_values(
        readings, to_wh(F.col("kwh")), revision=F.count("*")
    )


def build_detailed_meter_days(readings: DataFrame) -> DataFrame:
    """Return a row per meter and day with the latest ``kwh``, ``kvarh`` and ``quality`` by period.

    The aggregate sorts its input, so the rows are first repartitioned to bound the partition size.
    """
    value_columns = ["kwh", "kvarh", "quality"]
    latest = aggregate_per_period(
        f"max(struct({', '.join(VERSION_ORDER + value_columns)}))"
    ).alias("latest")
    partitioned = filter_valid_readings(readings).repartition(
        estimate_partition_count(readings), *METER_KEY
    )
    days = partitioned.groupBy(*DAY_KEY).agg(latest)
    return days.select(*DAY_KEY, *(f"latest.{name}" for name in value_columns))


def _aggregate_latest_values(
    readings: DataFrame,
    value: Column,
    split_by: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    aggregates = {"wh": aggregate_per_period("max_by(value, version)"), **extra_aggs}
    return (
        filter_valid_readings(readings)
        .withColumns({"value": value, "version": _encode_version()})
        .groupBy([*DAY_KEY, split_by] if split_by else DAY_KEY)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )


def get_reported_periods(readings: DataFrame, *keys: str) -> DataFrame:
    """Return a bitset of the 0-based ``periods`` with a valid row, per meter, day and ``keys``."""
    periods = F.bit_or(bitsets.singleton_bitset(F.col("period_no") - 1))
    return (
        filter_valid_readings(readings)
        .groupBy(*DAY_KEY, *keys)
        .agg(periods.alias("periods"))
    )


def complete_days(days: DataFrame) -> DataFrame:
    """Return the meter days that have all 48 readings."""
    return days.where("forall(wh, reading -> reading IS NOT NULL)")


def compute_load_profiles(days: DataFrame) -> DataFrame:
    """Return complete days with a positive ``total_wh``, adding a ``profile`` that sums to one."""
    return (
        complete_days(days)
        .withColumn("total_wh", total("wh"))
        .where("total_wh > 0")
        .withColumn("profile", divide(F.col("wh"), F.col("total_wh")))
    )


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find the intervals with no valid reading between each meter's first and last reading.

    The window sorts runs of consecutive readings, normally one per day, not individual readings.
    """
    day = F.col("read_date")
    runs = (
        get_reported_periods(readings)
        .select(*DAY_KEY, F.inline(bitsets.runs(F.col("periods"), PERIODS_PER_DAY)))
        .withColumn("run_start", period_start(day, F.col("first")))
        .withColumn("run_end", period_start(day, F.col("last") + 1))
    )
    previous_end = F.lag("run_end").over(
        Window.partitionBy(*METER_KEY).orderBy("run_start")
    )
    gap_length = wall_clock_diff("gap_start", "gap_end", f"{MINUTES_PER_PERIOD} MINUTE")
    return (
        runs.withColumn("gap_start", previous_end)
        .selectExpr(*METER_KEY, "gap_start", "run_start AS gap_end")
        .where("gap_start < gap_end")
        .withColumn("missing_periods", gap_length)
    )


def _encode_version() -> Column:
    """Encode ``VERSION_ORDER`` as one decimal, reserving the full bigint id range per microsecond.

    Unlike a struct it has a fixed width, so Spark can use a hash aggregate instead of sorting.
    """
    return _received_at_micros() * F.expr(f"{2**64}BD") + F.col("reading_id")


def _received_at_micros() -> Column:
    microseconds = wall_clock_diff(
        "TIMESTAMP_NTZ '1970-01-01'", "received_at", "1 MICROSECOND"
    )
    return microseconds.cast("decimal(18,0)")
