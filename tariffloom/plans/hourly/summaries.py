"""Component schedule summaries, computed without exploding a full year into hourly rows."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions import schedules
from tariffloom.functions.clock import wall_clock_diff
from tariffloom.operators.catalog import COMPONENT_KEY, TARIFF_KEY
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.registers import (
    CONTRACT_DATES,
    REGISTER_KEY,
    TARIFF_PAIR_KEY,
    unpivot_tariffs_by_side,
)
from tariffloom.operators.relational import fan_out_join, join_skewed_lookup
from tariffloom.operators.scheduling import (
    split_contract_months,
    expand_days,
    explode_hour_mask,
    to_intervals,
)
from tariffloom.plans.inputs import DEFAULT_RUN_DATE, Inputs
from tariffloom.sources.workspace import materialize


def component_week_grid(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the days in the past year on which each component applies, by weekday and hour.

    A ``day_share`` below 1 reflects the effect of seasons, DST and holidays.
    """
    window = DateWindow.before_day(run_date)
    weekday_counts = Counter(day.isoweekday() for day in window.days())
    total_days = F.element_at(
        F.lit([weekday_counts[weekday] for weekday in range(1, 8)]), F.col("weekday_no")
    )
    day_groups = (
        expand_days(Inputs(spark, data_dir).schedules(window), window)
        .groupBy(
            *COMPONENT_KEY, (F.weekday("cal_date") + 1).alias("weekday_no"), "hours"
        )
        .agg(F.count("*").alias("days"))
    )
    return (
        explode_hour_mask(day_groups)
        .groupBy(*COMPONENT_KEY, "weekday_no", "cal_hour")
        .agg(F.sum("days").alias("days"))
        .withColumn("day_share", F.col("days") / total_days)
    )


def component_intervals(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Collapse the past year's hourly structures into contiguous intervals, using far fewer rows.

    ``end_at`` is exclusive, so hours 7 to 22 run from 07:00 to 23:00.
    """
    window = DateWindow.before_day(run_date)
    intervals = to_intervals(Inputs(spark, data_dir).schedules(window), window)
    return intervals.withColumn(
        "hours", wall_clock_diff("start_at", "end_at", "1 HOUR")
    )


def identical_schedules(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Group tariffs with identical components and schedules to find candidates for merging.

    Tariffs are compared by their resolved hours, regardless of how the catalog defines them. A
    group's ``representative`` is its lowest tariff code.
    """
    components = Inputs(spark, data_dir).schedules(DateWindow.before_day(run_date))
    scheduled_component = F.when(F.col("hours") > 0, F.struct("component", "schedule"))
    fingerprint = schedules.fingerprint(
        F.sort_array(F.collect_list(scheduled_component))
    )
    fingerprints = (
        components.withColumn("hours", schedules.hour_count("schedule"))
        .groupBy(*TARIFF_KEY)
        .agg(fingerprint.alias("fingerprint"), F.sum("hours").alias("schedule_size"))
        .where("schedule_size > 0")
    )
    tariffs = materialize(fingerprints, "fingerprints")
    groups = tariffs.groupBy("side", "fingerprint").agg(
        F.min("tariff").alias("representative"), F.count("*").alias("group_size")
    )
    return join_skewed_lookup(tariffs, groups, ["side", "fingerprint"]).select(
        *TARIFF_KEY, "representative", "group_size", "schedule_size"
    )


def contract_component_hours(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the billable days and hours per register, component and month.

    Only days within the contract period are included. Overlapping contracts each count in full.
    """
    inputs = Inputs(spark, data_dir)
    window = DateWindow.before_day(run_date)
    components = inputs.schedules(window).select(
        *COMPONENT_KEY, "component_group", "schedule"
    )
    registers = unpivot_tariffs_by_side(
        inputs.registers(*TARIFF_PAIR_KEY, *CONTRACT_DATES)
    )
    return (
        split_contract_months(fan_out_join(registers, components, TARIFF_KEY), window)
        .select(
            *REGISTER_KEY,
            "side",
            "component",
            "cal_month",
            "tariff",
            "component_group",
            schedules.day_count("schedule").alias("days"),
            schedules.hour_count("schedule").alias("hours"),
        )
        .where("days > 0")
    )
