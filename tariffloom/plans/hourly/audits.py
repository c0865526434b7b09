"""Audits of hourly coverage gaps, overlaps and the impact of rule or catalog version changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions import schedules
from tariffloom.functions.clock import ALL_HOURS, hour_start
from tariffloom.functions.schedules import difference, hour_count
from tariffloom.functions.timebands import build_band_rule, bands_by_day, hours_by_day
from tariffloom.operators.calendar import explode_hours
from tariffloom.operators.catalog import (
    ACTIVE,
    COMPONENT_KEY,
    DRAFT,
    NETWORK,
    TARIFF_KEY,
)
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.relational import (
    filter_without_pushdown,
    join_skewed_lookup,
    repartition_for_expansion,
)
from tariffloom.operators.scheduling import (
    add_schedule,
    component_bands,
    get_first_scheduled_hour,
    get_components_with_holiday_calendar,
    explode_daily_array,
)
from tariffloom.plans.inputs import DEFAULT_RUN_DATE, Inputs


def usage_hour_coverage(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the hours with zero, one or multiple usage charges for each tariff that has any.

    Energy is unbilled in hours with no usage charge and billed more than once in hours with
    multiple charges.
    """
    window = DateWindow.before_day(run_date)
    coverage = schedules.cover(F.collect_list("schedule"), len(window.days()))
    return (
        Inputs(spark, data_dir)
        .schedules(window)
        .where("component_group = 'Usage'")
        .groupBy(*TARIFF_KEY)
        .agg(coverage.alias("cover"))
        .where("array_max(cover.any) > 0")
        .withColumn(
            "uncovered",
            F.transform("cover.any", lambda hour_mask: ALL_HOURS - hour_mask),
        )
        .select(
            *TARIFF_KEY,
            hour_count("uncovered").alias("uncovered_hours"),
            hour_count(difference("cover.any", "cover.several")).alias("single_hours"),
            hour_count("cover.several").alias("multiple_hours"),
            get_first_scheduled_hour(F.col("uncovered"), window).alias(
                "first_uncovered"
            ),
        )
    )


def timeband_overlaps(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find components with overlapping structure rows that would duplicate hours in a plain join.

    Days are grouped by their matching time bands, so hours are evaluated only once per group.
    """
    inputs = Inputs(spark, data_dir)
    window = DateWindow.before_day(run_date)
    bands_with_counts = (
        inputs.catalog.component_timebands()
        .groupBy(*COMPONENT_KEY, build_band_rule().alias("band"))
        .count()
        .groupBy(*COMPONENT_KEY)
        .agg(
            F.collect_list(F.col("band").withField("links", F.col("count"))).alias(
                "bands"
            )
        )
    )
    candidates = (
        get_components_with_holiday_calendar(inputs.catalog)
        .withColumn(
            "slot_count", F.expr("size(filter(slots, slot -> slot = component))")
        )
        .join(bands_with_counts, COMPONENT_KEY)
        .where("slot_count > 1 OR size(bands) > 1 OR bands[0].links > 1")
    )
    with_days = inputs.calendar.add_days(
        repartition_for_expansion(candidates, *TARIFF_KEY), window
    )
    day_groups = (
        explode_daily_array(
            with_days.withColumn("by_day", bands_by_day()), window, "by_day", "fitting"
        )
        .groupBy(*COMPONENT_KEY, "slot_count", "fitting")
        .agg(F.count("*").alias("day_count"), F.min("cal_date").alias("first_date"))
    )
    link_count_sql = "aggregate(fitting, 0L, (n, band) -> n + band.links * bit_get(band.hours, cal_hour))"
    coverage = F.col("cover")
    day_count = F.col("day_count")
    start_at = hour_start(F.col("first_date"), F.col("cal_hour"))
    return (
        explode_hours(day_groups)
        .withColumn("cover", F.col("slot_count") * F.expr(link_count_sql))
        .groupBy(*COMPONENT_KEY)
        .agg(
            F.sum(F.when(coverage > 0, day_count)).alias("hours"),
            F.sum(F.when(coverage > 1, day_count)).alias("overlap_hours"),
            F.sum(F.when(coverage > 1, day_count * (coverage - 1))).alias(
                "surplus_rows"
            ),
            F.max(coverage).alias("max_cover"),
            F.min(F.when(coverage > 1, start_at)).alias("first_overlap"),
        )
        .where("max_cover > 1")
    )


def wrapped_season_differences(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find components that lose hours under the legacy rule that seasons don't wrap at year end."""
    components = Inputs(spark, data_dir).schedules(DateWindow.before_day(run_date))
    counts = components.where(
        "exists(bands, b -> b.season.first >= b.season.last)"
    ).select(
        *COMPONENT_KEY,
        hour_count("schedule").alias("hours"),
        hour_count(hours_by_day(wrap_seasons=False)).alias("legacy_hours"),
    )
    return filter_without_pushdown(counts, "hours != legacy_hours")


def state_dst_differences(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the hours each component would gain and lose under its own state's DST rules.

    A state with no DST window for a year stays on standard time for that entire year.
    """
    inputs = Inputs(spark, data_dir)
    window = DateWindow.before_day(run_date)
    dst_components = component_bands(inputs.catalog).where(
        "exists(bands, b -> b.dst_flag IS NOT NULL)"
    )
    with_state_dst = join_skewed_lookup(
        dst_components,
        inputs.calendar.daylight_time_by_state(window),
        ["state"],
        "left",
    )
    state_days = F.zip_with(
        "days",
        F.coalesce("is_daylight", F.array()),
        lambda day, is_dst: day.withField(
            "dst_flag", F.when(is_dst, "ON").otherwise("OFF")
        ),
    )
    counts = (
        add_schedule(repartition_for_expansion(with_state_dst), inputs.calendar, window)
        .withColumn("own_days", state_days)
        .withColumn("own_schedule", hours_by_day(days="own_days"))
        .select(
            *COMPONENT_KEY,
            "state",
            hour_count(difference("own_schedule", "schedule")).alias("hours_gained"),
            hour_count(difference("schedule", "own_schedule")).alias("hours_lost"),
        )
    )
    return filter_without_pushdown(counts, "hours_gained > 0 OR hours_lost > 0")


def draft_version_impact(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the hours and registers affected by the draft catalog for each changed network tariff.

    ``changed_hours`` counts the hours in which a different set of components would apply.
    ``rows_added`` and ``rows_removed`` count the component-hour rows added and removed.
    """
    inputs = Inputs(spark, data_dir)
    window = DateWindow.before_day(run_date)
    active, draft = (
        inputs.schedules(window, NETWORK, version=version).selectExpr(
            "tariff AS network_tariff", "component", f"schedule AS {name}"
        )
        for version, name in ((ACTIVE, "active"), (DRAFT, "draft"))
    )
    empty_schedule = schedules.empty(len(window.days()))
    changes = (
        active.join(draft, ["network_tariff", "component"], "full")
        .withColumns(
            {name: F.coalesce(name, empty_schedule) for name in ("active", "draft")}
        )
        .where("active != draft")
        .withColumn("added", difference("draft", "active"))
        .withColumn("removed", difference("active", "draft"))
    )
    schedule_diff = schedules.union_all(
        F.collect_list(schedules.union("added", "removed"))
    )
    tariff_changes = changes.groupBy("network_tariff").agg(
        schedule_diff.alias("changed"),
        F.sum(hour_count("added")).alias("rows_added"),
        F.sum(hour_count("removed")).alias("rows_removed"),
    )
    register_counts = (
        inputs.registers("network_tariff").groupBy("network_tariff").count()
    )
    return tariff_changes.join(register_counts, "network_tariff", "left").select(
        "network_tariff",
        hour_count("changed").alias("changed_hours"),
        get_first_scheduled_hour(F.col("changed"), window).alias("first_change"),
        "rows_added",
        "rows_removed",
        F.coalesce("count", F.lit(0)).alias("registers"),
    )
