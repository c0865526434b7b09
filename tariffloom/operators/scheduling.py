"""Expand catalog components into the days and hours in which they apply.

Joins operate on one row per component, which carries ``bands`` and later a ``schedule``. Rows are
exploded into days and hours only in the last step of a job, without a shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffloom.functions import bitsets
from tariffloom.functions.classification import holiday_calendar
from tariffloom.functions.clock import (
    ALL_HOURS,
    HOURS_PER_DAY,
    format_hour,
    hour_start,
    format_month,
    format_year_month,
)
from tariffloom.functions.text import parse_flag
from tariffloom.functions.timebands import build_band_rule, hours_by_day
from tariffloom.operators.calendar import Calendar, explode_hours
from tariffloom.operators.catalog import COMPONENT_KEY, Catalog
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.relational import (
    fan_out_join,
    repartition_for_expansion,
    get_parallelism,
)
from tariffloom.sources.hourly_files import TIME_COLUMNS, HourlyRows, read_days

_MAX_DAYS_PER_MONTH = 31


def get_components_with_holiday_calendar(catalog: Catalog) -> DataFrame:
    """Return the components of tariffs whose patch is in force, with their ``holiday_calendar``."""
    calendar_col = holiday_calendar(
        F.col("state"), parse_flag(F.col("holiday_as_weekend"))
    )
    return (
        catalog.tariff_components(repeats=False)
        .join(catalog.patches(), "patch")
        .withColumn("holiday_calendar", calendar_col)
    )


def component_bands(catalog: Catalog, *, ignore_time: bool = False) -> DataFrame:
    """Return one row per side, tariff and applicable component, with its attributes and ``bands``.

    Bands are deduplicated across links, so the array size is bounded by the timeband table.
    """
    bands = (
        catalog.component_timebands()
        .groupBy(*COMPONENT_KEY)
        .agg(
            F.sort_array(F.collect_set(build_band_rule(ignore_time=ignore_time))).alias(
                "bands"
            )
        )
    )
    return get_components_with_holiday_calendar(catalog).join(bands, COMPONENT_KEY)


def add_schedule(
    components: DataFrame, calendar: Calendar, window: DateWindow
) -> DataFrame:
    """Add the window's ``days`` and a ``schedule`` of daily hour bitmasks built from ``bands``."""
    schedule = hours_by_day(wrap_seasons=calendar.wrap_seasons)
    return calendar.add_days(components, window).withColumn("schedule", schedule)


def get_first_scheduled_hour(schedule: Column, window: DateWindow) -> Column:
    """Return the start time of the first scheduled hour, or null if there is none."""
    index = (
        F.array_position(F.transform(schedule, lambda mask: mask != 0), True).cast(
            "int"
        )
        - 1
    )
    return hour_start(window.day_at(index), bitsets.smallest(F.get(schedule, index)))


def explode_daily_array(
    df: DataFrame, window: DateWindow, array_col: str, value_col: str
) -> DataFrame:
    """Explode an array of daily values into rows of ``cal_date`` and ``value_col``.

    The arrays are never empty. ``posexplode_outer`` is used only to stop the optimizer from
    inferring a non-empty filter, which would evaluate each array three times.
    """
    days = df.select("*", F.posexplode_outer(array_col).alias("day_index", value_col))
    return days.withColumn("cal_date", window.day_at(F.col("day_index"))).drop(
        array_col, "day_index"
    )


def expand_days(df: DataFrame, window: DateWindow) -> DataFrame:
    """Explode ``schedule`` into one row per ``cal_date`` with a non-zero ``hours`` bitmask."""
    return explode_daily_array(df, window, "schedule", "hours").where("hours != 0")


def explode_hour_mask(days: DataFrame) -> DataFrame:
    """Explode the ``hours`` bitmask into one ``cal_hour`` row per set bit."""
    return (
        explode_hours(days)
        .where(bitsets.contains(F.col("hours"), F.col("cal_hour")))
        .drop("hours")
    )


def expand_hours(df: DataFrame, window: DateWindow) -> DataFrame:
    """Explode ``schedule`` into one row per scheduled ``cal_date`` and ``cal_hour``."""
    return explode_hour_mask(expand_days(df, window))


def build_hourly_rows(df: DataFrame, window: DateWindow, *columns: str) -> HourlyRows:
    """Return the given ``columns`` of :func:`expand_hours` in a write-optimized form.

    ``columns`` may include ``month_no`` and ``hr``, the two-digit month and hour.
    """
    labels = {
        "month_no": format_month("cal_date"),
        "hr": format_hour(F.col("cal_hour")),
    }
    expanded = expand_hours(df, window).withColumns(labels).select(*columns)
    packed = df.select(
        *(name for name in columns if name not in TIME_COLUMNS), "schedule"
    )
    return HourlyRows(expanded, packed, window.days(), window.months())


def build_component_schedules(
    components: DataFrame, calendar: Calendar, window: DateWindow
) -> DataFrame:
    """Repartition components evenly and compute each ``schedule`` from its ``bands``."""
    return add_schedule(repartition_for_expansion(components), calendar, window)


def build_component_days(
    components: DataFrame, calendar: Calendar, window: DateWindow
) -> DataFrame:
    """Repartition evenly and expand ``bands`` into one row per ``cal_date`` with ``hours``."""
    return expand_days(build_component_schedules(components, calendar, window), window)


def aggregate_hours_to_days(hourly: DataFrame, *keys: str) -> DataFrame:
    """Aggregate hourly rows by key and ``cal_date`` into an ``hours`` bitmask and ``row_count``."""
    hour_mask = F.bit_or(bitsets.singleton_bitset(F.col("cal_hour"))).cast("int")
    return hourly.groupBy(*keys, "cal_date").agg(
        hour_mask.alias("hours"), F.count("*").alias("row_count")
    )


def read_stored_days(stored: DataFrame, *keys: str) -> DataFrame:
    """Aggregate an entire stored output like :func:`aggregate_hours_to_days`, without a shuffle.

    The aggregation is partial: a key and day may span several rows, which must be merged downstream.
    """
    return read_days(stored, list(keys), get_parallelism(stored.sparkSession))


def aggregate_days_to_months(days: DataFrame, *keys: str) -> DataFrame:
    """Aggregate daily rows by key and ``cal_month`` into a 31-day ``schedule`` and ``row_count``.

    Two daily bitmasks are packed into each bigint to keep the aggregation buffer small and fixed-size.
    """
    shifted = days.selectExpr(
        *keys,
        "trunc(cal_date, 'month') AS cal_month",
        "shiftright(day(cal_date) - 1, 1) AS pair",
        f"shiftleft(bigint(hours), (day(cal_date) - 1) % 2 * {HOURS_PER_DAY}) AS bits",
        "row_count",
    )
    pair_indices = range((_MAX_DAYS_PER_MONTH + 1) // 2)
    pair_aggs = (
        F.expr(f"bit_or(IF(pair = {i}, bits, 0)) AS pair_{i}") for i in pair_indices
    )
    row_count = F.sum("row_count").alias("row_count")
    months = shifted.groupBy(*keys, "cal_month").agg(*pair_aggs, row_count)
    day_mask_exprs = (
        f"int(shiftright(pair_{i // 2}, {i % 2 * HOURS_PER_DAY}) & {ALL_HOURS})"
        for i in range(_MAX_DAYS_PER_MONTH)
    )
    schedule = F.expr(f"array({', '.join(day_mask_exprs)}) AS schedule")
    return months.select(
        *keys, format_year_month("cal_month").alias("cal_month"), schedule, "row_count"
    )


def split_months(df: DataFrame, window: DateWindow) -> DataFrame:
    """Split ``schedule`` by non-empty ``cal_month``, in :func:`aggregate_days_to_months` format."""
    month_schedule_sql = f"""concat(
        array_repeat(0, day(month_first) - 1),
        slice(schedule, month_offset + 1, datediff(month_last, month_first) + 1),
        array_repeat(0, {_MAX_DAYS_PER_MONTH} - day(month_last)))"""
    months = df.select("*", F.inline(window.month_spans()))
    months = months.withColumn("schedule", F.expr(month_schedule_sql)).select(
        *df.columns, "cal_month"
    )
    return months.where("array_max(schedule) > 0")


def pack_hours(structure: DataFrame) -> DataFrame:
    """Aggregate an hourly structure by component into a ``days`` array of (cal_date, hours)."""
    component_cols = structure.drop("cal_date", "cal_hour").columns
    days = F.sort_array(F.collect_list(F.struct("cal_date", "hours"))).alias("days")
    return (
        aggregate_hours_to_days(structure, *component_cols)
        .groupBy(*component_cols)
        .agg(days)
    )


def join_hourly(
    registers: DataFrame, structure: DataFrame, tariff_col: str
) -> DataFrame:
    """Join registers to an expanded hourly structure on ``tariff_col``.

    Each component's year is packed into one row before the join and exploded afterwards.
    """
    joined = fan_out_join(
        registers.dropna(subset=tariff_col), pack_hours(structure), [tariff_col]
    )
    return explode_hour_mask(joined.select("*", F.inline("days")).drop("days"))


def split_contract_months(df: DataFrame, window: DateWindow) -> DataFrame:
    """Return one row per ``cal_month``, with ``schedule`` sliced to that month's contract days."""
    contract_schedule_sql = """slice(
        schedule,
        month_offset + datediff(first_day, month_first) + 1,
        greatest(datediff(last_day, first_day) + 1, 0))"""
    return (
        df.select("*", F.inline(window.month_spans()))
        .withColumn("first_day", F.greatest("month_first", "contract_start_date"))
        .withColumn("last_day", F.least("month_last", "contract_end_date"))
        .withColumn("schedule", F.expr(contract_schedule_sql))
    )


def to_intervals(components: DataFrame, window: DateWindow) -> DataFrame:
    """Return one row per component and contiguous interval, from ``start_at`` to ``end_at``.

    Only on/off transitions are exploded, so a component that always applies yields one row.
    Intervals are split at 29 February if the window excludes it.
    """
    days = window.days()
    full_window = DateWindow(days[0], days[-1], keeps_leap_day=True)
    padded = F.array_append("schedule", 0)
    for missing_day in sorted(set(full_window.days()) - set(days)):
        padded = F.array_insert(padded, (missing_day - full_window.first).days + 1, 0)

    # A transition occurs wherever an hour's bit differs from the previous hour's.
    previous_hour_sql = (
        f"shiftleft(today, 1) | shiftright(yesterday, {HOURS_PER_DAY - 1})"
    )
    transitions_sql = f"""zip_with(
        padded, array_prepend(padded, 0),
        (today, yesterday) -> (today ^ ({previous_hour_sql})) & {ALL_HOURS})"""
    transition_days = (
        components.select(*COMPONENT_KEY, padded.alias("padded"))
        .selectExpr(*COMPONENT_KEY, f"posexplode({transitions_sql}) AS (offset, hours)")
        .where("hours != 0")
    )
    start_at = hour_start(
        F.date_add(F.lit(full_window.first), "offset"), F.col("cal_hour")
    )
    window_spec = Window.partitionBy(*COMPONENT_KEY).orderBy("start_at")
    return (
        explode_hour_mask(transition_days)
        .select(*COMPONENT_KEY, start_at.alias("start_at"))
        .withColumn("end_at", F.lead("start_at").over(window_spec))
        .withColumn("switches_on", F.row_number().over(window_spec) % 2 == 1)
        .where("switches_on")
        .drop("switches_on")
    )
