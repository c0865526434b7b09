"""Holiday, day and timeband dimensions, and a check that they cover the readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions import bitsets
from tariffloom.functions.classification import holiday_calendar
from tariffloom.functions.clock import HOURS_PER_DAY, format_month
from tariffloom.functions.timebands import build_band_rule, is_holiday
from tariffloom.operators.calendar import explode_days
from tariffloom.operators.catalog import Catalog
from tariffloom.operators.date_windows import DateWindow, expand_trailing_years
from tariffloom.operators.relational import repartition_for_expansion
from tariffloom.operators.scheduling import build_component_days
from tariffloom.plans.inputs import DEFAULT_RUN_DATE, Inputs
from tariffloom.sources.csv_files import save_csv
from tariffloom.sources.workspace import create_scratch_folder


def holiday_dimension(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save each jurisdiction's public holidays as CSV.

    The source has several calendars per state, so dates are deduplicated across them.
    """
    holidays = (
        Inputs(spark, data_dir).calendar.holidays().withColumn("ph_flag", F.lit(1))
    )
    return save_csv(
        holidays, f"{output_dir or create_scratch_folder(spark, 'holidays')}/holidays"
    )


def trailing_year_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate daily rows for the year before each contract start, under every calendar convention.

    The conventions differ by a day at either end and in how they treat 29 February, which is why
    structures built for the same date can disagree.
    """
    start_dates = (
        Inputs(spark, data_dir)
        .contract_rows()
        .selectExpr("contract_start_date AS as_of")
    )
    return expand_trailing_years(
        repartition_for_expansion(start_dates.where("as_of IS NOT NULL").distinct())
    )


def state_day_calendar(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the past year's days per state, with weekend, holiday and daylight-saving flags."""
    inputs = Inputs(spark, data_dir)
    days = explode_days(_get_states(inputs.catalog), DateWindow.before_day(run_date))
    return inputs.calendar.describe(days).select(
        "state",
        "cal_date",
        F.year("cal_date").alias("cal_year"),
        format_month("cal_date").alias("month_no"),
        "month_day",
        F.date_format("cal_date", "EEEE").alias("day_name"),
        "is_weekend",
        is_holiday("state").alias("is_holiday"),
        "dst_flag",
    )


def timeband_hours(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the hours covered by each timeband, by state, holiday treatment and day.

    Each row lists one day's ``hours``; days with none are omitted. When ``holiday_flag`` is true,
    the state's public holidays are treated as non-working days.
    """
    inputs = Inputs(spark, data_dir)
    timebands = inputs.catalog.timebands().select(
        "timeband", F.array(build_band_rule()).alias("bands")
    )
    combinations = (
        _cross_join_states(timebands, inputs.catalog)
        .withColumn(
            "hour_list",
            bitsets.bitset_to_array(F.col("bands")[0]["hours"], HOURS_PER_DAY),
        )
        .selectExpr("*", "explode(array(false, true)) AS holiday_flag")
        .withColumn(
            "holiday_calendar", holiday_calendar(F.col("state"), F.col("holiday_flag"))
        )
    )
    days = build_component_days(
        combinations, inputs.calendar, DateWindow.before_day(run_date)
    )
    return days.selectExpr(
        "timeband", "state", "holiday_flag", "cal_date", "hour_list AS hours"
    )


def calendar_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each year with readings has one daylight-saving window and holidays per state.

    If a year is missing from the calendars, banding silently treats it as having no holidays.
    """
    inputs = Inputs(spark, data_dir)
    reading_years = (
        inputs.readings()
        .where("read_date IS NOT NULL")
        .groupBy(F.year("read_date").alias("cal_year"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("read_date").alias("first_date"),
            F.max("read_date").alias("last_date"),
        )
    )
    holiday_counts = (
        inputs.calendar.holidays()
        .groupBy(F.year("cal_date").alias("cal_year"), "state")
        .agg(F.count("*").alias("holidays"))
    )
    return (
        _cross_join_states(reading_years, inputs.catalog)
        .join(inputs.calendar.april_windows_per_year(), "cal_year", "left")
        .join(holiday_counts, ["cal_year", "state"], "left")
        .fillna(0, ["april_windows", "holidays"])
        .withColumn("is_ok", F.expr("april_windows = 1 AND holidays > 0"))
    )


def _get_states(catalog: Catalog) -> DataFrame:
    return catalog.patches().select("state").where("state IS NOT NULL").distinct()


def _cross_join_states(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Cross join ``df`` with every ``state`` that has a patch."""
    states = catalog.patches().agg(F.collect_set("state")).scalar()
    return (
        df.withColumn("states", states)
        .withColumn("state", F.explode("states"))
        .drop("states")
    )
