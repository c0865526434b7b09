"""Billing cycle generation, where each cycle's dates depend on the previous cycle.

A cycle is billed one month after it starts, rolled forward to a business day, and the next cycle
starts on that date. These adjustments accumulate, so later cycles have no closed form. However, a
chain of cycles depends only on its start date and its state's holidays, so the calendar bounds the
number of distinct chains.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffloom.functions.classification import holiday_calendar
from tariffloom.operators.calendar import Calendar
from tariffloom.operators.registers import REGISTER_KEY
from tariffloom.operators.relational import join_skewed_lookup
from tariffloom.sources.workspace import materialize

# Spark runs one job per level of a recursive CTE, so each level generates a batch of cycles.
CYCLES_PER_LEVEL = 60
DEFAULT_START = date(2020, 7, 1)

_CHAIN_KEY = ["holiday_calendar", "first_start"]


def billing_terms(registers_df: DataFrame, default_start: date) -> DataFrame:
    """Select each register's ``state`` and contract dates, as ``first_start`` and ``last_day``."""
    return registers_df.select(
        *REGISTER_KEY,
        "state",
        F.coalesce("contract_start_date", F.lit(default_start)).alias("first_start"),
        F.col("contract_end_date").alias("last_day"),
    )


def with_cycles(
    df: DataFrame, calendar: Calendar, horizon: date, batch_size: int = CYCLES_PER_LEVEL
) -> DataFrame:
    """Join rows with ``state``, ``first_start`` and ``last_day`` to batches of billing dates.

    Each batch has a ``billing_days`` array, beginning with its first cycle's start date, and
    ``cycles_before``, the number of earlier cycles. No cycle starts after ``horizon``, or after
    ``last_day`` if it is set.
    """
    keyed_df = df.withColumns(
        {
            "holiday_calendar": holiday_calendar(F.col("state"), F.lit(True)),
            "last_start": F.least("last_day", F.lit(horizon)),
        }
    ).where("first_start <= last_start")
    starts_df = keyed_df.groupBy(*_CHAIN_KEY).agg(
        F.max("last_start").alias("last_start")
    )
    starts_df = starts_df.join(
        _holiday_adjustments(calendar), "holiday_calendar", "left"
    )
    return join_skewed_lookup(
        keyed_df,
        materialize(_build_cycle_chains(starts_df, horizon, batch_size), "chains"),
        _CHAIN_KEY,
    )


def explode_cycles(batches_df: DataFrame) -> DataFrame:
    """Explode into cycles with ``cycle_no``, ``cycle_start``, ``cycle_end`` and ``billing_day``."""
    starts_sql = "filter(slice(billing_days, 1, size(billing_days) - 1), day -> day <= last_start)"
    return batches_df.selectExpr(
        "*", f"posexplode({starts_sql}) AS (place, cycle_start)"
    ).selectExpr(
        "* EXCEPT (billing_days, cycles_before, place)",
        "cycles_before + place + 1 AS cycle_no",
        "least(billing_days[place + 1] - 1, last_day) AS cycle_end",
        "billing_days[place + 1] AS billing_day",
    )


def _build_cycle_chains(
    starts_df: DataFrame, horizon: date, batch_size: int
) -> DataFrame:
    def build_batch_sql(start_sql: str) -> str:
        weekday_sql = _skip_weekend("add_months(element_at(days, -1), 1)")
        return f"""aggregate(
            sequence(1, {batch_size}), array({start_sql}),
            (days, _) -> array_append(days, nvl(try_element_at(moves, {weekday_sql}), {weekday_sql})))"""

    # The recursion limit covers a chain starting in year 1; LIMIT ALL disables Spark's row limit.
    query = f"""
        WITH RECURSIVE runs MAX RECURSION LEVEL {12 * horizon.year // batch_size + 2} AS (
            SELECT holiday_calendar, first_start, last_start, moves,
                   0 AS cycles_before, {build_batch_sql("first_start")} AS billing_days
            FROM {{starts}}
            UNION ALL
            SELECT holiday_calendar, first_start, last_start, moves,
                   cycles_before + {batch_size}, {build_batch_sql(f"billing_days[{batch_size}]")}
            FROM runs WHERE billing_days[{batch_size}] <= last_start
        )
        SELECT holiday_calendar, first_start, cycles_before, billing_days FROM runs LIMIT ALL"""
    return starts_df.sparkSession.sql(query, starts=starts_df)


def _holiday_adjustments(calendar: Calendar) -> DataFrame:
    """Map weekday holidays to the next business day, as ``moves`` per ``holiday_calendar``."""
    latest_first = Window.partitionBy("state").orderBy(F.desc("cal_date"))
    next_weekday = F.expr(_skip_weekend("cal_date + 1"))
    next_is_business_day = ~next_weekday.eqNullSafe(
        F.lag("cal_date").over(latest_first)
    )
    return (
        calendar.holidays()
        .where("weekday(cal_date) < 5")
        .withColumn("reopens", F.when(next_is_business_day, next_weekday))
        .withColumn("reopens", F.min("reopens").over(latest_first))
        .groupBy(F.col("state").alias("holiday_calendar"))
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list((cal_date, reopens)))) AS moves"
            )
        )
    )


def _skip_weekend(date_sql: str) -> str:
    return f"date_add({date_sql}, array(0, 0, 0, 0, 0, 2, 1)[weekday({date_sql})])"
