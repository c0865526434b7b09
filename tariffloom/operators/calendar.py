"""Calendar attributes for timeband rules: weekends, holidays and daylight saving time (DST)."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.functions import clock
from tariffloom.functions.binding import let
from tariffloom.functions.classification import HOLIDAY_CALENDARS, jurisdiction
from tariffloom.functions.timebands import day_attributes
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.relational import union_by_name
from tariffloom.sources.tables import SourceTables

logger = logging.getLogger(__name__)

# The DST calendar that all tariffs follow, and the month in which standard time begins.
MARKET_DST_CALENDAR = "VIC"
STANDARD_TIME_MONTH = 4


def explode_days(df: DataFrame, window: DateWindow) -> DataFrame:
    """Explode each row into one row per ``cal_date`` in the window."""
    return df.withColumn("cal_date", F.explode(window.as_array()))


def explode_hours(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``cal_hour`` from 0 to 23."""
    return df.selectExpr(
        "*", f"explode(sequence(0, {clock.HOURS_PER_DAY - 1})) AS cal_hour"
    )


@dataclass(frozen=True)
class Calendar:
    """Public holiday and DST lookups for any date.

    An *April window* is the standard-time period that begins in April of a given year. If
    ``wrap_seasons`` is false, schedules use the legacy rule that seasons cannot cross the year end.
    """

    tables: SourceTables
    dst_calendar: str = MARKET_DST_CALENDAR
    wrap_seasons: bool = True

    def holidays(self) -> DataFrame:
        """Return public holidays, deduplicated by ``cal_date`` and ``state``."""
        return self._holiday_rows().distinct()

    def describe(self, df: DataFrame, date_col: str = "cal_date") -> DataFrame:
        """Add ``month_day``, ``is_weekend``, ``holiday_states`` and ``dst_flag`` for ``date_col``.

        Holidays and DST windows are pre-aggregated to one row per date, so the join never drops or
        duplicates rows. This also limits the broadcast table to 366 rows per year.
        """
        standard_time_df = self._dst_days(self._market_windows()).where("is_standard")
        date_lookup_df = (
            union_by_name([self._holiday_rows(), standard_time_df])
            .groupBy(F.col("cal_date").alias(date_col))
            .agg(
                F.collect_set("state").alias("holiday_states"),
                F.bool_or("is_standard").alias("is_standard"),
            )
        )
        calendar_cols = {
            "month_day": clock.month_day(F.col(date_col)),
            "is_weekend": clock.is_weekend(F.col(date_col)),
            "dst_flag": F.expr("IF(is_standard, 'OFF', 'ON')"),
        }
        joined_df = df.join(F.broadcast(date_lookup_df), date_col, "left")
        return joined_df.withColumns(calendar_cols).drop("is_standard")

    def add_days(self, df: DataFrame, window: DateWindow) -> DataFrame:
        """Add ``days``: the attributes of each window date for the row's ``holiday_calendar``.

        The broadcast side always has seven rows, one per holiday calendar.
        """
        calendars_df = self._one_row().select(
            F.explode(F.lit(list(HOLIDAY_CALENDARS))).alias("holiday_calendar")
        )
        day_struct = F.struct("cal_date", day_attributes().alias("traits"))
        days_df = (
            self.describe(explode_days(calendars_df, window))
            .groupBy("holiday_calendar")
            .agg(F.sort_array(F.collect_list(day_struct))["traits"].alias("days"))
        )
        return df.join(F.broadcast(days_df), "holiday_calendar")

    def daylight_time_by_state(self, window: DateWindow) -> DataFrame:
        """Return daily ``is_daylight`` flags over ``window``, using each ``state``'s own DST dates.

        A state with no April window in a year stays on standard time for that whole year.
        """
        daylight_days_df = (
            self._dst_days(self._april_windows())
            .where(F.col("cal_date").between(window.first, window.last))
            .groupBy(F.col("calendar_code").alias("state"), "cal_date")
            .agg(F.bool_or("is_standard").alias("is_standard"))
            .where("NOT is_standard")
        )
        is_daylight = let(
            F.collect_list("cal_date"),
            lambda dates: F.transform(
                window.as_array(), lambda day: F.array_contains(dates, day)
            ),
        )
        return daylight_days_df.groupBy("state").agg(is_daylight.alias("is_daylight"))

    def april_windows_per_year(self) -> DataFrame:
        """Count ``april_windows`` per ``cal_year``, omitting years with none."""
        by_year = self._market_windows().groupBy(F.year("start_date").alias("cal_year"))
        return by_year.agg(F.count("*").alias("april_windows"))

    def report_irregular_years(self, window: DateWindow) -> dict[int, int]:
        """Warn about years in ``window`` without exactly one April window; return their counts."""
        years = range(window.first.year, window.last.year + 1)
        counts = dict(
            self.april_windows_per_year()
            .where(F.col("cal_year").isin(*years))
            .collect()
        )
        irregular = {
            year: counts.get(year, 0) for year in years if counts.get(year) != 1
        }
        for year, count in irregular.items():
            logger.warning(
                "%d has %d April windows for %s instead of one; check its daylight-saving flags.",
                year,
                count,
                self.dst_calendar,
            )
        return irregular

    def check_day_count(self, window: DateWindow) -> None:
        """Raise ``ValueError`` if adding holidays and DST flags changes the row count."""
        expected = len(window.days())
        calendar_df = self.describe(explode_days(self._one_row(), window))
        actual = len(calendar_df.take(2 * expected))
        if actual != expected:
            raise ValueError(
                f"The calendar has {actual} rows for a window of {expected} days."
            )

    def _one_row(self) -> DataFrame:
        return self.tables.spark.range(1, numPartitions=1)

    def _holiday_rows(self) -> DataFrame:
        state = jurisdiction(F.col("calendar_code")).alias("state")
        holidays_df = self.tables.read("calendar_holidays").where(
            "calendar_day IS NOT NULL"
        )
        return holidays_df.select(F.col("calendar_day").alias("cal_date"), state)

    def _april_windows(self) -> DataFrame:
        return self.tables.read("dst_windows").where(
            f"month(start_date) = {STANDARD_TIME_MONTH}"
        )

    def _market_windows(self) -> DataFrame:
        return self._april_windows().where(F.col("calendar_code") == self.dst_calendar)

    @staticmethod
    def _dst_days(windows_df: DataFrame) -> DataFrame:
        """Explode each window into every day of its year, flagging the days inside the window."""
        year_days_sql = (
            "sequence(trunc(start_date, 'year'), make_date(year(start_date), 12, 31))"
        )
        return windows_df.selectExpr(
            "*", f"explode({year_days_sql}) AS cal_date"
        ).selectExpr(
            "calendar_code",
            "cal_date",
            "(cal_date BETWEEN start_date AND end_date) IS TRUE AS is_standard",
        )
