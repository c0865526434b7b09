"""Test date windows and calendar attributes (daylight saving time and holidays)."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tariffloom.operators.calendar import Calendar
from tariffloom.operators.date_windows import DateWindow, expand_trailing_years
from tariffloom.sources.reports import create_report_df
from tariffloom.sources.tables import SourceTables
from tests.support.frames import collect_row_counts

CONVENTIONS = ("before_day", "through_day", "month_end", "last_365")


@pytest.mark.parametrize(
    ("convention", "day", "first", "last", "length"),
    [
        ("before_day", "2021-07-01", "2020-07-01", "2021-06-30", 365),
        ("before_day", "2024-02-29", "2023-02-28", "2024-02-28", 366),
        ("before_day", "2024-03-01", "2023-03-01", "2024-02-28", 365),
        ("through_day", "2020-02-29", "2019-03-01", "2020-02-28", 365),
        ("through_day", "2021-02-28", "2020-03-01", "2021-02-28", 365),
        ("month_end", "2021-01-05", "2020-02-01", "2021-01-31", 365),
        ("last_365", "2024-03-01", "2023-03-03", "2024-03-01", 365),
    ],
)
def test_windows_around_leap_days(convention, day, first, last, length):
    days = getattr(DateWindow, convention)(date.fromisoformat(day)).days()
    assert (str(days[0]), str(days[-1]), len(days)) == (first, last, length)


def test_expand_trailing_years_matches_date_window(spark):
    as_of_dates = [
        date(2020, 2, 29),
        date(2021, 2, 28),
        date(2024, 3, 1),
        date(2021, 12, 31),
    ]
    expected = {
        (as_of, convention, day, day_no): 1
        for as_of in as_of_dates
        for convention in CONVENTIONS
        for day_no, day in enumerate(
            getattr(DateWindow, convention)(as_of).days(), start=1
        )
    }
    assert (
        collect_row_counts(
            expand_trailing_years(
                create_report_df(spark, zip(as_of_dates), "as_of date")
            )
        )
        == expected
    )


def test_standard_time_window_is_inclusive_and_limited_to_its_year(spark, awkward_dir):
    expected = {
        date(2019, 12, 31): "OFF",
        date(2020, 1, 1): "ON",
        date(2020, 4, 4): "ON",
        date(2020, 4, 5): "OFF",
        date(2020, 5, 1): "OFF",
        date(2020, 10, 3): "OFF",
        date(2020, 10, 4): "ON",
        date(2030, 6, 1): "ON",
    }
    dates_df = create_report_df(spark, zip(expected), "cal_date date")
    enriched_df = Calendar(SourceTables(spark, awkward_dir)).describe(dates_df)
    assert collect_row_counts(
        enriched_df.select("cal_date", "dst_flag")
    ) == dict.fromkeys(expected.items(), 1)


def test_multiple_holiday_rows_do_not_duplicate_a_date(spark, awkward_dir):
    dates_df = create_report_df(spark, [(date(2021, 4, 5),)], "cal_date date")
    enriched_df = Calendar(SourceTables(spark, awkward_dir)).describe(dates_df)
    assert enriched_df.select(F.sort_array("holiday_states")).collect() == [
        (["QLD", "VIC"],)
    ]


def test_years_without_exactly_one_window_are_reported(spark, awkward_dir, caplog):
    calendar = Calendar(SourceTables(spark, awkward_dir))
    window = DateWindow(date(2020, 7, 1), date(2022, 6, 30))
    assert calendar.report_irregular_years(window) == {2020: 2, 2022: 0}
    assert "2022 has 0 April windows" in caplog.text
