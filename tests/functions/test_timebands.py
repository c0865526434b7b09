"""Truth tables for the date, weekday and time rules."""

from pyspark.sql import functions as F

from tariffloom.functions import bitsets
from tariffloom.functions.timebands import build_band_rule, hours_by_day, hours_on_day
from tariffloom.sources.reports import create_report_df

ALL_DAY = list(range(24))
DEFAULT_CASE = {
    "date_from": "Any",
    "date_to": "Any",
    "time_from": "Any",
    "time_to": "Any",
    "weekday": "Anyday",
    "month_day": "06-15",
    "dst_flag": "OFF",
    "is_rest_day": False,
}
CASE_SCHEMA = ", ".join(
    f"{name} {'boolean' if name == 'is_rest_day' else 'string'}"
    for name in DEFAULT_CASE
)


def get_covered_hours(
    spark, fields, cases, wrap_seasons=True
) -> dict[tuple, list[int]]:
    """Return the covered hours per case. Each case overrides ``fields`` in ``DEFAULT_CASE``."""
    rows = [
        (DEFAULT_CASE | dict(zip(fields, case, strict=True))).values() for case in cases
    ]
    day = F.struct("month_day", "dst_flag", "is_rest_day")
    cases_df = create_report_df(spark, rows, CASE_SCHEMA).withColumns(
        {"bands": F.array(build_band_rule()), "day": day, "days": F.array(day)}
    )
    hours = hours_by_day(wrap_seasons=wrap_seasons)[0]
    if wrap_seasons:
        assert cases_df.where(hours != hours_on_day()).isEmpty()
    results = cases_df.select(bitsets.bitset_to_array(hours, 24)).collect()
    return {
        case: covered_hours
        for case, (covered_hours,) in zip(cases, results, strict=True)
    }


def fitting(spark, fields, cases, wrap_seasons=True) -> dict[tuple, bool]:
    hours_by_case = get_covered_hours(spark, fields, cases, wrap_seasons)
    return {case: bool(covered_hours) for case, covered_hours in hours_by_case.items()}


def test_hour_ranges_are_inclusive_and_wrap_midnight(spark):
    expected = {
        ("07", "22"): list(range(7, 23)),
        ("9", "10"): [9, 10],
        ("5", "05"): [5],
        ("22", "01"): [0, 1, 22, 23],
        ("22", "24"): [22, 23],
        ("24", "1"): [0, 1],
        ("24", "24"): [],
        ("40", "35"): ALL_DAY,
        ("07", "Any"): ALL_DAY,
        ("Any", None): ALL_DAY,
        (None, "07"): [],
        ("any", "any"): [],
        ("007", "22"): [],
        ("7", "22 "): [],
        ("-1", "5"): [],
    }
    assert get_covered_hours(spark, ["time_from", "time_to"], expected) == expected


def test_season_ranges_are_inclusive_and_wrap_year_end(spark):
    expected = {
        ("04-01", "10-31", "03-31"): False,
        ("04-01", "10-31", "04-01"): True,
        ("04-01", "10-31", "10-31"): True,
        ("04-01", "10-31", "11-01"): False,
        ("11-01", "03-31", "10-31"): False,
        ("11-01", "03-31", "11-01"): True,
        ("11-01", "03-31", "03-31"): True,
        ("11-01", "03-31", "04-01"): False,
        ("07-01", "07-01", "01-15"): True,
        ("Any", None, "01-15"): True,
        ("01-01", None, "01-15"): False,
        (None, "12-31", "01-15"): False,
    }
    assert fitting(spark, ["date_from", "date_to", "month_day"], expected) == expected


def test_legacy_rule_does_not_wrap_seasons(spark):
    expected = {
        ("04-01", "10-31", "04-01"): True,
        ("11-01", "03-31", "12-01"): False,
        ("11-01", "03-31", "02-01"): False,
        ("07-01", "07-01", "07-01"): True,
        ("07-01", "07-01", "07-02"): False,
    }
    fields = ["date_from", "date_to", "month_day"]
    assert fitting(spark, fields, expected, wrap_seasons=False) == expected


def test_daylight_saving_bands_match_dst_flag(spark):
    expected = {
        ("AEST-DST ON", "ON"): True,
        ("AEST-DST ON", "OFF"): False,
        ("AEST-DST OFF", "ON"): False,
        ("AEST-DST OFF", "OFF"): True,
    }
    assert fitting(spark, ["date_from", "dst_flag"], expected) == expected


def test_unknown_weekday_values_match_rest_days(spark):
    expected = {
        ("Anyday", False): True,
        ("Anyday", True): True,
        ("Weekday", False): True,
        ("Weekday", True): False,
        ("Weekend", False): False,
        ("Weekend", True): True,
        ("weekday", False): False,
        (None, False): False,
        (None, True): True,
    }
    assert fitting(spark, ["weekday", "is_rest_day"], expected) == expected
