"""Tests for scalar classification, text, bitset, energy and wall-clock time functions."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tariffloom.functions import bitsets, classification, clock, energy, schedules, text
from tariffloom.sources.reports import create_report_df
from tests.support.frames import values


def assert_cases(spark, function, schema: str, *cases: tuple) -> None:
    """Check ``function`` against ``(*args, expected)`` cases, with args typed by ``schema``."""
    input_df = create_report_df(spark, [case[:-1] for case in cases], schema)
    result_df = input_df.select(function(*map(F.col, input_df.columns)))
    assert values(result_df) == [case[-1] for case in cases]


def test_component_group_uses_first_matching_rule(spark):
    assert_cases(
        spark,
        classification.component_group,
        "level_1 string, level_3 string, tariff_type string",
        ("Fixed", "Solar", "Controlled Load", "Fixed"),
        ("fixed", "Solar", "Controlled Load", "Solar"),
        (None, "Demand", "Controlled Load", "CL"),
        (None, "Controlled Load", None, "CL"),
        (None, "Demand", None, "Demand"),
        (None, None, None, "Usage"),
    )


def test_jurisdiction_matches_in_priority_order_ignoring_ascii_case(spark):
    assert_cases(
        spark,
        classification.jurisdiction,
        "code string",
        ("NSW_vic", "VIC"),
        ("QLD_SALES", "SA"),
        ("Contract", "ACT"),
        ("VıC", "NEM"),
        ("WA", "NEM"),
        (None, "NEM"),
    )


def test_parse_flag_is_false_unless_explicitly_true(spark):
    true_cases = [(flag, True) for flag in ("1", "TRUE", "y", "Yes")]
    false_cases = [(flag, False) for flag in ("0", "false", " 1", "y\n", "", None)]
    assert_cases(spark, text.parse_flag, "flag string", *true_cases, *false_cases)


def test_parse_timestamp_requires_exact_format_and_valid_value(spark):
    assert_cases(
        spark,
        text.parse_timestamp,
        "written string",
        ("2020-10-04 02:30:00", datetime(2020, 10, 4, 2, 30)),
        ("2020-02-29 23:59:59.120", datetime(2020, 2, 29, 23, 59, 59, 120_000)),
        ("2021-02-29 00:00:00", None),
        ("2021-01-01 00:00:60", None),
        ("2021-01-01 00:00:00Z", None),
        ("2021-01-01", None),
    )


def test_text_is_sliced_by_code_point(spark):
    def slice_text(value):
        chars = (text.character_at(value, -1), text.character_at(value, 3))
        return F.array(*chars, text.every_nth_character(value, 2))

    long_text = "a\U0001f50c\né$1\\" * 41
    assert_cases(
        spark,
        slice_text,
        "value string",
        (long_text, [long_text[-1], long_text[3], long_text[::2]]),
        ("abc", ["c", None, "ac"]),
        ("", [None, None, ""]),
        (None, [None, None, None]),
    )


def test_bitset_runs_returns_contiguous_ranges(spark):
    assert_cases(
        spark,
        lambda bits: bitsets.runs(bits, 48),
        "bits bigint",
        (0, []),
        (0b1011, [(0, 1), (3, 3)]),
        (2**48 - 1, [(0, 47)]),
    )


def test_cover_returns_union_and_overlap_of_schedules(spark):
    assert_cases(
        spark,
        lambda schedule_array: schedules.cover(schedule_array, 2),
        "several array<array<int>>",
        ([], ([0, 0], [0, 0])),
        ([[0b011, 0], [0b110, 1], [0b010, 0]], ([0b111, 1], [0b010, 0])),
    )


def test_kwh_round_trips_through_wh(spark):
    amounts = [Decimal("0.001"), Decimal("0.29"), Decimal("999999999.999"), None]
    cases = [(kwh, kwh) for kwh in amounts]
    assert_cases(
        spark, lambda kwh: energy.to_kwh(energy.to_wh(kwh)), "kwh decimal(12,3)", *cases
    )


def test_period_start_ignores_dst_transitions(spark):
    assert_cases(
        spark,
        clock.period_start,
        "day date, period_index int",
        (date(2020, 10, 4), 5, datetime(2020, 10, 4, 2, 30)),
        (date(2021, 4, 4), 47, datetime(2021, 4, 4, 23, 30)),
        (date(2021, 4, 4), 48, datetime(2021, 4, 5)),
    )
