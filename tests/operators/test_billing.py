"""Test billing cycle generation against an iterative Python reference implementation."""

from calendar import monthrange
from datetime import date, timedelta

import pytest

from tariffloom.operators.billing import explode_cycles, with_cycles
from tariffloom.plans.inputs import Inputs
from tariffloom.sources.reports import create_report_df
from tests.support.frames import write_sources

DAY = timedelta(days=1)
HORIZON = date(2024, 12, 31)
# Synthetic holidays: an Easter weekend and a shutdown longer than one billing cycle.
HOLIDAYS = {
    date(2021, 4, 2),
    date(2021, 4, 5),
    *(date(2022, 6, 1) + n * DAY for n in range(50)),
}


def reference_billing_cycles(state, start, last_day):
    cycle_no, last_day = 1, last_day or date.max
    while start <= min(HORIZON, last_day):
        year = start.year + start.month // 12
        month = start.month % 12 + 1
        billing_day = date(year, month, min(start.day, monthrange(year, month)[1]))
        while billing_day.weekday() >= 5 or (
            state == "VIC" and billing_day in HOLIDAYS
        ):
            billing_day += DAY
        yield cycle_no, start, min(billing_day - DAY, last_day), billing_day
        cycle_no, start = cycle_no + 1, billing_day


@pytest.mark.parametrize(
    ("per_level", "earliest"), [(1, date(2015, 12, 31)), (60, date(1970, 1, 31))]
)
def test_cycle_chains_match_reference_at_any_depth(
    spark, tmp_path, per_level, earliest
):
    holidays = [{"calendar_code": "vic", "calendar_day": day} for day in HOLIDAYS] * 2
    calendar = Inputs(
        spark, write_sources(tmp_path, calendar_holidays=holidays)
    ).calendar
    start_dates = [
        earliest,
        date(2020, 1, 31),
        date(2021, 3, 2),
        HORIZON,
        HORIZON + DAY,
    ]
    contracts = [
        (state, start, end)
        for state in ("VIC", "vic", None)
        for start in start_dates
        for end in (None, date(2021, 3, 1), date(2021, 4, 6), date(2099, 12, 31))
    ]
    contracts_df = create_report_df(
        spark, contracts, "state string, first_start date, last_day date"
    )

    cycles_df = explode_cycles(with_cycles(contracts_df, calendar, HORIZON, per_level))
    result_df = cycles_df.select(
        *contracts_df.columns, "cycle_no", "cycle_start", "cycle_end", "billing_day"
    )
    expected = [
        (*row, *cycle) for row in contracts for cycle in reference_billing_cycles(*row)
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)
    assert max(row[3] for row in expected) > 100
