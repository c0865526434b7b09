"""Test deduplication and gap detection for meter readings."""

from datetime import date, datetime
from decimal import Decimal

from tariffloom.operators.readings import find_gaps, latest_versions, meter_days
from tests.support.frames import collect_row_counts, reading, create_source_df, values

# In the session time zone, clocks skip from 02:00 to 03:00 on this date.
DST_START_DATE = date(2020, 10, 4)

NOON = datetime(2021, 3, 2, 12)
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1

# Pairs of (received_at, reading_id) versions. Deduplication should keep the second of each pair.
TIE_BREAK_CASES = [
    ((NOON, 1), (NOON, 2)),
    ((NOON, -4), (NOON, -3)),
    ((NOON, HIGHEST_ID), (NOON.replace(microsecond=1), LOWEST_ID)),
    ((datetime(2020, 10, 4, 2, 45), 6), (datetime(2020, 10, 4, 3, 15), 5)),
    ((datetime.min, 8), (datetime(1969, 12, 31), 7)),
    ((datetime.max, HIGHEST_ID - 2), (datetime.max, HIGHEST_ID - 1)),
]


def test_deduplicates_by_latest_received_at_then_highest_id(spark):
    rows = [
        reading(
            reading_id,
            period_no=period,
            received_at=received_at,
            kwh=Decimal(is_latest),
        )
        for period, versions in enumerate(TIE_BREAK_CASES, start=1)
        for is_latest, (received_at, reading_id) in enumerate(versions)
    ]
    readings_df = create_source_df(spark, "meter_readings", rows * 2)

    assert values(latest_versions(readings_df).select("kwh")) == [1] * len(
        TIE_BREAK_CASES
    )
    (wh_by_period,) = values(meter_days(readings_df).select("wh"))
    assert wh_by_period == [1000] * len(TIE_BREAK_CASES) + [None] * (
        48 - len(TIE_BREAK_CASES)
    )


def test_gaps_are_measured_in_wall_clock_time(spark):
    rows = [
        reading(period, read_date=DST_START_DATE, period_no=period)
        for period in (4, 7, 47)
    ]
    rows.append(reading(48, read_date=DST_START_DATE, period_no=48, kwh=None))
    rows.append(reading(50, read_date=date(2020, 10, 5), period_no=2))

    gaps_df = find_gaps(create_source_df(spark, "meter_readings", rows))
    assert collect_row_counts(gaps_df.select("gap_start", "missing_periods")) == {
        (datetime(2020, 10, 4, 2), 2): 1,
        (datetime(2020, 10, 4, 3, 30), 39): 1,
        (datetime(2020, 10, 4, 23, 30), 2): 1,
    }
