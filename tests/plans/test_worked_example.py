"""Test tariff structures and banding for one household against hand-calculated results."""

from datetime import date, datetime

import pytest

from tariffloom.plans.banding.analysis import orphan_energy
from tariffloom.plans.banding.totals import retail_usage_banding
from tariffloom.plans.hourly.summaries import component_intervals
from tariffloom.plans.mapping.components import component_mapping
from tests.support.frames import collect_row_counts, write_sources
from tests.support.household import make_household_tables


@pytest.fixture(scope="module")
def household(spark, tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("household"), **make_household_tables()
    )


def test_network_peak_maps_to_retail_peak_except_on_holiday(spark, household):
    mapping_df = component_mapping(spark, household)
    assert collect_row_counts(
        mapping_df.select("retail_component", "network_component", "shared_hours")
    ) == {
        ("SUPPLY", "SUPPLY", 365 * 24): 1,
        ("PEAK", "PEAK", 260 * 6): 1,
        ("OFFPEAK", "PEAK", 6): 1,
    }


def test_holiday_is_off_peak_and_overlapping_bands_count_once(spark, household):
    banded_df = retail_usage_banding(spark, household).select("retail_component", "kwh")
    assert dict(banded_df.collect()) == {"PEAK": 16, "OFFPEAK": 8 + 24}


def test_retail_energy_outside_network_peak_is_orphaned(spark, household):
    orphaned_df = orphan_energy(spark, household).select("side", "component", "kwh")
    assert collect_row_counts(orphaned_df) == {
        ("retail", "PEAK", 16 - 6): 1,
        ("retail", "OFFPEAK", 32 - 6): 1,
    }


def test_interval_splits_at_omitted_leap_day(spark, household):
    intervals_df = component_intervals(spark, household, run_date=date(2020, 7, 1))
    supply_df = intervals_df.where("side = 'retail' AND component = 'SUPPLY'")
    assert collect_row_counts(supply_df.select("start_at", "end_at")) == {
        (datetime(2019, 7, 1), datetime(2020, 2, 29)): 1,
        (datetime(2020, 3, 1), datetime(2020, 7, 1)): 1,
    }
