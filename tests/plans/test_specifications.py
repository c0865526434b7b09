"""Test that every job with an exact result matches its SQL specification."""

import pytest

from tariffloom.jobs import JOBS
from tariffloom.specifications import load_specification
from tests.support.awkward import generate_edge_case_tables
from tests.support.frames import write_sources
from tests.support.query_plans import assert_scalable

# These jobs have more than one valid result; test_estimates checks their error bounds.
ESTIMATING_JOBS = {
    "approx_band_load_quantiles",
    "approx_sites_per_tariff",
    "closest_network_tariff",
    "day_load_estimates",
    "load_profile_encoder",
    "load_shape_clusters",
    "vector_encoder",
}


@pytest.fixture
def scalable_writes(spark, monkeypatch):
    """Assert that every DataFrame a job writes has a scalable plan, not just its result."""
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    map_in_arrow = df_class.mapInArrow

    def checked_writer(df):
        assert_scalable(df)
        return get_writer(df)

    def checked_map_in_arrow(df, *args, **kwargs):
        assert_scalable(df)
        return map_in_arrow(df, *args, **kwargs)

    monkeypatch.setattr(df_class, "write", property(checked_writer))
    monkeypatch.setattr(df_class, "mapInArrow", checked_map_in_arrow)


@pytest.fixture
def fixed_charges_dir(tmp_path) -> str:
    """Write edge-case tables with many fixed network charges, as the defaults may use none."""
    tables = generate_edge_case_tables(1)
    for component in tables["tariff_components"]:
        if component["side"] == "network" and component["code"] != "DEMAND":
            component["component_l1"] = "Fixed"
    return write_sources(tmp_path, **tables)


@pytest.mark.parametrize(
    "name",
    [
        "billing_cycles",
        "contract_site_groups",
        "cycle_charge_run",
        "hourly_structure_version_merge",
        "load_shape_clusters",
        "meter_day_store",
        "monthly_charge_run",
        "monthly_peak_demand",
        "reading_history_changes",
        "reading_history_maintenance",
        "stream_peak_demand",
        "stream_standing_readings",
        "stream_usage_banding",
        "vector_encoder",
    ],
)
def test_count_dependent_jobs_handle_empty_tables(spark, tmp_path, name):
    assert JOBS[name](spark, write_sources(tmp_path)).collect() == []
