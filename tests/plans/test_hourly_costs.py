"""Test that jobs writing hourly tables process the hours in bulk."""

import pytest
from pyspark.sql import functions as F

from tariffloom.functions import bitsets
from tariffloom.jobs import JOBS
from tariffloom.operators.catalog import SIDES
from tests.support.frames import collect_row_counts, write_source, write_sources
from tests.support.household import make_household_tables
from tests.support.query_plans import get_physical_plan


@pytest.fixture
def household_dir(tmp_path) -> str:
    """Write the household tables with all registers in the default patch for per-patch jobs."""
    tables = make_household_tables()
    registers = [{**row, "patch": "KELDOR"} for row in tables["contract_registers"]]
    return write_sources(tmp_path, **tables | {"contract_registers": registers})


@pytest.mark.parametrize(
    "name",
    [
        "combined_structure_resume",
        "hourly_structure_version_merge",
        "hourly_structure_roll_forward",
    ],
)
def test_write_plans_do_not_explode_hours(spark, household_dir, written_plans, name):
    assert not JOBS[name](spark, household_dir).isEmpty()
    nodes = [
        node
        for plan in written_plans
        for node in plan.splitlines()
        if "Generate" in node
    ]
    assert not [node for node in nodes if "cal_hour#" in node or "hr#" in node]


@pytest.mark.parametrize("side", SIDES)
def test_exploded_structure_returns_saved_rows_without_scanning_output(
    spark, household_dir, tmp_path, side
):
    structure_df = JOBS[f"{side}_timeband_structure"](spark, household_dir)
    expected = {
        row: count * 8760 for row, count in collect_row_counts(structure_df).items()
    }
    explode_job = JOBS[f"{side}_structure_exploded"]
    exploded_df = explode_job(spark, household_dir, output_dir=f"{tmp_path}/out")
    assert not [
        file for file in exploded_df.inputFiles() if f"/out/{side}_exploded/" in file
    ]

    # A later catalog change must not affect the saved rows or the returned DataFrame.
    write_source(tmp_path / "timebands.parquet", "timebands", [])
    saved_df = spark.read.parquet(f"{tmp_path}/out/{side}_exploded")
    assert (
        expected
        and collect_row_counts(saved_df.select(structure_df.columns)) == expected
    )
    assert collect_row_counts(exploded_df) == collect_row_counts(
        saved_df.select(exploded_df.columns)
    )


@pytest.mark.parametrize("width", [7, 24, 48])
def test_bitset_to_array_avoids_higher_order_functions(spark, width):
    bits_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN 0 WHEN 2 THEN -1 ELSE xxhash64(id) END AS bits"
    df = (
        spark.range(200)
        .selectExpr(bits_expr)
        .select("*", bitsets.bitset_to_array(F.col("bits"), width))
    )
    assert "lambdafunction" not in get_physical_plan(df)
    for value, set_bits in df.collect():
        assert set_bits == [bit for bit in range(width) if (value or 0) >> bit & 1]


def test_version_merge_joins_on_month_instead_of_date(
    spark, household_dir, written_plans
):
    JOBS["hourly_structure_version_merge"](spark, household_dir)
    (join,) = (
        node
        for plan in written_plans
        for node in plan.splitlines()
        if "FullOuter" in node
    )
    assert "cal_month" in join and "cal_date" not in join
