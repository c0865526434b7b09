"""Test the physical plan properties that the main jobs rely on for cluster performance."""

import re

import pytest
from pyspark.sql import functions as F

from tariffloom.operators.catalog import RETAIL
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.matching import (
    join_to_registers,
    tariff_pairs,
    with_shared_hours,
)
from tariffloom.operators.ordering import build_range_filters
from tariffloom.operators.registers import TARIFF_PAIR_KEY
from tariffloom.operators.scheduling import expand_hours
from tariffloom.plans.banding.totals import monthly_peak_demand
from tariffloom.plans.inputs import DEFAULT_RUN_DATE, Inputs
from tariffloom.plans.mapping.components import orphan_rematch
from tariffloom.plans.readings.quality import usage_restatements
from tariffloom.plans.readings.series import standing_readings
from tariffloom.plans.readings.usage import patch_peak_hours, register_daily_usage
from tariffloom.session import settings
from tariffloom.sources.reports import create_report_df
from tariffloom.sources.workspace import materialize
from tests.support.frames import collect_row_counts
from tests.support.query_plans import assert_scalable, get_physical_plan


@pytest.fixture(autouse=True)
def as_if_nothing_were_small(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def banded(spark, sample_dir):
    return Inputs(spark, sample_dir).banded_days(RETAIL)


def test_banding_pushes_down_filters_and_prunes_columns(banded):
    plan = get_physical_plan(banded, "formatted")
    assert "GreaterThanOrEqual(kwh,0.000)" in plan
    assert "EqualTo(version_flag,Active)" in plan
    assert "remark" not in plan


def test_banding_broadcasts_only_the_calendar(banded):
    assert_scalable(banded)
    assert re.findall(r"BroadcastHashJoin \[(\w+)", get_physical_plan(banded)) == [
        "read_date"
    ]


@pytest.mark.parametrize("job", [register_daily_usage, usage_restatements])
def test_readings_are_partially_aggregated_with_codegen_before_shuffle(
    spark, sample_dir, job
):
    codegen_agg_pattern = r"\*\(\d+\) HashAggregate\(keys=\[nmi.*partial_max_by"
    assert re.search(codegen_agg_pattern, get_physical_plan(job(spark, sample_dir)))


def test_no_join_or_shuffle_after_exploding_matched_hours(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    window = DateWindow.before_day(DEFAULT_RUN_DATE)
    registers_df = inputs.registers(*TARIFF_PAIR_KEY)
    matches_df = inputs.matcher(window).matches(tariff_pairs(registers_df))
    hourly_df = expand_hours(join_to_registers(registers_df, matches_df), window)
    assert_scalable(hourly_df)

    after_explode, before_explode = get_physical_plan(hourly_df).split("posexplode")
    assert not re.search("Exchange|Join|Sort", after_explode)
    assert re.search(r"SortMergeJoin \[_key#\d+, _salt#", before_explode)


def test_join_partitions_stay_balanced_with_skewed_tariff_key(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    num_partitions = 16
    matcher = inputs.matcher(DateWindow.before_day(DEFAULT_RUN_DATE))
    matches_df = materialize(
        matcher.matches(tariff_pairs(inputs.contract_rows())), "matches"
    )
    pairs = sorted(tariff_pairs(with_shared_hours(matches_df)).collect())
    rows = [(i, *pairs[i % len(pairs) if i % 3 else 0]) for i in range(9000)]
    registers_df = create_report_df(
        spark, rows, "id int, retail_tariff string, network_tariff string"
    )

    with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        joined_df = join_to_registers(registers_df, matches_df)
        assert "Exchange" not in get_physical_plan(joined_df).split("SortMergeJoin")[0]
        sizes = collect_row_counts(joined_df.select(F.spark_partition_id())).values()
    assert len(sizes) >= num_partitions and max(sizes) < 1.5 * sum(sizes) / len(sizes)


@pytest.mark.parametrize(
    ("job", "allowed"), [(standing_readings, 1), (monthly_peak_demand, 0)]
)
def test_unpacked_readings_are_shuffled_at_most_once(spark, sample_dir, job, allowed):
    plan = get_physical_plan(job(spark, sample_dir), "formatted")
    shuffle_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        shuffle_inputs
        and sum("period_no" in columns for columns in shuffle_inputs) == allowed
    )


def test_batch_range_filters_are_pushed_down(spark, sample_dir):
    boundaries = [F.lit(f"2021-0{month}-01").cast("timestamp_ntz") for month in (1, 4)]
    range_filter = build_range_filters(F.col("received_at"), boundaries)[1]
    plan = get_physical_plan(
        Inputs(spark, sample_dir).readings().where(range_filter), "formatted"
    )
    assert "GreaterThanOrEqual(received_at" in plan and "LessThan(received_at" in plan


def test_schedules_are_not_broadcast_even_below_threshold(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        assert "Broadcast" not in get_physical_plan(orphan_rematch(spark, sample_dir))


def test_peak_hours_use_partial_window_group_limit(spark, sample_dir):
    plan = get_physical_plan(patch_peak_hours(spark, sample_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)
