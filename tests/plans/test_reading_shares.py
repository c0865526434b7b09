"""Test that reading-level jobs shuffle once per step and scale partitions with the row count."""

import re

import pytest
from pyspark.sql import functions as F

from tariffloom.jobs import JOBS
from tariffloom.operators import relational
from tariffloom.plans.readings.history import MONTHLY_PARTITIONING
from tariffloom.sources.snapshot_tables import SnapshotTable
from tariffloom.sources.statements import Update
from tests.support.frames import reading, create_source_df, write_sources
from tests.support.query_plans import get_physical_plan


@pytest.fixture
def tasks(spark, monkeypatch) -> int:
    """Target two readings per task and return a task count above the session's parallelism."""
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 2, raising=False)
    return relational.get_parallelism(spark) + 3


@pytest.fixture
def run(spark, tmp_path, tasks):
    readings = [reading(i, nmi=f"SITE{i}") for i in range(2 * tasks)]
    data_dir = write_sources(tmp_path / "in", meter_readings=readings)
    return lambda job, **options: JOBS[job](spark, data_dir, **options)


def shuffles(plan: str) -> list[int]:
    """Return the partition count of each shuffle in a plan, in reverse execution order."""
    return [
        int(count)
        for count in re.findall(r"Exchange \w+partitioning\(.*, (\d+)\), ", plan)
    ]


def test_upsert_and_compaction_each_shuffle_once(run, tasks, written_plans):
    (report,) = run("reading_correction_upsert", cutoffs=[]).collect()
    assert report == (1, 0, 2 * tasks, 0, 2 * tasks, 2 * tasks)
    assert list(map(shuffles, written_plans)) == [[tasks], [tasks]]


def test_streaming_corrections_shuffle_once(run, tasks, written_plans):
    assert run("stream_standing_readings").count() == 2 * tasks
    assert list(map(shuffles, written_plans)) == [[tasks]]


def assert_no_aggregate_or_sort_before_shuffle(plan: str, tasks: int) -> None:
    assert shuffles(plan)[-1] == tasks
    assert not re.search("Aggregate|Sort", plan.rsplit("Exchange", 1)[1])


def test_ids_are_repartitioned_before_deduplication(run, tasks):
    counts_df = run("reading_validation")
    assert_no_aggregate_or_sort_before_shuffle(get_physical_plan(counts_df), tasks)
    assert [row[1:] for row in counts_df.collect()] == [("valid", 2 * tasks, 2 * tasks)]


def test_deduplication_and_ownership_lookup_share_one_shuffle(run, tasks):
    standing_df = run("standing_readings")
    assert shuffles(get_physical_plan(standing_df).split("FileScan")[0]) == [tasks]
    assert standing_df.count() == 2 * tasks


def test_readings_are_repartitioned_before_daily_aggregation(run, tasks, written_plans):
    run("meter_day_store")
    (daily_plan,) = (plan for plan in written_plans if "period_no" in plan)
    assert_no_aggregate_or_sort_before_shuffle(daily_plan, tasks)
    assert set(shuffles(daily_plan)) == {tasks}


def test_ingested_batch_shuffles_once(run, tasks, written_plans):
    assert run("stream_reading_ingest").count() == 2 * tasks
    assert list(map(shuffles, written_plans)) == [[tasks]]


def test_snapshots_are_repartitioned_before_diff(spark, tmp_path, tasks):
    history = SnapshotTable(spark, str(tmp_path / "history"))
    history.create(
        create_source_df(spark, "meter_readings", map(reading, range(tasks))),
        MONTHLY_PARTITIONING,
    )
    history.execute(Update({"kwh": F.lit(None)}, where=F.col("kwh") > 0))
    changes_df = history.difference(1)
    assert_no_aggregate_or_sort_before_shuffle(get_physical_plan(changes_df), tasks)
    assert (
        sorted(row.net_copies for row in changes_df.collect())
        == [-1] * tasks + [1] * tasks
    )
