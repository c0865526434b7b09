"""Tests for concurrent extracts and SQL query files."""

import time
from datetime import date
from threading import Barrier, Event

import pytest

from tariffloom.plans.exchange.extracts import parallel_source_extracts
from tariffloom.sources.extracts import run_extracts
from tariffloom.sources.reports import create_report_df
from tariffloom.sources.templates import QueryTemplate
from tests.support.frames import (
    collect_row_counts,
    list_data_files,
    count_parquet_rows,
    values,
)


@pytest.mark.parametrize("workers", [1, 4])
def test_failed_extract_does_not_stop_other_extracts(spark, tmp_path, workers):
    extracts = {
        "missing": lambda: spark.read.parquet(f"{tmp_path}/nothing here"),
        "broken": lambda: spark.range(3).selectExpr(
            "string(raise_error('bad row')) AS value"
        ),
        "empty": lambda: spark.range(0),
        "full": lambda: spark.range(5),
    }
    report_df = run_extracts(spark, extracts, str(tmp_path), workers)
    assert collect_row_counts(
        report_df.selectExpr("source_name", "status", "row_count", "error_text != ''")
    ) == {
        ("missing", "failed", None, True): 1,
        ("broken", "failed", None, True): 1,
        ("empty", "ok", 0, None): 1,
        ("full", "ok", 5, None): 1,
    }


def test_extracts_run_concurrently(spark, tmp_path):
    barrier = Barrier(3, timeout=30)

    def extract():
        barrier.wait()
        return spark.range(1)

    report_df = run_extracts(
        spark, dict.fromkeys("abc", extract), str(tmp_path), workers=3
    )
    assert values(report_df.select("status")) == ["ok"] * 3


def test_writes_and_counts_rows_in_single_job(spark, tmp_path):
    sc = spark.sparkContext
    sc.setJobGroup("counted extract", "")
    try:
        extracts = {"odd": lambda: spark.range(0, 9999, 1, 5).where("id % 2 = 1")}
        report_df = run_extracts(spark, extracts, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("counted extract")) == 1
    assert (
        values(report_df.select("row_count"))
        == [count_parquet_rows(list_data_files(tmp_path))]
        == [4999]
    )


def test_stalled_extracts_time_out_without_blocking_others(spark, tmp_path):
    tracker = spark.sparkContext.statusTracker()
    release_event = Event()
    run_extracts(
        spark, dict.fromkeys(["slow", "hung"], lambda: spark.range(3)), str(tmp_path)
    )
    files_before = list_data_files(tmp_path)

    def slow_extract():
        num_tasks = 600 * spark.sparkContext.defaultParallelism
        sleep_expr = "reflect('java.lang.Thread', 'sleep', 100L) AS pause"
        return spark.range(0, num_tasks, 1, num_tasks).selectExpr(sleep_expr)

    def hung_extract():
        release_event.wait(60)
        raise ConnectionError

    def quick_extract():
        while not tracker.getActiveJobsIds():
            time.sleep(0.05)
        return spark.range(7)

    extracts = {"slow": slow_extract, "hung": hung_extract, "quick": quick_extract}
    report_df = run_extracts(spark, extracts, str(tmp_path), deadline=6)
    release_event.set()
    assert report_df.collect() == [
        ("slow", "failed", None, "TimeoutError: Cancelled after 6 seconds."),
        ("hung", "failed", None, "TimeoutError: Cancelled after 6 seconds."),
        ("quick", "ok", 7, None),
    ]
    assert not tracker.getActiveJobsIds()
    assert (
        list_data_files(tmp_path / "slow.parquet")
        | list_data_files(tmp_path / "hung.parquet")
        == files_before
    )


def test_snapshot_cannot_overwrite_its_sources(spark, awkward_dir):
    with pytest.raises(ValueError, match="cannot be saved over"):
        parallel_source_extracts(
            spark, awkward_dir, output_dir=f"file://{awkward_dir}/"
        )


def test_spark_query_treats_parameters_as_literals(spark, tmp_path):
    # Synthetic SQL injection payload.
    payload, day = "x' OR '1' = '1", date(2021, 1, 1)
    notes_df = create_report_df(
        spark, [(payload, day), ("other", day)], "note string, day date"
    )
    path = tmp_path / "query.sql"
    path.write_text("SELECT note FROM {notes} WHERE note = :note AND day = :day")

    query = QueryTemplate.from_file(path)
    assert values(query.run(spark, {"note": payload, "day": day}, notes=notes_df)) == [
        payload
    ]
