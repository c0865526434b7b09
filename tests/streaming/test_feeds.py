"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
from datetime import datetime
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq
import pytest
from tariffloom.streaming import feed_jobs, runs
from tests.support.frames import (
    collect_row_counts,
    list_data_files,
    reading,
    count_parquet_rows,
    write_source,
    write_sources,
)
from tests.support.household import HOLIDAY, THURSDAY, make_household_tables


def test_feed_runs_without_source_table_and_supports_daily_partitioning(
    spark, tmp_path
):
    stream_dirs = {"feed_dir": f"{tmp_path}/feed", "output_dir": f"{tmp_path}/tables"}
    for reading_id in (1, 2):
        write_source(
            tmp_path / "feed" / f"{reading_id}.parquet",
            "meter_readings",
            [reading(reading_id)],
        )
        result_df = runs.stream_standing_readings(
            spark,
            f"{tmp_path}/nothing",
            partition_by="day",
            compact=reading_id == 2,
            **stream_dirs,
        )
    assert [row.reading_id for row in result_df.collect()] == [2]
    assert [file.split("/")[-2] for file in result_df.inputFiles()] == [
        "read_date_day=2021-03-01"
    ]


def test_late_reading_is_banded_using_only_its_daily_state(
    spark, tmp_path, monkeypatch, capsys
):
    tables = make_household_tables()
    data_dir = write_sources(tmp_path / "in", **tables | {"meter_readings": []})
    stream_dirs = {"feed_dir": f"{tmp_path}/feed", "output_dir": f"{tmp_path}/tables"}
    first_file = tmp_path / "feed" / "first.parquet"
    write_source(first_file, "meter_readings", tables["meter_readings"])
    runs.stream_usage_banding(spark, data_dir, **stream_dirs)

    # Corrupt earlier readings and totals so they cannot be read while processing the late reading.
    original_contents = {
        file: file.read_bytes()
        for file in (first_file, *list_data_files(tmp_path / "tables"))
    }
    for file in original_contents:
        file.write_bytes(b"unreadable")
    late_reading = reading(
        1, read_date=THURSDAY, kwh=Decimal(9), received_at=datetime(2030, 1, 1)
    )
    write_source(tmp_path / "feed" / "late.parquet", "meter_readings", [late_reading])
    original_start = feed_jobs.UsageBanding.start
    queries_by_job = {}

    def start_and_capture_query(job, **trigger):
        return queries_by_job.setdefault(job, original_start(job, **trigger))

    monkeypatch.setattr(feed_jobs.UsageBanding, "start", start_and_capture_query)
    runs.stream_usage_banding(spark, data_dir, **stream_dirs)
    for file, content in original_contents.items():
        file.write_bytes(content)

    ((job, query),) = queries_by_job.items()
    (progress,) = query.recentProgress
    (state,) = progress.stateOperators
    assert (
        state.numRowsTotal,
        state.numRowsUpdated,
        state.numRowsDroppedByWatermark,
    ) == (2, 1, 0)
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    query.explain()
    plan = capsys.readouterr().out
    assert (
        "Bucketed: true" in plan and "Exchange hashpartitioning(owned_nmi" not in plan
    )
    assert (
        count_parquet_rows(
            list_data_files(tmp_path / "tables") - original_contents.keys()
        )
        == 1
    )
    assert collect_row_counts(
        job.result().select("retail_component", "read_date", "readings", "kwh")
    ) == {
        ("PEAK", THURSDAY, 32, 16): 1,
        ("OFFPEAK", THURSDAY, 16, Decimal("7.5") + 9): 1,
        ("OFFPEAK", HOLIDAY, 48, 24): 1,
    }


def test_correction_lowers_peak_and_unrelated_meters_create_no_state(spark, tmp_path):
    tables = make_household_tables()
    data_dir = write_sources(tmp_path / "in", **tables | {"meter_readings": []})
    stream_dirs = {"feed_dir": f"{tmp_path}/feed", "output_dir": f"{tmp_path}/tables"}

    def ingest_and_collect_peaks(batch_name: str, *rows: dict):
        write_source(
            tmp_path / "feed" / f"{batch_name}.parquet", "meter_readings", rows
        )
        peaks_df = runs.stream_peak_demand(spark, data_dir, **stream_dirs)
        return collect_row_counts(
            peaks_df.select("cal_month", "readings", "peak_demand", "peak_start")
        )

    def make_noon_reading(received_year: int, kwh: str) -> dict:
        overrides = {"kwh": Decimal(kwh), "received_at": datetime(received_year, 1, 1)}
        return reading(received_year, read_date=HOLIDAY, period_no=25, **overrides)

    unrelated_readings = [reading(i, nmi=f"OTHER{i}") for i in range(20)]
    initial_peaks = ingest_and_collect_peaks(
        "first",
        *tables["meter_readings"],
        *unrelated_readings,
        make_noon_reading(2030, "9"),
    )
    assert initial_peaks == {("2020-12", 96, 18, datetime(2020, 12, 25, 12)): 1}

    # The remaining readings tie, so the earliest is the peak. The stale version is ignored.
    corrected_peaks = ingest_and_collect_peaks(
        "late", make_noon_reading(2031, "0.1"), make_noon_reading(2029, "50")
    )
    assert corrected_peaks == {("2020-12", 96, 1, datetime(2020, 12, 24)): 1}
    assert spark.read.format("statestore").load(f"{tmp_path}/tables/state").count() == 2
