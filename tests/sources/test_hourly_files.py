"""Tests that columnar and row-based writes produce the same hourly rows."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.scheduling import (
    aggregate_hours_to_days,
    aggregate_days_to_months,
    build_hourly_rows,
    read_stored_days,
)
from tariffloom.sources.hourly_files import TIME_COLUMNS, write_months
from tariffloom.sources.parquet_files import save_hourly, save_parquet
from tariffloom.sources.storage import StoragePath
from tests.support.frames import (
    collect_row_counts,
    list_data_files,
    make_failing_column,
    count_parquet_rows,
)

WINDOW = DateWindow(date(2020, 1, 31), date(2020, 3, 1))
COLUMNS = ("code", *TIME_COLUMNS, "id", "since", "nothing")


@pytest.fixture
def components(spark):
    """Return more components than fit in a row group, with nulls, duplicates and empty schedules."""
    hour_mask_expr = "IF((id + day) % 29 = 0, int(xxhash64(id, day) & 8388615), IF(day = 3, NULL, 0))"
    return (
        spark.range(1200, numPartitions=2)
        .selectExpr("id % 700 AS id")
        .selectExpr(
            "id",
            "array('', NULL, 'Ünï', string(id))[int(id % 4)] AS code",
            "IF(id % 3 = 0, NULL, DATE '2019-01-01' + int(id)) AS since",
            "string(NULL) AS nothing",
            f"IF(id = 5, NULL, transform(sequence(1, {len(WINDOW.days())}), day -> {hour_mask_expr})) schedule",
        )
    )


@pytest.mark.parametrize("is_mounted", [True, False])
@pytest.mark.parametrize("months", [WINDOW.months(), ["2020-03"], []])
def test_written_files_match_expanded_rows(
    components, tmp_path, monkeypatch, months, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(StoragePath, "mounted_at", lambda path: None)
    hourly = build_hourly_rows(components, WINDOW, *COLUMNS).in_months(months)
    assert collect_row_counts(
        save_hourly(hourly, f"{tmp_path}/a b%/out")
    ) == collect_row_counts(hourly.expanded)
    partition_dirs = {file.parent.name for file in list_data_files(tmp_path)}
    assert partition_dirs == {f"month_start={month}-01" for month in months}


def test_string_columns_stay_aligned_when_some_schedules_are_empty(spark, tmp_path):
    hour_mask_expr = "IF(id % 2 = 0 OR day = 1, 0, shiftleft(1, int(id)) - 1)"
    df = spark.range(7, numPartitions=1).selectExpr(
        "array('a', 'b', 'c', NULL, 'e', 'f', 'g')[int(id)] AS code",
        f"transform(sequence(1, {len(WINDOW.days())}), day -> {hour_mask_expr}) AS schedule",
    )
    saved_df = save_hourly(
        build_hourly_rows(df, WINDOW, "code", "cal_date", "hr"), f"{tmp_path}/out"
    )
    assert collect_row_counts(saved_df.select("code", "hr")) == {
        (code, f"{hour:02}"): len(WINDOW.days()) - 1
        for code, num_hours in (("b", 1), (None, 3), ("f", 5))
        for hour in range(num_hours)
    }


def test_limits_rows_per_file_and_task_retries_are_idempotent(
    spark, components, tmp_path, monkeypatch
):
    map_in_arrow = type(components).mapInArrow

    def run_twice(df, *args):
        map_in_arrow(df, *args).collect()
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(components), "mapInArrow", run_twice)
    hourly = build_hourly_rows(components, WINDOW, *COLUMNS)
    write_months(hourly, StoragePath(spark, f"{tmp_path}/out"), "%Y-%m", 300)
    assert count_parquet_rows(list_data_files(tmp_path)) == hourly.expanded.count()
    assert (
        max(pq.read_metadata(file).num_rows for file in list_data_files(tmp_path))
        == 300
    )


def test_failed_write_leaves_no_partial_output(spark, components, tmp_path):
    hourly = build_hourly_rows(
        components.withColumn("id", make_failing_column("id")), WINDOW, *COLUMNS
    )
    with pytest.raises(Exception, match="made to fail"):
        write_months(hourly, StoragePath(spark, f"{tmp_path}/out"), "%Y-%m", 300)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("layout", ["in order", "scattered", "not mounted"])
def test_monthly_schedules_from_storage_match_hourly_rows(
    components, tmp_path, monkeypatch, layout
):
    hourly = build_hourly_rows(components, WINDOW, *COLUMNS)
    keys = ("code", "nothing")
    if layout == "scattered":
        stored_df = save_parquet(hourly.expanded.repartition(3), f"{tmp_path}/out")
    else:
        stored_df = save_hourly(hourly, f"{tmp_path}/a b%/out")
    if layout == "not mounted":
        monkeypatch.setattr(
            type(stored_df), "inputFiles", lambda df: ["hdfs://elsewhere/out"]
        )

    monthly_df = aggregate_days_to_months(read_stored_days(stored_df, *keys), *keys)
    daily_df = monthly_df.select(*keys, "cal_month", F.posexplode("schedule")).where(
        "col != 0"
    )
    month_day_exprs = ("date_format(cal_date, 'yyyy-MM')", "day(cal_date) - 1")
    assert collect_row_counts(daily_df) == collect_row_counts(
        aggregate_hours_to_days(hourly.expanded, *keys).selectExpr(
            *keys, *month_day_exprs, "hours"
        )
    )
    assert monthly_df.agg(F.sum("row_count")).first()[0] == hourly.expanded.count()
