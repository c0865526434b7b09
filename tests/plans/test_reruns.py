"""Test the output that jobs persist and how reruns affect it."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from tariffloom.plans.hourly.maintenance import (
    hourly_structure_roll_forward,
    hourly_structure_version_merge,
)
from tariffloom.plans.mapping.portions import ChunkedRun, combined_structure_resume
from tariffloom.plans.readings.quality import reading_validation
from tariffloom.plans.readings.series import reading_correction_upsert
from tariffloom.sources.workspace import allocate_scratch_table_name
from tariffloom.specifications import load_specification, prepend_shared_ctes
from tests.support.comparison import assert_same_rows
from tests.support.frames import list_data_files

STORED_COLUMNS = [
    "side",
    "tariff",
    "component",
    "component_group",
    "cal_date",
    "cal_hour",
]


def assert_stored_hours_match(spark, table: str, condition: str, data_dir: str) -> None:
    expected_sql = f"""
        SELECT {", ".join(STORED_COLUMNS)} FROM applying_hours
        WHERE version_flag = 'Active' AND {condition}"""
    assert_same_rows(
        spark.table(table).select(STORED_COLUMNS),
        prepend_shared_ctes(expected_sql),
        data_dir,
    )


def get_table_files(spark, table: str) -> set[str]:
    return set(spark.table(table).inputFiles())


def test_roll_forward_changes_two_partitions_and_is_idempotent(spark, awkward_dir):
    table = allocate_scratch_table_name(spark, "hourly")
    roll_forward = partial(
        hourly_structure_roll_forward, spark, awkward_dir, table=table
    )
    roll_forward(as_of=date(2021, 2, 28))
    files_before = get_table_files(spark, table)

    roll_forward(as_of=date(2021, 3, 10))
    files_after = get_table_files(spark, table)
    changed_partitions = {file.split("/")[-2] for file in files_before ^ files_after}
    assert changed_partitions == {"cal_month=2020-03", "cal_month=2021-03"}
    assert_stored_hours_match(
        spark, table, "cal_date BETWEEN '2020-04-01' AND '2021-03-31'", awkward_dir
    )

    assert (
        roll_forward(as_of=date(2021, 3, 31))
        .where("rows_added + rows_removed > 0")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="a side that the merge would delete"):
        hourly_structure_version_merge(spark, awkward_dir, table=table)
    assert get_table_files(spark, table) == files_after


def test_version_merge_matches_full_rebuild_and_is_idempotent(spark, awkward_dir):
    table = allocate_scratch_table_name(spark, "hourly")
    hourly_structure_version_merge(spark, awkward_dir, table=table)
    assert_stored_hours_match(
        spark, table, "side = 'retail' AND in_tariff_year", awkward_dir
    )

    merged_files = get_table_files(spark, table)
    rerun_df = hourly_structure_version_merge(spark, awkward_dir, table=table)
    assert rerun_df.where("rows_inserted + rows_updated + rows_deleted > 0").isEmpty()
    assert get_table_files(spark, table) == merged_files


def test_resume_keeps_completed_chunks_and_recomputes_the_rest(
    spark, awkward_dir, tmp_path
):
    interrupted_run = ChunkedRun(spark, awkward_dir, str(tmp_path), portions=3)
    assert interrupted_run.advance(max_portions=1) == [0]
    initial_files = list_data_files(tmp_path)
    interrupted_run.rows_of(1).limit(1000).write.parquet(interrupted_run.folder_of(1))

    counts_df = combined_structure_resume(
        spark, awkward_dir, portions=3, output_dir=str(tmp_path)
    )
    assert_same_rows(
        counts_df, load_specification("combined_structure_resume"), awkward_dir
    )
    final_files = list_data_files(tmp_path)
    assert initial_files < final_files

    assert interrupted_run.advance() == []
    assert list_data_files(tmp_path) == final_files
    with pytest.raises(ValueError, match="in 3 portions"):
        combined_structure_resume(
            spark, awkward_dir, portions=5, output_dir=str(tmp_path)
        )


def test_replaying_upsert_batches_is_idempotent(spark, awkward_dir, tmp_path):
    reading_correction_upsert(spark, awkward_dir, cutoffs=[], output_dir=str(tmp_path))
    replay_df = reading_correction_upsert(spark, awkward_dir, output_dir=str(tmp_path))
    assert replay_df.agg(
        F.sum("rows_inserted"), F.count_distinct("kwh_after")
    ).first() == (0, 1)

    compacted_dir = max((tmp_path / "standing_readings").glob("generation-*"))
    stored_df = spark.read.parquet(str(compacted_dir)).select("reading_id", "kwh")
    expected_sql = prepend_shared_ctes("SELECT reading_id, kwh FROM latest_readings")
    assert_same_rows(stored_df, expected_sql, awkward_dir)


def test_quarantine_stores_full_rows_with_validation_verdict(
    spark, awkward_dir, tmp_path
):
    reading_validation(spark, awkward_dir, output_dir=str(tmp_path))
    expected_sql = prepend_shared_ctes(
        "SELECT * FROM judged_readings WHERE verdict != 'valid'"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), expected_sql, awkward_dir
    )
