"""Tests that outputs are replaced as a unit and failed runs leave previous outputs readable."""

from datetime import date

import pytest
from tariffloom.plans.pricing import charges
from tariffloom.sources.parquet_files import HOURLY_FORMAT, PARQUET
from tariffloom.sources.publication import Publication, publish
from tariffloom.sources.storage import StoragePath
from tests.support.frames import (
    list_data_files,
    make_failing_column,
    count_parquet_rows,
    write_sources,
)
from tests.support.household import make_household_tables


def publish_two_outputs(spark, output_dir, num_rows: int) -> None:
    with Publication(spark, str(output_dir)) as publication:
        publication.save_all(
            dict.fromkeys(["one", "two"], spark.range(0, num_rows, 1, 1)), PARQUET
        )


def sizes(output_dir) -> list[int]:
    return [
        count_parquet_rows(list_data_files(output_dir / name))
        for name in ("one", "two")
    ]


def fail_on_third_rename(monkeypatch, error_type: type[BaseException]) -> None:
    move_to, calls = StoragePath.move_to, []

    def move_or_fail(source, target):
        calls.append(source)
        if len(calls) == 3:
            raise error_type
        move_to(source, target)

    monkeypatch.setattr(StoragePath, "move_to", move_or_fail)


@pytest.mark.parametrize("file_format", [PARQUET, HOURLY_FORMAT])
def test_failed_task_preserves_previous_output(spark, tmp_path, file_format):
    df = spark.range(100).selectExpr("id", "DATE '2021-03-01' cal_date")
    path = f"{tmp_path}/out"
    publish(df, path, file_format)
    with pytest.raises(Exception, match="made to fail"):
        publish(
            df.union(df.withColumn("id", make_failing_column("id"))), path, file_format
        )
    assert file_format.read(spark, path, df.schema).count() == 100


def test_rerun_backs_up_replaced_outputs_and_preserves_unrelated_directories(
    spark, tmp_path
):
    (tmp_path / "notes").mkdir()
    publish_two_outputs(spark, tmp_path, 3)
    assert {path.name for path in tmp_path.iterdir()} == {"notes", "one", "two"}

    publish_two_outputs(spark, tmp_path, 5)
    (backup_dir,) = tmp_path.glob("_*")
    assert (
        sizes(tmp_path) == [5, 5]
        and count_parquet_rows(backup_dir.rglob("part-*")) == 3 + 3
    )


def test_publish_can_overwrite_its_own_input(spark, tmp_path):
    previous_df = publish(spark.range(10), f"{tmp_path}/out", PARQUET)
    assert publish(previous_df.where("id < 4"), f"{tmp_path}/out", PARQUET).count() == 4


def test_failed_rename_rolls_back_previous_renames(spark, tmp_path, monkeypatch):
    publish_two_outputs(spark, tmp_path, 3)
    fail_on_third_rename(monkeypatch, OSError)
    with pytest.raises(OSError):
        publish_two_outputs(spark, tmp_path, 5)
    assert sizes(tmp_path) == [3, 3]


def test_next_run_completes_commit_interrupted_by_crash(spark, tmp_path, monkeypatch):
    publish_two_outputs(spark, tmp_path, 3)
    fail_on_third_rename(monkeypatch, SystemExit)
    with pytest.raises(SystemExit):
        publish_two_outputs(spark, tmp_path, 5)
    with pytest.raises(InterruptedError), Publication(
        spark, str(tmp_path)
    ) as publication:
        publication.save_all(dict.fromkeys(["one", "two"], spark.range(9)), PARQUET)
        raise InterruptedError
    assert sizes(tmp_path) == [5, 5]


def test_discard_rejects_unmanaged_directory(spark, tmp_path):
    with pytest.raises(PermissionError):
        StoragePath(spark, str(tmp_path)).discard()
    assert tmp_path.exists()


@pytest.mark.parametrize(
    ("module", "job", "layout", "last_output"),
    [
        (charges, "monthly_charge_run", "PARQUET", "unpriced"),
    ],
)
def test_job_publishes_nothing_when_last_output_fails(
    spark, tmp_path, monkeypatch, module, job, layout, last_output
):
    data_dir = write_sources(tmp_path / "in", **make_household_tables())
    output_dir = tmp_path / "out"
    run_job = getattr(module, job)
    file_format = getattr(module, layout)
    run_job(spark, data_dir, output_dir=str(output_dir))
    published_files = list_data_files(output_dir)

    def write_or_fail(df, path):
        if path.endswith(last_output):
            raise InterruptedError
        file_format.write(df, path)

    monkeypatch.setattr(module, layout, file_format._replace(write=write_or_fail))
    with pytest.raises(InterruptedError):
        run_job(spark, data_dir, run_date=date(2021, 1, 1), output_dir=str(output_dir))
    assert list_data_files(output_dir) == published_files != set()
