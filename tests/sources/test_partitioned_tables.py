"""Tests that merges into a partitioned table minimize I/O and tolerate interruption."""

from datetime import date

import pytest

from tariffloom.operators.relational import last_per_key
from tariffloom.sources.partitioned_tables import (
    PartitionedTable,
    Partitioning,
    VersionedTable,
)
from tariffloom.sources.reports import create_report_df
from tariffloom.sources.storage import StoragePath
from tests.support.frames import (
    collect_row_counts,
    list_data_files,
    make_failing_column,
    count_parquet_rows,
)
from tests.support.query_plans import count_scanned_rows

JANUARY = date(2021, 1, 15)
FEBRUARY = date(2021, 2, 15)
STORED_ROWS = [("a", JANUARY, 1), ("a", FEBRUARY, 1), ("b", FEBRUARY, 5)]
BATCH_ROWS = [("a", FEBRUARY, 2), ("b", FEBRUARY, 4)]
EXPECTED_MERGED_ROWS = {
    ("a", JANUARY, 1): 1,
    ("a", FEBRUARY, 2): 1,
    ("b", FEBRUARY, 5): 1,
}


def versions(spark, rows):
    return create_report_df(spark, rows, "key string, day date, version int")


def latest(rows):
    return last_per_key(rows, ["key", "day"], ["version"])


def opened(spark, table_dir, granularity) -> VersionedTable:
    schema = versions(spark, []).schema
    return VersionedTable(
        spark, str(table_dir), schema, Partitioning.by_date("day", granularity), latest
    )


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    seeded_table = opened(spark, tmp_path, "month")
    seeded_table.merge(versions(spark, STORED_ROWS))
    return seeded_table


def test_merge_writes_only_batch_rows(spark, table, tmp_path):
    files_before = list_data_files(tmp_path)
    table.merge(versions(spark, BATCH_ROWS))
    assert collect_row_counts(table.read()) == EXPECTED_MERGED_ROWS
    assert files_before < list_data_files(tmp_path)
    assert count_parquet_rows(list_data_files(tmp_path) - files_before) == len(
        BATCH_ROWS
    )


def test_failed_merge_preserves_existing_rows(spark, table):
    with pytest.raises(Exception, match="made to fail"):
        table.merge(
            versions(spark, BATCH_ROWS).withColumn(
                "version", make_failing_column("version")
            )
        )
    assert collect_row_counts(table.read()) == dict.fromkeys(STORED_ROWS, 1)


def test_compaction_is_atomic(spark, table, monkeypatch):
    def fail_after_partial_write(path, _):
        table.read().limit(1).write.parquet(
            f"{table.path}/generation-1", mode="overwrite"
        )
        raise InterruptedError

    table.merge(versions(spark, BATCH_ROWS))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(StoragePath, "write_text", fail_after_partial_write)
        table.compact()
    assert collect_row_counts(table.read()) == EXPECTED_MERGED_ROWS

    table.compact()
    assert (
        collect_row_counts(table.read())
        == collect_row_counts(spark.read.parquet(table.folder()).drop("day_month"))
        == EXPECTED_MERGED_ROWS
    )


def test_append_new_deduplicates_and_skips_existing_keys(spark, table):
    new_row = ("c", FEBRUARY, 1)
    table.append_new(
        versions(spark, [new_row, new_row, STORED_ROWS[1]]), ["key", "day"]
    )
    assert collect_row_counts(table.stored()) == dict.fromkeys(
        [*STORED_ROWS, new_row], 1
    )


def test_late_row_lookup_avoids_full_partition_scan(spark, tmp_path):
    month_df = spark.range(200_000).selectExpr(
        "id * 7919 % 200000 * 2 id", f"DATE '{JANUARY}' day"
    )
    partitioning = Partitioning.by_date("day", "month")
    table = PartitionedTable(spark, str(tmp_path), month_df.schema, partitioning)
    table.append_new(month_df, ["id"])

    duplicate_df, late_df = (
        create_report_df(spark, [(row_id, JANUARY)], "id long, day date")
        for row_id in (8, 10**6)
    )
    assert table.stored_around(duplicate_df, "id").count() == 1
    assert count_scanned_rows(table.stored_around(duplicate_df, "id")) <= 20_000
    assert count_scanned_rows(table.stored_around(late_df, "id")) == 0


def test_reopened_table_keeps_original_partitioning(spark, tmp_path):
    opened(spark, tmp_path, "day").merge(versions(spark, STORED_ROWS))
    reopened_table = opened(spark, tmp_path, "month")
    reopened_table.merge(versions(spark, BATCH_ROWS))
    partition_dirs = {file.parent.name for file in list_data_files(tmp_path)}
    assert partition_dirs == {"day_day=2021-01-15", "day_day=2021-02-15"}
    assert collect_row_counts(reopened_table.read()) == EXPECTED_MERGED_ROWS
