"""Tests that DML statements on a partitioned table are atomic and rewrite only affected files."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from tariffloom.sources.checked_tables import ColumnCountError
from tariffloom.sources.partitioned_tables import Partitioning
from tariffloom.sources.reports import create_report_df
from tariffloom.sources.snapshot_tables import ConflictError, SnapshotTable
from tariffloom.sources.statements import Delete, Update
from tests.support.frames import (
    collect_row_counts,
    list_data_files,
    make_failing_column,
    count_parquet_rows,
)

JANUARY, FEBRUARY, MARCH = (date(2021, month, 15) for month in (1, 2, 3))
ROWS = [
    ("a", JANUARY, 1),
    ("b", JANUARY, None),
    ("a", FEBRUARY, 3),
    ("b", MARCH, 4),
    (None, None, 5),
]
# The space and the colon must be escaped in the partition directory's name and URI.
BY_MONTH = Partitioning("month", "nvl(date_format(day, 'yyyy-MM'), 'day: none')")


def create_df(spark, rows):
    return create_report_df(spark, rows, "site string, day date, kwh int")


@pytest.fixture
def table(spark, tmp_path) -> SnapshotTable:
    seeded_table = SnapshotTable(spark, f"{tmp_path}/a table")
    seeded_table.create(create_df(spark, ROWS), BY_MONTH)
    return seeded_table


def test_delete_rewrites_only_files_with_matching_rows(spark, table, tmp_path):
    new_rows = [("c", JANUARY, 7), ("c", JANUARY, 7), ("d", JANUARY, None)]
    table.append(create_df(spark, new_rows))
    file_mtimes = {file: file.stat().st_mtime_ns for file in list_data_files(tmp_path)}

    change = table.execute(Delete(where=F.col("kwh") > 6))
    assert collect_row_counts(table.read()) == dict.fromkeys([*ROWS, new_rows[2]], 1)
    assert list(change.affected.values()) == [2]
    assert len(change.before.files & change.after.files) == len(file_mtimes) - 1
    assert count_parquet_rows(list_data_files(tmp_path) - file_mtimes.keys()) == 1
    assert file_mtimes == {file: file.stat().st_mtime_ns for file in file_mtimes}

    assert table.read(change.before.version).count() == len(ROWS) + 3
    assert table.execute(Delete(where=F.col("kwh") > 6)).after == change.after


def test_update_moves_rows_and_reports_them_under_source_partition(table):
    assignments = {
        "day": F.date_add(F.lit(MARCH), F.col("kwh") * 4),
        "kwh": F.col("kwh") * 10,
    }
    changes = [
        table.execute(Update(assignments, where=F.isnull("day") | (F.col("kwh") == 1))),
        table.execute(Delete(where=F.lit(True))),
    ]
    march_df = table.read(changes[0].after.version, partitions=["2021-03"])
    assert collect_row_counts(march_df) == {ROWS[3]: 1, ("a", date(2021, 3, 19), 10): 1}
    assert table.read().isEmpty()
    assert sorted(table.report(changes, kwh=F.col("kwh")).collect()) == [
        (1, "2021-01", 2, 1, 1, 0),
        (1, "2021-02", 1, 0, 1, 3),
        (1, "2021-03", 1, 0, 2, 14),
        (1, "2021-04", 0, 0, 1, 50),
        (1, "day: none", 1, 1, 0, 0),
        (2, "2021-01", 1, 1, 0, 0),
        (2, "2021-02", 1, 1, 0, 0),
        (2, "2021-03", 2, 2, 0, 0),
        (2, "2021-04", 1, 1, 0, 0),
    ]


def test_batch_affects_each_row_once_and_null_parameters_match_nothing(spark, table):
    param_sets = [("a", JANUARY), ("a", FEBRUARY), ("b", None), (None, MARCH)]
    params_df = create_report_df(spark, param_sets, "site string, last_day date")
    match_kwargs = {"where": F.col("day") <= F.col("last_day"), "on": ["site"]}
    with pytest.raises(
        ValueError, match="Different parameter sets would update {'site': 'a'}"
    ):
        table.execute(
            Update({"kwh": F.month("last_day")}, parameters=params_df, **match_kwargs)
        )

    unambiguous_df = params_df.where(F.col("last_day") != JANUARY)
    table.execute(
        Update(
            {"kwh": F.month("last_day")},
            parameters=unambiguous_df.union(unambiguous_df),
            **match_kwargs,
        )
    )
    assert collect_row_counts(table.read().where("site = 'a'").select("kwh")) == {
        (2,): 2
    }

    assert (
        sum(
            table.execute(
                Delete(parameters=params_df, **match_kwargs)
            ).affected.values()
        )
        == 2
    )
    assert collect_row_counts(table.read()) == dict.fromkeys([ROWS[1], *ROWS[3:]], 1)


def test_failed_statement_leaves_table_unchanged_and_can_be_retried(table, monkeypatch):
    fail_on_march_expr = F.when(
        F.col("day") == MARCH, make_failing_column("kwh")
    ).otherwise(0)
    with pytest.raises(Exception, match="made to fail"):
        table.execute(Update({"kwh": fail_on_march_expr}, where=F.lit(True)))

    def fail_commit(*_):
        raise InterruptedError

    increment = Update({"kwh": F.col("kwh") + 1}, where=F.lit(True))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(table, "_commit", fail_commit)
        table.execute(increment)
    snapshot_df = table.read()
    assert collect_row_counts(snapshot_df) == dict.fromkeys(ROWS, 1)

    table.execute(increment)
    assert table.read().agg(F.sum("kwh")).first() == (1 + 3 + 4 + 5 + 4,)
    assert snapshot_df.agg(F.sum("kwh")).first() == (1 + 3 + 4 + 5,)


def test_stale_writer_raises_conflict_without_data_loss(spark, table, monkeypatch):
    stale_snapshot = table.snapshot()
    new_row = ("c", MARCH, 9)
    table.append(create_df(spark, [new_row]))
    with monkeypatch.context() as patched, pytest.raises(ConflictError):
        patched.setattr(table, "snapshot", lambda: stale_snapshot)
        table.execute(Delete(where=F.col("site") == "a"))
    assert collect_row_counts(table.read()) == dict.fromkeys([*ROWS, new_row], 1)


def test_rejects_invalid_operations(spark, table, tmp_path):
    with pytest.raises(FileExistsError):
        table.create(create_df(spark, ROWS), BY_MONTH)
    with pytest.raises(ColumnCountError):
        table.append(create_df(spark, ROWS).drop("kwh"))
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, f"{tmp_path}/none").read()
    with pytest.raises(ValueError, match="needs both"):
        Delete(where=F.lit(True), parameters=create_df(spark, ROWS))


def test_difference_returns_net_row_changes_between_any_two_versions(spark, table):
    table.append(create_df(spark, [ROWS[0], ROWS[0], ROWS[4]]))
    table.execute(
        Update({"day": F.lit(MARCH)}, where=F.isnull("day") | (F.col("kwh") == 4))
    )
    table.execute(Delete(where=F.col("kwh") == 1))
    counts_by_version = {
        version: collect_row_counts(table.read(version)) for version in range(1, 5)
    }
    for from_version, to_version in product(counts_by_version, repeat=2):
        count_deltas = counts_by_version[to_version].copy()
        count_deltas.subtract(counts_by_version[from_version])
        expected = {(*row, delta): 1 for row, delta in count_deltas.items() if delta}
        assert (
            collect_row_counts(table.difference(from_version, to_version)) == expected
        )
    assert not any("2021-02" in file for file in table.difference(1).inputFiles())


def test_restore_is_metadata_only_and_reversible(table, tmp_path):
    deletion = table.execute(Delete(where=F.col("site") == "a"))
    files_before = list_data_files(tmp_path)

    assert table.restore(deletion.before.version).after.version == table.version() == 3
    assert collect_row_counts(table.read()) == dict.fromkeys(ROWS, 1)
    assert table.difference(1).inputFiles() == []

    table.restore(deletion.after.version)
    assert collect_row_counts(table.read()) == {row: 1 for row in ROWS if row[0] != "a"}
    with pytest.raises(FileNotFoundError):
        table.restore(9)
    assert table.version() == 4 and list_data_files(tmp_path) == files_before
