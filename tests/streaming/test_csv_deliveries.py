"""Tests for exactly-once CSV file ingestion. All data, including malformed rows, is synthetic."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tariffloom.session import settings
from tariffloom.streaming.csv_deliveries import CsvDeliveries
from tariffloom.streaming.feeds import stream_file_paths
from tariffloom.streaming.runs import stream_csv_load
from tests.support.frames import collect_row_counts, list_data_files


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.fixture
def job(spark, feed, tmp_path) -> CsvDeliveries:
    file_stream = stream_file_paths(spark, str(feed), per_batch=2)
    return CsvDeliveries(
        file_stream, f"{tmp_path}/tables", "id bigint, day date", header=True
    )


def test_processes_each_line_exactly_once_after_crash(job, feed, monkeypatch):
    malformed_csv = "id,day\n1,2021-03-01\n1,2021-03-01\n2,2021-02-30\n3\n"
    (feed / "a [1] {x} 100%.csv").write_text(malformed_csv)
    original_apply = job.apply

    def crash_before_commit(batch):
        original_apply(batch)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patched:
        patched.setattr(job, "apply", crash_before_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.catch_up()

    (feed / "empty.csv").write_text("")
    (feed / "other order.csv").write_text("day,id\n,4\n")
    assert collect_row_counts(
        job.catch_up().selectExpr("id", "day", "outcome", "get(bad_columns, 0)")
    ) == {
        (1, date(2021, 3, 1), "loaded", None): 2,
        (2, None, "loaded", "day"): 1,
        (3, None, "quarantined", None): 1,
        (4, None, "loaded", None): 1,
    }
    output_tables = job.stored()
    assert collect_row_counts(output_tables["quarantine"].select("line", "fault")) == {
        ("3", "field_count"): 1
    }
    assert collect_row_counts(output_tables["report"].drop("unreadable_values")) == {
        (1, 4, 3, 1): 1,
        (1, 1, 1, 0): 1,
    }


def test_large_file_is_split_across_tasks_and_not_reprocessed(
    spark, job, feed, tmp_path
):
    (feed / "large.csv").write_text(
        "id,day\n" + "".join(f"{i},2021-03-01\n" for i in range(900))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2999"}):
        job.catch_up()
    files_before = list_data_files(tmp_path / "tables")
    assert sum(file.parent.name == "loaded" for file in files_before) >= 4

    (feed / "large.csv").write_text("unreadable")
    (feed / "later.csv").write_text("id,day\n900,\n")
    assert collect_row_counts(job.catch_up().select("id")) == {
        (i,): 1 for i in range(901)
    }
    assert files_before < list_data_files(tmp_path / "tables")


def test_invalid_header_fails_stream_until_fixed(job, feed):
    (feed / "first.csv").write_text("id,date\n1,2021-03-01\n")
    with pytest.raises(StreamingQueryException, match="lacks day"):
        job.catch_up()
    assert job.result().collect() == []

    (feed / "first.csv").write_text("id,day\n1,2021-03-01\n")
    assert job.catch_up().collect() == [(1, date(2021, 3, 1), "loaded", [])]


def test_loads_from_input_directory_when_no_feed_is_given(spark, tmp_path):
    (tmp_path / "calendar_holidays.csv").write_text("VIC,2020-12-25,PH,Christmas Day\n")
    loaded_df = stream_csv_load(
        spark, str(tmp_path), header=False, source_table="calendar_holidays"
    )
    assert collect_row_counts(loaded_df.select("calendar_day", "outcome")) == {
        (date(2020, 12, 25), "loaded"): 1
    }
