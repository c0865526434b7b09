"""Tests for reading CSV files with quoted line breaks across file splits. All data is synthetic."""

import csv
from collections import Counter
from random import Random

import pytest

from tariffloom.session import settings
from tariffloom.sources.csv_lines import CsvLines
from tariffloom.sources.csv_records import MAX_LINES_PER_RECORD
from tests.sources.test_csv_lines import SMALL_PARTITIONS_CONF, written
from tests.support.frames import collect_row_counts
from tests.support.query_plans import assert_scalable, get_physical_plan

SCHEMA = "id int, note string, remark string"


def read(spark, path, schema=SCHEMA):
    return CsvLines(spark, str(path), schema, one_line_records=False).rows()


def write_rows(path, rows, line_ending="\n"):
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(
            file, quoting=csv.QUOTE_NONNUMERIC, lineterminator=line_ending
        )
        writer.writerows([("id", "note", "remark"), *rows])


def test_reassembles_records_across_split_boundaries(spark, tmp_path):
    rng = Random(3)
    tokens = ['"', '""', ",", "\n", "\r\n", "\n\n", "é", "\\", " text ", "\n7,a,b\n"]

    def generate_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(6)))

    # This value spans several splits and contains lines that look like records and the header.
    embedded_csv = "".join(f"{i},inside,a text\nid,note,remark\n" for i in range(400))
    rows_by_ending = {
        ending: [(i, generate_text(), generate_text()) for i in range(900)]
        for ending in ("\n", "\r\n")
    }
    rows_by_ending["\n"][450:450] = [(450, embedded_csv, "last")] * 2
    for i, (ending, rows) in enumerate(rows_by_ending.items()):
        write_rows(tmp_path / f"{i}.csv", rows, ending)

    with settings(spark, SMALL_PARTITIONS_CONF):
        splits_df = (
            spark.read.text(str(tmp_path))
            .select("_metadata.file_block_start")
            .distinct()
        )
        assert splits_df.count() > 10
        rows = read(spark, tmp_path)
    assert collect_row_counts(rows) == Counter(
        rows_by_ending["\n"] + rows_by_ending["\r\n"]
    )


def test_shuffles_only_multiline_records(spark, tmp_path):
    write_rows(tmp_path / "plain.csv", [(1, 'a "b"', "")])
    assert read(spark, tmp_path).inputFiles() == [(tmp_path / "plain.csv").as_uri()]

    write_rows(tmp_path / "broken.csv", [(2, "a\nb", "")])
    df = read(spark, tmp_path)
    assert_scalable(df)
    (shuffle,) = (
        node for node in get_physical_plan(df).splitlines() if " Exchange" in node
    )
    assert "record_no" in shuffle


def test_skips_blank_lines_between_records_except_in_single_column_files(
    spark, tmp_path
):
    path = written(tmp_path / "three.csv", "id,note,remark", "", '1,"', "", '",', "\r")
    assert collect_row_counts(read(spark, path)) == {(1, "\n\n", None): 1}
    path = written(tmp_path / "one.csv", "note", "", '"a', 'b"')
    assert collect_row_counts(read(spark, path, "note string")) == {
        (None,): 1,
        ("a\nb",): 1,
    }


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (['"never closed', "more"], "open_quote"),
        (['5" pipe', "more", '6" pipe'], "open_quote"),
        (
            ['5" pipe', *["more"] * MAX_LINES_PER_RECORD, '6" pipe'],
            "line 2 of .* not closed",
        ),
    ],
    ids=["cut off", "stray", "stray and far apart"],
)
def test_rejects_unbalanced_quotes(spark, tmp_path, lines, complaint):
    with pytest.raises(Exception, match=complaint):
        read(
            spark, written(tmp_path / "notes.csv", "note", *lines), "note string"
        ).collect()
