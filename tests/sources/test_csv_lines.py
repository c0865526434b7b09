"""Tests for CSV files with one record per line. All data, including malformed rows, is synthetic."""

from datetime import date

import pytest

from tariffloom.cli import main
from tariffloom.session import settings
from tariffloom.sources.csv_lines import CsvLines
from tariffloom.sources.tables import INPUT_PREFIX, SourceTables
from tests.support.frames import collect_row_counts, values

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2999",
    "spark.sql.files.openCostInBytes": "0",
}
HEADER = (
    "reading_id,nmi,suffix,read_date,period_no,kwh,kvarh,quality,received_at,remark"
)


def line(
    reading_id,
    day="2021-03-01",
    kwh="0.5",
    received_at="2020-10-04 02:30:00.000001",
    remark="",
):
    return f"{reading_id},0012,E1,{day},1,{kwh},,A,{received_at},{remark}"


def written(path, *lines: str | bytes, end: bytes = b"\n") -> str:
    path.write_bytes(
        b"".join((x.encode() if type(x) is str else x) + end for x in lines)
    )
    return str(path)


def test_rejects_multiline_record_even_if_each_line_looks_complete(spark, tmp_path):
    path = written(
        tmp_path / "rows.csv", "id,note", "1,fine", '2,"goes on', '3,in the next line"'
    )
    df = CsvLines(spark, path, "id int, note string").rows(lenient=True)
    with pytest.raises(Exception, match=r"Malformed line \(open_quote\)"):
        df.where("id = 3").select("id").collect()


def test_resolves_columns_by_name_and_requires_matching_headers(spark, tmp_path):
    header = '"Note",other,ID'
    written(
        tmp_path / "a.csv",
        "\ufeff" + header,
        '5" pipe,x,1',
        header,
        "id,note,2",
        end=b"\r\n",
    )
    schema = "id int, note string"
    with pytest.raises(ValueError, match="lacks day"):
        CsvLines(spark, str(tmp_path), f"{schema}, day date")
    assert collect_row_counts(CsvLines(spark, str(tmp_path), schema).rows()) == {
        (1, '5" pipe'): 1,
        (2, "id"): 1,
    }

    written(tmp_path / "b.csv", "other,Note,ID", "x,y,3")
    with pytest.raises(Exception, match="b.csv has another header"):
        CsvLines(spark, str(tmp_path), schema).rows().collect()


def test_invalid_date_is_null_in_lenient_mode_and_raises_in_strict_mode(
    spark, tmp_path
):
    days = ["2021-01-26", "2021-02-30", "2021-03", "2021-03-01 or so", '""', ""]
    header = "calendar_code,calendar_day,day_type,holiday_name"
    path = written(tmp_path / "holidays.csv", header, *(f"VIC,{day},," for day in days))

    def read_dates(source_type: str) -> list:
        with settings(
            spark, {f"{INPUT_PREFIX}.calendar_holidays": f"{source_type}:{path}"}
        ):
            return values(
                SourceTables(spark, "unused").read("calendar_holidays")[
                    ["calendar_day"]
                ]
            )

    assert read_dates("csv-lenient") == [date(2021, 1, 26)] + [None] * 5
    with pytest.raises(Exception, match="Unreadable calendar_day"):
        read_dates("csv-lines")
