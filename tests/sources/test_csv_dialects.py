"""Test custom CSV dialects. All data, including the malformed records, is synthetic."""

import csv
import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest

from tariffloom.cli import main
from tariffloom.session import settings
from tariffloom.sources.csv_dialects import Dialect
from tariffloom.sources.csv_lines import CsvLines
from tariffloom.sources.tables import INPUT_PREFIX, SourceTables
from tariffloom.streaming.runs import stream_csv_load
from tests.sources.test_csv_lines import HEADER, SMALL_PARTITIONS_CONF, written
from tests.support.frames import collect_row_counts

REGIONAL_DIALECT = json.dumps(
    {
        "delimiter": ";",
        "date_formats": ["d/M/yyyy", "yyyyMMdd"],
        "time_formats": ["d/M/yyyy HH:mm"],
        "null_marks": ["NULL", "-"],
        "decimal_comma": True,
    }
)
LINES = [
    HEADER.replace(",", ";"),
    '1;N;E1;3/4/2021;1;1,5;;A;4/10/2020 02:30;"a;b"',
    "2;N;E1;20210403;1;2;;A;2020-10-04 02:30:00;a,b",
    "3;N;E1;NULL;-;-;;A;NULL;NULL",
    "4;N;E1;30/2/2021;1;1.234;;A;4/10/2020;",
    "5,N,E1,2021-04-03,1,1.5,,A,2020-10-04 02:30:00,",
]
# This timestamp falls in a daylight saving gap in the session time zone.
DAY = date(2021, 4, 3)
SKIPPED = datetime(2020, 10, 4, 2, 30)
COLUMNS = ["reading_id", "read_date", "kwh", "received_at", "remark"]
EXPECTED_OUTCOMES = [
    (1, DAY, Decimal("1.5"), SKIPPED, "a;b", "loaded", ""),
    (2, DAY, Decimal(2), SKIPPED, "a,b", "loaded", ""),
    (3, None, None, None, "NULL", "loaded", ""),
    (4, None, None, None, None, "loaded", "read_date kwh received_at"),
    (None, None, None, None, None, "quarantined", None),
]


def collect_outcomes(df) -> Counter:
    return collect_row_counts(
        df.selectExpr(*COLUMNS, "outcome", "array_join(bad_columns, ' ')")
    )


@pytest.mark.parametrize("delimiter", ";\t|^\\")
def test_custom_delimiter_round_trips_across_input_splits(spark, tmp_path, delimiter):
    sequences = (
        chars for n in range(1, 5) for chars in product(f'{delimiter}",\na', repeat=n)
    )
    rows = [(text, i, text) for i, text in enumerate(map("".join, sequences))]
    with open(tmp_path / "one.csv", "w", newline="") as file:
        csv.writer(file, delimiter=delimiter).writerows(
            [("first", "middle", "last"), *rows]
        )

    schema = "first string, middle int, last string"
    dialect = Dialect(delimiter)
    with settings(spark, SMALL_PARTITIONS_CONF):
        lines = CsvLines(
            spark, file.name, schema, one_line_records=False, dialect=dialect
        )
        assert collect_row_counts(lines.rows()) == Counter(rows)


def test_stream_csv_load_supports_custom_dialect(spark, tmp_path):
    written(tmp_path / "first.csv", *LINES, end=b"\r\n")
    result_df = stream_csv_load(
        spark, "unused", feed_dir=str(tmp_path), dialect=REGIONAL_DIALECT
    )
    assert collect_outcomes(result_df) == Counter(EXPECTED_OUTCOMES)


def test_strict_source_accepts_null_markers(spark, tmp_path):
    conf_key = f"{INPUT_PREFIX}.meter_readings"
    path = written(tmp_path / "sound.csv", *LINES[:4])
    with settings(
        spark, {conf_key: f"csv:{path}", f"{conf_key}.dialect": REGIONAL_DIALECT}
    ):
        readings_df = SourceTables(spark, "unused").read("meter_readings")
    assert collect_row_counts(readings_df.select(COLUMNS)) == Counter(
        row[:5] for row in EXPECTED_OUTCOMES[:3]
    )


@pytest.mark.parametrize(
    "fields", [{"delimiter": '"'}, {"delimiter": "||"}, {"null_marks": "NA"}]
)
def test_rejects_invalid_dialect(fields):
    with pytest.raises(ValueError):
        Dialect(**fields)
