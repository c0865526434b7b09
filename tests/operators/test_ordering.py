"""Test global row numbering and top-N selection across partitions."""

from random import Random

import pytest

from tariffloom.operators.ordering import add_row_numbers, get_top_distinct_rows
from tariffloom.session import settings
from tariffloom.sources.reports import create_report_df
from tests.support.frames import collect_row_counts


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    keys = Random(1).sample(range(-(10**15), 10**15), 500)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, count = add_row_numbers(
            create_report_df(spark, zip(keys), "key bigint"), "key"
        )
    assert count == len(keys)
    assert collect_row_counts(numbered_df) == {
        (key, row_no): 1 for row_no, key in enumerate(sorted(keys), start=1)
    }


@pytest.mark.parametrize(
    "rows",
    [
        [(time, time % 7) for time in range(3000)] + [(2999, 3)] * 1500,
        [(1, row_id) for row_id in range(200)],
        [(5, 1), (5, 1), (4, 2)],
        [],
    ],
    ids=["newest row copied", "all at one time", "fewer than wanted", "empty"],
)
def test_top_rows_are_deduplicated(spark, rows):
    df = create_report_df(spark, rows, "time int, id int").repartition(4)
    top_rows = sorted(set(rows), reverse=True)[:10]
    expected = {(rank, *row): 1 for rank, row in enumerate(top_rows, start=1)}
    assert collect_row_counts(get_top_distinct_rows(df, ["time", "id"], 10)) == expected
