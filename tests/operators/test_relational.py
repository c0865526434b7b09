"""Test relational operators, including partition balance when a hot key has a third of the rows."""

import pytest
from pyspark.sql import functions as F

from tariffloom.operators.relational import (
    first_per_key,
    get_last_non_null_values,
    join_skewed_lookup,
    repartition_for_expansion,
)
from tariffloom.session import settings
from tariffloom.sources.reports import create_report_df
from tests.support.frames import collect_row_counts, values

ROW_COUNT = 90_000

# Lower the size thresholds so that Spark treats the small test data as a large table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def skewed(spark):
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def max_partition_rows(df) -> int:
    return max(collect_row_counts(df.select(F.spark_partition_id())).values())


def test_join_skewed_lookup_splits_hot_key_unlike_plain_join(spark, skewed):
    counts_df = skewed.groupBy("key").count()
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            max_partition_rows(skewed.join(counts_df, "key").where("id + count > 0"))
            >= ROW_COUNT / 3
        )
        assert (
            max_partition_rows(
                join_skewed_lookup(skewed, counts_df, ["key"]).where("id + count > 0")
            )
            < ROW_COUNT / 10
        )


def test_repartition_for_expansion_distributes_rows_evenly(skewed):
    assert (
        max_partition_rows(repartition_for_expansion(skewed.repartition("key")))
        < ROW_COUNT / 7
    )


def test_first_per_key_returns_entire_row_including_nulls(spark):
    df = create_report_df(
        spark, [(7, 2, "later"), (7, 1, None)], "key int, no int, note string"
    )
    assert values(first_per_key(df, ["key"], ["no"]).select("note")) == [None]


def test_last_non_null_values_may_come_from_different_rows(spark):
    versions = [
        (7, 1, "old", 5, None),
        (7, 3, None, None, None),
        (7, 2, "", None, None),
    ]
    df = create_report_df(
        spark, versions, "key int, no int, note string, kwh int, unknown int"
    )
    assert collect_row_counts(get_last_non_null_values(df, ["key"], ["no"])) == {
        (7, "", 5, None): 1
    }
