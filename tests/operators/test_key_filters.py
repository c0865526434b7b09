"""Test that the Bloom filter has no false negatives, few false positives and a bounded size."""

import re

import pytest

from tariffloom.operators.key_filters import build_bloom_filter
from tariffloom.plans.banding.totals import monthly_peak_demand
from tests.support.query_plans import get_physical_plan


@pytest.mark.parametrize(
    ("wanted", "max_bytes", "most_bytes", "most_strangers"),
    [
        (0, 2**23, 8, 0),
        (1, 2**23, 8, 0.01),
        (20_000, 2**23, 2**16, 0.01),
        (20_000, 9000, 9000, 0.3),
    ],
)
def test_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, wanted, max_bytes, most_bytes, most_strangers
):
    meters_df = spark.range(100_000).selectExpr(
        f"id < {wanted} AS is_key",
        "string(id DIV 2) AS nmi",
        "nullif(id % 2, 0) AS suffix",
    )
    original_create_df = spark.createDataFrame
    captured = []

    def spy_create_df(data):
        captured.append(data)
        return original_create_df(data)

    monkeypatch.setattr(spark, "createDataFrame", spy_create_df)
    filtered_df = meters_df.where(
        build_bloom_filter(meters_df.where("is_key").drop("is_key"), max_bytes)
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(is_key)", "count_if(NOT is_key)"
    ).first()
    assert true_positives == wanted and false_positives <= most_strangers * (
        100_000 - wanted
    )
    assert 8 * len(captured[0]["words"][0]) <= most_bytes


def test_meters_without_demand_charge_are_filtered_before_daily_aggregation(
    spark, sample_dir
):
    plan = get_physical_plan(monthly_peak_demand(spark, sample_dir), "formatted")
    assert re.search(
        r"Filter\nInput .*period_no.*\nCondition .*xxhash64\(nmi#\d+, suffix", plan
    )
