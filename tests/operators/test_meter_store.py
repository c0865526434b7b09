"""Test the meter store's shuffle-free joins, reuse by other jobs and recovery from failed reruns."""

import re
from decimal import Decimal

import pytest

from tariffloom.operators.meter_store import STORE_SETTING, MeterStore
from tariffloom.plans.banding.totals import monthly_peak_demand
from tariffloom.plans.inputs import Inputs
from tariffloom.plans.readings.history import meter_day_store
from tariffloom.session import settings
from tariffloom.sources.bucketed_tables import BucketedTables
from tariffloom.sources.workspace import create_scratch_database
from tariffloom.specifications import load_specification, prepend_shared_ctes
from tests.support.comparison import assert_same_rows
from tests.support.frames import collect_row_counts, make_failing_column
from tests.support.query_plans import get_physical_plan


@pytest.fixture(scope="module")
def database(spark, awkward_dir) -> str:
    meter_day_store(spark, awkward_dir, database="stored_meters", buckets=3)
    return "stored_meters"


def test_days_and_spans_are_joined_and_aggregated_without_a_shuffle(spark, database):
    store = MeterStore(spark, database)
    plan = get_physical_plan(store.span_totals(), "formatted")
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 2
    assert "array" not in plan
    assert all(len(table.inputFiles()) <= 3 for table in store.tables.read())


def test_meter_days_contain_latest_reading_per_period(spark, database, awkward_dir):
    periods_df = spark.sql(f"""
        SELECT nmi, suffix, read_date, pos + 1 AS period_no, col.*
        FROM {database}.meter_days LATERAL VIEW posexplode(arrays_zip(kwh, kvarh, quality)) day
        WHERE col.kwh IS NOT NULL""")
    expected_sql = prepend_shared_ctes(
        f"SELECT {', '.join(periods_df.columns)} FROM latest_readings"
    )
    assert_same_rows(periods_df, expected_sql, awkward_dir)


def test_downstream_jobs_read_store_without_shuffling_meter_days(
    spark, database, awkward_dir
):
    recomputed_df = Inputs(spark, awkward_dir).demand_days()
    with settings(
        spark, {STORE_SETTING: database, "spark.sql.adaptive.enabled": "false"}
    ):
        inputs = Inputs(spark, awkward_dir)
        assert sorted(inputs.demand_days().collect()) == sorted(recomputed_df.collect())
        plan = get_physical_plan(inputs.banded_days("retail"), "formatted")
        peaks_df = monthly_peak_demand(spark, awkward_dir)
    shuffle_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert "meter_readings" not in plan and not any(
        "wh#" in columns for columns in shuffle_inputs
    )
    assert_same_rows(peaks_df, load_specification("monthly_peak_demand"), awkward_dir)


def test_rerun_replaces_both_tables_or_neither(spark, monkeypatch):
    sort_columns = {"first": "value", "second": "value"}
    tables = BucketedTables(
        spark, create_scratch_database(spark, "pair"), ["id"], sort_columns
    )
    original_set_location = BucketedTables._point

    def make_df(value):
        return spark.range(4).selectExpr("id", f"{value} AS value")

    def read_value_counts():
        return [collect_row_counts(table.select("value")) for table in tables.read()]

    def inject_second_table_failure(error_type):
        pending_errors = [error_type]

        def fail_once(self, name, location):
            if name == "second" and pending_errors:
                raise pending_errors.pop()
            original_set_location(self, name, location)

        monkeypatch.setattr(BucketedTables, "_point", fail_once)
        return pytest.raises(error_type)

    tables.replace([make_df(1), make_df(2)], buckets=2)
    with pytest.raises(Exception, match="made to fail"):
        tables.replace(
            [make_df(3), make_df(4).withColumn("value", make_failing_column("value"))],
            buckets=2,
        )
    with pytest.raises(ValueError, match="other columns"):
        tables.replace([make_df(3), make_df(Decimal("4.5"))], buckets=2)
    with inject_second_table_failure(ConnectionError):
        tables.replace([make_df(3), make_df(4)], buckets=2)
    assert read_value_counts() == [{(1,): 4}, {(2,): 4}]

    with inject_second_table_failure(SystemExit):
        tables.replace([make_df(3), make_df(4)], buckets=2)
    with pytest.raises(RuntimeError, match="different runs"):
        tables.read()

    tables.replace([make_df(5), make_df(6)], buckets=7)
    first_df, second_df = tables.read()
    assert read_value_counts() == [{(5,): 4}, {(6,): 4}]
    assert first_df.join(second_df.hint("merge"), "id").count() == 4
    assert {
        table.name for table in spark.catalog.listTables(tables.database)
    } == sort_columns.keys()
