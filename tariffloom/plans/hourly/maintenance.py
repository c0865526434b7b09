"""Incremental updates to the hourly structure table."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tariffloom.operators.catalog import PRIOR, RETAIL, rename_columns_for_side
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.hourly_store import HourlyStore
from tariffloom.plans.inputs import DEFAULT_YEAR_END, Inputs
from tariffloom.sources.monthly_tables import MonthlyTable
from tariffloom.sources.workspace import allocate_scratch_table_name


def hourly_structure_roll_forward(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = date(2021, 2, 28),
    table: str | None = None,
) -> DataFrame:
    """Roll both sides' stored structure forward to the 12 months ending with ``as_of``'s month.

    If ``table`` does not exist, it is first created as of the previous month. Returns each
    component's initial, deleted, inserted and final row counts.
    """
    inputs = Inputs(spark, data_dir)
    store = _open_store(spark, inputs, table)
    if not store.table.exists():
        previous_month_end = as_of.replace(day=1) - timedelta(days=1)
        store.create(inputs.catalog, DateWindow.month_end(previous_month_end))
    return store.advance(inputs.catalog, DateWindow.month_end(as_of))


def hourly_structure_version_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_YEAR_END,
    table: str | None = None,
) -> DataFrame:
    """Merge the active catalog into the stored retail structure for the year to ``as_of``'s month.

    If ``table`` does not exist, it is first created from the prior catalog. Returns each
    component's inserted, updated and deleted row counts.
    """
    inputs = Inputs(spark, data_dir)
    window = DateWindow.month_end(as_of)
    store = _open_store(spark, inputs, table)
    active_catalog = inputs.catalog.only(RETAIL)
    if not store.table.exists():
        store.create(replace(active_catalog, version=PRIOR), window)
    return rename_columns_for_side(store.merge(active_catalog, window), RETAIL)


def _open_store(spark: SparkSession, inputs: Inputs, table: str | None) -> HourlyStore:
    table_name = table or allocate_scratch_table_name(spark, "hourly_structure")
    return HourlyStore(MonthlyTable(spark, table_name), inputs.calendar)
