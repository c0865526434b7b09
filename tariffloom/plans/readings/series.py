"""Deduplicate raw readings and apply corrections to get one reading per meter and interval."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions.clock import period_start
from tariffloom.functions.energy import to_kwh, total
from tariffloom.operators.ordering import build_range_filters, get_top_distinct_rows
from tariffloom.operators.ownership import join_days_to_ownership_spans
from tariffloom.operators.readings import (
    DATE_ORDER,
    DAY_KEY,
    HAS_DAY_KEY,
    HAS_PERIOD,
    PERIOD_KEY,
    LATEST_READING_COLUMNS,
    VERSION_ORDER,
    latest_versions,
    meter_days,
    get_reported_periods,
    filter_valid_readings,
)
from tariffloom.operators.registers import METER_KEY
from tariffloom.operators.relational import (
    get_last_non_null_values,
    estimate_partition_count,
)
from tariffloom.plans.inputs import Inputs
from tariffloom.sources.partitioned_tables import MONTH, Partitioning, VersionedTable
from tariffloom.sources.reports import create_report_df
from tariffloom.sources.workspace import create_scratch_folder

_UPSERT_REPORT_SCHEMA = """
    batch_no int, rows_before bigint, rows_inserted bigint, rows_replaced bigint,
    rows_after bigint, kwh_after decimal(22,3)"""


def standing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid reading per meter and interval, with its version count and contract.

    Versions are ordered by received time. ``contract`` is null on days that no contract covers.
    """
    inputs = Inputs(spark, data_dir)
    value_columns = [
        name
        for name in LATEST_READING_COLUMNS
        if name not in (*PERIOD_KEY, *VERSION_ORDER)
    ]
    latest = F.max(F.struct(*VERSION_ORDER, *value_columns))
    reading = F.struct("period_no", "latest.*", "versions")
    # Repartition by meter so the three aggregations and the ownership join share one shuffle.
    days = (
        filter_valid_readings(inputs.readings())
        .select(*LATEST_READING_COLUMNS)
        .repartition(estimate_partition_count(inputs.readings()), *METER_KEY)
        .distinct()
        .groupBy(*PERIOD_KEY)
        .agg(latest.alias("latest"), F.count("*").alias("versions"))
        .groupBy(*DAY_KEY)
        .agg(F.collect_list(reading).alias("readings"))
    )
    readings_with_contract = join_days_to_ownership_spans(
        days, inputs.ownership(), "left"
    ).selectExpr("*", "inline(readings)")
    return readings_with_contract.select(
        *LATEST_READING_COLUMNS, "versions", "contract"
    )


def half_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw readings by meter and interval, keeping each column's last non-null value.

    Unlike in ``standing_readings``, a row may combine values from several versions, and its energy
    may be negative.
    """
    keyed_readings = (
        Inputs(spark, data_dir).readings().where(f"{HAS_DAY_KEY} AND {HAS_PERIOD}")
    )
    versions = keyed_readings.select(
        *PERIOD_KEY, *VERSION_ORDER, "kwh", "kvarh", "quality"
    )
    return get_last_non_null_values(versions, PERIOD_KEY, VERSION_ORDER).select(
        *METER_KEY,
        period_start(F.col("read_date"), F.col("period_no") - 1).alias(
            "interval_start"
        ),
        "read_date",
        "period_no",
        F.col("kwh").cast("double"),
        F.col("kvarh").cast("double"),
        "quality",
    )


def newest_readings_preview(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Preview the ``count`` most recently received distinct rows, newest first."""
    preview_columns = ("reading_id", *PERIOD_KEY, "kwh", "quality", "received_at")
    return get_top_distinct_rows(
        Inputs(spark, data_dir).readings().select(*preview_columns),
        VERSION_ORDER,
        count,
    )


def reading_correction_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = (date(2021, 1, 1), date(2021, 4, 1)),
    partition_by: str = MONTH,
    compact: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert valid readings into the ``standing_readings`` table, batched by received date.

    Each date in ``cutoffs`` starts a new batch, and batches only append files. A new table is
    partitioned by 'month' or 'day'. If ``compact`` is set, superseded versions are removed after
    the last batch. Returns upsert metrics for each batch.
    """
    readings = filter_valid_readings(Inputs(spark, data_dir).readings()).select(
        *LATEST_READING_COLUMNS
    )
    path = f"{output_dir or create_scratch_folder(spark, 'upsert')}/standing_readings"
    partitioning = Partitioning.by_date("read_date", partition_by)
    table = VersionedTable(
        spark, path, readings.schema, partitioning, latest_versions, DATE_ORDER
    )
    batch_starts = [F.lit(day).cast("timestamp_ntz") for day in sorted(cutoffs)]

    report_rows = []
    rows_before = _count_distinct_half_hours(table.stored())
    for batch_no, batch_filter in enumerate(
        build_range_filters(F.col("received_at"), batch_starts), start=1
    ):
        table.merge(readings.where(batch_filter))
        rows_after, kwh_after = _compute_latest_reading_totals(table.stored())
        rows_inserted = rows_after - rows_before
        rows_replaced = (
            _count_distinct_half_hours(readings.where(batch_filter)) - rows_inserted
        )
        report_rows.append(
            (batch_no, rows_before, rows_inserted, rows_replaced, rows_after, kwh_after)
        )
        rows_before = rows_after
    if compact:
        table.compact()
    return create_report_df(spark, report_rows, _UPSERT_REPORT_SCHEMA)


def _compute_latest_reading_totals(versions: DataFrame) -> tuple[int, Decimal]:
    """Return the count and total kWh of the latest readings, shuffling only day-level rows."""
    total_kwh = to_kwh(F.sum(total("wh").cast("decimal(19,0)")))
    count, kwh = (
        meter_days(versions)
        .agg(F.sum(F.size(F.array_compact("wh"))), total_kwh)
        .first()
    )
    return count or 0, kwh or Decimal(0)


def _count_distinct_half_hours(readings: DataFrame) -> int:
    """Count the distinct combinations of meter and half-hour interval."""
    return (
        get_reported_periods(readings).agg(F.sum(F.bit_count("periods"))).first()[0]
        or 0
    )
