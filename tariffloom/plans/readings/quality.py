"""Data quality checks for invalid, missing and late-arriving readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions.clock import format_year_month
from tariffloom.functions.energy import to_kwh, total
from tariffloom.operators.readings import (
    DAY_KEY,
    VALID,
    find_gaps,
    meter_days,
    filter_rejected_readings,
    filter_valid_readings,
)
from tariffloom.operators.registers import METER_KEY
from tariffloom.operators.relational import union_by_name, estimate_partition_count
from tariffloom.plans.inputs import Inputs
from tariffloom.sources.parquet_files import PARQUET
from tariffloom.sources.publication import Publication
from tariffloom.sources.workspace import create_scratch_folder


def reading_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write raw readings to ``valid`` or ``quarantine``, and count them by received date.

    ``row_count`` includes duplicate deliveries; ``readings`` counts distinct reading IDs.
    """
    readings = Inputs(spark, data_dir).readings()
    datasets = {
        "valid": filter_valid_readings(readings),
        "quarantine": filter_rejected_readings(readings),
    }
    with Publication(
        spark, output_dir or create_scratch_folder(spark, "reading-validation")
    ) as outputs:
        outputs.save_all(datasets, PARQUET)
    published_readings = union_by_name(
        [outputs["valid"].withColumn("verdict", F.lit(VALID)), outputs["quarantine"]]
    )
    # Repartition first: IDs are nearly unique, so map-side deduplication would buffer all input.
    return (
        published_readings.select(
            "reading_id", F.to_date("received_at").alias("received_date"), "verdict"
        )
        .repartition(estimate_partition_count(published_readings), "reading_id")
        .groupBy("received_date", "verdict")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("reading_id").alias("readings"),
        )
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's runs of consecutive half-hour intervals with no valid reading.

    A gap lies between two valid readings, and ``gap_end`` is the start of the later one.
    """
    return find_gaps(Inputs(spark, data_dir).readings())


def usage_restatements(
    spark: SparkSession, data_dir: str, *, closing_day: int = 5
) -> DataFrame:
    """Find meter months that need re-banding because their usage changed after month-end close.

    A month closes at the start of ``closing_day`` in the following month.
    """
    close_date = F.last_day("read_date") + closing_day
    is_late = F.to_date("received_at") >= close_date
    readings = Inputs(spark, data_dir).readings().withColumn("is_late", is_late)
    versions = meter_days(readings, split_by="is_late")
    days = versions.groupBy(*DAY_KEY).agg(
        F.expr(
            "coalesce(any_value(wh) FILTER (WHERE NOT is_late), array()) AS at_close"
        ),
        F.expr("coalesce(any_value(wh) FILTER (WHERE is_late), array()) AS since"),
    )

    def count_periods(condition: str) -> Column:
        matches = F.expr(f"zip_with(at_close, since, (old, new) -> {condition})")
        return F.sum(F.size(F.filter(matches, lambda is_match: is_match)))

    current_wh = F.zip_with("at_close", "since", lambda old, new: F.coalesce(new, old))
    return (
        days.groupBy(*METER_KEY, format_year_month("read_date").alias("cal_month"))
        .agg(
            count_periods("old IS NULL AND new IS NOT NULL").alias("late_periods"),
            count_periods("old != new").alias("revised_periods"),
            to_kwh(F.sum(total("at_close"))).alias("kwh_at_close"),
            to_kwh(F.sum(total(current_wh))).alias("kwh_now"),
        )
        .where("late_periods > 0 OR revised_periods > 0")
    )
