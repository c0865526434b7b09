"""Source data extraction jobs."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from importlib.resources import files
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions.text import parse_timestamp
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.relational import union_by_name
from tariffloom.plans.inputs import DEFAULT_YEAR_END, Inputs
from tariffloom.sources.extracts import DEFAULT_WORKERS, Extract, run_extracts
from tariffloom.sources.schemas import CATALOG_SCHEMAS
from tariffloom.sources.storage import StoragePath
from tariffloom.sources.templates import QueryTemplate
from tariffloom.sources.workspace import create_scratch_folder

_UNVERSIONED_SOURCES = (
    "regulatory_definitions",
    "dst_windows",
    "calendar_holidays",
    "contract_registers",
)
_SITE_TOTALS_TEMPLATE = QueryTemplate(
    (files(__package__) / "templates/site_totals.sql").read_text("utf-8")
)


def build_structure_extracts(inputs: Inputs) -> dict[str, Extract]:
    """Build the extracts for a structure run: effective catalog rows and full unversioned tables."""
    return {
        **{
            name: partial(inputs.catalog.rows_in_force, name)
            for name in CATALOG_SCHEMAS
        },
        **{name: partial(inputs.tables.read, name) for name in _UNVERSIONED_SOURCES},
    }


def parallel_source_extracts(
    spark: SparkSession,
    data_dir: str,
    *,
    workers: int = DEFAULT_WORKERS,
    deadline: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Snapshot the sources for a structure run in parallel and return each extract's status.

    An extract that runs longer than ``deadline`` seconds is cancelled and reported as failed. The
    output directory can be used as the input directory for downstream jobs.
    """
    if output_dir and StoragePath(spark, output_dir) == StoragePath(spark, data_dir):
        raise ValueError(
            "A snapshot cannot be saved over the tables that it is taken from."
        )
    extracts = build_structure_extracts(Inputs(spark, data_dir))
    output_dir = output_dir or create_scratch_folder(spark, "extracts")
    return run_extracts(spark, extracts, output_dir, workers, deadline)


def templated_reading_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_YEAR_END,
    qualities: Sequence[str] = ("A", "E", "S"),
    template: str | None = None,
) -> DataFrame:
    """Run a SQL template per quality flag and quarter of the year ending with ``as_of``'s month.

    The template can reference ``:first_day``, ``:last_day``, ``:quality`` and the
    ``{meter_readings}`` table. The default template aggregates raw readings by site.
    """
    query = QueryTemplate.from_file(template) if template else _SITE_TOTALS_TEMPLATE
    readings = Inputs(spark, data_dir).readings()
    window = DateWindow.month_end(as_of)
    one_day = timedelta(days=1)
    quarter_starts = [day for day in window.days() if day.day == 1][::3]
    parameter_sets = (
        {"first_day": start, "last_day": next_start - one_day, "quality": quality}
        for start, next_start in pairwise([*quarter_starts, window.last + one_day])
        for quality in qualities
    )
    return union_by_name(
        query.run(spark, parameters, meter_readings=readings)
        for parameters in parameter_sets
    )


def typed_catalog_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all tariff and component rows into a typed table, flagging unparseable timestamps."""
    tables = Inputs(spark, data_dir).tables
    catalog_rows = union_by_name(
        tables.read(name).withColumn("source_name", F.lit(name))
        for name in ("retail_tariffs", "network_tariffs", "tariff_components")
    )
    return catalog_rows.withColumn(
        "changed_at", parse_timestamp(F.col("last_changed"))
    ).selectExpr(
        "source_name",
        "member_id",
        "code",
        "version_flag",
        "patch_id_code",
        "double(component_sort_order) AS sort_order",
        "changed_at",
        "last_changed IS NOT NULL AND changed_at IS NULL AS unreadable",
    )
