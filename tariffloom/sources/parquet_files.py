"""Parquet output formats and writers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffloom.sources.hourly_files import (
    HourlyRows,
    can_write_with_arrow,
    write_months,
)
from tariffloom.sources.publication import FileFormat, Output, publish
from tariffloom.sources.storage import StoragePath

MAX_ROWS_PER_FILE = 50_000_000
MONTH_COLUMN = "month_start"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 16

# An hourly file holds a whole month of arbitrary components, so min/max column statistics would
# not enable any data skipping. Collecting them takes a sixth of the write time.
_NO_STATISTICS_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def save_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and read them back. A failure preserves the old output."""
    return publish(rows, path, PARQUET)


def save_hourly(rows: Output, path: str) -> DataFrame:
    """Like :func:`save_parquet`, but partitioned by ``month_start``, derived from ``cal_date``."""
    return publish(rows, path, HOURLY_FORMAT)


def write_partitions(
    rows: DataFrame, output_dir: StoragePath, partition_by: Sequence[str]
) -> list[str]:
    """Write a new directory, partitioned by any ``partition_by`` columns, cleaning up on failure.

    Returns the URI-encoded paths of the written files, relative to ``output_dir``.
    """
    _enable_concurrent_writers(rows.sparkSession)
    output_dir.make_folder()
    try:
        writer = rows.write.partitionBy(*partition_by).option(
            "maxRecordsPerFile", MAX_ROWS_PER_FILE
        )
        writer.parquet(str(output_dir), mode="append")
    except Exception:
        output_dir.discard()
        raise
    uris = _read_parquet(rows.sparkSession, str(output_dir), rows.schema).inputFiles()
    return ["/".join(uri.split("/")[-1 - len(partition_by) :]) for uri in uris]


def _write(rows: DataFrame, path: str) -> None:
    rows.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(path)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Allow each task one open writer per month, unless the session already sets a limit.

    Spark would otherwise buffer and sort all of a task's rows before writing them.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)


def _write_hourly(rows: Output, path: str) -> None:
    output_dir = StoragePath(rows.sparkSession, path)
    if not isinstance(rows, HourlyRows):
        _write_by_month(rows, path)
    elif can_write_with_arrow(rows.sparkSession, output_dir):
        write_months(rows, output_dir, f"{MONTH_COLUMN}=%Y-%m-01", MAX_ROWS_PER_FILE)
        (output_dir / "_SUCCESS").write_text("")
    else:
        _write_by_month(rows.expanded, path)


def _write_by_month(rows: DataFrame, path: str) -> None:
    _enable_concurrent_writers(rows.sparkSession)
    writer = rows.withColumn(MONTH_COLUMN, F.trunc("cal_date", "month")).write
    writer = writer.options(
        maxRecordsPerFile=MAX_ROWS_PER_FILE, **_NO_STATISTICS_OPTIONS
    )
    writer.parquet(path, partitionBy=MONTH_COLUMN)


def _read_by_month(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return _read_parquet(spark, path, schema).select(*schema.names)


PARQUET = FileFormat(_write, _read_parquet)
HOURLY_FORMAT = FileFormat(_write_hourly, _read_by_month)
