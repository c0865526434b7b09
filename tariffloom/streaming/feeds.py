"""Streaming file sources that read from a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from tariffloom.operators.relational import get_parallelism
from tariffloom.sources.schemas import SCHEMAS

BATCH_BYTES_PER_TASK = 512 * 2**20

# With the default maxFileAge, Spark skips files that arrive a week after they were written.
_MAX_FILE_AGE = "36500d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_feed(
    spark: SparkSession, table_name: str, data_dir: str, feed_dir: str | None
) -> DataFrame:
    """Stream the Parquet files in ``feed_dir``, defaulting to the table in ``data_dir``."""
    batch_bytes = BATCH_BYTES_PER_TASK * get_parallelism(spark)
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    # A glob pattern lets the table path be either a single file or a directory.
    return reader.schema(SCHEMAS[table_name]).parquet(
        feed_dir or f"{data_dir}/{{{table_name}.parquet}}"
    )


def stream_file_paths(spark: SparkSession, folder: str, per_batch: int) -> DataFrame:
    """Stream each file's ``path`` without opening it, up to ``per_batch`` files per micro-batch."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA).select("path")
