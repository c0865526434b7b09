"""Scratch space on shared cluster storage.

Intermediate results are written to shared storage instead of being cached on executors, so they
survive executor loss.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tariffloom.sources.parquet_files import PARQUET
from tariffloom.sources.storage import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``), optional only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tariffloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/tariffloom-{label}-{uuid.uuid4().hex}"
    StoragePath(spark, folder).make_temporary_folder()
    return folder


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create a session catalog database in a scratch folder and return its name."""
    database = f"tariffloom_scratch_{uuid.uuid4().hex}"
    location = create_scratch_folder(spark, label)
    spark.sql(f"CREATE DATABASE {database} LOCATION :location", {"location": location})
    return database


def allocate_scratch_table_name(spark: SparkSession, label: str) -> str:
    """Create a dedicated scratch database and return a qualified name for a new table in it."""
    return f"{create_scratch_database(spark, label)}.{label}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer size statistics for choosing join strategies.
    """
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    PARQUET.write(df, path)
    return PARQUET.read(df.sparkSession, path, df.schema)
