"""SparkSession setup for tests."""

from pathlib import Path

from pyspark.sql import SparkSession


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local SparkSession tuned for small tables, with its warehouse under ``base_dir``.

    The session time zone observes daylight saving to expose time-zone-dependent results.
    """
    config = {
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.scheduler.mode": "FAIR",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "Australia/Melbourne",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = SparkSession.builder.master("local[*]").config(map=config).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
