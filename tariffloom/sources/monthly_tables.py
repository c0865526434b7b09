"""Catalog tables that are partitioned and maintained by month."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tariffloom.functions.clock import format_year_month
from tariffloom.sources.hourly_files import (
    HourlyRows,
    can_write_with_arrow,
    write_months,
)
from tariffloom.sources.parquet_files import MAX_ROWS_PER_FILE
from tariffloom.sources.storage import StoragePath
from tariffloom.sources.stored_tables import StoredTable

MONTH = "cal_month"
_OVERWRITE_MODE = "partitionOverwriteMode"


class MonthlyTable(StoredTable):
    """A catalog table partitioned by ``cal_month`` (formatted 'yyyy-MM')."""

    def create_from(
        self, df: DataFrame, partition_by: Sequence[str] = (MONTH,)
    ) -> None:
        """Create the table with the schema and data of ``df``. The table must not exist yet."""
        options = {_OVERWRITE_MODE: "dynamic", "maxRecordsPerFile": MAX_ROWS_PER_FILE}
        with _concurrent_month_writers(self.spark):
            writer = df.write.partitionBy(*partition_by).options(**options)
            writer.saveAsTable(self.name, format="parquet")

    def months(self) -> list[str]:
        """Return the table's month partitions, oldest first."""
        partitions = self._sql("SHOW PARTITIONS {}").collect()
        return sorted(
            partition.removeprefix(f"{MONTH}=") for (partition,) in partitions
        )

    def replace_months(self, df: DataFrame) -> None:
        """Overwrite the month partitions present in ``df``, leaving the others unchanged."""
        if (
            self._describe().get("storage_properties", {}).get(_OVERWRITE_MODE)
            != "dynamic"
        ):
            raise ValueError(
                f"{self.name} needs the table option {_OVERWRITE_MODE} = dynamic."
            )
        with _concurrent_month_writers(self.spark):
            df.select(self.read().columns).write.insertInto(self.name, overwrite=True)

    def create_hourly(self, hourly: HourlyRows) -> None:
        """Like :meth:`create_from`, for hourly rows. The table is dropped if the write fails."""
        self.create_from(_with_month(hourly).limit(0))
        try:
            self.replace_hourly(hourly)
        except Exception:
            self._sql("DROP TABLE {}")
            raise

    def replace_hourly(self, hourly: HourlyRows) -> None:
        """Like :meth:`replace_months`, for hourly rows. Swaps partitions once all are written.

        If a partition's directory already exists, its location is set to a new directory alongside
        the table's. The old files are left for their owner to delete.
        """
        table_dir = StoragePath(self.spark, self._describe()["location"])
        if not can_write_with_arrow(self.spark, table_dir):
            self.replace_months(_with_month(hourly))
            return
        existing_months = self.months()
        output_dir = StoragePath(self.spark, f"{table_dir}-{uuid.uuid4().hex}")
        write_months(hourly, output_dir, f"{MONTH}=%Y-%m", MAX_ROWS_PER_FILE)
        for name in sorted(output_dir.children()):
            month = name.removeprefix(f"{MONTH}=")
            partition_dir = output_dir / name
            if not (table_dir / name).exists():
                partition_dir.move_to(table_dir / name)
                partition_dir = table_dir / name
            alter_clause = "{} SET" if month in existing_months else "ADD {}"
            statement = f"ALTER TABLE {{}} {alter_clause} LOCATION :location"
            self._sql(statement, ((MONTH, month),), location=str(partition_dir))
        if not output_dir.children():
            output_dir.discard()

    def drop_months(self, months: Iterable[str]) -> None:
        """Drop the given month partitions if they exist."""
        for month in months:
            self._sql("ALTER TABLE {} DROP IF EXISTS {}", ((MONTH, month),))


def _with_month(hourly: HourlyRows) -> DataFrame:
    return hourly.expanded.withColumn(MONTH, format_year_month("cal_date"))


@contextmanager
def _concurrent_month_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow enough concurrent writers per task for a year, avoiding a sort by month."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(conf_key)
    spark.conf.set(conf_key, max(int(previous), 16))
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous)
