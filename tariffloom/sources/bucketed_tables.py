"""Identically bucketed catalog tables that can be joined and grouped by key without a shuffle."""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tariffloom.sources.concurrency import run_concurrently
from tariffloom.sources.storage import StoragePath


@dataclass(frozen=True)
class BucketedTables:
    """Tables in one ``database`` that are bucketed by ``key`` and always replaced together.

    ``order`` maps each table name to the column it is sorted by after the bucket key.
    """

    spark: SparkSession
    database: str
    key: Sequence[str]
    order: Mapping[str, str]

    def read(self) -> list[DataFrame]:
        """Read the tables. Raise if an interrupted swap left them pointing at different runs."""
        if (
            len(
                {
                    self._details(name)["location"].rsplit("/", 1)[0]
                    for name in self.order
                }
            )
            > 1
        ):
            raise RuntimeError(
                f"The tables of {self.database} are of different runs; run again."
            )
        return [self.spark.table(self._table(name)) for name in self.order]

    def replace(self, dfs: Sequence[DataFrame], buckets: int) -> None:
        """Replace the data in every table, rolling back if any step fails.

        Data is written to a new directory under the database before the table locations are
        swapped. The previous directory is left for its owner to delete. If tables already exist,
        their bucket count overrides ``buckets``.
        """
        self._sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", self.database)
        existing = (
            name
            for name in self.order
            if self.spark.catalog.tableExists(self._table(name))
        )
        previous_metadata = {name: self._details(name) for name in existing}
        buckets = next(
            (metadata["num_buckets"] for metadata in previous_metadata.values()),
            buckets,
        )
        dfs_by_name = dict(zip(self.order, dfs, strict=True))
        for name in previous_metadata:
            if self.spark.table(self._table(name)).dtypes != dfs_by_name[name].dtypes:
                raise ValueError(
                    f"{self._table(name)} has other columns than its new content."
                )

        database_uri = self.spark.catalog.getDatabase(self.database).locationUri
        run_dir = StoragePath(self.spark, database_uri) / f"run-{uuid.uuid4().hex}"
        run_dir.make_folder()
        writes = [
            partial(self._write, *table, buckets, run_dir)
            for table in dfs_by_name.items()
        ]
        try:
            run_concurrently(self.spark, writes)
        except Exception:
            run_dir.discard()
            raise

        try:
            for name, df in dfs_by_name.items():
                if name in previous_metadata:
                    self._point(name, str(run_dir / name))
                else:
                    self._create(name, df, buckets, str(run_dir / name))
        except Exception:
            for name, metadata in previous_metadata.items():
                self._point(name, metadata["location"])
            raise

    def _write(
        self, name: str, df: DataFrame, buckets: int, run_dir: StoragePath
    ) -> None:
        """Write bucketed Parquet with one task and one file per bucket.

        Bucketed writes require a table. The staging table is external, so dropping it keeps the
        files.
        """
        staging_table = self._table(f"{name}_{uuid.uuid4().hex}")
        writer = df.repartition(buckets, *self.key).write.bucketBy(buckets, *self.key)
        writer = writer.sortBy(*self.key, self.order[name])
        writer.saveAsTable(staging_table, format="parquet", path=str(run_dir / name))
        self._sql("DROP TABLE IDENTIFIER(:name)", staging_table)

    def _create(self, name: str, df: DataFrame, buckets: int, location: str) -> None:
        key = ", ".join(self.key)
        create_sql = f"""
            CREATE TABLE IDENTIFIER(:name) ({df.schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({key}) SORTED BY ({key}, {self.order[name]}) INTO {buckets} BUCKETS
            LOCATION :location"""
        self._sql(create_sql, self._table(name), location=location)

    def _point(self, name: str, location: str) -> None:
        alter_sql = "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location"
        self._sql(alter_sql, self._table(name), location=location)

    def _details(self, name: str) -> dict:
        description = self._sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", self._table(name)
        )
        return json.loads(description.first()[0])

    def _table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _sql(self, statement: str, name: str, **parameters: str) -> DataFrame:
        return self.spark.sql(statement, {"name": name, **parameters})
