"""Append-only partitioned Parquet tables.

Existing files are never rewritten, so write cost depends only on the batch size, and an interrupted
write leaves all existing rows intact.
"""

import json
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffloom.operators.relational import union_by_name, estimate_partition_count
from tariffloom.sources.parquet_files import MAX_ROWS_PER_FILE
from tariffloom.sources.storage import StoragePath

MONTH, DAY = "month", "day"


class Partitioning(NamedTuple):
    """A partition column's ``name`` and the SQL ``expression`` that computes its value."""

    name: str
    expression: str

    @classmethod
    def by_date(cls, column: str, unit: str) -> "Partitioning":
        """Partition by the 'month' or 'day' of a date or timestamp column."""
        expressions = {MONTH: f"trunc(date({column}), 'month')", DAY: f"date({column})"}
        if unit not in expressions:
            raise ValueError(
                f"A table is partitioned by {MONTH!r} or {DAY!r}, not by {unit!r}."
            )
        return cls(f"{column}_{unit}", expressions[unit])

    @classmethod
    def by_hash(cls, columns: Sequence[str], num_buckets: int) -> "Partitioning":
        """Partition by a hash of the key columns."""
        return cls("bucket", f"pmod(xxhash64({', '.join(columns)}), {num_buckets})")


class PartitionedTable:
    """A single-writer, partitioned Parquet table. It is empty until first written.

    ``partitioning`` applies only to a new table; an existing table keeps its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        metadata_file = StoragePath(spark, f"{path}/_partitioning")
        if not metadata_file.read_text():
            metadata_file.write_text(json.dumps(partitioning))
        self.partitioning = Partitioning(*json.loads(metadata_file.read_text()))

    def folder(self) -> str:
        """Return the directory that contains the partitions."""
        return self.path

    def stored(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        data_dir = self.folder()
        prefix = f"{self.partitioning.name}="
        partition_paths = (
            f"{data_dir}/{child}"
            for child in sorted(StoragePath(self.spark, data_dir).children())
            if child.startswith(prefix)
            if partitions is None or child.removeprefix(prefix) in partitions
        )
        return self.spark.read.schema(self.schema).parquet(*partition_paths)

    def stored_around(self, df: DataFrame, column: str) -> DataFrame | None:
        """Return existing rows that could match ``df`` on ``column``, or None if ``df`` is empty.

        Reads only the partitions in ``df``, filtered to its min/max range for the column. The
        filter is pushed down to the scan, which skips row groups and pages outside the range.
        """
        partition = F.expr(self.partitioning.expression).cast("string")
        aggregates = F.collect_set(partition), F.min(column), F.max(column)
        partitions, min_value, max_value = df.agg(*aggregates).first()
        if not partitions:
            return None
        return self.stored(partitions).where(
            F.col(column).between(min_value, max_value)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self._writer(df).parquet(self.folder(), mode="append")

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Deduplicate by ``key`` and append rows with new keys. Rows sharing a key must be equal.

        This is idempotent: a retry, even after a partial commit, adds only the missing rows. New
        rows and existing keys are compared in one shuffle, and each task writes a key range.
        """
        if existing_df := self.stored_around(df, key[0]):
            combined_df = union_by_name(
                [df, existing_df.select(*key, F.lit(True).alias("_stored"))]
            )
            existing_first_window = Window.partitionBy(*key).orderBy(F.desc("_stored"))
            new_df = (
                combined_df.repartitionByRange(
                    estimate_partition_count(combined_df), *key
                )
                .withColumn("_copy", F.row_number().over(existing_first_window))
                .where("_copy = 1 AND _stored IS NULL")
            )
            self._writer(new_df, key[0], rebalance=False).parquet(
                self.folder(), mode="append"
            )

    def _writer(
        self, df: DataFrame, *order: str, rebalance: bool = True
    ) -> DataFrameWriter:
        """Build a partitioned writer that sorts rows by partition and then by ``order``.

        Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        """
        name, expression = self.partitioning
        output_df = df.select(*self.schema.names, F.expr(expression).alias(name))
        if rebalance:
            output_df = output_df.hint("rebalance", name)
        writer = output_df.sortWithinPartitions(name, *order).write
        return writer.partitionBy(name).option("maxRecordsPerFile", MAX_ROWS_PER_FILE)


class VersionedTable(PartitionedTable):
    """A merge-on-read table that stores each batch's version of a row.

    ``resolve`` reduces versions to one row per key. It must be insensitive to duplicates and row
    order, which makes merges idempotent and order-independent.

    When most keys have a single version, partial aggregation before the shuffle saves nothing. For
    such tables, set ``cluster_by`` to key columns, starting with the one used for partitioning.
    Rows are then shuffled once into bounded-size ranges, and each task resolves and writes one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
        resolve: Callable[[DataFrame], DataFrame],
        cluster_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, partitioning)
        self.resolve = resolve
        self.cluster_by = cluster_by

    def folder(self) -> str:
        return f"{self.path}/generation-{self._generation()}"

    def merge(self, df: DataFrame) -> None:
        """Upsert a batch."""
        self._resolving_writer(df).parquet(self.folder(), mode="append")

    def read(self) -> DataFrame:
        """Return the resolved row for each key."""
        versions_df = self.stored()
        if self.cluster_by:
            versions_df = versions_df.repartition(
                estimate_partition_count(versions_df), *self.cluster_by
            )
        return self.resolve(versions_df)

    def compact(self) -> None:
        """Write the resolved rows to a new generation, which becomes active only once complete.

        Earlier generations are never read again and can be deleted once in-flight reads finish.
        """
        next_generation = self._generation() + 1
        writer = self._resolving_writer(self.stored())
        writer.parquet(f"{self.path}/generation-{next_generation}", mode="overwrite")
        StoragePath(self.spark, f"{self.path}/_complete/{next_generation}").write_text(
            ""
        )

    def _resolving_writer(self, versions_df: DataFrame) -> DataFrameWriter:
        if self.cluster_by:
            versions_df = versions_df.repartitionByRange(
                estimate_partition_count(versions_df), *self.cluster_by
            )
        return self._writer(self.resolve(versions_df), rebalance=not self.cluster_by)

    def _generation(self) -> int:
        completed_generations = StoragePath(
            self.spark, f"{self.path}/_complete"
        ).children()
        return max(map(int, completed_generations), default=0)
