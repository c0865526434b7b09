"""Partitioned Parquet tables with atomic, file-level copy-on-write updates.

A *snapshot* lists the data files that make up the table. A statement first finds the files with
matching rows, reading only the columns in its predicate. It rewrites only those files to a new
folder, then commits the next snapshot with a single rename. Data files are immutable, so
concurrent readers are unaffected and earlier snapshots remain readable.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffloom.operators.relational import estimate_partition_count
from tariffloom.sources.checked_tables import conform_to_schema
from tariffloom.sources.parquet_files import write_partitions
from tariffloom.sources.partitioned_tables import Partitioning
from tariffloom.sources.reports import create_report_df
from tariffloom.sources.statements import Statement
from tariffloom.sources.storage import StoragePath

# Identify a file by the last three segments of its URI: change folder, partition folder and name.
_RELATIVE_FILE_PATH_SQL = "substring_index(_metadata.file_path, '/', -3)"


class ConflictError(RuntimeError):
    """A concurrent writer committed first. The statement had no effect and can be retried."""


class Snapshot(NamedTuple):
    """The table state at a given ``version``. Version 0 precedes creation and has no files."""

    version: int
    schema: StructType
    partitioning: Partitioning
    files: frozenset[str]


class Change(NamedTuple):
    """The snapshots before and after a statement, and the ``affected`` row count per file."""

    before: Snapshot
    after: Snapshot
    affected: Mapping[str, int]


class SnapshotTable:
    """A versioned Parquet table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = StoragePath(spark, path)

    def version(self) -> int:
        """Return the latest snapshot version, or 0 if the table does not exist."""
        return max(map(int, (self._folder / "_snapshots").children()), default=0)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot for ``version``, defaulting to the latest."""
        version = self.version() if version is None else version
        text = self._snapshot_file(version).read_text()
        if text is None:
            raise FileNotFoundError(
                f"{self._folder} holds no table of version {version}."
            )
        manifest = json.loads(text)
        schema = StructType.fromJson(manifest["schema"])
        files = frozenset(manifest["files"])
        return Snapshot(version, schema, Partitioning(*manifest["partitioning"]), files)

    def read(
        self, version: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table at ``version`` (default: latest), optionally pruned to ``partitions``."""
        snapshot = self.snapshot(version)
        files = (
            f
            for f in snapshot.files
            if partitions is None or _parse_partition_value(f) in partitions
        )
        return self._scan(snapshot.schema, files)

    def difference(self, from_version: int, to_version: int | None = None) -> DataFrame:
        """Return each distinct row whose count differs between two versions.

        ``net_copies`` is the change in count, negative for removed rows. An update appears as one
        removed row and one added row. Files shared by both versions are skipped, so the cost
        scales with the size of the change rather than the table.
        """
        before = self.snapshot(from_version)
        after = self.snapshot(to_version)
        removed_df, added_df = (
            self._scan(after.schema, files).withColumn("net_copies", F.lit(sign))
            for files, sign in (
                (before.files - after.files, -1),
                (after.files - before.files, 1),
            )
        )
        delta_df = removed_df.union(added_df)
        columns = after.schema.names
        # Shuffle first: rows only cancel out across files, so a map-side partial aggregation
        # would buffer every row the task reads.
        by_row = delta_df.repartition(
            estimate_partition_count(delta_df), *columns
        ).groupBy(*columns)
        return by_row.agg(F.sum("net_copies").alias("net_copies")).where(
            "net_copies != 0"
        )

    def create(self, df: DataFrame, partitioning: Partitioning) -> Change:
        """Create the table from ``df``. The table must not already exist."""
        if self.version():
            raise FileExistsError(f"{self._folder} holds a table already.")
        return self._add(
            Snapshot(0, df.schema.toNullable(), partitioning, frozenset()), df
        )

    def append(self, df: DataFrame) -> Change:
        """Append ``df``. Columns resolve by position and must match the table's type families."""
        before = self.snapshot()
        return self._add(before, conform_to_schema(df, before.schema).to(before.schema))

    def execute(self, statement: Statement) -> Change:
        """Execute a delete or update, recomputing the partition value of updated rows."""
        before = self.snapshot()
        statement = statement.prepared()
        table_df = self._scan(before.schema, before.files).withColumn(
            "_file", F.expr(_RELATIVE_FILE_PATH_SQL)
        )
        affected = dict(statement.selected(table_df).groupBy("_file").count().collect())
        if not affected:
            return Change(before, before, {})
        partition_col, expr = before.partitioning
        result_df = statement.applied(self._scan(before.schema, affected))
        return self._replace(
            before, affected, result_df.withColumn(partition_col, F.expr(expr))
        )

    def restore(self, version: int) -> Change:
        """Roll back to ``version`` by committing a new snapshot of its files. No data is copied."""
        before = self.snapshot()
        after = self.snapshot(version)._replace(version=before.version + 1)
        self._commit(after, self._folder / f"_restore-{uuid.uuid4().hex}")
        return Change(before, after, {})

    def report(self, changes: Sequence[Change], **totals: Column) -> DataFrame:
        """Summarize the stored data per change (numbered from 1) and partition.

        Each partition with rows before or after the change gets ``rows_before``, ``rows_affected``,
        ``rows_after`` and a ``<name>_after`` sum for each of the ``totals``. Each file is scanned
        once, even if multiple snapshots reference it.
        """
        _, schema, (partition_col, _), _ = changes[0].after
        file_entries = [
            (
                i,
                _parse_partition_value(file),
                file,
                file in old.files,
                file in new.files,
                affected.get(file, 0),
            )
            for i, (old, new, affected) in enumerate(changes, start=1)
            for file in old.files | new.files
        ]
        ddl = f"statement_no int, {partition_col} string, file string, old boolean, new boolean"
        measures = {"rows": F.lit(1), **totals}
        file_totals_df = (
            self._scan(schema, {entry[2] for entry in file_entries})
            .groupBy(F.expr(_RELATIVE_FILE_PATH_SQL).alias("file"))
            .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        )
        return (
            create_report_df(self._spark, file_entries, f"{ddl}, affected bigint")
            .join(file_totals_df, "file")
            .groupBy("statement_no", partition_col)
            .agg(
                F.expr("nvl(sum(rows) FILTER (WHERE old), 0) AS rows_before"),
                F.sum("affected").alias("rows_affected"),
                *(
                    F.expr(f"nvl(sum({x}) FILTER (WHERE new), 0) AS {x}_after")
                    for x in measures
                ),
            )
        )

    def _scan(self, schema: StructType, files: Iterable[str]) -> DataFrame:
        folder = str(self._folder)
        paths = (f"{folder}/{unquote(file)}" for file in sorted(files))
        return self._spark.read.schema(schema).parquet(*paths)

    def _add(self, before: Snapshot, df: DataFrame) -> Change:
        """Append ``df``, rebalancing to avoid small files and split large partitions over tasks."""
        partition_col, expr = before.partitioning
        rebalanced_df = df.withColumn(partition_col, F.expr(expr)).hint(
            "rebalance", partition_col
        )
        return self._replace(before, {}, rebalanced_df)

    def _replace(
        self, before: Snapshot, affected: Mapping[str, int], df: DataFrame
    ) -> Change:
        """Write ``df`` and commit a snapshot where the new files replace the ``affected`` ones."""
        subdir = f"change-{before.version + 1}-{uuid.uuid4().hex}"
        folder = self._folder / subdir
        new_files = write_partitions(df, folder, [before.partitioning.name])
        files = before.files.difference(affected).union(
            f"{subdir}/{file}" for file in new_files
        )
        after = before._replace(version=before.version + 1, files=files)
        self._commit(after, folder / "_snapshot")
        return Change(before, after, affected)

    def _commit(self, snapshot: Snapshot, temp_path: StoragePath) -> None:
        version, schema, layout, files = snapshot
        manifest = {
            "schema": schema.jsonValue(),
            "partitioning": layout,
            "files": sorted(files),
        }
        temp_path.write_text(json.dumps(manifest, indent=1))
        try:
            temp_path.move_to(self._snapshot_file(version))
        except FileExistsError as error:
            raise ConflictError(
                f"{self._folder} has a version {version} already."
            ) from error

    def _snapshot_file(self, version: int) -> StoragePath:
        return self._folder / "_snapshots" / str(version)


def _parse_partition_value(file_path: str) -> str:
    """Extract the partition value, decoding both the URI and the folder name escaping."""
    return unquote(unquote(file_path.split("/")[1].partition("=")[2]))
