"""Read a run's source tables with their declared schemas, regardless of source type.

By default, a table is read from the Parquet file or folder ``<name>.parquet`` in the input folder.
To override this, set the session config ``spark.tariffloom.input.<name>`` to one of:

    parquet:PATH
    csv:PATH               RFC 4180 files of any size, with a header
    csv-lines:PATH         like csv, with one record per line, which saves a pass over the data
    csv-lenient:PATH       like csv-lines, but unparseable values become null
    snapshot:PATH          the latest version of a snapshot table
    table:NAME             a table or view in the session catalog
    database:SOURCE:SQL    a query on a named database; ``<key>.split_by`` parallelises the read

For the three CSV types, ``<key>.dialect`` optionally specifies the CSV dialect as JSON.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tariffloom.sources.csv_dialects import Dialect
from tariffloom.sources.csv_lines import CsvLines
from tariffloom.sources.databases import Database
from tariffloom.sources.schemas import SCHEMAS
from tariffloom.sources.snapshot_tables import SnapshotTable

INPUT_PREFIX = "spark.tariffloom.input"


@dataclass(frozen=True)
class SourceTables:
    """Reads tables from their configured sources, defaulting to Parquet files in ``folder``."""

    spark: SparkSession
    folder: str
    _opened: dict[str, CsvLines] = field(
        default_factory=dict, init=False, compare=False
    )

    def read(self, name: str) -> DataFrame:
        """Read the named table, resolving columns by name and ignoring extra columns."""
        conf_key = f"{INPUT_PREFIX}.{name}"
        schema = SCHEMAS[name]
        source = self.spark.conf.get(conf_key, f"parquet:{self.folder}/{name}.parquet")
        kind, _, location = source.partition(":")
        if kind == "parquet":
            return self.spark.read.schema(schema).parquet(location)
        if kind in ("csv", "csv-lines", "csv-lenient"):
            if name not in self._opened:
                dialect = Dialect.from_json(
                    self.spark.conf.get(f"{conf_key}.dialect", None)
                )
                self._opened[name] = CsvLines(
                    self.spark,
                    location,
                    schema,
                    one_line_records=kind != "csv",
                    dialect=dialect,
                )
            return self._opened[name].rows(lenient=kind == "csv-lenient")
        if kind == "table":
            df = self.spark.table(location)
        elif kind == "snapshot":
            df = SnapshotTable(self.spark, location).read()
        elif kind == "database":
            database, _, sql = location.partition(":")
            split_by = self.spark.conf.get(f"{conf_key}.split_by", None)
            df = Database.named(self.spark, database).query(sql, split_by=split_by)
        else:
            raise ValueError(f"{conf_key} names {kind!r}, which is no kind of source.")
        target_schema = StructType.fromDDL(schema)
        return df.select(*target_schema.names).to(target_schema)
