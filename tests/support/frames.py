"""Helpers for building small test tables and inspecting results."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tariffloom.sources.schemas import SCHEMAS

CURRENT_VERSION_FLAGS = {"row_state": "Active", "version_flag": "Active"}


def reading(reading_id: int, **values: object) -> dict:
    """Build a synthetic meter reading from valid defaults, overridden by ``values``."""
    defaults = {
        "nmi": "SITE",
        "suffix": "E1",
        "read_date": date(2021, 3, 1),
        "period_no": 1,
        "kwh": Decimal(1),
        "quality": "A",
        "received_at": datetime(2021, 3, 2),
    }
    return {"reading_id": reading_id, **defaults, **values}


def create_source_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the source table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_source(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows of the named source table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_sources(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to ``data_dir``, leaving unspecified tables empty."""
    for name in SCHEMAS:
        write_source(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def values(df: DataFrame) -> list:
    """Collect a single-column DataFrame into a list, preserving row order."""
    return [value for (value,) in df.collect()]


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, df.collect()))


def list_data_files(data_dir: Path) -> set[Path]:
    """List data files recursively, excluding replaced ones. Every write produces new file names."""
    return set(data_dir.rglob("part-*")) - set(data_dir.rglob("_earlier-*/**/part-*"))


def count_parquet_rows(files: Iterable[Path]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(pq.read_metadata(file).num_rows for file in files)


def make_failing_column(column: str) -> Column:
    """Return an expression of the same type as ``column`` that raises on non-null values."""
    return F.expr(f"IF({column} IS NULL, {column}, raise_error('made to fail'))")


def _to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )
