"""Common target table interface: schema-validated appends, bulk loads and row count auditing."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from tariffloom.sources.csv_lines import CsvLines, LineCounts
from tariffloom.sources.parquet_files import save_parquet

_TYPE_FAMILIES = {
    "number": (NumericType,),
    "date or time": (DateType, TimestampType, TimestampNTZType),
    "text": (StringType, CharType, VarcharType),
}


class ColumnCountError(ValueError):
    """The input and the target table have different column counts."""


class ColumnTypeError(ValueError):
    """The column at ``position`` (1-based) does not match the target column's type family."""

    def __init__(self, position: int, actual: str, expected: str) -> None:
        super().__init__(
            f"Column {position} holds {actual}, but the table expects {expected}."
        )
        self.position = position


class RowCounts(NamedTuple):
    """A table's row counts before and after a change."""

    before: int
    after: int


def get_type_family(data_type: DataType) -> str:
    """Return 'number', 'date or time' or 'text', or the type's own name for any other type."""
    families = (
        name for name, types in _TYPE_FAMILIES.items() if isinstance(data_type, types)
    )
    return next(families, data_type.simpleString())


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate columns against ``schema`` by position, rename them and replace NaN with null."""
    if len(df.schema) != len(schema):
        raise ColumnCountError(
            f"Got {len(df.schema)} columns for a table of {len(schema)}."
        )
    for position, fields in enumerate(zip(df.schema, schema, strict=True), start=1):
        actual, expected = (get_type_family(field.dataType) for field in fields)
        if actual != expected:
            raise ColumnTypeError(position, actual, expected)
    return df.toDF(*schema.names).replace(float("nan"), None)


class SchemaValidatedTable(ABC):
    """Storage-agnostic base class for tables that enforce their schema on write."""

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def _insert(self, df: DataFrame) -> None:
        """Insert rows that already match the table's schema."""

    @abstractmethod
    def _execute(self, statement: str) -> None:
        """Execute a SQL statement on the table's backend."""

    def _in_bulk(self, lines: CsvLines) -> AbstractContextManager[CsvLines]:
        """Yield the lines the caller must insert. The rest are bulk loaded on successful exit."""
        return nullcontext(lines)

    def row_count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self.read().count() if self.exists() else 0

    def append(self, df: DataFrame) -> bool:
        """Append rows, matching columns by position, and return whether any were written.

        Validation errors from :func:`conform_to_schema` are raised before anything is written.
        """
        if df.isEmpty():
            return False
        self._insert(conform_to_schema(df, self.read().schema))
        return True

    def load_csv(
        self, path: str, *, header: bool = False, one_line_records: bool = False
    ) -> None:
        """Append CSV files using the table's schema. A malformed row fails the load.

        Files are read in splits regardless of size. Set ``one_line_records`` to skip the scan for
        quoted line breaks.
        """
        target_df = self.read()
        options = {"header": header, "one_line_records": one_line_records}
        with self._in_bulk(
            CsvLines(target_df.sparkSession, path, target_df.schema, **options)
        ) as remaining:
            self._insert(remaining.rows())

    def load_damaged_csv(
        self, path: str, quarantine_path: str, *, header: bool = False
    ) -> LineCounts:
        """Append single-line CSV records permissively and return counts covering every line.

        Unparseable values become null. Malformed lines are written to ``quarantine_path`` first, so
        nothing is appended if that write fails.
        """
        target_df = self.read()
        lines = CsvLines(target_df.sparkSession, path, target_df.schema, header=header)
        with self._in_bulk(lines) as remaining:
            return remaining.load(
                keep=lambda df: self._insert(df.select(*target_df.columns)),
                quarantine=lambda malformed: save_parquet(malformed, quarantine_path),
            )

    def apply(self, statement: str | Callable[[], object]) -> RowCounts:
        """Modify the table with SQL or a callable and return the row counts before and after."""
        count_before = self.row_count()
        if callable(statement):
            statement()
        else:
            self._execute(statement)
        return RowCounts(count_before, self.row_count())
