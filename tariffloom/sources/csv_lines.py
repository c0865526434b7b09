"""Parallel reader for CSV files of any size and origin.

Files are split into byte ranges of ``spark.sql.files.maxPartitionBytes``, unless they use a
non-splittable codec such as gzip. If a file is declared to have one record per line, each task
parses its own lines. That assumption is validated, since a multiline record leaves an unclosed
quote. Otherwise, each multiline record is merged first and then treated as a single line.

A line is *malformed* if it has an unclosed quote or the wrong number of fields. A value is
*unreadable* if its field is non-empty but cannot be parsed as the column's type.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import copy
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffloom.sources.csv_columns import (
    build_fast_path_layout,
    assign_file_splits,
    storing_plain_records,
    with_quote_counts,
)
from tariffloom.sources.csv_dialects import DEFAULT_DIALECT, Dialect, unquoted
from tariffloom.sources.csv_records import merge_multiline_records
from tariffloom.sources.hourly_files import can_write_with_arrow
from tariffloom.sources.metrics import observe_counts
from tariffloom.sources.storage import StoragePath

OPEN_QUOTE = "open_quote"
FIELD_COUNT = "field_count"


class LineCounts(NamedTuple):
    """Line counts for a load, by outcome. ``read`` counts all lines except ``headers``."""

    headers: int
    read: int
    loaded: int
    quarantined: int
    unreadable: dict[str, int]


class CsvLines:
    """Parses the lines of one or more CSV files or directories against a declared schema.

    With ``header``, columns are matched by name and extra columns are allowed. A repeated header,
    as in concatenated files, is also treated as a header; one that differs from the first raises
    an error. Lines may end in a carriage return. As in all of this library's CSV files, an empty
    field is null and ``""`` is an empty string. ``dialect`` defines how values are formatted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | list[str],
        schema: StructType | str,
        *,
        header: bool = True,
        one_line_records: bool = True,
        dialect: Dialect = DEFAULT_DIALECT,
    ) -> None:
        self._dialect = dialect
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        lines_df = spark.read.text(path, lineSep="\n").select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("piece_start"),
        )
        fields = dialect.split(F.col("line")).alias("fields")
        header_row = (
            lines_df.where("piece_start = 0").select(fields).first() if header else None
        )
        self._header: list[str | None] = header_row.fields if header_row else []
        self._stored = (
            [(name or "").lower() for name in self._header]
            if header_row
            else self._names()
        )
        if missing := set(self._names()) - set(self._stored):
            raise ValueError(
                f"The header of {path} lacks {', '.join(sorted(missing))}."
            )
        self._scan = lines_df
        self._one_line_records = one_line_records
        self._plain_rows = 0

    @contextmanager
    def in_bulk(
        self,
        staging_dir: StoragePath,
        target_dir: StoragePath,
        *,
        bad_columns: bool = False,
    ) -> Iterator["CsvLines"]:
        """Write plain records to Parquet via the fast path and yield a reader for the other lines.

        Files are staged under ``staging_dir`` and moved to ``target_dir`` if the ``with`` block
        succeeds. Their rows get an empty ``bad_columns`` array if requested, and are included in
        the yielded reader's load counts. If :mod:`csv_columns` cannot read or write the files, the
        yielded reader covers all lines.
        """
        spark = self._scan.sparkSession
        field_indices = list(map(self._stored.index, self._names()))
        longest_name = max(self._header_names(), key=len, default="")
        layout = build_fast_path_layout(
            self._schema, field_indices, len(self._stored), self._dialect, longest_name
        )
        splits = (
            assign_file_splits(self._scan)
            if layout and can_write_with_arrow(spark, target_dir)
            else None
        )
        if splits and not self._one_line_records:
            splits = with_quote_counts(splits)
        if not splits:
            yield self
            return
        fallback_reader = copy(self)
        empty_array_columns = ["bad_columns"] * bad_columns
        with storing_plain_records(
            spark, splits, layout, staging_dir, target_dir, empty_array_columns
        ) as result:
            fallback_reader._plain_rows, fallback_reader._lines = result
            yield fallback_reader

    def rows(self, *, lenient: bool = False) -> DataFrame:
        """Return typed rows, failing on any malformed line regardless of the columns selected.

        Unreadable values also raise an error, or become null if ``lenient`` is set. Blank lines
        are skipped, except in single-column files, where they are read as nulls.
        """
        malformed_message = F.format_string(
            "Malformed line (%s) in %s: %.200s", "fault", "file", "line"
        )
        fields = self._fields()
        record = F.when(F.isnull("fault"), F.array(fields)).otherwise(
            F.raise_error(malformed_message)
        )
        is_blank = F.isnotnull("fault") & F.col("line").isin("", "\r")
        # The generator blocks pushdown of downstream filters, which could hide a malformed line.
        records = F.explode(F.when(~F.col("is_header") & ~is_blank, record))
        typed_df = self._typed(self._judged().withColumn("fields", records))

        def validate_column(index: int, name: str) -> Column:
            value = F.col(f"value_{index}")
            message = F.format_string(
                "Unreadable %s in %s: %.200s", F.lit(name), "file", "line"
            )
            strict = F.when(
                self._is_unreadable(index), F.raise_error(message)
            ).otherwise(value)
            return (value if lenient else strict).alias(name)

        return typed_df.select(
            *(validate_column(*column) for column in enumerate(self._schema.names))
        )

    def load(
        self,
        keep: Callable[[DataFrame], object],
        quarantine: Callable[[DataFrame], object],
    ) -> LineCounts:
        """Pass malformed lines to ``quarantine``, then rows to ``keep``, and reconcile the counts.

        Rows include ``bad_columns``, the columns whose values were unreadable and set to null.
        Each malformed ``line`` is passed unchanged, with its ``fault``, ``first_field``, ``file``
        and the offset of its file split. Counts are collected during the writes.
        """
        is_data = ~F.col("is_header")
        is_malformed = is_data & F.isnotnull("fault")
        line_conditions = {
            "headers": ~is_data,
            "read": is_data,
            "quarantined": is_malformed,
        }
        lines_df, get_line_counts = observe_counts(self._judged(), **line_conditions)
        first_field = unquoted(F.get(self._dialect.cut(F.col("line")), 0))
        malformed_df = lines_df.where(is_malformed).withColumn(
            "first_field", first_field
        )
        quarantine(
            malformed_df.select("line", "fault", "first_field", "file", "piece_start")
        )

        flags = {
            name: self._is_unreadable(i) for i, name in enumerate(self._schema.names)
        }
        well_formed_df = self._judged().where(is_data & F.isnull("fault"))
        typed_df = self._typed(well_formed_df.withColumn("fields", self._fields()))
        values = (F.col(f"value_{i}").alias(name) for i, name in enumerate(flags))
        bad_names = F.array(
            *(F.when(flag, name).otherwise("") for name, flag in flags.items())
        )
        output_df = typed_df.select(
            *values, F.array_remove(bad_names, "").alias("bad_columns")
        )
        bad_conditions = {
            f"bad_{name}": F.array_contains("bad_columns", name) for name in flags
        }
        output_df, get_row_counts = observe_counts(
            output_df, loaded=F.lit(True), **bad_conditions
        )
        keep(output_df)

        row_counts = get_row_counts()
        unreadable = {name: row_counts[f"bad_{name}"] for name in flags}
        counts = LineCounts(
            **get_line_counts(), loaded=row_counts["loaded"], unreadable=unreadable
        )
        if counts.loaded + counts.quarantined != counts.read:
            raise RuntimeError(f"The files changed while they were loaded: {counts}.")
        bulk_count = self._plain_rows
        return counts._replace(
            read=counts.read + bulk_count, loaded=counts.loaded + bulk_count
        )

    @cached_property
    def _lines(self) -> DataFrame:
        return (
            self._scan
            if self._one_line_records
            else merge_multiline_records(self._scan)
        )

    def _names(self) -> list[str]:
        return [name.lower() for name in self._schema.names]

    def _header_names(self) -> list[str]:
        """Return the schema's column names as spelled in the header, or [] without a header."""
        return [
            self._header[self._stored.index(name)]
            for name in self._names()
            if self._header
        ]

    def _judged(self) -> DataFrame:
        """Return the lines with ``is_header`` and ``fault``, which is null unless malformed."""
        line = F.col("line")
        fault_type = F.when(self._dialect.is_closed(line), FIELD_COUNT).otherwise(
            OPEN_QUOTE
        )
        fault = F.when(~self._dialect.has_fields(line, len(self._stored)), fault_type)
        return self._lines.withColumns({"is_header": self._is_header(), "fault": fault})

    def _is_header(self) -> Column:
        """Flag lines that contain every schema column name, spelled as in the first header."""
        if not self._header:
            return F.lit(False)
        names = self._header_names()
        fields = self._dialect.split(F.col("line"))
        has_all_columns = F.size(F.array_except(F.lit(names), fields)) == 0
        message = F.format_string("%s has another header than the first file.", "file")
        matches_first = F.when(fields == F.lit(self._header), True)
        is_header = F.col("line").contains(max(names, key=len)) & has_all_columns
        return F.when(
            is_header, matches_first.otherwise(F.raise_error(message))
        ).otherwise(False)

    def _fields(self) -> Column:
        return self._dialect.cut_into(F.col("line"), len(self._stored))

    def _text(self, index: int) -> Column:
        field = unquoted(F.get("fields", self._stored.index(self._names()[index])))
        return self._dialect.stated(field, self._schema[index].dataType)

    def _typed(self, records_df: DataFrame) -> DataFrame:
        """Add ``text_<index>`` and ``value_<index>`` to well-formed lines for each schema column.

        A field containing invalid UTF-8 gets a null value.
        """
        texts, values = {}, {}
        for index, column in enumerate(self._schema):
            texts[f"text_{index}"], text = self._text(index), F.col(f"text_{index}")
            is_utf8 = ~text.contains("\N{REPLACEMENT CHARACTER}") | F.is_valid_utf8(
                "line"
            )
            values[f"value_{index}"] = F.when(
                is_utf8, self._dialect.parse(text, column.dataType)
            )
        return records_df.withColumns(texts).withColumns(values)

    def _is_unreadable(self, index: int) -> Column:
        """Flag non-empty fields that failed to parse.

        Each input is referenced twice so that Spark's codegen puts this step in its own method.
        Combined with the parsing, the method would be too large for the JVM to JIT-compile.
        """
        text = F.col(f"text_{index}")
        return F.isnull(f"value_{index}") & text.isNotNull() & (text != "")
