"""Vectorized fast path for loading CSV files with Arrow.

Spark splits, validates, casts and writes values one at a time. Most records, however, are *plain*:
well formed, with every value in an unambiguous format. Each task finds these records in its file
splits and uses Arrow to parse them and write them as Parquet. All other records are returned
unchanged for the fallback path to validate.
"""

import os
import sys
import uuid
from codecs import BOM_UTF8
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from math import ceil
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tariffloom.sources.csv_dialects import Dialect
from tariffloom.sources.csv_records import MAX_LINES_PER_RECORD
from tariffloom.sources.hourly_files import get_session_codec
from tariffloom.sources.storage import StoragePath
from tariffloom.sources.workspace import materialize

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task holds one split in memory at a time and writes it as a row group.
_SPLIT_BYTES = 8 << 20
_UNCOMPRESSED_SUFFIXES = {"", ".csv", ".tsv", ".txt"}
_DIALECTS = [Dialect(delimiter) for delimiter in ",;|\t"]

# Matches the bytes of one valid non-ASCII UTF-8 character.
_MULTIBYTE_UTF8_PATTERN = (
    r"(?:[\xc2-\xdf]|\xe0[\xa0-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]|\xed[\x80-\x9f]"
    r"|(?:\xf0[\x90-\xbf]|[\xf1-\xf3][\x80-\xbf]|\xf4[\x80-\x8f])[\x80-\xbf])[\x80-\xbf]"
)
# Excludes leap days, and years before 1900, which Parquet readers may interpret differently.
_DATE_PATTERN = (
    r"(?:19|[2-9]\d)\d\d-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)
_TYPE_PATTERNS = {
    IntegerType(): r"-?1?\d{1,9}",
    LongType(): r"-?[1-8]?\d{1,18}",
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _DATE_PATTERN
    + r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?",
}

# A task returns one row per fallback record, plus one for the part file it wrote.
_LOAD_RESULT_SCHEMA = (
    "line binary, file string, piece_start bigint, part string, part_rows bigint"
)


class RecordLayout(NamedTuple):
    """The regex ``pattern`` for fast-path records and the field index of each column (``places``).

    A record containing ``header_name`` could be a header, so it is excluded from the fast path.
    """

    pattern: str
    delimiter: str
    places: list[int]
    schema: pa.Schema
    header_name: bytes


class Piece(NamedTuple):
    """A file split: a byte range of the file at the URI-encoded ``path``.

    For multiline records, it also stores the number of quotes before its start and end offsets.
    """

    path: str
    start: int
    end: int
    quotes_to_start: int | None = None
    quotes_to_end: int | None = None


class SplitAssignments(NamedTuple):
    """File splits (``pieces``) and a DataFrame assigning their IDs to tasks (``numbers``)."""

    pieces: list[Piece]
    numbers: DataFrame


def build_fast_path_layout(
    schema: StructType,
    field_indices: list[int],
    num_fields: int,
    dialect: Dialect,
    header_name: str,
) -> RecordLayout | None:
    """Build the record layout, or return None if the dialect or a column type is unsupported."""
    delimiter = dialect.delimiter
    quoted_pattern = rf'"(?:[^"\x00\x80-\xff]|""|{_MULTIBYTE_UTF8_PATTERN})*"'
    unquoted_pattern = (
        rf'(?:[^"{delimiter}\r\n\x00\x80-\xff]|{_MULTIBYTE_UTF8_PATTERN})*'
    )
    field_patterns = [f"(?:{quoted_pattern}|{unquoted_pattern})"] * num_fields
    for index, column in zip(field_indices, schema, strict=True):
        if type_pattern := _get_type_pattern(column.dataType):
            field_patterns[index] = f'(?:{type_pattern}|"{type_pattern}")?'
        elif column.dataType != StringType():
            return None
    if dialect not in _DIALECTS or len(set(field_indices)) < len(field_indices):
        return None
    pattern = r"\A" + f"[{delimiter}]".join(field_patterns) + r"\r?\n\z"
    return RecordLayout(
        pattern, delimiter, field_indices, to_arrow_schema(schema), header_name.encode()
    )


def assign_file_splits(scan: DataFrame) -> SplitAssignments | None:
    """Split a text scan's files across its tasks, or return None if Arrow cannot split them."""
    uris = [urlsplit(uri) for uri in sorted(scan.inputFiles())]
    suffixes = {os.path.splitext(uri.path)[1].lower() for uri in uris}
    if {uri.scheme for uri in uris} != {"file"} or suffixes - _UNCOMPRESSED_SUFFIXES:
        return None
    file_sizes = [(uri.path, os.path.getsize(unquote(uri.path))) for uri in uris]
    if not (total_bytes := sum(size for _, size in file_sizes)):
        return None
    num_tasks = scan.rdd.getNumPartitions()
    split_size = ceil(
        total_bytes / num_tasks / ceil(total_bytes / num_tasks / _SPLIT_BYTES)
    )
    splits = [
        Piece(path, start, min(start + split_size, size))
        for path, size in file_sizes
        for start in range(0, size, split_size)
    ]
    return SplitAssignments(
        splits, scan.sparkSession.range(len(splits), numPartitions=num_tasks)
    )


def with_quote_counts(shares: SplitAssignments) -> SplitAssignments | None:
    """Add cumulative quote counts to each split so quoted line breaks can be detected.

    Returns None if any file has unbalanced quotes.
    """
    count_quotes = partial(_count_quotes, shares.pieces)
    quote_counts = dict(
        shares.numbers.mapInArrow(count_quotes, "id bigint, quotes bigint").collect()
    )
    splits, running_totals = [], Counter()
    for split_id, split in enumerate(shares.pieces):
        quotes_before = running_totals[split.path]
        running_totals[split.path] += quote_counts[split_id]
        splits.append(
            split._replace(
                quotes_to_start=quotes_before, quotes_to_end=running_totals[split.path]
            )
        )
    return (
        None
        if any(total % 2 for total in running_totals.values())
        else shares._replace(pieces=splits)
    )


@contextmanager
def storing_plain_records(
    spark: SparkSession,
    shares: SplitAssignments,
    layout: RecordLayout,
    home: StoragePath,
    target: StoragePath,
    empty_lists: Sequence[str],
) -> Iterator[tuple[int, DataFrame]]:
    """Stage fast-path records, then yield their count and the fallback lines with their source.

    Records are staged in a hidden directory under ``home``, with an empty string array column for
    each name in ``empty_lists``. Files move to ``target`` only if the ``with`` block succeeds, and
    only for task attempts that Spark accepted, so task retries do not duplicate rows.
    """
    staging_dir = home / f"_attempts-{uuid.uuid4().hex}"
    staging_path = staging_dir.mounted_at()
    result_schema = StructType.fromDDL(_LOAD_RESULT_SCHEMA)
    output_args = (
        staging_path,
        get_session_codec(spark),
        empty_lists,
        to_arrow_schema(result_schema),
    )
    load_partition = partial(_load_partition, shares.pieces, layout, *output_args)

    staging_dir.make_folder()
    try:
        results = materialize(
            shares.numbers.mapInArrow(load_partition, result_schema), "csv-others"
        )
        part_row_counts = dict(
            results.select("part", "part_rows").where("part IS NOT NULL").collect()
        )
        fallback_df = results.where("part IS NULL")
        yield sum(part_row_counts.values()), fallback_df.selectExpr(
            "string(line) AS line", "file", "piece_start"
        )
        target_path = target.mounted_at()
        for part_file in part_row_counts:
            os.rename(f"{staging_path}/{part_file}", f"{target_path}/{part_file}")
    finally:
        staging_dir.discard()


def _get_type_pattern(data_type: DataType) -> str | None:
    """Return a type's fast-path regex, if any. Decimals must fit without overflow or rounding."""
    if isinstance(data_type, DecimalType) and data_type.precision > data_type.scale:
        fraction = rf"(?:\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
        return rf"-?\d{{1,{data_type.precision - data_type.scale}}}{fraction}"
    return _TYPE_PATTERNS.get(data_type)


def _count_quotes(
    pieces: list[Piece], numbers: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split_id in (
        split_id for batch in numbers for split_id in batch["id"].to_pylist()
    ):
        path, start, end, *_ = pieces[split_id]
        byte_values = np.fromfile(unquote(path), np.uint8, end - start, offset=start)
        yield pa.record_batch(
            {"id": [split_id], "quotes": [np.count_nonzero(byte_values == ord('"'))]}
        )


def _load_partition(
    pieces: list[Piece],
    layout: RecordLayout,
    folder: str,
    codec: str,
    empty_lists: Sequence[str],
    outcome: pa.Schema,
    numbers: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a task's fast-path records to one Parquet file; yield fallback rows and file stats.

    Dictionary encoding is disabled for int64 columns, which mostly hold unique IDs.
    """
    part_file = f"part-{uuid.uuid4().hex}.parquet"
    writer = None
    row_count = 0
    options = {
        "compression": codec,
        "use_dictionary": [
            column.name for column in layout.schema if column.type != pa.int64()
        ],
        "store_decimal_as_integer": True,
        "store_schema": False,
    }
    with ExitStack() as stack:
        for split in (
            pieces[split_id]
            for batch in numbers
            for split_id in batch["id"].to_pylist()
        ):
            fast_path_records, fallback_records = _classify_records(split, layout)
            if len(fast_path_records):
                table = _typed(fast_path_records, layout, empty_lists)
                writer = writer or stack.enter_context(
                    pq.ParquetWriter(f"{folder}/{part_file}", table.schema, **options)
                )
                writer.write_table(table)
                row_count += len(table)
            if len(fallback_records):
                lines = pc.binary_replace_slice(
                    fallback_records, -1, sys.maxsize, ""
                ).cast(pa.binary())
                metadata = map(
                    pa.scalar, (f"file:{split.path}", split.start, None, None)
                )
                columns = [lines, *(pa.repeat(value, len(lines)) for value in metadata)]
                yield pa.record_batch(columns, outcome.names).cast(outcome)
    if row_count:
        yield pa.RecordBatch.from_pylist(
            [{"part": part_file, "part_rows": row_count}], outcome
        )


def _read_split(split: Piece) -> bytes:
    """Read a split aligned to record boundaries, with every record ending in a line feed."""
    with open(unquote(split.path), "rb") as file:
        start = (
            _find_record_end(file, split.start, split.quotes_to_start)
            if split.start
            else 0
        )
        end = _find_record_end(file, split.end, split.quotes_to_end)
        file.seek(start)
        data = file.read(end - start)
    if not split.start:
        data = data.removeprefix(BOM_UTF8)
    return data if not data or data.endswith(b"\n") else data + b"\n"


def _find_record_end(file: BinaryIO, offset: int, quote_count: int | None) -> int:
    """Return the end of the record containing ``offset``, given the quote count up to that byte."""
    file.seek(offset)
    for _ in range(MAX_LINES_PER_RECORD):
        line = file.readline()
        if (
            quote_count is None
            or (quote_count := quote_count + line.count(b'"')) % 2 == 0
        ):
            return file.tell()
    raise _unclosed_quote_error(file.name, offset)


def _find_record_boundaries(data: bytes, split: Piece) -> np.ndarray:
    """Return the offset just past each record-terminating line feed in a split's data."""
    byte_values = np.frombuffer(data, np.uint8)
    line_ends = np.flatnonzero(byte_values == ord("\n")) + 1
    if split.quotes_to_start is None:
        return line_ends
    last_line_indices = np.flatnonzero(
        np.flatnonzero(byte_values == ord('"')).searchsorted(line_ends) % 2 == 0
    )
    if (np.diff(last_line_indices, prepend=-1) > MAX_LINES_PER_RECORD).any():
        raise _unclosed_quote_error(unquote(split.path), split.end)
    return line_ends[last_line_indices]


def _unclosed_quote_error(path: str, offset: int) -> ValueError:
    limit = f"{MAX_LINES_PER_RECORD} lines"
    return ValueError(
        f"A quote before byte {offset} of {path} is not closed within {limit}."
    )


def _classify_records(split: Piece, layout: RecordLayout) -> tuple[pa.Array, pa.Array]:
    """Return a split's fast-path records and fallback records.

    Records that start with a byte order mark use the fallback path, since Arrow would strip it.
    """
    data = _read_split(split)
    record_ends = _find_record_boundaries(data, split)
    buffers = [None, pa.py_buffer(np.append(0, record_ends)), pa.py_buffer(data)]
    records = pa.Array.from_buffers(pa.large_binary(), len(record_ends), buffers)
    is_fast_path = pc.match_substring_regex(records, layout.pattern)
    is_fast_path = pc.and_not(is_fast_path, pc.starts_with(records, BOM_UTF8))
    if layout.header_name and layout.header_name in data:
        is_fast_path = pc.and_not(
            is_fast_path, pc.match_substring(records, layout.header_name)
        )
    return records.filter(is_fast_path), records.filter(pc.invert(is_fast_path))


def _typed(
    records: pa.Array, layout: RecordLayout, empty_lists: Sequence[str]
) -> pa.Table:
    """Parse fast-path records into a typed Arrow table with one row per record."""
    data = records.buffers()[2][: pc.sum(pc.binary_length(records)).as_py()]
    column_types = dict(
        zip((f"f{index}" for index in layout.places), layout.schema.types, strict=True)
    )
    table = csv.read_csv(
        data,
        csv.ReadOptions(
            autogenerate_column_names=True, block_size=len(data), use_threads=False
        ),
        csv.ParseOptions(
            delimiter=layout.delimiter,
            newlines_in_values=True,
            ignore_empty_lines=False,
        ),
        csv.ConvertOptions(
            column_types=column_types,
            include_columns=list(column_types),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    ).rename_columns(layout.schema.names)
    if len(table) != len(records):
        raise RuntimeError(f"{len(records)} records gave {len(table)} rows.")
    for name in empty_lists:
        table = table.append_column(
            name, pa.repeat(pa.scalar([], pa.list_(pa.string())), len(table))
        )
    return table
