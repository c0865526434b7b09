"""Vectorized Parquet reads and writes for hourly rows, using Arrow.

Consecutive hourly rows differ in little but the hour, yet Spark's Parquet writer does a dictionary
lookup for every string in every row. Here each task receives rows with an unexpanded ``schedule``,
dictionary-encodes their strings once, and repeats only the indices. The output is standard Parquet
with one row per hour.
"""

import os
import sys
import uuid
from collections.abc import Collection, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffloom.functions import bitsets
from tariffloom.functions.clock import HOURS_PER_DAY
from tariffloom.sources.storage import StoragePath

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIME_COLUMNS = ("cal_date", "month_no", "cal_hour", "hr")

# One month of this many schedules forms a row group, so a task holds at most 380,928 rows at once.
_SCHEDULES_PER_GROUP = 512
_ROWS_PER_READ = 131_072
_BITS_PER_DAY = 32
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_CODECS = ("none", "snappy", "gzip", "zstd")


@dataclass(frozen=True)
class HourlyRows:
    """Hourly rows in two forms: ``expanded``, and ``packed`` with a ``schedule`` over ``days``.

    Only days that fall in ``months`` (formatted 'yyyy-MM') are included.
    """

    expanded: DataFrame
    packed: DataFrame
    days: list[date]
    months: list[str]

    @property
    def schema(self) -> StructType:
        """The schema of the expanded rows."""
        return self.expanded.schema

    @property
    def sparkSession(self) -> SparkSession:
        """The session shared by both DataFrames."""
        return self.expanded.sparkSession

    def in_months(self, months: Collection[str]) -> "HourlyRows":
        """Return a copy filtered to the given months."""
        days = [day for day in self.days if f"{day:%Y-%m}" in months]
        expanded_df = self.expanded.where(F.col("cal_date").isin(days))
        return replace(
            self, expanded=expanded_df, months=sorted({*self.months} & {*months})
        )


def get_session_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec."""
    return spark.conf.get(_CODEC_SETTING).lower()


def can_write_with_arrow(spark: SparkSession, folder: StoragePath) -> bool:
    """Return whether Arrow can access ``folder`` and supports the session's codec."""
    return folder.mounted_at() is not None and get_session_codec(spark) in _CODECS


def write_months(
    hourly: HourlyRows, folder: StoragePath, partition_format: str, max_rows: int
) -> None:
    """Write a new directory with one partition per non-empty month, cleaning up on failure.

    ``partition_format`` is the date format for partition directory names, and ``max_rows`` limits
    the rows per file. Files are staged and committed only for task attempts that Spark accepted,
    so retries do not produce duplicates.
    """
    months: dict[str, dict[int, date]] = {}
    for day_index, day in enumerate(hourly.days):
        if f"{day:%Y-%m}" in hourly.months:
            months.setdefault(day.strftime(partition_format), {})[day_index] = day
    staging_dir = folder / "_attempts"
    source = staging_dir.mounted_at()
    target = folder.mounted_at()
    codec = get_session_codec(hourly.sparkSession)
    write = partial(
        _write_partition, source, months, hourly.schema.names, codec, max_rows
    )

    folder.make_folder()
    try:
        staging_dir.make_folder()
        for month, file in hourly.packed.mapInArrow(
            write, "month string, file string"
        ).collect():
            os.makedirs(f"{target}/{month}", exist_ok=True)
            os.rename(f"{source}/{file}", f"{target}/{month}/{file}")
        staging_dir.discard()
    except Exception:
        folder.discard()
        raise


def read_days(scan_df: DataFrame, keys: list[str], max_tasks: int) -> DataFrame:
    """Read an unfiltered scan of hourly files, pre-aggregating adjacent rows by keys and date.

    Returns the string columns ``keys``, ``cal_date``, an ``hours`` bitset and ``row_count``.
    """
    hours = bitsets.singleton_bitset(F.col("cal_hour")).alias("hours")
    days_df = scan_df.select(
        *keys, "cal_date", hours, F.lit(1).cast("bigint").alias("row_count")
    )
    uris = [urlsplit(uri) for uri in sorted(scan_df.inputFiles())]
    if {uri.scheme for uri in uris} != {"file"}:
        return days_df
    files = [unquote(uri.path) for uri in uris]
    file_ids_df = scan_df.sparkSession.range(
        len(files), numPartitions=min(len(files), max_tasks)
    )
    return file_ids_df.mapInArrow(partial(_read_partition, files, keys), days_df.schema)


def _read_partition(
    files: list[str], keys: list[str], numbers: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = [*keys, "cal_date", "cal_hour"]
    for file_id in (
        file_id for batch in numbers for file_id in batch["id"].to_pylist()
    ):
        with pq.ParquetFile(files[file_id], read_dictionary=keys) as file:
            batches = file.iter_batches(
                _ROWS_PER_READ, columns=columns, use_threads=False
            )
            yield from (_fold(batch, keys) for batch in batches if len(batch))


def _fold(batch: pa.RecordBatch, keys: list[str]) -> pa.RecordBatch:
    """Aggregate each run of consecutive rows with the same keys and date into one row."""
    is_run_start = np.zeros(len(batch), bool)
    is_run_start[0] = True
    for column in (
        *(batch[key].indices for key in keys),
        batch["cal_date"].view(pa.int32()),
    ):
        codes = (column.fill_null(-1) if column.null_count else column).to_numpy()
        is_run_start[1:] |= codes[1:] != codes[:-1]
    run_starts = np.flatnonzero(is_run_start)
    hours = np.bitwise_or.reduceat(1 << batch["cal_hour"].to_numpy(), run_starts)
    return pa.record_batch(
        {key: batch[key].take(run_starts).dictionary_decode() for key in keys}
        | {
            "cal_date": batch["cal_date"].take(run_starts),
            "hours": hours.astype(np.int64),
            "row_count": np.diff(run_starts, append=len(batch)),
        }
    )


def _write_partition(
    folder: str,
    months: dict[str, dict[int, date]],
    columns: list[str],
    codec: str,
    max_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one task's hourly rows and yield the month and name of each file written."""
    options = {"compression": codec, "write_statistics": False, "store_schema": False}
    files = []
    writers = {}
    capacity = dict.fromkeys(months, 0)
    with ExitStack() as stack:
        for attributes, schedules in _iter_schedule_groups(batches):
            for month, days in months.items():
                table = _expand_schedules(
                    attributes, schedules[:, list(days)], list(days.values()), columns
                )
                while len(table):
                    if not capacity[month]:
                        if month in writers:
                            writers[month].close()
                        file = f"part-{uuid.uuid4().hex}.parquet"
                        writer = pq.ParquetWriter(
                            f"{folder}/{file}", table.schema, **options
                        )
                        writers[month], capacity[month] = (
                            stack.enter_context(writer),
                            max_rows,
                        )
                        files.append({"month": month, "file": file})
                    chunk_size = min(capacity[month], len(table))
                    writers[month].write_table(table[:chunk_size])
                    table, capacity[month] = (
                        table[chunk_size:],
                        capacity[month] - chunk_size,
                    )
    if files:
        yield pa.RecordBatch.from_pylist(files)


def _iter_schedule_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict[str, pa.Array], np.ndarray]]:
    """A bounded number of rows at a time: their other columns, and their schedules as a matrix."""
    for batch in batches:
        batch = batch.filter(batch["schedule"].is_valid())
        for start in range(0, len(batch), _SCHEDULES_PER_GROUP):
            group = batch.slice(start, _SCHEDULES_PER_GROUP)
            columns = dict(
                zip(
                    group.schema.names,
                    map(_dictionary_encode_strings, group.columns),
                    strict=True,
                )
            )
            hours = columns.pop("schedule").flatten().fill_null(0).to_numpy()
            yield columns, hours.reshape(len(group), -1)


def _expand_schedules(
    attributes: dict[str, pa.Array],
    schedules: np.ndarray,
    days: list[date],
    columns: list[str],
) -> pa.Table:
    """Expand the schedule bitsets into one row per scheduled hour."""
    schedule_bytes = np.ascontiguousarray(schedules, "<i4").view(np.uint8)
    set_bits = np.flatnonzero(
        np.unpackbits(schedule_bytes, bitorder="little").view(bool)
    ).astype(np.int32)
    cell_indices = set_bits // _BITS_PER_DAY
    hours = set_bits & (_BITS_PER_DAY - 1)
    row_indices = cell_indices // len(days)
    day_indices = cell_indices - row_indices * len(days)
    time_lookups = {
        "cal_date": (pa.array(days), day_indices),
        "month_no": (
            _dictionary_encode_strings(pa.array([f"{day:%m}" for day in days])),
            day_indices,
        ),
        "cal_hour": (pa.array(range(HOURS_PER_DAY), pa.int32()), hours),
        "hr": (
            _dictionary_encode_strings(
                pa.array([f"{hour:02}" for hour in range(HOURS_PER_DAY)])
            ),
            hours,
        ),
    }
    run_ends = np.flatnonzero(np.diff(row_indices, append=np.int32(-1))) + 1
    arrays = {
        name: _take_by_runs(values, row_indices, run_ends)
        for name, values in attributes.items()
    }
    arrays |= {
        name: pc.take(*time_lookups[name]) for name in columns if name in time_lookups
    }
    return pa.table([arrays[name] for name in columns], columns)


def _take_by_runs(
    values: pa.Array, indices: np.ndarray, run_ends: np.ndarray
) -> pa.Array:
    """Take ``values`` at ``indices``, using run-end decoding for dictionary-encoded strings.

    ``indices`` must change only at ``run_ends``.
    """
    if not pa.types.is_dictionary(values.type):
        return values.take(indices)
    runs = pa.RunEndEncodedArray.from_arrays(
        run_ends, values.indices.take(indices[run_ends - 1])
    )
    return pa.DictionaryArray.from_arrays(
        pc.run_end_decode(runs), values.dictionary, safe=False
    )


def _dictionary_encode_strings(values: pa.Array) -> pa.Array:
    return (
        values.dictionary_encode()
        if values.type in (pa.string(), pa.large_string())
        else values
    )
