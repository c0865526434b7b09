"""Staged publishing: replace a job's outputs only after all of them have been written.

A run writes to a hidden ``_new-...`` staging folder next to the published outputs, which remain
readable during the write. On success, the staged outputs are committed by renaming. The previous
outputs are backed up in ``_earlier-...`` for their owner to delete or restore.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tariffloom.sources.concurrency import run_concurrently
from tariffloom.sources.hourly_files import HourlyRows
from tariffloom.sources.storage import StoragePath

logger = logging.getLogger(__name__)

_NEW = "_new-"
_EARLIER = "_earlier-"
_COMPLETE = "_complete"

# Only the hourly Parquet format accepts HourlyRows.
Output = DataFrame | HourlyRows


class FileFormat(NamedTuple):
    """Functions to ``write`` an output to a new folder and ``read`` it back with its schema."""

    write: Callable[[Output, str], None]
    read: Callable[[SparkSession, str, StructType], DataFrame]


class Publication:
    """Context manager that replaces named outputs in ``folder`` in an all-or-nothing commit.

    Assumes a single writer per output. If that process crashes between renames, the next process
    to save any of those outputs completes the interrupted commit first.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = StoragePath(spark, folder)
        self._run = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        )
        self._home = self._staging = self._folder / f"{_NEW}{self._run}"
        self._saved: dict[str, tuple[FileFormat, StructType]] = {}

    def __enter__(self) -> "Publication":
        self._staging.make_folder()
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            (self._staging / _COMPLETE).write_text("")
            self._switch_to(self._run)
            self._home = self._folder
        self._staging.discard()

    def __getitem__(self, name: str) -> DataFrame:
        """Read a saved output. A DataFrame read inside the ``with`` block is invalid after exit."""
        file_format, schema = self._saved[name]
        return file_format.read(self._spark, str(self._home / name), schema)

    @property
    def home(self) -> StoragePath:
        """The current output location, which is the staging folder until the block exits."""
        return self._home

    def save(self, name: str, output: Output, file_format: FileFormat) -> None:
        """Stage an output to be published when the ``with`` block exits."""
        self.save_all({name: output}, file_format)

    def save_all(self, outputs: Mapping[str, Output], file_format: FileFormat) -> None:
        """Stage multiple outputs concurrently."""
        self._finish_interrupted(set(outputs))
        write_tasks = []
        for name, output in outputs.items():
            logger.info("Writing %s", self._folder / name)
            self._saved[name] = file_format, output.schema
            write_tasks.append(
                partial(file_format.write, output, str(self._staging / name))
            )
        run_concurrently(self._spark, write_tasks)

    def _finish_interrupted(self, names: set[str]) -> None:
        """Complete any interrupted commits that involve the named outputs.

        Other runs' staging folders can be deleted at any time, so check for specific paths
        instead of listing their contents.
        """
        for folder_name in sorted(self._folder.children(f"{_NEW}*")):
            staging = self._folder / folder_name
            if (staging / _COMPLETE).exists() and any(
                (staging / name).exists() for name in names
            ):
                self._switch_to(folder_name.removeprefix(_NEW))

    def _switch_to(self, run_id: str) -> None:
        """Commit a run's staged outputs. If a rename fails, roll back the completed renames."""
        staging, backup = (
            self._folder / f"{prefix}{run_id}" for prefix in (_NEW, _EARLIER)
        )
        moves = []
        for name in sorted(staging.children() - {_COMPLETE}):
            dest = self._folder / name
            moves += [(dest, backup / name)] * dest.exists() + [(staging / name, dest)]
        for num_completed, (source, target) in enumerate(moves):
            try:
                source.move_to(target)
            except Exception:
                for original_path, moved_path in reversed(moves[:num_completed]):
                    moved_path.move_to(original_path)
                raise


def publish(output: Output, path: str, file_format: FileFormat) -> DataFrame:
    """Publish a single output at ``path`` and return a DataFrame that reads it back."""
    folder, separator, name = path.rstrip("/").rpartition("/")
    with Publication(output.sparkSession, folder + separator or ".") as publication:
        publication.save(name, output, file_format)
    return publication[name]
