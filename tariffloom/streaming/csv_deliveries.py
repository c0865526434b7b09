"""Ingest each CSV file exactly once on arrival, including large or malformed files.

The stream contains only file paths. The files in a micro-batch form a *delivery*, which is split
across tasks according to its size and published to its own folder. The folder name is a hash of
the file paths, so a batch retried after a failure overwrites its own outputs.
"""

import re
from hashlib import sha256

from pyspark.sql import DataFrame

from tariffloom.sources.csv_dialects import DEFAULT_DIALECT, Dialect
from tariffloom.sources.csv_lines import CsvLines
from tariffloom.sources.csv_loads import (
    LINE_REPORT,
    QUARANTINE,
    line_outcomes,
    publish_load,
)
from tariffloom.sources.storage import StoragePath
from tariffloom.streaming.feed_jobs import FeedJob

# Spark treats every path as a glob pattern, so these metacharacters must be escaped.
_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


class CsvDeliveries(FeedJob):
    """Writes ``loaded``, ``quarantine`` and ``report`` for each delivery under ``deliveries``.

    The feed provides the ``path`` of each new file, with a bounded number of files per batch. Files
    must have one record per line. If a header is missing a column or differs from another in the
    same delivery, the stream fails without publishing any of that delivery. It can resume once the
    file is fixed.
    """

    def __init__(
        self,
        feed: DataFrame,
        folder: str,
        schema: str,
        header: bool,
        dialect: Dialect = DEFAULT_DIALECT,
    ) -> None:
        super().__init__(feed, folder)
        self.schema = schema
        self.header = header
        self.dialect = dialect
        self._deliveries = StoragePath(feed.sparkSession, f"{folder}/deliveries")
        self._outputs = {
            "loaded": f"{schema}, bad_columns array<string>",
            "quarantine": QUARANTINE,
            "report": LINE_REPORT,
        }

    def apply(self, batch_df: DataFrame) -> None:
        if paths := sorted(row.path for row in batch_df.collect()):
            spark = self.feed.sparkSession
            digest = sha256("\n".join(paths).encode()).hexdigest()
            escaped = [_GLOB_CHARACTERS.sub(r"\\\g<0>", path) for path in paths]
            lines = CsvLines(
                spark, escaped, self.schema, header=self.header, dialect=self.dialect
            )
            publish_load(spark, lines, str(self._deliveries / digest))

    def stored(self) -> dict[str, DataFrame]:
        """Return the three outputs keyed by name, each read across all completed deliveries."""
        folders = (
            self._deliveries / child for child in sorted(self._deliveries.children())
        )
        completed = [
            f for f in folders if all((f / name).exists() for name in self._outputs)
        ]
        spark = self.feed.sparkSession
        return {
            name: spark.read.schema(schema).parquet(
                *(str(folder / name) for folder in completed)
            )
            for name, schema in self._outputs.items()
        }

    def result(self) -> DataFrame:
        outputs = self.stored()
        return line_outcomes(outputs["loaded"], outputs["quarantine"])
