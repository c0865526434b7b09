"""Extract multiple sources concurrently, isolating failures per source."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.sources.concurrency import run_concurrently, run_in_pool
from tariffloom.sources.metrics import observe_counts
from tariffloom.sources.parquet_files import PARQUET
from tariffloom.sources.publication import Publication
from tariffloom.sources.reports import create_report_df

logger = logging.getLogger(__name__)

Extract = Callable[[], DataFrame]
DEFAULT_WORKERS = 8
_REPORT_SCHEMA = (
    "source_name string, status string, row_count bigint, error_text string"
)


def run_extracts(
    spark: SparkSession,
    extracts: Mapping[str, Extract],
    output_dir: str,
    workers: int = DEFAULT_WORKERS,
    deadline: float | None = None,
) -> DataFrame:
    """Save each extract as ``<name>.parquet`` and return a report of row counts and errors.

    At most ``workers`` extracts run at a time; lower it to reduce load on a shared database. Each
    runs in its own scheduler pool and is cancelled ``deadline`` seconds after it starts. A failed
    or cancelled extract leaves its previous snapshot in place.
    """

    def write_extract(name: str, publication: Publication) -> int:
        df, get_counts = observe_counts(extracts[name](), written=F.lit(True))
        publication.save(f"{name}.parquet", df, PARQUET)
        return get_counts()["written"]

    def run_extract(name: str) -> tuple[str, str, int | None, str | None]:
        try:
            with Publication(spark, output_dir) as publication:
                row_count = run_in_pool(
                    spark, partial(write_extract, name, publication), name, deadline
                )
            return name, "ok", row_count, None
        except Exception as error:
            logger.warning("Extract %s failed: %s", name, error)
            return name, "failed", None, f"{type(error).__name__}: {error}"

    results = run_concurrently(
        spark, [partial(run_extract, name) for name in extracts], workers
    )
    return create_report_df(spark, results, _REPORT_SCHEMA)
