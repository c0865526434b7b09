"""Collect row counts during a write to avoid a second scan."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def observe_counts(
    rows: DataFrame, /, **conditions: Column
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Return the observed DataFrame and a function that gets the row count per named condition.

    Counts are available after the first action, which must consume all rows. No shuffle may follow
    the observation, since Spark avoids double-counting retried tasks only in a job's final stage.
    """
    observation = Observation()
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return rows.observe(observation, *counts), lambda: observation.get
