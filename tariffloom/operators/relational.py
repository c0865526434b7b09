"""General-purpose DataFrame operations that tolerate data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.sources.workspace import is_local

_SALTS_PER_TASK = 8
# A single task replicates all of a key's rows, so cap the salt count regardless of cluster size.
_MAX_SALTS = 4096

# This many readings use about 100 MB in each sort or hash table.
ROWS_PER_TASK = 500_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a wide stage: the larger of the shuffle partition and core counts.

    Spark's default of 200 partitions is meant for clusters, so it is ignored in local mode.
    """
    config_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    partitions = (
        spark.conf.get(config_key, "1")
        if is_local(spark)
        else spark.conf.get(config_key)
    )
    return max(cores, int(partitions))


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate how many partitions ``rows`` needs for each to fit in memory. Triggers a count.

    Adaptive execution only coalesces partitions, so with a fixed count they grow with the table.
    """
    return max(get_parallelism(rows.sparkSession), ceil(rows.count() / ROWS_PER_TASK))


def repartition_for_expansion(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all tasks, by ``keys`` or round-robin, before a step that fans out rows.

    Adaptive execution sizes tasks by their input, and would assign a few megabytes of rows that
    each expand 8,760-fold to a single task.

    Without keys, any collected array in the rows must be sorted. Round-robin partitioning is
    deterministic on task retry only if the recomputed rows are identical.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def join_skewed_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a computed lookup ``table``."""
    return rows.join(add_shuffle_barrier(table, keys), list(keys), how)


def fan_out_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a salted, null-safe inner join to a ``table`` that multiplies or widens the rows.

    Adaptive execution detects skew from a join's input, and would leave all the output of a hot
    key to one task. To avoid this, rows are salted, the table's rows are replicated only to the
    salts present for their key, and the join runs with the parallelism that later steps need.
    """
    num_salts = min(_SALTS_PER_TASK * get_parallelism(rows.sparkSession), _MAX_SALTS)
    join_key = F.struct(*keys).alias("_key")
    salted = rows.select(
        "*",
        join_key,
        F.pmod(F.xxhash64(*rows.columns), F.lit(num_salts)).alias("_salt"),
    )
    lookup = table.select(join_key, *table.drop(*keys).columns)
    replicated = (
        salted.select("_key", "_salt")
        .distinct()
        .join(prevent_broadcast(lookup), "_key")
    )
    left, right = (
        repartition_for_expansion(side, "_key", "_salt")
        for side in (salted, replicated)
    )
    return left.join(prevent_broadcast(right), ["_key", "_salt"]).drop("_key", "_salt")


def add_shuffle_barrier(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert a shuffle between the steps that compute a table and a join on its ``keys``.

    Adaptive execution then measures the table and broadcasts it only if it is small. Otherwise,
    Spark splits the partition of a hot key across several tasks, which it cannot do in a join that
    reuses the partitioning of an aggregate.
    """
    return table.repartition(F.xxhash64(*keys))


def prevent_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a table with long arrays is not broadcast.

    The optimizer estimates table size from compressed files and counts an array as a single value,
    so it would broadcast such a table at dozens of times the broadcast threshold.
    """
    return table.hint("merge")


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns while blocking predicate pushdown.

    A plain filter is pushed below the projection that computes them, so they are evaluated twice.
    """
    filtered = rows.withColumn(
        "_kept", F.expr(f"explode(IF({condition}, array(true), NULL))")
    )
    return filtered.drop("_kept")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the ``order`` columns."""
    return _deduplicate_by_key(rows, keys, order, "min")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the ``order`` columns."""
    return _deduplicate_by_key(rows, keys, order, "max")


def get_last_non_null_values(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per key with the last non-null value of each value column.

    This gives a series a unique index, whether by day, by time or by date and period.
    """
    last_values = (
        F.max_by(name, F.when(F.isnotnull(name), F.struct(*order))).alias(name)
        for name in rows.columns
        if name not in (*keys, *order)
    )
    return rows.groupBy(*keys).agg(*last_values)


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_function: str
) -> DataFrame:
    """Deduplicate with an aggregate instead of a window, so each task shuffles one row per key."""
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    selected_row = F.call_function(
        agg_function, F.struct(*order, *value_columns)
    ).alias("kept")
    return (
        rows.groupBy(*keys)
        .agg(selected_row)
        .select(*keys, "kept.*")
        .select(*rows.columns)
    )
