"""Global row numbering and top-N selection without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.sources.workspace import materialize

_BUCKETS_PER_WANTED_ROW = 100


def build_range_filters(
    value: Column, thresholds: Sequence[Column | int]
) -> list[Column]:
    """Build a filter per range delimited by ``thresholds``, suitable for predicate pushdown."""
    lower_bounds = [F.lit(True), *(value >= threshold for threshold in thresholds)]
    upper_bounds = [*(value < threshold for threshold in thresholds), F.lit(True)]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]


def add_row_numbers(rows: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return the rows with a 1-based ``row_no`` ordered by a unique ``key``, and the row count.

    Each task numbers one range partition, and only partition statistics are collected to compute
    offsets. The partitions are materialized first because their bounds are sampled and would
    change on recomputation.
    """
    partitioned = rows.repartitionByRange(key).sortWithinPartitions(key)
    id_columns = {
        "range_no": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed = materialize(partitioned.withColumns(id_columns), "numbering")
    partition_stats = (
        indexed.groupBy("range_no").agg(F.min("place"), F.count("*")).collect()
    )

    offsets, total = {}, 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = total + 1 - first_id
        total += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    return (
        indexed.selectExpr(
            *rows.columns, f"place + array({offsets_sql})[range_no] AS row_no"
        ),
        total,
    )


def get_top_distinct_rows(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` distinct rows by non-null ``order`` columns, with a 1-based ``row_no``.

    Deduplicating the whole table would require a full shuffle. Instead, one pass finds the maximum
    of the first sort column in each hash bucket. Rows in different buckets are distinct, so the
    ``n``-th highest maximum is a lower bound for the result, and few rows exceed it.
    """
    leading_column = order[0]
    bucket = F.pmod(F.xxhash64(*order), F.lit(n * _BUCKETS_PER_WANTED_ROW))
    bucket_stats = rows.groupBy(bucket).agg(
        F.max(leading_column).alias("peak"), F.min(leading_column).alias("bottom")
    )
    lower_bound = F.when(F.count("*") == n, F.min("peak")).otherwise(F.min("bottom"))
    threshold = bucket_stats.orderBy(F.desc("peak")).limit(n).agg(lower_bound).scalar()

    other_columns = [name for name in rows.columns if name not in order]
    ranked = F.sort_array(F.collect_list(F.struct(*order, *other_columns)), asc=False)
    return (
        rows.where(F.col(leading_column) >= threshold)
        .distinct()
        .orderBy(*map(F.desc, order))
        .limit(n)
        .agg(ranked.alias("ranked"))
        .select(F.posexplode("ranked").alias("index", "row"))
        .selectExpr("index + 1 AS row_no", *(f"row.{name}" for name in rows.columns))
    )
