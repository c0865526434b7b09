"""Match each retail tariff to the network tariff with the most similar time-of-use pattern.

A tariff's *pattern* has one *layer* per charge type (``component_l3``), holding that type's
schedule. Patterns are compared by the Jaccard similarity of their (type, hour) sets.

To avoid an all-pairs comparison within a patch, patterns are first deduplicated. Each retail
pattern is then scored against a few seed candidates found by blocking keys. The best seed score
sets a threshold, and a second pass prunes candidates whose layer sizes rule out exceeding it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.functions import schedules
from tariffloom.functions.energy import total
from tariffloom.operators.catalog import NETWORK, RETAIL, TARIFF_KEY
from tariffloom.operators.relational import (
    fan_out_join,
    join_skewed_lookup,
    prevent_broadcast,
    repartition_for_expansion,
)
from tariffloom.sources.workspace import materialize

# Layers are indexed by size bucket (``grade``). Sizes in a bucket differ by less than this factor.
_SIZE_BUCKET_RATIO = 1.1
_INDEX_KEY = ["patch", "component_l3", "grade"]


def find_closest_patterns(components: DataFrame, tolerance: float) -> DataFrame:
    """Match each retail tariff to a network tariff in its patch, within ``tolerance`` of the best.

    ``components`` holds both sides' components and schedules; tariffs without hours are excluded.
    ``similarity`` is the match's exact score, and ``candidates`` counts the patch's network tariffs.
    """
    tariffs = materialize(_build_patterns(components), "patterns")
    patterns = materialize(_deduplicate_patterns(tariffs), "distinct-patterns")
    retail = _select_side_patterns(patterns, RETAIL)
    network = _select_side_patterns(patterns, NETWORK)

    seed_matches = materialize(
        _select_best_matches(
            _score(_find_seed_pairs(retail, network), retail, network)
        ),
        "likely",
    )
    thresholds = seed_matches.select(
        "retail_pattern", (F.col("similarity") + tolerance).alias("bar")
    )
    candidate_pairs = _find_candidate_pairs(
        retail.join(thresholds, "retail_pattern"), network
    )
    best_matches = _select_best_matches(
        seed_matches.unionByName(_score(candidate_pairs, retail, network))
    )

    candidate_counts = network.groupBy("patch").agg(
        F.sum("tariffs").alias("candidates")
    )
    retail_tariffs = tariffs.where(F.col("side") == RETAIL).withColumnRenamed(
        "pattern", "retail_pattern"
    )
    matched = join_skewed_lookup(retail_tariffs, best_matches, ["retail_pattern"])
    return join_skewed_lookup(matched, candidate_counts, ["patch"]).selectExpr(
        "tariff AS retail_tariff", "patch", "candidates", "network_tariff", "similarity"
    )


def _build_patterns(components: DataFrame) -> DataFrame:
    """Build ``layers`` and a ``pattern`` hash of patch and layers for each tariff with hours."""
    layer = F.struct("component_l3", "schedule", "size")
    return (
        components.where("component_l3 IS NOT NULL")
        .groupBy(*TARIFF_KEY, "patch", "component_l3")
        .agg(schedules.union_all(F.collect_list("schedule")).alias("schedule"))
        .withColumn("size", schedules.hour_count("schedule"))
        .groupBy(*TARIFF_KEY, "patch")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("size") > 0, layer))).alias(
                "layers"
            )
        )
        .where("size(layers) > 0")
        .withColumn("pattern", schedules.fingerprint(F.struct("patch", "layers")))
    )


def _deduplicate_patterns(tariffs: DataFrame) -> DataFrame:
    """Deduplicate patterns per side, keeping the lowest tariff code and a count of ``tariffs``."""
    return tariffs.groupBy("side", "patch", "pattern").agg(
        F.min("tariff").alias("tariff"),
        F.count("*").alias("tariffs"),
        F.any_value("layers").alias("layers"),
    )


def _select_side_patterns(patterns: DataFrame, side: str) -> DataFrame:
    """Select one side's patterns with prefixed columns, mapping charge type to hours and size."""
    return patterns.where(F.col("side") == side).selectExpr(
        "patch",
        "layers",
        "tariffs",
        f"pattern AS {side}_pattern",
        f"tariff AS {side}_tariff",
        f"map_from_arrays(layers.component_l3, layers.schedule) AS {side}_hours",
        f"map_from_arrays(layers.component_l3, layers.size) AS {side}_sizes",
    )


def _find_seed_pairs(retail: DataFrame, network: DataFrame) -> DataFrame:
    """Pick one candidate per blocking key: all layers, charge types, each layer and a catch-all."""
    blocking_key = F.expr("""explode(concat(
        array(xxhash64(layers), xxhash64(layers.component_l3), 0L),
        transform(layers, layer -> xxhash64(layer))))""")
    seed_lookup = (
        network.withColumn("key", blocking_key)
        .groupBy("patch", "key")
        .agg(F.min("network_pattern").alias("network_pattern"))
    )
    probes = retail.select("patch", "retail_pattern", blocking_key.alias("key"))
    return join_skewed_lookup(probes, seed_lookup, ["patch", "key"])


def _find_candidate_pairs(retail: DataFrame, network: DataFrame) -> DataFrame:
    """Return all pairs whose size-based similarity upper bound exceeds the threshold (``bar``).

    The smallest layers, totalling at most ``bar / 4`` of the retail pattern's size, are assumed to
    match fully and are not probed. At least one remaining layer must then have retail and network
    sizes within a certain ratio, which limits the size buckets to search.
    """
    size = F.col("size")
    threshold = F.col("bar")
    ratio = F.col("ratio")
    sizes = F.map_values("retail_sizes")
    total_size = _sum_values("retail_sizes")

    def sum_sizes_up_to(limit: Column) -> Column:
        return total(F.filter(sizes, lambda layer_size: layer_size <= limit))

    skippable_totals = F.filter(
        F.transform(sizes, sum_sizes_up_to),
        lambda hours: 4 * hours <= threshold * total_size,
    )
    skipped_size = F.coalesce(F.array_max(skippable_totals), F.lit(0))
    buckets = F.sequence(
        _size_bucket(size * ratio), _size_bucket(size / F.greatest(ratio, F.lit(1e-5)))
    )
    probes = (
        retail.where(threshold < 1)
        .withColumn(
            "ratio",
            threshold - (1 - threshold) * skipped_size / (total_size - skipped_size),
        )
        .selectExpr("*", "explode(retail_sizes) AS (component_l3, size)")
        .where(sum_sizes_up_to(size) > skipped_size)
        .withColumn("grade", F.explode(buckets))
        .selectExpr(
            *_INDEX_KEY, "retail_pattern", "bar", "map_entries(retail_sizes) AS sizes"
        )
    )
    index = (
        network.selectExpr("patch", "network_pattern", "network_sizes")
        .selectExpr("*", "explode(network_sizes) AS (component_l3, size)")
        .withColumn("grade", _size_bucket(size))
    )
    min_sizes = F.map_zip_with(
        "retail_sizes",
        "network_sizes",
        lambda _, a, b: F.when(a < b, a).when(a >= b, b),
    )
    pairs = fan_out_join(probes, index, _INDEX_KEY)
    pairs = pairs.withColumn("retail_sizes", F.map_from_entries("sizes"))
    return pairs.where(_jaccard(_sum_values(min_sizes)) > threshold)


def _score(pairs: DataFrame, retail: DataFrame, network: DataFrame) -> DataFrame:
    """Compute the exact Jaccard ``similarity`` of each distinct pattern pair."""
    intersection_sizes = F.map_zip_with(
        "retail_hours",
        "network_hours",
        lambda _, a, b: schedules.hour_count(schedules.intersection(a, b)),
    )
    pairs_with_hours = (
        pairs.select("retail_pattern", "network_pattern")
        .distinct()
        .join(prevent_broadcast(retail), "retail_pattern")
        .join(prevent_broadcast(network), "network_pattern")
    )
    return (
        repartition_for_expansion(pairs_with_hours, "retail_pattern", "network_pattern")
        .withColumn("shared", _sum_values(intersection_sizes))
        .select(
            "retail_pattern",
            "network_tariff",
            _jaccard(F.col("shared")).alias("similarity"),
        )
    )


def _select_best_matches(scores: DataFrame) -> DataFrame:
    best_tariff = F.min_by(
        "network_tariff", F.struct(-F.col("similarity"), "network_tariff")
    )
    return scores.groupBy("retail_pattern").agg(
        best_tariff.alias("network_tariff"), F.max("similarity").alias("similarity")
    )


def _jaccard(intersection_size: Column) -> Column:
    return intersection_size / (
        _sum_values("retail_sizes") + _sum_values("network_sizes") - intersection_size
    )


def _sum_values(counts: Column | str) -> Column:
    values = F.array_compact(F.map_values(counts))
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, value: acc + value)


def _size_bucket(size: Column) -> Column:
    return F.floor(F.log(_SIZE_BUCKET_RATIO, F.greatest(size, F.lit(1))))
