"""Weighted MinHash fingerprints in Spark SQL, using consistent weighted sampling (Ioffe, 2010).

Each text is a bag of words weighted by term frequency. For each sample, every word draws ``r``
and ``c`` from Gamma(2, 1) and ``b`` from Uniform(0, 1), seeded by the word alone. With
``t = floor(ln(weight) / r + b)``, the sample is the (word, t) that minimises
``ln(c) - r * (t - b + 1)``. Two texts match on a sample with probability equal to their
generalised Jaccard similarity: the sum of the minimum weights over the sum of the maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.llm.succession import RING_POSITION_COLUMNS, lead_in_ring

SAMPLE_DIGITS = 6

_SAMPLE_BITS = 4 * SAMPLE_DIGITS
_QUANTILE_BITS = 12
_NUM_QUANTILES = 1 << _QUANTILE_BITS

# Exclusive end index of each run of equal values in the sorted terms.
_RUN_ENDS = "filter(sequence(1, size(terms)), i -> NOT terms[i - 1] <=> get(terms, i))"


def fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """Return each row's ``keys`` and the hexadecimal ``fingerprint`` of its full ``text``.

    Words are split on ASCII whitespace and not normalised. All texts without words, including
    null, share one fingerprint. Samples are aggregated map-side, so only fingerprints are
    shuffled. There is no shuffle if the input is already partitioned by a subset of the keys.
    """
    aliases = [f"key_{i}" for i in range(len(keys))]
    words_sql = r"array_remove(split(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), '')"
    terms = (
        docs.select(
            *(docs[key].alias(name) for key, name in zip(keys, aliases)), "text"
        )
        .selectExpr(*aliases, "xxhash64(text) AS text_hash", f"{words_sql} AS words")
        .withColumn("words", F.expr("IF(size(words) = 0, array(''), words)"))
        .withColumn(
            "terms", F.expr("sort_array(transform(words, word -> xxhash64(word)))")
        )
        .withColumn("ends", F.expr(_RUN_ENDS))
        # Use an outer explode, or Spark would infer a filter that re-sorts the array for each term.
        .selectExpr(
            *aliases,
            "text_hash",
            "terms",
            "ends",
            "posexplode_outer(ends) AS (place, end)",
        )
        .select(
            *aliases,
            "text_hash",
            "place",
            F.expr("terms[end - 1] AS term"),
            F.expr("ln(end - coalesce(get(ends, place - 1), 0)) AS log_weight"),
            _quantile_table(docs.sparkSession).alias("quantiles"),
        )
    )
    mins = [
        F.min(F.expr(_sample_rank_sql(k))).alias(f"sample_{k}") for k in range(samples)
    ]
    sampled = terms.groupBy(*aliases, "text_hash").agg(
        F.expr("count_if(place = 0) AS copies"), *mins
    )
    hex_sql = ", ".join(
        f"right(hex(sample_{k}), {SAMPLE_DIGITS})" for k in range(samples)
    )
    return sampled.withColumn("copy", F.expr("explode(sequence(1, copies))")).select(
        *(F.col(name).alias(key) for key, name in zip(keys, aliases)),
        F.expr(f"lower(concat({hex_sql})) AS fingerprint"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples (0 to 1), or null if either fingerprint is null."""
    sample_pattern = F.lit(f".{{{SAMPLE_DIGITS}}}")
    lhs, rhs = (
        F.regexp_extract_all(column, sample_pattern, 0) for column in (left, right)
    )
    num_matches = F.array_size(
        F.array_remove(F.zip_with(lhs, rhs, lambda a, b: a == b), False)
    )
    return num_matches * SAMPLE_DIGITS / F.length(left)


def compare_with_edits(ring: DataFrame) -> DataFrame:
    """Compute each text's similarity to its ``edited`` text and, as a baseline, the next document.

    ``ring`` is the output of ``succession.with_next_document`` plus an ``edited`` column. Every
    row, including duplicates, gets ``n_chars``, ``edited_sha256``, both fingerprints,
    ``near_edited`` and ``near_next``. A null edit is treated as empty. No shuffle is added.
    """
    keys = [*RING_POSITION_COLUMNS, "doc_id", "n_chars"]
    edited = "nvl(edited, '')"
    stack_sql = (
        f"stack(2, NULL, text, sha2({edited}, 256), {edited}) AS (edited_sha256, text)"
    )
    stacked = ring.withColumn("n_chars", F.length("text").cast("long")).selectExpr(
        *keys, stack_sql
    )
    paired = (
        fingerprints(stacked, [*keys, "edited_sha256"])
        .groupBy(*keys)
        .agg(
            F.max("edited_sha256").alias("edited_sha256"),
            F.expr(
                "max(fingerprint) FILTER (WHERE edited_sha256 IS NULL) AS fingerprint"
            ),
            F.expr("max_by(fingerprint, edited_sha256) AS edited_fingerprint"),
        )
    )
    fingerprint = F.col("fingerprint")
    similarities = {
        "near_edited": fingerprint_similarity(fingerprint, F.col("edited_fingerprint")),
        "near_next": fingerprint_similarity(fingerprint, F.col("following")),
    }
    with_next = paired.withColumn("following", lead_in_ring("fingerprint")).where(
        "NOT guest"
    )
    return with_next.withColumns(similarities).drop(*RING_POSITION_COLUMNS, "following")


def _quantile_table(spark: SparkSession) -> Column:
    """Build a lookup array of Exponential(1) quantiles followed by log Gamma(2, 1) quantiles.

    The lookup avoids three logarithms per word and sample, which would cost ten times as much as
    the remaining work. It is a scalar subquery because the query plan would repeat a literal for
    every sample.
    """
    exponential = f"-ln((i + 0.5D) / {_NUM_QUANTILES})"
    # Newton's method for x - ln(1 + x) = e, where e is the exponential quantile.
    gamma = f"""aggregate(
        sequence(1, 20), {exponential} + 1,
        (x, step) -> x - (x - log1p(x) - {exponential}) * (1 + x) / x)"""
    indices = f"sequence(0, {_NUM_QUANTILES - 1})"
    table = f"transform({indices}, i -> {exponential}) || transform({indices}, i -> ln({gamma}))"
    return spark.range(1, numPartitions=1).selectExpr(table).scalar()


def _sample_rank_sql(k: int) -> str:
    """Build SQL for a term's sort key for sample ``k``, with the sample value in the low bits."""

    def draw(n):
        return f"int(shiftright(xxhash64(term ^ {k}L), {n * _QUANTILE_BITS}) & {_NUM_QUANTILES - 1})"

    r = f"(quantiles[{draw(0)}] + quantiles[{draw(1)}])"
    log_c = f"quantiles[{draw(2)} | {_NUM_QUANTILES}]"
    b = f"(({draw(3)} + 0.5D) * {1 / _NUM_QUANTILES}D)"
    t = f"floor(log_weight / {r} + {b})"
    rank = f"floor(({log_c} - {r} * ({t} - {b} + 1D) + 256D) * {1 << 28}D)"
    return f"shiftleft({rank}, {_SAMPLE_BITS}) | ((term ^ {t}) & {(1 << _SAMPLE_BITS) - 1})"
