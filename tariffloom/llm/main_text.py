"""Extract article text from web pages using wrappers (page templates) inferred per host.

Every page contributes to its host's wrapper. Each task aligns its pages into partial wrappers, an
aggregation computes statistics for each template part, and the partial wrappers are merged in two
stages to handle skew, so even a host with a third of all pages is not a bottleneck. Each page is
then matched against its host's wrapper.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.llm.articles import article
from tariffloom.llm.shards import map_batches, stream_groups
from tariffloom.llm.texts import chunks
from tariffloom.llm.wrappers import Pattern
from tariffloom.operators.relational import (
    join_skewed_lookup,
    prevent_broadcast,
    union_by_name,
    get_parallelism,
)
from tariffloom.sources.workspace import materialize

_PARTIAL_WRAPPERS_SCHEMA = """
    host string, pages long, wrapper string,
    parts array<struct<part: long, part_pages: long, texts: array<int>, articles: array<int>>>"""
_WRAPPERS_SCHEMA = "host string, pages long, expression string, wrapper string"

_BYTES_PER_ALIGNMENT = 8 << 20
_MERGE_FAN_IN = 64


def infer_wrappers(pages: DataFrame, min_page_fraction: float = 0.001) -> DataFrame:
    """Return one row per ``host`` with its ``pages`` count, ``wrapper`` and wrapper ``expression``.

    Markup found in less than ``min_page_fraction`` of a host's pages is pruned from the template
    and replaced by a slot, so wrapper size scales with page size rather than page count. Content
    in such a slot is classified using only its own page, as are pages without a host.
    """

    def build_partial_wrappers(batches):
        for chunk in chunks(batches, _BYTES_PER_ALIGNMENT):
            wrappers: dict[str, Pattern] = {}
            for host, page in zip(chunk["host"].to_pylist(), _decode_pages(chunk)):
                pattern = Pattern.of_page(page)
                wrappers[host] = (
                    wrappers[host].absorb(pattern) if host in wrappers else pattern
                )
            yield {
                "host": list(wrappers),
                "pages": [wrapper.pages for wrapper in wrappers.values()],
                "wrapper": [wrapper.to_json() for wrapper in wrappers.values()],
                "parts": [
                    [
                        (key, part.pages, part.texts, part.articles)
                        for key, part in wrapper.walk()
                    ]
                    for wrapper in wrappers.values()
                ],
            }

    def merge_wrappers(key, batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        part_stats = {
            part: tuple(distinct_counts)
            for part, distinct_counts in next(rows)["census"]
        }
        partials = (
            Pattern.from_json(row["wrapper"]).settle(part_stats) for row in rows
        )
        merged = reduce(Pattern.absorb, partials)
        row = key.partition("/")[0], merged.pages, merged.expression(), merged.to_json()
        yield {
            name: [value]
            for name, value in zip(("host", "pages", "expression", "wrapper"), row)
        }

    valid_pages = pages.select(_host(), _html()).where("host != '' AND text != ''")
    wrappers = materialize(
        map_batches(valid_pages, build_partial_wrappers, _PARTIAL_WRAPPERS_SCHEMA),
        "partial-wrappers",
    )
    template_stats = materialize(
        _aggregate_template_stats(wrappers, min_page_fraction), "census"
    )
    for num_salts in (_MERGE_FAN_IN, 1):
        salted_df = _salt_by_host(
            wrappers.select("host", "wrapper"),
            F.xxhash64("wrapper"),
            num_salts,
            template_stats,
        )
        wrappers = stream_groups(
            salted_df, "key", merge_wrappers, _WRAPPERS_SCHEMA, order=["wrapper"]
        )
    return wrappers


def extract(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and article ``text`` (empty if there is no article).

    Character references are decoded and whitespace is collapsed in each block, and blocks are
    joined by blank lines. Null HTML is treated as empty. Malformed or truncated HTML is parsed as
    far as possible, with no limit on length or depth. Input rows are not deduplicated.
    """

    def extract_articles(_, batches):
        wrapper = None
        for batch in batches:
            for wrapper_json in batch["wrapper"].drop_null().to_pylist():
                wrapper = Pattern.from_json(wrapper_json)
            for chunk in chunks([batch.filter(batch["text"].is_valid())]):
                texts = [article(page, wrapper) for page in _decode_pages(chunk)]
                yield {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}

    id_cols = (F.col("page_id").cast("long"), F.col("url").cast("string"))
    html_df = pages.select(*id_cols, _html(), _host())
    num_salts = 8 * get_parallelism(pages.sparkSession)
    salted_df = _salt_by_host(
        html_df,
        F.xxhash64("page_id", "url"),
        num_salts,
        wrappers.select("host", "wrapper"),
    )
    return stream_groups(
        salted_df,
        "key",
        extract_articles,
        "page_id long, url string, text string",
        ["follows"],
    )


def _aggregate_template_stats(
    partial_wrappers: DataFrame, min_page_fraction: float
) -> DataFrame:
    """Map each host's template parts to their approximate distinct text and article counts."""
    observations = partial_wrappers.selectExpr("host", "inline(parts)").selectExpr(
        "host", "part", "part_pages", "posexplode_outer(arrays_zip(texts, articles))"
    )
    part_stats = observations.groupBy("host", "part").agg(
        F.expr("sum(part_pages) FILTER (WHERE nvl(pos, 0) = 0) AS part_pages"),
        F.array(*map(F.approx_count_distinct, ("col.texts", "col.articles"))).alias(
            "variety"
        ),
    )
    host_page_counts = partial_wrappers.groupBy("host").agg(
        F.sum("pages").alias("pages")
    )
    return (
        join_skewed_lookup(part_stats, host_page_counts, ["host"])
        .where(F.col("part_pages") >= min_page_fraction * F.col("pages"))
        .groupBy("host")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("part", "variety"))).alias(
                "census"
            )
        )
    )


def _salt_by_host(
    df: DataFrame, salt_hash: Column, num_salts: int, host_lookup: DataFrame
) -> DataFrame:
    """Repartition by a salted host ``key``, with a header row from ``host_lookup`` per group."""
    salted_df = df.withColumn(
        "key", F.concat_ws("/", "host", F.pmod(salt_hash, F.lit(num_salts)))
    )
    headers_df = (
        salted_df.select("host", "key")
        .distinct()
        .join(prevent_broadcast(host_lookup), "host")
    )
    combined_df = union_by_name(
        [headers_df, salted_df.withColumn("follows", F.lit(True))]
    )
    return combined_df.drop("host").repartition("key")


def _host() -> Column:
    host = F.regexp_extract("url", r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.coalesce(F.lower(host), F.lit("")).alias("host")


def _html() -> Column:
    return F.coalesce(F.col("html").cast("string"), F.lit("")).alias("text")


def _decode_pages(chunk: pa.RecordBatch) -> list[str]:
    return [
        page.decode(errors="replace")
        for page in chunk["text"].cast(pa.binary()).to_pylist()
    ]
