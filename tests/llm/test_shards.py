"""Test that shards stay balanced and results stay correct when one row is heavily duplicated."""

from collections import Counter

import pytest

from tariffloom.llm import packing, ppm
from tariffloom.llm.repeated_bytes import remove_repeated_bytes
from tariffloom.llm.repeated_words import remove_repeated_words
from tariffloom.llm.shards import Shards
from tariffloom.llm.texts import id_and_text_columns
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents_df, prose
from tests.support.query_plans import get_physical_plan

SHARD_BYTES = 16_384
REPEATED_TEXT = prose(1, 60)
ROWS = [(i, prose(100 + i, 60)) for i in range(400)] + [(None, REPEATED_TEXT)] * 200


@pytest.mark.parametrize(
    "rows", [ROWS, [(7, None)] * 20_000], ids=["one text", "null texts"]
)
def test_duplicate_rows_are_distributed_across_shards(spark, rows):
    shards = Shards.of_texts(
        make_documents_df(spark, rows).select(id_and_text_columns()), SHARD_BYTES
    )
    sizes = [
        size
        for (size,) in shards.map(
            lambda _, shard: {"n": [len(shard)]}, "n long"
        ).collect()
    ]
    assert sum(sizes) == len(rows)
    assert max(sizes) < len(rows) / 10


@pytest.mark.parametrize("repeats", [0, 2, 200])
def test_only_duplicate_rows_are_materialized(spark, repeats):
    shards = Shards.of_texts(
        make_documents_df(spark, ROWS[: 400 + repeats]).select(id_and_text_columns()),
        SHARD_BYTES,
    )
    materialized_files = [
        file for file in shards.rows.inputFiles() if "tied-rows" in file
    ]
    assert spark.read.parquet(*materialized_files).count() == repeats


def test_partition_count_scales_with_shard_count(spark):
    df = spark.range(10).toDF("address")
    assert "hashpartitioning(address" in (
        plan := get_physical_plan(Shards(df, 16_000).route(df))
    )
    assert ", 1000)" in plan


def test_removes_all_bytes_of_cross_shard_duplicates_and_preserves_columns(spark):
    deduped_df = remove_repeated_bytes(
        make_documents_df(spark, ROWS), carry=True, shard_bytes=SHARD_BYTES
    )
    assert deduped_df.select("others.*").columns == CONFLICTING_COLUMNS
    actual = Counter(map(tuple, deduped_df.select("doc_id", "text").collect()))
    assert actual == Counter((i, "" if i is None else text) for i, text in ROWS)


def test_removes_all_words_of_cross_shard_duplicates(spark):
    deduped_df = remove_repeated_words(
        make_documents_df(spark, ROWS), shard_bytes=SHARD_BYTES
    )
    actual = Counter(map(tuple, deduped_df.select("doc_id", "n_removed").collect()))
    assert actual == Counter((i, 60 if i is None else 0) for i, _ in ROWS)


def test_cross_shard_duplicates_match_single_document_score(spark):
    docs_df = make_documents_df(spark, ROWS)
    model = ppm.train(docs_df)
    (baseline,) = ppm.score(
        make_documents_df(spark, [(None, REPEATED_TEXT)]), model
    ).collect()
    duplicates = (
        ppm.score(docs_df, model, SHARD_BYTES).where("doc_id IS NULL").collect()
    )
    assert [row.score for row in duplicates] == pytest.approx([baseline.score] * 200)


def test_packing_distributes_identical_pieces_across_pools(spark):
    pieces_df = spark.range(2000).selectExpr(
        "7L AS doc_id", "0 AS piece", "5L AS length"
    )
    packed = packing.pack(pieces_df, capacity=10, pool_size=200).collect()
    assert len({(row.sequence_id, row.offset) for row in packed}) == len(packed) == 2000
    assert len({row.sequence_id for row in packed}) <= 1005
    assert max(Counter(row.sequence_id % 10 for row in packed).values()) < 300
