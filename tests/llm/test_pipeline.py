"""Test that each pipeline stage's output feeds the next and that columns are preserved."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import make_documents_df, make_edge_case_rows, prose


def write_corpus(spark, corpus_dir, rows):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.withColumn("lang", F.lit(None).cast("string")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(i, 1, 0) for i in range(20)] + [(20, None, None)]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def test_injected_defects_are_removed_by_expected_stage(spark, tmp_path):
    passage = prose(99, 60)
    rows = [(i, prose(i, 300)) for i in range(30)] + make_edge_case_rows()
    rows += [
        (40, " | ".join(prose(40, 300).split())),
        (41, prose(1, 300)),
        (42, prose(2, 290)),
    ]
    rows += [(43, f"{prose(43, 200)}1{passage}2"), (44, f"3{passage}4{prose(44, 200)}")]
    results = [write_corpus(spark, tmp_path, rows)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        results.append(spark.read.parquet(f"{tmp_path}/{name}"))

    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    input_ids, filtered_ids, deduplicated_ids, trimmed_ids, packed_ids = (
        [r.doc_id for r in df.collect()] for df in results
    )
    assert set(input_ids) - set(filtered_ids) == {40, *range(900, 907)}
    assert set(filtered_ids) - set(deduplicated_ids) == {41, 42}
    assert (
        filtered_ids.count(907),
        deduplicated_ids.count(907),
        deduplicated_ids.count(908),
    ) == (2, 1, 2)
    assert len(trimmed_ids) == len(deduplicated_ids) and set(packed_ids) == set(
        trimmed_ids
    )
    rows_by_id = {
        row.doc_id: (row.text, row.n_chars, row.kept) for row in results[3].collect()
    }
    for doc_id, text in [(1, prose(1, 300)), (43, prose(43, 200) + "12")]:
        assert rows_by_id[doc_id] == (text, len(text), "kept")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "extra", [[], ["NULL AS void", "map('a', 1) AS `a.b`", "2 AS identity"]]
)
def test_every_stage_accepts_null_text_and_extra_columns(spark, sample_dir, extra):
    docs = make_documents_df(spark, [(1, prose(1, 80)), (2, None), (None, "")])
    docs = docs.selectExpr(*extra, "int(doc_id) AS doc_id", "text")
    results = [stage(spark, docs, sample_dir) for _, stage in corpus_pipeline.STAGES]
    assert [len(result.collect()) for result in results] == [1, 3, 3, 3]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
