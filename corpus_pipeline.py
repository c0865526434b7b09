"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. Every stage except the last preserves its input
columns, regardless of their names. All stages return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.llm import packing, quality, queries
from tariffloom.llm.near_duplicates import drop_near_duplicates
from tariffloom.llm.repeated_bytes import remove_repeated_bytes
from tariffloom.sources.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, short, repetitive or unlike the trusted corpus."""
    model = quality.fit(docs, queries.trusted_documents(spark, sf_dir))
    return quality.evaluate_quality(docs, model).where("kept").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 200-byte substrings and recompute ``n_chars``. Null text becomes empty."""
    deduped_df = remove_repeated_bytes(docs, carry=True).select(
        "doc_id", "text", "others.*"
    )
    return deduped_df.withColumn("n_chars", F.length("text")).to(
        docs.schema.toNullable()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its token IDs and position.

    Empty text produces only the end-of-document token.
    """
    chunks_df = queries.document_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack(chunks_df, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
