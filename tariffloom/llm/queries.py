"""Queries that run the corpus operators with production settings on a directory of tables.

Where an operator returns texts or token ids, its report contains their digests instead, so that
two runs can be compared without storing a second copy of the corpus.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.llm import (
    byte_pairs,
    licences,
    main_text,
    manifest,
    packing,
    personal_data,
    ppm,
    quality,
    spelling,
)
from tariffloom.llm.licence_templates import NAME_TEMPLATES
from tariffloom.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tariffloom.llm.recognizers import RECOGNIZERS
from tariffloom.llm.repeated_bytes import remove_repeated_bytes
from tariffloom.llm.repeated_words import remove_repeated_words
from tariffloom.llm.word_cache import resolve_tokenizer_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not labelled as toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces for sequence packing."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    return packing.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a PPM model trained with one seventh of the corpus held out."""
    docs = read_table(spark, data_dir)
    is_held_out = F.expr("crc32(CAST(doc_id AS string)) % 7 <=> 2")
    model = ppm.train(docs.where(~is_held_out))
    return ppm.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.expr("-score * log2(10) / (n_bytes + 1) AS bits_per_byte"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = document_pieces(read_table(spark, data_dir))
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics on the removal of duplicate 200-byte substrings."""
    return remove_repeated_bytes(read_table(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_table(spark, data_dir)
    scored_docs = quality.evaluate_quality(
        docs, quality.fit(docs, trusted_documents(spark, data_dir))
    )
    return scored_docs.select("document.doc_id", "*").drop("document")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and of the decoded bytes."""
    ranks = byte_pairs.read_ranks(resolve_tokenizer_path(BYTE_PAIR_RANKS))

    def hash_parts(serialize: Callable[[Column], Column], separator: str) -> Column:
        serialized = F.transform(
            "parts", lambda ids: F.when(F.size(ids) > 0, serialize(ids))
        )
        return F.sha2(F.array_join(serialized, separator), 256)

    ids_digest = hash_parts(lambda ids: F.btrim(F.to_json(ids), F.lit("[]")), ",")
    decoded_digest = hash_parts(
        lambda ids: byte_pairs.decode(ids, ranks).cast("string"), ""
    )
    return byte_pairs.encode_in_parts(read_table(spark, data_dir), ranks).select(
        "doc_id",
        F.expr("aggregate(parts, 0L, (count, ids) -> count + size(ids)) AS n_tokens"),
        ids_digest.alias("ids_sha256"),
        decoded_digest.alias("decoded_sha256"),
    )


def repeated_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics on the removal of duplicate 35-word passages."""
    return remove_repeated_words(read_table(spark, data_dir), length=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at an 85% shingle similarity threshold."""
    return near_duplicate_groups(
        read_table(spark, data_dir), SimilarityConfig(percent=85)
    ).drop("digest")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    articles = main_text.extract(pages, main_text.infer_wrappers(pages))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document.

    Matches of the three most common licence names are also reported as a baseline, with positions.
    """
    docs = read_table(spark, data_dir)
    scanned_docs = licences.scan(docs, licences.inverse_document_frequencies(docs))
    base_matches = F.filter(
        "matches", lambda match: match.template < len(NAME_TEMPLATES)
    )
    return scanned_docs.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS long) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def manifest_audit(docs: DataFrame, candidate_text_col: str) -> DataFrame:
    """Build the manifest and verify each row against it, using ``candidate_text_col`` as the text.

    A row is ``verified`` if that text, the row's other fields and its proof reproduce the root.
    """
    fields = [
        candidate_text_col if name == "text" else name for name in manifest.FIELDS
    ]
    corpus_manifest = manifest.Manifest.build(docs, note=manifest.leaf(fields))
    siblings = F.transform("proof", lambda step: F.concat(step.before, step.after))
    return corpus_manifest.verify(corpus_manifest.entries, "note").select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf hash in the corpus manifest and its Merkle inclusion proof."""
    proofs = manifest.Manifest.build(read_table(spark, data_dir)).prove()
    return proofs.select("doc_id", "source", "leaf", "subroot", "root", "proof")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four base entity types."""

    def format_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    count_cols = (
        F.expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in (recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)
    )
    detections = personal_data.find(read_table(spark, data_dir))
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.base)
    ).select(
        "doc_id",
        *count_cols,
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to its canonical (more frequent) spelling."""
    words = spelling.extract_words(read_table(spark, data_dir))
    return spelling.group_variants(spelling.count_words(words))
