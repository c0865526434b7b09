"""Test that quality metrics match brute-force counts and the score separates junk from prose."""

import math
import re
import string
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from tariffloom.llm import quality
from tariffloom.llm.queries import read_table, trusted_documents
from tariffloom.llm.texts import Texts
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    to_sorted_tuples,
    split_words,
)


def metrics_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )


def test_metrics_and_filtering_without_trusted_documents(spark):
    unique_words = [f"w{i}" for i in range(50)]
    rows = make_edge_case_rows() + [(i, prose(i, 45 + i)) for i in range(10)]
    rows += [(10, "a\n \na\r\na\n \na\n#|<b>"), (11, "a"), (12, " ".join(unique_words))]
    rows += [(13, " ".join(unique_words[:45] + unique_words[:15]))]
    rows += [(14, " ".join(unique_words + unique_words[:17]))]
    docs = make_documents_df(spark, rows)
    actual = quality.evaluate_quality(
        docs, quality.fit(docs, make_documents_df(spark, []))
    ).collect()
    assert to_sorted_tuples(row.document for row in actual) == to_sorted_tuples(
        docs.collect()
    )
    for row in actual:
        assert row[1:7] == metrics_by_brute_force(row.document.text)
        assert (row.kept, row.log_ratio) == (not row.base_failed, 0)


def test_log_ratios_and_filtering_match_brute_force(spark):
    rows = make_edge_case_rows() + [(i, prose(i, 80)) for i in range(150)]
    rows += [
        (200 + i, "!! ".join(prose(200 + i, 80).upper().split())) for i in range(50)
    ]
    n_buckets = 512
    punctuation = re.escape(string.punctuation)

    def extract_ngrams(text):
        tokens = re.findall(
            f"[{punctuation}]+|[^{punctuation}{string.whitespace}]+", text or ""
        )
        return tokens + [" ".join(pair) for pair in pairwise(tokens)]

    # Reuse only the library's hashing: the last feature of a single-n-gram text is that n-gram.
    vocabulary = sorted({ngram for _, text in rows for ngram in extract_ngrams(text)})
    ((text_indices, hashes),) = quality._iter_hashed_features(
        Texts.of(pa.array(vocabulary)), n_buckets
    )
    bucket_by_ngram = {
        vocabulary[index]: bucket for index, bucket in zip(text_indices, hashes)
    }
    features = {
        row: [bucket_by_ngram[ngram] for ngram in extract_ngrams(row[1])]
        for row in rows
    }
    raw_counts = Counter(feature for row in rows for feature in features[row])
    trusted_counts = Counter(
        feature for row in rows if row[0] in range(100) for feature in features[row]
    )
    scale = trusted_counts.total() / raw_counts.total()

    docs = make_documents_df(spark, rows)
    model = quality.fit(docs, spark.range(100).toDF("doc_id"), n_buckets)
    actual = quality.evaluate_quality(docs, model).collect()
    for row in actual:
        doc_features = features[row.document[:2]]
        log_ratios = (
            math.log((trusted_counts[f] + 1) / ((raw_counts[f] - 1) * scale + 1))
            for f in doc_features
        )
        mean_log_ratio = sum(log_ratios) / max(len(doc_features), 1)
        assert row.log_ratio == pytest.approx(mean_log_ratio)
        assert row.kept == (not row.base_failed and mean_log_ratio >= -0.5)
    assert {row.kept for row in actual if not row.base_failed} == {True, False}


def test_predicts_held_out_labels(spark, larger_sample_dir):
    docs = read_table(spark, larger_sample_dir)
    model = quality.fit(
        docs, trusted_documents(spark, larger_sample_dir).where("doc_id % 2 = 0")
    )
    predictions_df = (
        quality.evaluate_quality(docs, model)
        .where("NOT base_failed")
        .select("document.doc_id", "kept")
    )
    held_out_df = read_table(spark, larger_sample_dir, "labels").where("doc_id % 2 = 1")
    confusion_matrix = Counter(
        map(
            tuple,
            predictions_df.join(held_out_df, "doc_id")["quality", "kept"].collect(),
        )
    )
    assert confusion_matrix.keys() == {(1, True), (0, False)}


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert (
        quality.evaluate_quality(
            docs, quality.fit(docs, make_documents_df(spark, [(1, ""), (None, "")]))
        ).count()
        == 0
    )
