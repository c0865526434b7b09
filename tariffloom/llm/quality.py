"""Score document quality by similarity to trusted text relative to the raw corpus.

Trusted text and the raw corpus are each modelled as a multinomial over hashed token unigrams and
bigrams, as in Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
A document's score is its mean log-likelihood ratio per feature, and a fixed threshold replaces
resampling. Two heuristic filters, on length and repetition, are applied first.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffloom.llm.arrays import (
    GOLDEN_GAMMA,
    count_per_segment,
    lengths_to_offsets,
    offsets_to_segment_ids,
    lookup_values,
)
from tariffloom.llm.shards import Columns, map_batches
from tariffloom.llm.texts import (
    ANYWHERE,
    AT_LINE_ENDS,
    Texts,
    chunks,
    id_and_text_columns,
    ngrams,
)

VERDICTS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, log_ratio double
"""

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# A token is a run of letters and digits (1) or of punctuation (2). Whitespace (0) is a delimiter.
_TOKEN_KINDS = np.ones(256, np.uint8)
_TOKEN_KINDS[list(string.punctuation.encode())] = 2
_TOKEN_KINDS[list(string.whitespace.encode())] = 0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Text similar to the trusted text scores above zero and text with only unseen features scores
    zero. ``min_log_ratio`` leaves a margin below zero for noise.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.5


@dataclass(frozen=True)
class Multinomials:
    """Hashed feature counts for the trusted documents and for the whole corpus."""

    trusted: np.ndarray
    raw: np.ndarray

    def log_ratios(self) -> np.ndarray:
        """Return ln(P(feature | trusted) / P(feature | raw)) for each feature.

        Both distributions use the same uniform prior, equivalent to one trusted count per bucket.
        The occurrence being scored is left out of the raw count to avoid penalizing rare words.
        """
        expected_counts = np.maximum(self.raw - 1, 0) * (
            self.trusted.sum() / max(self.raw.sum(), 1)
        )
        return np.log((self.trusted + 1) / (expected_counts + 1))


def fit(
    docs: DataFrame,
    trusted_docs: DataFrame,
    n_buckets: int = 1 << 16,
    max_trusted: int = 500_000,
) -> Multinomials:
    """Count hashed features in all ``docs`` and in those whose ``doc_id`` is in ``trusted_docs``.

    At most ``max_trusted`` trusted ids are used, sampled by hash. This limit and ``n_buckets``
    bound the size of the broadcasts. Without trusted documents, every score is zero.
    """
    trusted_ids = trusted_docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    sampled_ids = (
        trusted_ids.orderBy(F.xxhash64("doc_id"))
        .limit(max_trusted)
        .toArrow()["doc_id"]
        .to_numpy()
    )
    broadcast_ids = docs.sparkSession.sparkContext.broadcast(np.sort(sampled_ids))

    def count_partition(batches):
        raw_counts, trusted_counts = np.zeros((2, n_buckets), np.int64)
        for chunk in chunks(batches):
            is_trusted = _isin_sorted(chunk["doc_id"], broadcast_ids.value)
            for doc_indices, buckets in _iter_hashed_features(
                Texts.of(chunk["text"]), n_buckets
            ):
                raw_counts += np.bincount(buckets, minlength=n_buckets)
                trusted_counts += np.bincount(
                    buckets[is_trusted[doc_indices]], minlength=n_buckets
                )
        used_buckets = np.flatnonzero(raw_counts)
        yield {
            "bucket": used_buckets,
            "trusted": trusted_counts[used_buckets],
            "raw": raw_counts[used_buckets],
        }

    partial_counts = map_batches(
        docs.select(id_and_text_columns()),
        count_partition,
        "bucket int, trusted long, raw long",
    )
    total_counts = partial_counts.groupBy("bucket").sum("trusted", "raw").toArrow()
    counts = np.zeros((2, n_buckets), np.int64)
    counts[:, total_counts[0].to_numpy()] = (
        total_counts[1].to_numpy(),
        total_counts[2].to_numpy(),
    )
    return Multinomials(*counts)


def evaluate_quality(
    docs: DataFrame, model: Multinomials, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row as a ``document`` struct with its metrics, ``log_ratio`` and filter flags.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by word trigrams that occur more than once in the text.
    A null or empty text has all-zero metrics and fails the length check. Long texts are processed
    in pieces, retaining only their line and trigram hashes. No shuffle is required.
    """
    rows = docs.select(*id_and_text_columns(), F.struct("*").alias("document"))
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.log_ratios())

    def evaluate_partition(batches):
        for chunk in chunks(batches):
            texts = Texts.of(chunk["text"])
            metrics = _compute_metrics(texts)
            n_words = metrics["n_words"]
            n_repeated = metrics["n_repeat_words"]
            base_failed = (n_words < rules.min_words) | (
                100 * n_repeated > rules.max_repeat_percent * n_words
            )
            n_features, log_ratio = np.zeros((2, len(chunk)))
            for doc_indices, buckets in _iter_hashed_features(
                texts, len(broadcast_weights.value)
            ):
                n_features += np.bincount(doc_indices, minlength=len(chunk))
                log_ratio += np.bincount(
                    doc_indices, broadcast_weights.value[buckets], len(chunk)
                )
            log_ratio /= np.maximum(n_features, 1)
            passed = ~base_failed & (log_ratio >= rules.min_log_ratio)
            filter_results = {
                "base_failed": base_failed,
                "kept": passed,
                "log_ratio": log_ratio,
            }
            yield {"document": chunk["document"]} | metrics | filter_results

    schema = StructType([rows.schema["document"], *StructType.fromDDL(VERDICTS_SCHEMA)])
    return map_batches(rows, evaluate_partition, schema)


def _isin_sorted(ids: pa.Array, sorted_ids: np.ndarray) -> np.ndarray:
    values = ids.fill_null(0).to_numpy()
    is_member = np.searchsorted(sorted_ids, values) < np.searchsorted(
        sorted_ids, values, side="right"
    )
    return is_member & ids.is_valid().to_numpy(zero_copy_only=False)


def _iter_hashed_features(
    texts: Texts, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document indices and hash buckets of each piece's token unigrams and bigrams."""
    for tokens in texts.hashed_words(
        1, lambda piece: piece.runs(_TOKEN_KINDS[piece.data])
    ):
        doc_indices = offsets_to_segment_ids(tokens.spans.offsets)
        after_overlap = slice(tokens.repeated, None)
        positions, bigram_hashes = ngrams(tokens.hashes, tokens.spans.offsets, 2)
        hashes = np.concatenate([tokens.hashes[after_overlap], bigram_hashes])
        yield np.concatenate([doc_indices[after_overlap], doc_indices[positions]]), (
            hashes % n_buckets
        ).view(np.int64)


def _compute_metrics(texts: Texts) -> Columns:
    n_skipped_bytes, n_symbols = np.zeros((2, len(texts.offsets) - 1), np.int64)
    for piece in texts.pieces(ANYWHERE):
        data, offsets = piece.texts
        is_continuation_byte = (data & 0xC0) == 0x80
        n_skipped_bytes[piece.rows] += count_per_segment(
            piece.texts.is_blank() | is_continuation_byte, offsets
        )
        n_symbols[piece.rows] += count_per_segment(_IS_SYMBOL[data], offsets)
    n_words, n_repeated = _count_repeated_words(texts)
    return {
        "n_words": n_words,
        "word_chars": np.diff(texts.offsets) - n_skipped_bytes,
        "n_symbols": n_symbols,
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeated,
    }


def _salt_hashes_by_doc(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with the document index so they only match within the same document."""
    return hashes + doc_indices.view(np.uint64) * GOLDEN_GAMMA


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    doc_indices, hashes = [], []
    for piece in texts.pieces(AT_LINE_ENDS):
        lines = piece.texts.runs(piece.texts.data != ord("\n"))
        has_word = ~np.logical_and.reduceat(piece.texts.is_blank(), lines.starts)
        doc_indices.append(
            piece.rows.start + offsets_to_segment_ids(lines.offsets)[has_word]
        )
        hashes.append(
            _salt_hashes_by_doc(piece.texts.hashes(lines)[has_word], doc_indices[-1])
        )
    _, first_indices = np.unique(np.concatenate(hashes), return_index=True)
    return np.bincount(
        np.delete(np.concatenate(doc_indices), first_indices),
        minlength=len(texts.offsets) - 1,
    )


def _count_repeated_words(
    texts: Texts, ngram_size: int = 3
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and the number of words covered by its repeated n-grams."""
    n_words = np.zeros(len(texts.offsets) - 1, np.int64)
    ngram_batches = []
    for words in texts.hashed_words(ngram_size - 1):
        doc_indices = offsets_to_segment_ids(words.spans.offsets)
        positions, hashes = ngrams(words.hashes, words.spans.offsets, ngram_size)
        ngram_batches.append(
            (
                np.int32(words.first + positions),
                _salt_hashes_by_doc(hashes, doc_indices[positions]),
            )
        )
        n_words += np.bincount(doc_indices[words.repeated :], minlength=len(n_words))

    sorted_hashes = np.concatenate([hashes for _, hashes in ngram_batches])
    sorted_hashes.sort()
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    is_covered = np.zeros(n_words.sum(), bool)
    for positions, hashes in ngram_batches:
        is_repeated = (
            lookup_values(duplicates, np.ones(len(duplicates), bool), hashes) > 0
        )
        is_covered[positions[is_repeated, None] + np.arange(ngram_size)] = True
    return n_words, count_per_segment(is_covered, lengths_to_offsets(n_words))
