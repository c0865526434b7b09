"""Score texts by their code length under prediction by partial matching (PPM).

Each byte is predicted from the longest context seen in training. If the byte never followed that
context, the coder emits an escape (method D of Howard, 1993) and backs off to a shorter context,
excluding the symbols seen in the longer one. Shorter contexts count a byte once per distinct
longer context (update exclusion), so the whole trie can be derived from the highest-order counts.

The trie is never collected to the driver. It is partitioned into branches by the last two bytes
of the context, and each shard looks up the code lengths of its distinct n-grams in those branches.
Only the order-0 and order-1 levels, at most 65,536 counts, are sent to every task. A word unigram
model, stored and queried in the same way, provides a baseline.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.llm.arrays import (
    Tally,
    flag_run_starts,
    offsets_to_segment_ids,
    run_offsets,
    lookup_values,
)
from tariffloom.llm.shards import (
    Lookup,
    Shards,
    answers,
    distributed_lookup,
    map_batches,
    build_messages,
)
from tariffloom.llm.texts import (
    ANYWHERE,
    Texts,
    chunks,
    id_and_text_columns,
    uint64_windows,
)
from tariffloom.operators.relational import get_parallelism
from tariffloom.sources.workspace import materialize

SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, n_bytes long"
_COUNTS_SCHEMA = "is_word boolean, key long, count long"

# Texts are lowercased, so A-Z never occur and one of them can serve as the text boundary marker.
BOUNDARY = ord("A")
ALPHABET_SIZE = 256 - 25
_END_OF_TEXT = np.zeros(1, np.int64)

_MAX_COUNTER_KEYS = 2_000_000
_SHARDS_PER_TRIE_COPY = 256
_ROWS_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class LanguageModel:
    """The n-gram and word statistics returned by :func:`train`.

    ``counts`` holds the ``count`` per ``key``: a word hash if ``is_word``, otherwise an n-gram of
    ``order + 1`` bytes. ``pairs[a, b]`` is the number of distinct two-byte contexts that end in
    ``a`` and were followed by ``b``.
    """

    order: int
    counts: DataFrame
    pairs: np.ndarray
    tokens: int
    distinct_tokens: int


def train(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Train a model by counting all byte n-grams and words in the ASCII-lowercased texts."""
    if not 2 <= order <= 5:
        raise ValueError("The order must be from 2 to 5.")

    def count_partition(batches):
        ngram_counter, word_counter = Tally(), Tally()
        for chunk in chunks(batches):
            _update_counts(ngram_counter, word_counter, chunk, order)
            if len(ngram_counter) + len(word_counter) > _MAX_COUNTER_KEYS:
                yield from _count_rows(ngram_counter, word_counter)
                ngram_counter, word_counter = Tally(), Tally()
        yield from _count_rows(ngram_counter, word_counter)

    partial_counts = map_batches(
        docs.select(id_and_text_columns()), count_partition, _COUNTS_SCHEMA
    )
    total_counts = partial_counts.groupBy("is_word", "key").agg(
        F.sum("count").alias("count")
    )
    counts = materialize(total_counts, "language-model")

    n_tokens, vocab_size = (
        counts.where("is_word").agg(F.sum("count"), F.count("*")).first()
    )
    trigrams = (
        counts.where("NOT is_word").selectExpr(f"key & {0xFFFFFF} AS triple").distinct()
    )
    continuation_counts = (
        trigrams.groupBy(F.expr(f"triple & {0xFFFF}")).count().toArrow()
    )
    bigram_counts = np.zeros(1 << 16, np.int16)
    bigram_counts[continuation_counts[0].to_numpy()] = continuation_counts[1].to_numpy()
    return LanguageModel(
        order, counts, bigram_counts.reshape(256, 256), n_tokens or 0, vocab_size
    )


def score(
    docs: DataFrame, model: LanguageModel, shard_bytes: int = 32 << 20
) -> DataFrame:
    """Score each document with the PPM model and the unigram baseline.

    ``score`` is the log10 probability of the text's ``n_bytes`` bytes plus the end-of-text marker.
    Tokens are the words split on ASCII whitespace plus that marker; ``n_known`` of them were seen
    in training, and ``base_score`` is their log10 probability with add-one smoothing. A null or
    empty text consists of the marker only. An untrained model gives a uniform distribution over
    bytes. Long texts are processed in overlapping pieces, which does not affect their scores.
    """
    shards = Shards.of_texts(docs.select(id_and_text_columns()), shard_bytes)
    order, bigram_counts = model.order, model.pairs
    n_buckets = max(shards.count, 4 * get_parallelism(docs.sparkSession))
    log_denominator = math.log10(model.tokens + model.distinct_tokens + 1)
    # A hot branch gets a fixed share of all requests, so scale replicas with shards to limit skew.
    n_replicas = -(-shards.count // _SHARDS_PER_TRIE_COPY)

    def build_requests(shard_id, rows):
        grams, words = Tally(), Tally()
        for chunk in chunks(rows.to_batches()):
            _update_counts(grams, words, chunk, order)
        grams = grams.totals()[0]
        words = words.totals()[0]
        branch_addresses = (shard_id % n_replicas << 16) + (grams >> 8 & 0xFFFF)
        addresses = np.concatenate([branch_addresses, -1 - words % n_buckets])
        return build_messages(addresses, shard_id, keys=np.concatenate([grams, words]))

    def build_lookup(address, keys, counts):
        if address < 0:
            return lambda query_keys: lookup_values(keys, counts, query_keys)
        return TrieBranch(
            order, address & 0xFF, keys, counts, bigram_counts
        ).log_probabilities

    def score_shard(_, rows, responses):
        is_word_response = pc.less(responses["sender"], 0)
        lookup_word_counts = answers(responses.filter(is_word_response))
        lookup_log_probs = answers(responses.filter(pc.invert(is_word_response)))
        chunk_scores = [
            _sums(Texts.of(chunk["text"]), order, lookup_word_counts, lookup_log_probs)
            for chunk in chunks(rows.to_batches(_ROWS_PER_CHUNK))
        ]
        scores = {
            name: np.concatenate([part[name] for part in chunk_scores])
            for name in chunk_scores[0]
        }
        scores["base_score"] -= scores["n_tokens"] * log_denominator
        return {"doc_id": rows["doc_id"]} | scores

    branch_expr = "shiftleft(copy, 16) + (shiftright(key, 8) & 65535)"
    replicas_expr = f"transform(sequence(0L, {n_replicas - 1}L), copy -> {branch_expr})"
    addresses_expr = f"IF(is_word, array(-1 - pmod(key, {n_buckets})), {replicas_expr})"
    lookup_table = model.counts.select(
        F.explode(F.expr(addresses_expr)).alias("address"), "key", "count"
    )
    return shards.map_with(
        distributed_lookup(shards, build_requests, lookup_table, build_lookup),
        score_shard,
        SCORES_SCHEMA,
    )


class TrieBranch:
    """The subtrie of contexts sharing their last two bytes, plus its order-1 and order-0 nodes."""

    def __init__(
        self,
        order: int,
        last_byte: int,
        grams: np.ndarray,
        counts: np.ndarray,
        bigram_counts: np.ndarray,
    ) -> None:
        count_tables = [(grams, counts)]
        for depth in range(order - 1, 1, -1):
            count_tables.append(
                np.unique(
                    _truncate_context(count_tables[-1][0], depth), return_counts=True
                )
            )
        for context, row in (
            (last_byte, bigram_counts[last_byte]),
            (0, np.count_nonzero(bigram_counts, axis=0)),
        ):
            count_tables.append(
                (context << 8 | np.flatnonzero(row), row[row > 0].astype(np.int64))
            )
        level = None
        for depth, (grams, counts) in enumerate(reversed(count_tables)):
            level = _Level(depth, grams, counts, level)
        self._deepest = level

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each n-gram's last byte given its context."""
        log_probs = np.zeros(len(grams))
        pending = np.arange(len(grams))
        n_excluded = excluded_total = np.zeros(len(grams), np.int64)
        level = self._deepest
        while level:
            level_grams = _truncate_context(grams[pending], level.depth)
            counts = lookup_values(level.grams, level.counts, level_grams)
            n_symbols, total, backoff_total = level.context_of(level_grams)
            has_candidates = n_symbols > n_excluded
            numerator = np.where(counts > 0, counts - 0.5, (n_symbols - n_excluded) / 2)
            log_probs[pending[has_candidates]] += np.log10(
                numerator[has_candidates] / (total - excluded_total)[has_candidates]
            )
            escaped = counts == 0
            pending, level = pending[escaped], level.shorter
            n_excluded = n_symbols[escaped]
            excluded_total = backoff_total[escaped]
        log_probs[pending] -= np.log10(ALPHABET_SIZE - n_excluded)
        return log_probs


class _Level:
    """The trie nodes with a ``depth``-byte context, stored as sorted arrays."""

    def __init__(
        self,
        depth: int,
        grams: np.ndarray,
        counts: np.ndarray,
        backoff: "_Level | None",
    ):
        self.depth = depth
        self.grams = grams
        self.counts = counts
        self.shorter = backoff
        backoff_counts = np.zeros_like(counts)
        if backoff:
            backoff_counts = lookup_values(
                backoff.grams, backoff.counts, _truncate_context(grams, backoff.depth)
            )
        context_starts = np.flatnonzero(flag_run_starts(grams >> 8))
        self._contexts = grams[context_starts] >> 8
        node_stats = (np.ones_like(counts), counts, backoff_counts)
        self._sums = [np.add.reduceat(values, context_starts) for values in node_stats]

    def context_of(self, grams: np.ndarray) -> list[np.ndarray]:
        """Return statistics for each n-gram's context.

        These are the number of distinct symbols that follow it, their total count at this level,
        and their total count at the backoff level.
        """
        return [lookup_values(self._contexts, sums, grams >> 8) for sums in self._sums]


def _truncate_context(grams: np.ndarray, depth: int) -> np.ndarray:
    """Keep the predicted (least significant) byte and the ``depth`` context bytes before it."""
    return grams & ((1 << 8 * (depth + 1)) - 1)


def _byte_ngrams(texts: Texts, order: int) -> np.ndarray:
    """Return one n-gram per byte and end-of-text marker, with ``order`` bytes of context.

    Contexts at the start of a text are left-padded with boundary markers.
    """
    terminated = np.insert(texts.data, texts.offsets[1:], BOUNDARY)
    padded = np.concatenate([np.full(7, BOUNDARY, np.uint8), terminated])
    grams = _truncate_context(
        uint64_windows(padded, ">")[: len(terminated)].astype(np.int64), order
    )
    starts = texts.offsets[:-1] + np.arange(len(texts.offsets) - 1)
    lengths = np.diff(texts.offsets)
    padding = int.from_bytes(bytes([BOUNDARY]) * (order + 1), "big")
    for depth in range(order):
        positions = starts[lengths >= depth] + depth
        grams[positions] = _truncate_context(grams[positions], depth) + (
            padding - _truncate_context(padding, depth)
        )
    return grams


def _iter_ngram_batches(
    texts: Texts, order: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, per-row n-gram counts and n-grams for each piece of the texts."""
    for piece in texts.pieces(ANYWHERE, order):
        overlap = piece.cut - piece.start
        counts = np.diff(piece.texts.offsets) + 1
        counts[0] -= overlap
        counts[-1] -= piece.goes_on
        yield piece.rows, counts, _byte_ngrams(piece.texts, order)[overlap:][
            : counts.sum()
        ]


def _update_counts(
    ngram_counter: Tally, word_counter: Tally, chunk: pa.RecordBatch, order: int
) -> None:
    texts = Texts.of(chunk["text"]).lower()
    for _, _, grams in _iter_ngram_batches(texts, order):
        ngram_counter.add(grams)
    for words in texts.hashed_words():
        word_counter.add(words.hashes)
    word_counter.add(_END_OF_TEXT, np.array([len(chunk)]))


def _count_rows(ngram_counter: Tally, word_counter: Tally):
    for is_word, counter in ((False, ngram_counter), (True, word_counter)):
        keys, counts = counter.totals()
        yield {"is_word": np.full(len(keys), is_word), "key": keys, "count": counts}


def _sums(
    texts: Texts, order: int, lookup_word_counts: Lookup, lookup_log_probs: Lookup
):
    texts, lengths = texts.lower(), np.diff(texts.offsets)
    end_marker_counts = lookup_word_counts(_END_OF_TEXT).repeat(len(lengths))
    n_tokens = np.ones_like(lengths)
    n_known = (end_marker_counts > 0).astype(np.int64)
    base_score = np.log10(end_marker_counts + 1)
    score = np.zeros(len(lengths))
    for words in texts.hashed_words():
        counts = lookup_word_counts(words.hashes)
        doc_indices = offsets_to_segment_ids(words.spans.offsets)
        n_tokens += np.diff(words.spans.offsets)
        n_known += np.bincount(doc_indices[counts > 0], minlength=len(lengths))
        base_score += np.bincount(doc_indices, np.log10(counts + 1), len(lengths))

    for rows, counts, grams in _iter_ngram_batches(texts, order):
        # Sort by a packed (n-gram, row index) key so each distinct n-gram is looked up only once.
        packed_keys = np.sort(
            grams * _ROWS_PER_CHUNK + np.repeat(np.arange(len(counts)), counts)
        )
        grams = packed_keys // _ROWS_PER_CHUNK
        run_bounds = run_offsets(flag_run_starts(grams))
        byte_log_probs = np.repeat(
            lookup_log_probs(grams[run_bounds[:-1]]), np.diff(run_bounds)
        )
        score[rows] += np.bincount(
            packed_keys & (_ROWS_PER_CHUNK - 1), byte_log_probs, len(counts)
        )
    return {
        "n_tokens": n_tokens,
        "n_known": n_known,
        "base_score": base_score,
        "score": score,
        "n_bytes": lengths,
    }
