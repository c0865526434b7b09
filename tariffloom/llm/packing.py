"""Split documents into token pieces and pack them into training sequences with best-two-fit.

Best-two-fit is the bin-packing heuristic of Friesen and Langston (1991). A sequence is filled with
the longest pieces that fit. Its shortest piece is then swapped for two unpacked pieces if they
leave less unused capacity.
"""

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tariffloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tariffloom.llm.shards import Shards, map_batches
from tariffloom.llm.texts import AT_BLANKS, Spans, Texts, chunks, to_list_array
from tariffloom.llm.word_cache import WordCache, coalesce_small_splits
from tariffloom.operators.relational import prevent_broadcast
from tariffloom.sources.workspace import materialize

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_IS_LOWERCASE = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
# The UTF-8 lead bytes of the combining accents, U+0300 to U+036F.
_IS_ACCENT_LEAD_BYTE = np.isin(np.arange(256), [0xCC, 0xCD])


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of ``capacity`` tokens.

    The last piece may be shorter. ``ids`` holds a piece's tokens as little-endian 32-bit integers,
    and ``start`` is its token offset in the document. A null or empty text yields one piece with
    only the end id. A long text is encoded a few megabytes at a time, split on word boundaries.

    ``tokenizer_path`` is a ``tokenizers`` library file. The tokenizer must drop whitespace and end
    a token before punctuation, because it encodes each distinct word once rather than whole texts.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    if (
        _ids(tokenizer, ["a,  b.\n"]).values
        != _ids(tokenizer, ["a", ",", "b", "."]).values
    ):
        raise ValueError(f"{tokenizer_path} does not encode texts word by word.")
    is_uncased = (
        tokenizer.normalizer is not None
        and tokenizer.normalizer.normalize_str("A") == "a"
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def tokenize_batches(batches):
        cache = WordCache(partial(_ids, Tokenizer.from_str(tokenizer_broadcast.value)))

        def encode(texts):
            return cache.encode(*_normalize_words_for_cache(texts, is_uncased))

        for chunk in chunks(batches):
            encoded = Texts.of(chunk["text"]).map_pieces(AT_BLANKS, encode)
            doc_offsets = encoded.values.offsets.take(encoded.offsets).to_numpy()
            ids = np.insert(
                encoded.values.values.to_numpy(), doc_offsets[1:], end_id
            ).astype("<u4")
            token_counts = np.diff(doc_offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            )
            yield {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": Texts(
                    ids.view(np.uint8), 4 * lengths_to_offsets(lengths)
                ).to_arrow(),
            }

    return map_batches(coalesce_small_splits(docs), tokenize_batches, PIECES_SCHEMA)


def pack(pieces: DataFrame, capacity: int, pool_size: int = 20_000) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows with ``doc_id, piece, length``.

    Pieces are hash-partitioned into pools of about ``pool_size``, which are packed independently.
    Each pool has the corpus's length distribution, so this wastes about half a sequence per pool.
    Ties are broken by id. Other columns are preserved; existing assignments are overwritten.
    """
    keys = ("length", "doc_id", "piece")
    unassigned = pieces.drop("sequence_id", "offset")
    # Materialize so the row ids are stable across retries. Only ids and keys are sent to the pools.
    row_id = F.monotonically_increasing_id().alias("number")
    materialized = materialize(
        unassigned.select(row_id, *keys, F.struct("*").alias("row")), "pieces"
    )
    shards = Shards.holding(materialized.drop("row"), keys, F.lit(1), pool_size)
    num_pools = shards.count

    def pack_pool(pool_id, rows):
        lengths = rows["length"].to_pylist()
        if not all(length and 0 < length <= capacity for length in lengths):
            raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
        sequences = list(best_two_fit(lengths, capacity))
        packed_lengths = np.concatenate(sequences)
        sequence_offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
        sequence_ids = offsets_to_segment_ids(sequence_offsets)
        token_offsets = lengths_to_offsets(packed_lengths)
        order = np.argsort(packed_lengths, kind="stable")
        return {
            "number": rows["number"],
            "sequence_id": sequence_ids[order] * num_pools + pool_id,
            "offset": (
                token_offsets[:-1] - token_offsets[sequence_offsets[sequence_ids]]
            )[order],
        }

    assignments = shards.map(pack_pool, "number long, sequence_id long, offset long")
    return materialized.join(prevent_broadcast(assignments), "number").select(
        "row.*", "sequence_id", "offset"
    )


def best_two_fit(lengths: list[int], capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths of each packed sequence."""
    remaining = _RemainingLengths(lengths)
    while remaining.sizes:
        packed, free_space = [], capacity
        while size := remaining.largest_within(free_space):
            packed.append(remaining.take(size))
            free_space -= size
        if free_space and len(packed) > 1:
            pair = remaining.tightest_pair(free_space + packed[-1])
            if sum(pair) > packed[-1]:
                remaining.give_back(packed.pop())
                packed += [remaining.take(size) for size in pair]
        yield packed


class _RemainingLengths:
    """A sorted multiset of the lengths of the unpacked pieces."""

    def __init__(self, lengths: list[int]) -> None:
        self._counts = Counter(lengths)
        self.sizes = sorted(self._counts)

    def largest_within(self, free_space: int) -> int:
        num_fitting = bisect_right(self.sizes, free_space)
        return self.sizes[num_fitting - 1] if num_fitting else 0

    def tightest_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the best-fitting pair. Ties favor the most even, saving short pieces for later."""
        sizes = np.array(self.sizes[: bisect_right(self.sizes, free_space)], np.int64)
        shorter = np.flatnonzero(2 * sizes <= free_space)[::-1]
        longer = np.searchsorted(sizes, free_space - sizes[shorter], side="right") - 1
        if (
            len(shorter)
            and shorter[0] == longer[0]
            and self._counts[sizes[shorter[0]]] == 1
        ):
            shorter, longer = shorter[1:], longer[1:]
        if not len(shorter):
            return ()
        best = np.argmax(sizes[shorter] + sizes[longer])
        return int(sizes[longer[best]]), int(sizes[shorter[best]])

    def take(self, size: int) -> int:
        self._counts[size] -= 1
        if not self._counts[size]:
            del self.sizes[bisect_right(self.sizes, size) - 1]
        return size

    def give_back(self, size: int) -> None:
        if not self._counts[size]:
            insort(self.sizes, size)
        self._counts[size] += 1


def _ids(tokenizer: Tokenizer, words: list[str], step: int = 128) -> pa.ListArray:
    """Return each word's token ids. Avoids the batch API, which starts a thread pool per task."""
    ids, lengths = [], []
    for start in range(0, len(words), step):
        batch = words[start : start + step]
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoded.ids
        lengths.append(
            np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
        )
    return to_list_array(
        lengths_to_offsets(np.concatenate(lengths)), np.array(ids, np.int32)
    )


def _normalize_words_for_cache(texts: Texts, is_uncased: bool) -> tuple[Texts, Spans]:
    """Split off punctuation and, if uncased, lowercase initials to reduce distinct cache keys.

    An uppercase initial is preserved before a combining accent, since some accents compose only
    with the lowercase letter, and the tokenizer composes before it lowercases.
    """
    words = texts.words()
    if is_uncased:
        data = texts.data.copy()
        initials = words.starts[
            ~_IS_ACCENT_LEAD_BYTE[data.take(words.starts + 1, mode="clip")]
        ]
        data[initials] = texts.lower().data[initials]
        texts = Texts(data, texts.offsets)
    punctuation = np.flatnonzero(_IS_PUNCTUATION[texts.data])
    split_points = punctuation[
        _IS_LOWERCASE[texts.data[punctuation - 1]]
        & ~np.isin(punctuation, texts.offsets, kind="table")
    ]
    starts, ends = (
        np.insert(bounds, np.searchsorted(bounds, split_points), split_points)
        for bounds in words[:2]
    )
    return texts, Spans(starts, ends, np.searchsorted(starts, texts.offsets))
