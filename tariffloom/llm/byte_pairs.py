"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its
own bytes (Berglund and van der Merwe, 2023). Each prefix of a piece therefore has exactly one valid
last token: the suffix that can follow the last token of the preceding bytes. Appending a byte adds
a row to the table of these tokens without changing earlier rows, and the encoding is recovered by
backtracking through the table.
"""

import base64
import re
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tariffloom.llm.arrays import lengths_to_offsets
from tariffloom.llm.shards import map_batches
from tariffloom.llm.texts import Spans, Texts, chunks, id_and_text_columns
from tariffloom.llm.word_cache import WordCache, coalesce_small_splits

ENCODINGS_SCHEMA = "doc_id long, ids array<int>"

# GPT-2 pre-tokenization pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible first bytes of a UTF-8 encoded Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\xc2\xe1\xe2\xe3"
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(_WHITESPACE_LEAD_BYTES))
_LEADING_SPACE = re.compile(b" [^%s]" % _WHITESPACE_LEAD_BYTES)
_NO_MERGE_RANK = float("inf")
_PAIR_CACHE_SIZE = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks, which are also the token ids, from a file of ``base64 rank`` lines."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte.")
    return ranks


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each document's full text, without a shuffle.

    Null or empty text yields no ids. Special tokens are not recognised and encode as plain text.
    """
    return encode_in_parts(docs, ranks).select(
        "doc_id", F.flatten("parts").alias("ids")
    )


def encode_in_parts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Like :func:`encode`, but split the ids into ``parts`` of a few megabytes of whole words.

    This lets expressions that allocate an object per id process a long text one part at a time.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode_batches(batches):
        cache = WordCache(_WordEncoder(broadcast_ranks.value))

        def encode_part(texts):
            return cache.encode(texts, _split_on_leading_spaces(texts))

        for chunk in chunks(batches):
            parts = Texts.of(chunk["text"]).map_pieces(_LEADING_SPACE, encode_part)
            yield {"doc_id": chunk["doc_id"], "parts": parts}

    return map_batches(
        coalesce_small_splits(docs),
        encode_batches,
        "doc_id long, parts array<array<int>>",
    )


def apply_edits(edits: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return ``doc_id`` and the ``ids`` that :func:`encode` would produce for each edited text.

    Each row holds the original text's ``ids`` and the ``text`` that replaces the code points in
    ``[start, end)``. Only the affected words are re-encoded. A null ``start`` appends, an ``end``
    that is null or before ``start`` inserts, and out-of-range offsets are clamped to the text.
    Null ids and null text are treated as empty.
    """
    broadcast_ranks = edits.sparkSession.sparkContext.broadcast(ranks)

    def edit_batches(batches):
        encoder = _IncrementalEncoder(broadcast_ranks.value)
        for batch in batches:
            changes = zip(
                *(batch[name].to_pylist() for name in ("start", "end", "text"))
            )
            edited = [
                encoder.edit(ids.as_py(), *edit)
                for ids, edit in zip(batch["ids"], changes)
            ]
            yield {"doc_id": batch["doc_id"], "ids": edited}

    offsets = (F.col(name).cast("long") for name in ("start", "end"))
    ids = F.expr("CAST(coalesce(ids, array()) AS array<int>) AS ids")
    return map_batches(
        edits.select(*id_and_text_columns(), ids, *offsets),
        edit_batches,
        ENCODINGS_SCHEMA,
    )


def decode(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """Decode an array of token ids to bytes. Null yields null; an unknown id raises an error."""
    hex_by_id = {rank: token.hex() for token, rank in ranks.items()}
    if hex_by_id.keys() != set(range(len(hex_by_id))):
        raise ValueError("Ranks must run from zero without gaps.")
    lookup = F.split(
        F.lit(",".join(hex_by_id[rank] for rank in sorted(hex_by_id))), ","
    )
    unknown_id = F.raise_error("There is no token with this id.")
    hex_tokens = F.transform(
        ids, lambda token_id: F.coalesce(F.get(lookup, token_id), unknown_id)
    )
    return F.unhex(F.array_join(hex_tokens, ""))


class Vocabulary:
    """A BPE vocabulary with cached lookups of suffix tokens and valid token pairs."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.stems = {token[:end] for token in ranks for end in range(len(token) + 1)}
        self._endings: dict[bytes, list[bytes]] = {}
        self._histories: dict[bytes, list[tuple[float, bytes, bytes]]] = {}
        self._pairs: dict[tuple[bytes, bytes], bool] = {}

    def endings(self, stem: bytes) -> list[bytes]:
        """Return the suffixes of ``stem`` that are tokens reachable by merging, longest first."""
        if stem not in self._endings:
            tokens = (
                stem[start:] for start in range(len(stem)) if stem[start:] in self.ranks
            )
            self._endings[stem] = [
                tok for tok in tokens if self._history(tok)[-1][1] == tok
            ]
        return self._endings[stem]

    def can_follow(self, left: bytes, right: bytes) -> bool:
        """Return whether ``left + right`` encodes to these two tokens, or ``left`` is empty."""
        is_valid = self._pairs.get((left, right))
        if is_valid is None:
            if len(self._pairs) >= _PAIR_CACHE_SIZE:
                self._pairs.clear()
            is_valid = self._pairs[left, right] = not left or self._stay_apart(
                left, right
            )
        return is_valid

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Replay both tokens' merges and check that no merge across their boundary comes first."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_rank, _, left_edge), (right_rank, right_edge, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self.ranks.get(left_edge + right_edge, _NO_MERGE_RANK)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, right_edge, _ = next(right_steps)
            elif left_rank < _NO_MERGE_RANK:
                left_rank, _, left_edge = next(left_steps)
            else:
                return True

    def _history(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Return (next merge rank, first part, last part) for each merge step of a token."""
        if token not in self._histories:
            parts = [bytes([byte]) for byte in token]
            steps = []
            while True:
                merges = [
                    self.ranks.get(a + b, _NO_MERGE_RANK)
                    for a, b in zip(parts, parts[1:])
                ]
                rank = min(merges, default=_NO_MERGE_RANK)
                steps.append((rank, parts[0], parts[-1]))
                if rank == _NO_MERGE_RANK:
                    break
                index = merges.index(rank)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._histories[token] = steps
        return self._histories[token]


class PrefixTable:
    """A dynamic programming table holding the last token of each prefix of a piece of text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._text = b""
        # One row per prefix: (last token, longest suffix that is a prefix of some token).
        self._rows = [(b"", b"")]

    def append(self, suffix: bytes) -> "PrefixTable":
        """Append bytes to the piece. Existing rows are unchanged, but earlier ids may change."""
        self._text += suffix
        self._fill(range(len(self._rows), len(self._text) + 1))
        return self

    def rewrite(self, text: bytes) -> "PrefixTable":
        """Replace the piece with ``text``, reusing the rows of their common prefix."""
        prefix_len = 0
        for old, new in zip(self._text, text):
            if old != new:
                break
            prefix_len += 1
        self._text = text[:prefix_len]
        del self._rows[prefix_len + 1 :]
        return self.append(text[prefix_len:])

    def replace(self, start: int, end: int, replacement: bytes) -> "PrefixTable":
        """Replace a byte range, recomputing rows only until they converge with the old ones."""
        suffix = self._text[end:]
        old_rows = self._rows[end + 1 :]
        self.rewrite(self._text[:start] + replacement)
        self._text += suffix
        consecutive_matches = 0
        for num_recomputed, old_row in enumerate(old_rows, 1):
            self._fill([len(self._rows)])
            consecutive_matches = (
                consecutive_matches + 1 if self._rows[-1] == old_row else 0
            )
            if consecutive_matches >= self._vocabulary.longest:
                self._rows += old_rows[num_recomputed:]
                break
        return self

    def ids(self) -> list[int]:
        """Return the token ids. A piece in the vocabulary is one token, regardless of merges."""
        ranks = self._vocabulary.ranks
        end = len(self._text)
        reversed_ids = []
        if self._text in ranks:
            return [ranks[self._text]]
        while end:
            token = self._rows[end][0]
            reversed_ids.append(ranks[token])
            end -= len(token)
        return reversed_ids[::-1]

    def _fill(self, ends: Iterable[int]) -> None:
        vocabulary = self._vocabulary
        text = self._text
        rows = self._rows
        stems, stem = vocabulary.stems, rows[-1][1]
        for end in ends:
            stem += text[end - 1 : end]
            while stem not in stems:
                stem = stem[1:]
            for token in vocabulary.endings(stem):
                if vocabulary.can_follow(rows[end - len(token)][0], token):
                    rows.append((token, stem))
                    break


class _WordEncoder:
    """Pre-tokenizes words and encodes their pieces with a shared prefix table.

    The pattern runs in the ``tokenizers`` library, whose letter and digit classes match those of
    ``tiktoken``. The ``regex`` module uses a newer Unicode version and would split differently.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._table = PrefixTable(Vocabulary(ranks))
        self._splitter = Split(Regex(SPLIT_PATTERN), "isolated")

    def __call__(self, words: list[str]) -> pa.ListArray:
        word_pieces = list(map(self._pieces, words))
        # Sort so that each piece reuses the rows of the prefix it shares with the previous one.
        unique_pieces = sorted({piece for pieces in word_pieces for piece in pieces})
        ids = {
            piece: self._table.rewrite(piece.encode()).ids() for piece in unique_pieces
        }
        encodings = [
            [token for piece in pieces for token in ids[piece]]
            for pieces in word_pieces
        ]
        return pa.array(encodings, pa.list_(pa.int32()))

    def _pieces(self, word: str) -> list[str]:
        """Split a word into pieces.

        Most words are letters with at most one trailing punctuation mark, and skip the regex.
        """
        stripped = word.removeprefix(" ")
        if stripped.isalpha():
            return [word]
        if stripped[:-1].isalpha() and stripped[-1] in ".,;:!?":
            return [word[:-1], word[-1]]
        return [piece for piece, _ in self._splitter.pre_tokenize_str(word)]


class _IncrementalEncoder:
    """Re-encodes the span around an edit and splices the result into the existing ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._encoder = _WordEncoder(ranks)
        self._spellings = {rank: token for token, rank in ranks.items()}

    def edit(
        self, ids: list[int], start: int | None, end: int | None, new_text: str
    ) -> np.ndarray:
        tokens = [self._spellings[token_id] for token_id in ids]
        data = b"".join(tokens)
        text = data.decode()
        start = len(text) if start is None else max(start, 0)
        start, end = (
            len(text[:offset].encode()) for offset in (start, max(start, end or 0))
        )

        # A word boundary stays valid if the edit touches neither its space nor the next byte.
        boundaries = _split_on_leading_spaces(Texts.of(pa.array([data]))).starts[1:]
        left = boundaries[boundaries + 2 <= start].max(initial=0)
        right = boundaries[boundaries >= end].min(initial=len(data))
        edited_span = data[left:start].decode() + new_text + data[end:right].decode()
        lo, hi = np.searchsorted(
            lengths_to_offsets(list(map(len, tokens))), [left, right]
        )
        spliced = ids[:lo] + self._encoder([edited_span])[0].as_py() + ids[hi:]
        return np.array(spliced, np.int32)


def _split_on_leading_spaces(texts: Texts) -> Spans:
    """Split before each word's leading space, where ``SPLIT_PATTERN`` is guaranteed to split."""
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[:-2] = (texts.data[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[
        texts.data[1:]
    ]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(
        boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, texts.offsets)
    )
