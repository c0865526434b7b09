"""Vectorized text operations on a batch stored as one contiguous array of UTF-8 bytes.

Intermediate arrays take dozens of times the memory of their input, so a batch is processed in
*pieces* of bounded size. A long text may span many pieces, and pieces overlap where windows that
cross a boundary must be preserved. Results never depend on the piece size.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffloom.llm.arrays import (
    GOLDEN_GAMMA,
    flag_run_starts,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    window_hashes,
)

CHUNK_BYTES = 1 << 20
PIECE_BYTES = 2 << 20

# Boundary patterns: a piece may end just before a matching byte.
ANYWHERE, AT_BLANKS, AT_LINE_ENDS = map(re.compile, (rb"(?s).", rb"\s", rb"\n"))


def id_and_text_columns() -> list[Column]:
    """Return the ``doc_id`` and ``text`` input columns, with null text as an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")]


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``chunk_bytes`` of ``text``."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        chunk_offsets = run_offsets(flag_run_starts(starts // chunk_bytes))
        for start, end in zip(chunk_offsets[:-1], chunk_offsets[1:]):
            yield batch.slice(start, end - start)


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the zero-padded 8-byte window at each position, including the end, as a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Spans(NamedTuple):
    """Sorted, non-overlapping ranges. The spans of text ``i`` start at index ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def covering(
        cls, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
    ) -> "Spans":
        """Merge overlapping or adjacent ranges, except across the text boundaries in ``bounds``."""
        starts, order = np.sort(starts), np.argsort(starts)
        max_ends = np.maximum.accumulate(ends[order])
        is_start = flag_run_starts(np.searchsorted(bounds, starts, side="right"))
        is_start[1:] |= starts[1:] > max_ends[:-1]
        starts = starts[is_start]
        return cls(
            starts,
            max_ends[run_offsets(is_start)[1:] - 1],
            np.searchsorted(starts, bounds),
        )

    def mask(self, size: int) -> np.ndarray:
        """Return a boolean mask of length ``size`` that is true inside the spans."""
        edges = np.column_stack([self.starts, self.ends]).ravel()
        lengths = np.diff(edges, prepend=0, append=size)
        return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)

    def totals(self) -> np.ndarray:
        """Return the total span length for each text."""
        return np.diff(lengths_to_offsets(self.ends - self.starts)[self.offsets])

    def to_arrow(self, bounds: np.ndarray) -> pa.ListArray:
        """Return each text's (start, end) pairs, relative to the start of that text."""
        base = bounds[offsets_to_segment_ids(self.offsets)]
        pairs = pa.StructArray.from_arrays(
            [self.starts - base, self.ends - base], ["start", "end"]
        )
        return to_list_array(self.offsets, pairs)


class Texts(NamedTuple):
    """Concatenated byte strings: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return a zero-copy Arrow view of the texts."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters only."""
        is_upper = (self.data - ord("A")) < 26
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.offsets)

    def is_blank(self) -> np.ndarray:
        """Flag the bytes that separate words: the space, and tab to carriage return."""
        return (self.data == ord(" ")) | ((self.data - ord("\t")) < 5)

    def runs(self, byte_classes: np.ndarray) -> Spans:
        """Find runs of bytes with the same nonzero class within each text."""
        is_start = np.append(flag_run_starts(byte_classes), True)
        is_start[self.offsets] = True
        edges = np.flatnonzero(is_start)
        nonzero_runs = np.flatnonzero(byte_classes[edges[:-1]])
        starts = edges[nonzero_runs]
        return Spans(
            starts, edges[nonzero_runs + 1], np.searchsorted(starts, self.offsets)
        )

    def words(self) -> Spans:
        """Return the spans of whitespace-delimited words."""
        return self.runs(~self.is_blank())

    def pieces(self, boundary: re.Pattern, overlap: int = 0) -> Iterator["Piece"]:
        """Split before ``boundary`` matches. A continued text repeats ``overlap`` bytes."""
        row, prev_end, match = 0, 0, True
        while match:
            match = boundary.search(self.data, prev_end + PIECE_BYTES)
            start = max(prev_end - overlap, self.offsets[row])
            end = match.start() if match else len(self.data)
            stop_row = np.searchsorted(self.offsets[:-1], end, side="right")
            bounds = self.offsets[row : stop_row + 1].clip(start, end)
            fragments = Texts(self.data[start:end], bounds - start)
            yield Piece(fragments, slice(row, stop_row), start, prev_end, bool(match))
            row, prev_end = stop_row - 1, end

    def map_pieces(
        self, boundary: re.Pattern, func: Callable[["Texts"], pa.Array]
    ) -> pa.ListArray:
        """Apply ``func`` to each piece and group the results by text, preserving order."""
        pieces = list(self.pieces(boundary))
        rows = np.concatenate([np.r_[piece.rows] for piece in pieces])
        values = pa.concat_arrays([func(piece.texts) for piece in pieces])
        return to_list_array(run_offsets(flag_run_starts(rows)), values)

    def hashed_words(
        self, overlap: int = 0, tokenize: Callable[["Texts"], Spans] = words
    ) -> Iterator["HashedWords"]:
        """Yield each piece's hashed words, prefixed with the preceding ``overlap`` words."""
        starts = ends = np.empty(0, np.int64)
        hashes, first_index = np.empty(0, np.uint64), 0
        for piece in self.pieces(AT_BLANKS):
            words = tokenize(piece.texts)
            num_dropped = max(len(hashes) - overlap, 0)
            first_index = first_index + num_dropped
            num_repeated = len(hashes) - num_dropped
            starts = np.concatenate([starts[num_dropped:], piece.start + words.starts])
            ends = np.concatenate([ends[num_dropped:], piece.start + words.ends])
            hashes = np.concatenate([hashes[num_dropped:], piece.texts.hashes(words)])
            spans = Spans(starts, ends, np.searchsorted(starts, self.offsets))
            yield HashedWords(spans, hashes, first_index, num_repeated)

    def pick(self, spans: Spans) -> "Texts":
        """Extract each span as a separate text."""
        return Texts(
            self.data[spans.mask(len(self.data))],
            lengths_to_offsets(spans.ends - spans.starts),
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Extract the given byte ranges, which may overlap, as an Arrow array."""
        data = self.data.tobytes()
        return pa.array(
            [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
        )

    def without(self, spans: Spans) -> "Texts":
        """Return the texts with the spans removed."""
        lengths = np.diff(self.offsets) - spans.totals()
        return Texts(
            self.data[~spans.mask(len(self.data))], lengths_to_offsets(lengths)
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents."""
        windows = uint64_windows(self.data)
        lengths = spans.ends - spans.starts
        tail_lengths = lengths & 7
        sentinel_bit = (1 << 8 * tail_lengths).view(np.uint64)
        hashes = windows[spans.ends - tail_lengths] & (sentinel_bit - 1) | sentinel_bit

        long_spans = np.flatnonzero(lengths >= 8)
        block_counts = lengths[long_spans] >> 3
        block_indices = concat_ranges(np.zeros_like(block_counts), block_counts)
        blocks = windows[
            np.repeat(spans.starts[long_spans], block_counts) + 8 * block_indices
        ]
        blocks += (block_indices + 1).view(np.uint64) * GOLDEN_GAMMA
        hashes[long_spans] += np.add.reduceat(
            mix64(blocks), lengths_to_offsets(block_counts)[:-1]
        )
        return mix64(hashes)


class Piece(NamedTuple):
    """A slice of a batch that begins at byte ``start`` and holds text fragments of ``rows``.

    ``cut`` is the byte offset where the previous piece ended, within the first of these texts.
    ``goes_on`` is true if another piece follows, in which case the last text continues there.
    """

    texts: Texts
    rows: slice
    start: int
    cut: int
    goes_on: bool


class HashedWords(NamedTuple):
    """A batch's consecutive words from index ``first``; ``repeated`` were already yielded."""

    spans: Spans
    hashes: np.ndarray
    first: int
    repeated: int


def ngrams(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of every n-gram of ``width`` items within a single text."""
    positions = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    return positions, window_hashes(hashes, width)[positions]
