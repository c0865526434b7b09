"""Exact substring deduplication: remove long byte strings that occur more than once in the corpus.

A suffix array of the whole corpus does not fit on one machine, and merging all pairs of shards is
quadratic, so the index is partitioned by content:

1. Winnowing splits each text into overlapping excerpts whose windows share an anchor. Identical
   windows have the same anchor, so excerpts with a globally unique anchor are not shuffled.
2. The remaining excerpts are shuffled to index shards by anchor. Each shard finds duplicate windows
   with a suffix array and an LCP array. Matching is byte-exact; hashes only select the partition.
3. Hot anchors are salted across several index shards. Each shard emits its distinct windows in
   suffix order, and these sorted runs are merged by binary search, one slice per task.
4. The duplicate ranges are routed back to their source shards and removed from the texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffloom.llm.arrays import (
    flag_run_starts,
    mix64,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from tariffloom.llm.shards import (
    Columns,
    Shards,
    answers,
    flatten_messages,
    build_messages,
    count_repeated_keys,
    stream_groups,
    build_count_messages,
)
from tariffloom.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from tariffloom.llm.texts import (
    ANYWHERE,
    Spans,
    Texts,
    id_and_text_columns,
    uint64_windows,
)
from tariffloom.llm.winnowing import Runs, winnow

REMOVALS_SCHEMA = """
    doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>,
    kept binary, text string
"""
_EXCERPTS_SCHEMA = (
    "address long, anchor long, parts long, home long, start long, bytes binary"
)
_FINDINGS_SCHEMA = """
    address long, sender long, homes array<long>, starts array<long>, ends array<long>,
    windows binary
"""
_RANGES_SCHEMA = "address long, sender long, starts array<long>, ends array<long>"

# Excerpts overlap, so a fully duplicated text shuffles about four times its own size.
_INDEXES_PER_SHARD = 8
# Once materialized individually, a part's windows are many times larger than its excerpts.
_SLICES_PER_PART = 32


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    carry: bool = False,
    shard_bytes: int = 4 << 20,
    excerpts_per_part: int = 1024,
) -> DataFrame:
    """Remove from each text all ``length``-byte substrings that occur more than once in the corpus.

    Every occurrence is removed, including repeats within one text and in duplicate rows. Matches
    never cross text boundaries. ``spans`` holds the maximal removed ranges and ``kept`` the
    remaining bytes; ``text`` is ``kept`` without any partial UTF-8 characters left by the removal.
    Null texts are treated as empty, and long texts are winnowed in overlapping pieces. If ``carry``
    is set, the other input columns are passed through in the ``others`` struct.
    """
    if length < 8:
        raise ValueError("Strings must have at least 8 bytes.")
    # An empty struct cannot be stored, so it is only added at the end.
    has_passthrough = carry and len(docs.columns) > 2
    passthrough_cols = (
        [F.expr("struct(* EXCEPT (doc_id, text)) AS others")] if has_passthrough else []
    )
    rows = docs.select(*id_and_text_columns(), *passthrough_cols)
    shards = Shards.of_texts(rows, shard_bytes)
    n_buckets = -(-shards.count // 8)
    n_index_shards = shards.count * _INDEXES_PER_SHARD

    def count_anchors(shard_id, rows):
        runs = _winnow_texts(Texts.of(rows["text"]), length)
        return build_count_messages(
            shard_id, n_buckets, runs.anchors, 1 + runs.periodic
        )

    def route_excerpts(shard_id, rows, responses):
        texts = Texts.of(rows["text"])
        runs = _winnow_texts(texts, length)
        counts = answers(responses)(runs.anchors).astype(np.int64)
        runs = runs.where(counts > 0)
        n_parts = -(-counts[counts > 0] // excerpts_per_part)
        anchors = runs.anchors.view(np.int64)
        salt = (
            mix64((runs.starts + (shard_id << 32)).view(np.uint64)).view(np.int64)
            % n_parts
        )
        return {
            "address": (anchors % n_index_shards + salt) % n_index_shards,
            "anchor": anchors,
            "parts": n_parts,
            "home": np.full(len(n_parts), shard_id),
            "start": runs.starts,
            "bytes": texts.excerpts(
                runs.starts, runs.starts + runs.windows + length - 1
            ),
        }

    def index_excerpts(address, batches):
        index_shard = _IndexShard(address, pa.Table.from_batches(batches), length)
        yield index_shard.repeated_ranges()
        yield from index_shard.sorted_runs()

    def merge_matches(address, batches):
        return _merge_shard_matches(address, batches, length)

    def remove_duplicates(_, rows, ranges):
        input_columns = {name: rows[name] for name in rows.column_names}
        return input_columns | _remove_spans(Texts.of(rows["text"]), ranges)

    anchor_counts = count_repeated_keys(shards, count_anchors)
    excerpts = shards.map_with(anchor_counts, route_excerpts, _EXCERPTS_SCHEMA)
    shard_matches = stream_groups(
        shards.route(excerpts), "address", index_excerpts, _FINDINGS_SCHEMA
    )
    duplicate_ranges = stream_groups(
        shards.route(shard_matches), "address", merge_matches, _RANGES_SCHEMA
    )
    schema = StructType([*StructType.fromDDL(REMOVALS_SCHEMA), *rows.schema.fields[2:]])
    deduplicated = shards.map_with(duplicate_ranges, remove_duplicates, schema)
    return (
        deduplicated.withColumn("others", F.struct())
        if carry and not has_passthrough
        else deduplicated
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    return window_hashes(mix64(uint64_windows(data)[:-8].copy()), length, 8)


def _winnow_texts(texts: Texts, length: int) -> Runs:
    seed_length = max(8, length // 3)
    runs_per_piece = []
    for piece in texts.pieces(ANYWHERE, length - 1):
        data, offsets = piece.texts
        runs = winnow(_hash_substrings(data, seed_length), offsets, length, seed_length)
        runs_per_piece.append(runs._replace(starts=piece.start + runs.starts))
    return Runs(*map(np.concatenate, zip(*runs_per_piece)))


class _IndexShard:
    """A suffix array index over one shard of excerpts, in which identical windows share a rank.

    Excerpts are deduplicated before indexing, but the windows of every copy are still counted.
    """

    def __init__(self, number: int, excerpts: pa.Table, length: int) -> None:
        self.number = number
        self.excerpts = excerpts
        self.length = length
        encoded = pc.dictionary_encode(excerpts["bytes"].combine_chunks())
        (self.data, offsets), dict_indices = (
            Texts.of(encoded.dictionary),
            encoded.indices.to_numpy(),
        )
        suffix_array = build_suffix_array(self.data, length)
        ranks = np.empty(len(suffix_array), np.int32)
        ranks[suffix_array] = np.cumsum(
            build_lcp_array(self.data, suffix_array, length) < length
        )

        # Record each window's excerpt index and its offsets in this shard and in its source shard.
        window_counts = np.diff(offsets)[dict_indices] - length + 1
        self.excerpt = np.repeat(np.arange(len(dict_indices)), window_counts)
        self.places = concat_ranges(offsets[dict_indices], window_counts)
        self.starts = concat_ranges(excerpts["start"].to_numpy(), window_counts)
        self.ranks = ranks[self.places]

    def repeated_ranges(self) -> Columns:
        """Return the ranges duplicated within this shard, at a negative address to skip merging."""
        is_repeated = np.bincount(self.ranks)[self.ranks] > 1
        run_bounds = run_offsets(
            flag_run_starts(self.excerpt) | flag_run_starts(is_repeated)
        )
        is_repeated_run = is_repeated[run_bounds[:-1]]
        first_windows = run_bounds[:-1][is_repeated_run]
        last_windows = run_bounds[1:][is_repeated_run] - 1
        messages = build_messages(
            np.full(len(first_windows), -1 - self.number),
            self.number,
            homes=self._of_excerpt("home", first_windows),
            starts=self.starts[first_windows],
            ends=self.starts[last_windows] + self.length,
        )
        return messages | {"windows": pa.nulls(len(messages["address"]))}

    def sorted_runs(self) -> Iterator[Columns]:
        """The distinct windows of split anchors, in suffix order within each slice."""
        salted_windows = np.flatnonzero(
            (self.excerpts["parts"].to_numpy() > 1)[self.excerpt]
        )
        if not len(salted_windows):
            return
        distinct_windows = salted_windows[
            np.unique(self.ranks[salted_windows], return_index=True)[1]
        ]
        content_hashes = _hash_substrings(self.data, self.length)[
            self.places[distinct_windows]
        ].view(np.int64)
        slice_ids = content_hashes % (
            _SLICES_PER_PART * self._of_excerpt("parts", distinct_windows)
        )
        messages = build_messages(
            self._of_excerpt("anchor", distinct_windows) % (1 << 40) + slice_ids,
            self.number,
            homes=self._of_excerpt("home", distinct_windows),
            starts=self.starts[distinct_windows],
            places=self.places[distinct_windows],
        )
        substrings = sliding_window_view(self.data, self.length)[
            messages["places"].values.to_numpy()
        ]
        offsets = self.length * messages["places"].offsets.to_numpy().astype(np.int64)
        windows = Texts(substrings.ravel(), offsets).to_arrow()
        yield messages | {"ends": pa.nulls(len(windows)), "windows": windows}

    def _of_excerpt(self, column: str, window_indices: np.ndarray) -> np.ndarray:
        return self.excerpts[column].to_numpy()[self.excerpt[window_indices]]


def _merge_shard_matches(
    address: int, batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    """Route duplicate ranges back to their source shards.

    Ranges at a negative address are already resolved and are forwarded unchanged. Otherwise, the
    sorted runs are merged to find windows that occur in more than one index shard.
    """
    if address < 0:
        for batch in batches:
            source_shards, starts, ends = (
                flatten_messages(batch, name) for name in ("homes", "starts", "ends")
            )
            yield build_messages(source_shards, address, starts=starts, ends=ends)
        return

    def iter_sorted_runs():
        for batch in batches:
            windows = Texts.of(batch["windows"])
            substrings = windows.data.view(f"S{length}")
            columns = [
                substrings,
                flatten_messages(batch, "homes"),
                flatten_messages(batch, "starts"),
            ]
            records = np.rec.fromarrays(columns, names="window,home,start").view(
                np.ndarray
            )
            yield from np.split(records, windows.offsets[1:-1] // length)

    for duplicates in filter(len, merge_runs(iter_sorted_runs(), "window")):
        yield build_messages(
            duplicates["home"],
            address,
            starts=duplicates["start"],
            ends=duplicates["start"] + length,
        )


def _remove_spans(texts: Texts, ranges: pa.Table) -> Columns:
    spans = Spans.covering(
        flatten_messages(ranges, "starts"),
        flatten_messages(ranges, "ends"),
        texts.offsets,
    )

    def is_mid_character(positions: np.ndarray) -> np.ndarray:
        is_continuation_byte = texts.data.take(positions, mode="clip") & 0xC0 == 0x80
        return is_continuation_byte & ~np.isin(positions, texts.offsets)

    starts, ends = spans.starts, spans.ends
    for _ in range(3):
        starts = starts - is_mid_character(starts)
        ends = ends + is_mid_character(ends)
    char_aligned_spans = Spans.covering(starts, ends, texts.offsets)
    return {
        "n_bytes": np.diff(texts.offsets),
        "n_removed": spans.totals(),
        "spans": spans.to_arrow(texts.offsets),
        "kept": texts.without(spans).to_arrow(),
        "text": texts.without(char_aligned_spans).to_arrow().view(pa.large_string()),
    }
