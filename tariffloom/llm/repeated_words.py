"""Remove every word in a long passage that occurs more than once in the corpus.

Uses seed-and-extend matching. Winnowing selects short seeds such that identical passages share at
least one. Occurrences of a seed are grouped together with their surrounding words, and matches are
extended word by word in both directions. Matches that reach the length threshold are merged into
maximal repeats.

To handle skew, each seed is salted into a number of partitions proportional to its frequency, and
each partition is extended in a separate task. To find matches across partitions, each one also
emits its distinct windows around the seed. These are shuffled by content hash, which co-locates
identical windows, and are extended in the same way.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tariffloom.llm.arrays import (
    flag_run_starts,
    count_per_segment,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sort_with_indices,
    window_hashes,
)
from tariffloom.llm.shards import (
    Columns,
    Lookup,
    Shards,
    answers,
    flatten_messages,
    map_batches,
    build_messages,
    count_repeated_keys,
    stream_groups,
    build_count_messages,
)
from tariffloom.llm.texts import (
    AT_BLANKS,
    HashedWords,
    Spans,
    Texts,
    id_and_text_columns,
    to_list_array,
    ngrams,
)
from tariffloom.llm.winnowing import Runs, winnow

REMOVALS_SCHEMA = """
    doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>,
    text string
"""
_EXCERPT_SCHEMA = "home long, starts array<long>, lead long, excerpt binary"
_OCCURRENCES_SCHEMA = f"address long, {_EXCERPT_SCHEMA}, parts long"
# Each row is either a window to match across partitions, or matches addressed to their source shard.
_FINDINGS_SCHEMA = f"address long, {_EXCERPT_SCHEMA}, ends array<long>"
_MATCHES_SCHEMA = "address long, starts array<long>, ends array<long>"

# Excerpts overlap, so a fully duplicated text shuffles about four times its size.
_JOINS_PER_SHARD = 2


def remove_repeated_words(
    docs: DataFrame,
    length: int = 35,
    shard_bytes: int = 4 << 20,
    seeds_per_part: int = 1024,
) -> DataFrame:
    """Remove from each row all words covered by a ``length``-word window that occurs elsewhere.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within a single text and those in duplicate rows. ``spans`` holds the
    maximal removed ranges as word offsets, and ``text`` the remaining words joined by spaces. A
    null text has no words, and a long text is winnowed in overlapping chunks. ``shard_bytes`` and
    ``seeds_per_part`` bound the work per task and do not affect the result.
    """
    shards = Shards.of_texts(docs.select(id_and_text_columns()), shard_bytes)
    num_buckets = -(-shards.count // 8)
    num_join_groups = shards.count * _JOINS_PER_SHARD
    seed_length = -(-length // 3)

    def iter_seed_indexes(texts):
        return (
            _SeedIndex(words, length, seed_length)
            for words in texts.hashed_words(length - 1)
        )

    def count_seeds(shard_id, rows):
        anchors = [
            index.runs.anchors for index in iter_seed_indexes(Texts.of(rows["text"]))
        ]
        return build_count_messages(shard_id, num_buckets, np.concatenate(anchors))

    def emit_occurrences(shard_id, rows, responses):
        texts = Texts.of(rows["text"])
        get_counts = answers(responses)
        repeated = pa.concat_tables(
            index.recurring(texts, get_counts) for index in iter_seed_indexes(texts)
        )
        anchors = repeated["anchor"].to_numpy()
        num_parts = -(-get_counts(anchors).astype(np.int64) // seeds_per_part)
        salt = (
            mix64(np.arange(len(num_parts), dtype=np.uint64) + (shard_id << 32)).view(
                np.int64
            )
            % num_parts
        )
        return {name: repeated[name] for name in ("starts", "lead", "excerpt")} | {
            "address": (anchors % num_join_groups + salt) % num_join_groups,
            "home": np.full(len(num_parts), shard_id),
            "parts": num_parts,
        }

    def match_within_partitions(_, batches):
        occurrences = pa.Table.from_batches(batches)
        matches = _find_seed_matches(occurrences, length, seed_length)
        nulls = pa.nulls(len(matches["address"]))
        yield matches | dict.fromkeys(["home", "lead", "excerpt"], nulls)
        yield _deduplicate_windows(occurrences.filter(pc.field("parts") > 1), length)

    def match_across_partitions(batches):
        return _match_adjacent_windows(batches, length, seed_length)

    def remove_matches(_, rows, messages):
        return {"doc_id": rows["doc_id"]} | _remove_spans(
            Texts.of(rows["text"]), messages
        )

    seed_counts = count_repeated_keys(shards, count_seeds)
    occurrences = shards.map_with(seed_counts, emit_occurrences, _OCCURRENCES_SCHEMA)
    partial_results = stream_groups(
        shards.route(occurrences), "address", match_within_partitions, _FINDINGS_SCHEMA
    )
    sorted_results = shards.route(partial_results).sortWithinPartitions("address")
    return shards.map_with(
        map_batches(sorted_results, match_across_partitions, _MATCHES_SCHEMA),
        remove_matches,
        REMOVALS_SCHEMA,
    )


class _SeedIndex:
    """The words of a text chunk, all of its seed hashes, and the runs selected by winnowing."""

    def __init__(self, words: HashedWords, length: int, seed_length: int) -> None:
        self.words = words
        self.length = length
        self.last_seed = length - seed_length
        self.seeds = window_hashes(words.hashes, seed_length)
        runs = winnow(self.seeds, words.spans.offsets, length, seed_length)
        self.runs = self._cut_at_returns(runs, self.last_seed)

    def recurring(self, texts: Texts, get_counts: Lookup) -> pa.Table:
        """Return each distinct ``excerpt`` whose ``anchor`` repeats, with its ``starts`` in the shard.

        ``lead`` is the number of words in the excerpt before the seed.
        """
        runs, starts = self._distinct(
            self.runs.where(get_counts(self.runs.anchors) > 0)
        )
        # If a window contains its seed more than once, use the last so that all copies agree.
        reverse_offsets = np.arange(self.last_seed, -1, -1)
        is_seed = (
            self.seeds[runs.starts[:, None] + reverse_offsets] == runs.anchors[:, None]
        )
        spans = self.words.spans
        last_words = runs.starts + runs.windows + self.length - 2
        columns = {
            "anchor": runs.anchors.view(np.int64),
            "starts": starts,
            "lead": reverse_offsets[is_seed.argmax(axis=1)],
            "excerpt": texts.excerpts(
                spans.starts[runs.starts], spans.ends[last_words]
            ),
        }
        return pa.table(columns)

    def _cut_at_returns(self, runs: Runs, last_seed: int) -> Runs:
        """Split runs in periodic text wherever the anchor re-enters the window."""
        periodic = runs.where(runs.periodic)
        candidates = concat_ranges(periodic.starts + 1, periodic.windows - 1)
        is_reentry = self.seeds[candidates + last_seed] == np.repeat(
            periodic.anchors, periodic.windows - 1
        )
        starts = np.sort(np.concatenate([runs.starts, candidates[is_reentry]]))
        parent_runs = runs.where(np.searchsorted(runs.starts, starts, side="right") - 1)
        ends = parent_runs.starts + parent_runs.windows
        ends[:-1] = np.minimum(ends[:-1], starts[1:])
        return parent_runs._replace(starts=starts, windows=ends - starts)

    def _distinct(self, runs: Runs) -> tuple[Runs, pa.ListArray]:
        """Deduplicate runs by content, returning each with the start positions of all its copies."""
        hashes = window_hashes(self.words.hashes, self.length)
        content_hashes = mix64(hashes[runs.starts] + runs.windows.view(np.uint64))
        content_hashes += hashes[runs.starts + runs.windows - 1]
        order = np.argsort(content_hashes, kind="stable")
        offsets = run_offsets(flag_run_starts(content_hashes[order]))
        starts = to_list_array(offsets, self.words.first + runs.starts[order])
        return runs.where(order[offsets[:-1]]), starts


def _find_seed_matches(occurrences: pa.Table, length: int, seed_length: int) -> Columns:
    """Extend seed occurrences and address matches of ``length`` or more words to their source shards."""
    excerpts = Texts.of(occurrences["excerpt"])
    words = excerpts.words()
    word_ids = (
        pc.dictionary_encode(excerpts.pick(words).to_arrow()).indices.to_numpy() + 1
    )
    # Include an excerpt twice if it represents several occurrences, so that it matches itself.
    num_copies = pc.list_value_length(occurrences["starts"]).to_numpy()
    rows = np.append(np.arange(len(num_copies)), np.flatnonzero(num_copies > 1))
    seed_offsets = occurrences["lead"].to_numpy()
    start = words.offsets[rows, None]
    end = words.offsets[rows + 1, None]

    def get_context(offsets):
        positions = start + seed_offsets[rows, None] + offsets
        return word_ids.take(positions, mode="clip") * (
            (positions >= start) & (positions < end)
        )

    left, right = extend_seeds(
        get_context(-1 - np.arange(length - seed_length)),
        get_context(np.arange(length)),
    )
    occurrence_rows = np.repeat(np.arange(len(num_copies)), num_copies)
    seed_starts = (
        flatten_messages(occurrences, "starts") + seed_offsets[occurrence_rows]
    )[right[occurrence_rows] > 0]
    matched_rows = occurrence_rows[right[occurrence_rows] > 0]
    source_shards = occurrences["home"].to_numpy()[matched_rows]
    return build_messages(
        source_shards,
        0,
        starts=seed_starts - left[matched_rows],
        ends=seed_starts + right[matched_rows],
    )


def _deduplicate_windows(occurrences: pa.Table, length: int) -> Columns:
    """Return the distinct windows, addressed by hash. Local duplicates have already been matched."""
    excerpts = Texts.of(occurrences["excerpt"])
    words = excerpts.words()
    positions, hashes = ngrams(excerpts.hashes(words), words.offsets, length)
    hashes, first_indices = np.unique(hashes, return_index=True)
    positions = positions[first_indices]
    rows = np.searchsorted(words.offsets, positions, side="right") - 1
    shift = positions - words.offsets[rows]
    starts = pc.list_element(occurrences["starts"], 0).to_numpy()[rows] + shift
    return {
        "address": hashes.view(np.int64),
        "home": occurrences["home"].take(rows),
        "starts": to_list_array(np.arange(len(rows) + 1), starts),
        "lead": occurrences["lead"].to_numpy()[rows] - shift,
        "excerpt": excerpts.excerpts(
            words.starts[positions], words.ends[positions + length - 1]
        ),
        "ends": pa.nulls(len(rows)),
    }


def _match_adjacent_windows(
    batches: Iterator[pa.RecordBatch], length: int, seed_length: int
) -> Iterator[Columns]:
    """Match identical windows in sorted batches, passing existing matches through.

    Identical windows are adjacent, so only the last window carries over to the next batch.
    """
    previous = []
    for batch in batches:
        is_match = batch["ends"].is_valid()
        matches, windows = batch.filter(is_match), batch.filter(pc.invert(is_match))
        yield {name: matches[name] for name in ("address", "starts", "ends")}
        if windows.num_rows:
            yield _find_seed_matches(
                pa.Table.from_batches([*previous, windows]), length, seed_length
            )
            previous = [windows[-1:]]


def extend_seeds(
    left_context: np.ndarray, right_context: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far each occurrence's matches extend to the left and right of its seed start.

    Each row of ``left_context`` holds word ids going left from the seed start, and each row of
    ``right_context`` those going right; zero is padding. A match only counts if it has at least as
    many words as ``right_context`` has columns.

    Uses partition refinement to avoid enumerating pairs. All occurrences are extended left one word
    at a time, and groups split where the words differ. Each group stays sorted by right context,
    so an occurrence's longest right extension is always with an adjacent row.
    """

    def common_prefix_length(rows_a, rows_b):
        is_equal = (right_context[rows_a] == right_context[rows_b]) & (
            right_context[rows_a] > 0
        )
        return np.logical_and.accumulate(is_equal, axis=1).sum(axis=1)

    size, length = right_context.shape
    left, right = np.zeros((2, size), np.int64)
    active = np.argsort(right_context.astype(">u4").view(f"S{4 * length}").ravel())
    lcp = np.append(common_prefix_length(active[:-1], active[1:]), 0)
    is_group_start = np.append(True, lcp[:-1] < length - left_context.shape[1])

    for step in range(left_context.shape[1] + 1):
        max_lcp = np.maximum(lcp, np.roll(lcp, 1))
        is_match = step + max_lcp >= length
        left[active[is_match]] = step
        right[active[is_match]] = np.maximum(right[active[is_match]], max_lcp[is_match])
        if step == left_context.shape[1]:
            break
        word_ids = left_context[active, step]
        extendable = np.flatnonzero((word_ids > 0) & (max_lcp > 0))
        keys, sort_indices = sort_with_indices(
            (np.cumsum(is_group_start) * (int(word_ids.max()) + 1) + word_ids)[
                extendable
            ]
        )
        if not len(keys):
            break
        positions = extendable[sort_indices]
        is_group_start = flag_run_starts(keys)
        active, lcp = active[positions], lcp[positions]
        # Recompute the common prefix only for rows that have just become adjacent.
        newly_adjacent = np.flatnonzero(~is_group_start[1:] & (np.diff(positions) != 1))
        lcp[newly_adjacent] = common_prefix_length(
            active[newly_adjacent], active[newly_adjacent + 1]
        )
        lcp[np.append(is_group_start[1:], True)] = 0
    return left, right


def _remove_spans(texts: Texts, messages: pa.Table) -> Columns:
    matches = flatten_messages(messages, "starts"), flatten_messages(messages, "ends")
    # The byte count is an upper bound on the word count.
    keep_mask = ~Spans.covering(*matches, np.zeros(1, np.int64)).mask(len(texts.data))
    n_words, sizes = np.zeros((2, len(texts.offsets) - 1), np.int64)
    buffers = []
    for chunk in texts.pieces(AT_BLANKS):
        words = chunk.texts.words()
        chunk_mask, keep_mask = np.split(keep_mask, [len(words.starts)])
        counts = count_per_segment(chunk_mask, words.offsets)
        retained_words = Spans(
            words.starts[chunk_mask], words.ends[chunk_mask], lengths_to_offsets(counts)
        )
        word_bytes, word_starts = chunk.texts.pick(retained_words)
        buffers.append(np.insert(word_bytes, word_starts[:-1], ord(" ")))
        n_words[chunk.rows] += np.diff(words.offsets)
        sizes[chunk.rows] += retained_words.totals() + counts

    doc_offsets = lengths_to_offsets(n_words)
    output_texts = Texts(np.concatenate(buffers), lengths_to_offsets(sizes))
    removed = Spans.covering(*matches, doc_offsets)
    return {
        "n_words": n_words,
        "n_removed": removed.totals(),
        "spans": removed.to_arrow(doc_offsets),
        "text": pc.ascii_ltrim(output_texts.to_arrow().view(pa.large_string()), " "),
    }
