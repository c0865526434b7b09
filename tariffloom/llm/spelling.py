"""Group rare spelling variants under a common word at edit distance one.

Neighbours are found with a bit-sliced position index. A single index over the whole vocabulary
would have to be probed with every word, so the vocabulary is first partitioned into blocks, called
*cells*. Two neighbours are identical before and after their edit. So for any *gap* containing the
edit, such as the first or second half of the shorter word, the letters outside the gap match and
serve as the blocking key.

An oversized cell, as when a third of all words share a prefix, is split by halving its gap until
it is small enough. This loses no pairs, and limits both the work and the size of each index.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.llm.arrays import flag_run_starts, run_offsets
from tariffloom.llm.position_index import PositionIndex
from tariffloom.llm.shards import Columns, stream_groups
from tariffloom.llm.texts import id_and_text_columns
from tariffloom.operators.relational import join_skewed_lookup, union_by_name
from tariffloom.sources.workspace import materialize

# The ASCII letters, and the accented range of Latin-1.
LETTER_PATTERN = "[A-Za-zÀ-ÿ]"
MIN_WORD_LENGTH = 6
WORDS_PER_CELL = 2048

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PAIRS_SCHEMA = "word string, n long, other string, other_n long"
# Small cells share an index, so that its bitsets are fully used.
_WORDS_PER_INDEX = 512


def extract_words(docs: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal sequence of at least ``min_length`` letters.

    Only ASCII letters are lowercased. Null or empty texts produce no words, duplicate rows each
    produce their own, and neither texts nor words are truncated.
    """
    tokens = F.regexp_extract_all(
        "text", F.lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0
    )
    lowercase_expr = f"""IF(octet_length(run) = length(run),
        lower(run), translate(run, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}'))"""
    exploded = docs.select(id_and_text_columns()).select(
        "doc_id", F.explode(tokens).alias("run")
    )
    return exploded.selectExpr("doc_id", f"{lowercase_expr} AS word")


def count_words(
    words: DataFrame, min_length: int = MIN_WORD_LENGTH, min_count: int = 5
) -> DataFrame:
    """Return each ``word`` with its count ``n``, filtered by ``min_length`` and ``min_count``."""
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count))


def group_variants(
    vocabulary: DataFrame, ratio: int = 5, cell_words: int = WORDS_PER_CELL
) -> DataFrame:
    """Add ``form``, ``root``, ``n_near`` and ``form_n`` to each distinct ``word`` and its count ``n``.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. A word's
    form is its most frequent neighbour, with ties broken by code-point order, provided that it is
    at least ``ratio`` times as frequent; otherwise the form is null. The root is the last word in
    the chain of forms. Null and empty words are dropped, other columns are ignored, and an empty
    vocabulary gives an empty result.
    """
    if ratio <= 1:
        raise ValueError(
            "The ratio must be above 1, or two words could be each other's form."
        )
    words = materialize(
        vocabulary.where("word != ''").selectExpr("word", "bigint(n) n"), "words"
    )
    candidate = F.struct((-F.col("other_n")).alias("rank"), "other", "other_n")
    neighbours = (
        find_near_pairs(words, cell_words)
        .selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
        )
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(candidate).alias("best"))
    )
    meets_ratio = F.col("best.other_n") >= ratio * F.col("n")
    forms = words.join(neighbours, "word", "left").select(
        "word",
        F.when(meets_ratio, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(meets_ratio, F.col("best.other_n")).alias("form_n"),
    )
    forms = materialize(forms, "forms")
    with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "nvl(root, word) AS root", "n", "n_near", "form_n"
    )


def find_near_pairs(
    vocabulary: DataFrame, cell_words: int = WORDS_PER_CELL
) -> DataFrame:
    """Return each pair at edit distance one once, as ``word``, ``n``, ``other`` and ``other_n``.

    The number of pairs per word is bounded by about twice the alphabet size per position.
    ``cell_words`` bounds the memory used by an index and does not affect the result.
    """

    def search_group(length, batches):
        for rows in _rebatch_by_cell(batches):
            yield _search_cells(rows, length)

    entries = _assign_cells(vocabulary, cell_words).repartition("cell")
    return stream_groups(entries, "length", search_group, _PAIRS_SCHEMA, order=["cell"])


def _assign_cells(vocabulary: DataFrame, cell_words: int) -> DataFrame:
    """Assign each word to cells for its own ``length`` and, flagged as ``longer``, for one less."""
    exploded = vocabulary.selectExpr(
        "word", "n", "explode(array(false, true)) AS longer"
    )
    entries = exploded.selectExpr(
        "*",
        "length(word) - int(longer) AS length",
        "0 AS gap_start",
        "length + 1 AS gap_end",
    )
    assigned = []
    while True:
        entries = _halve_gaps(entries)
        cell_sizes = entries.where("gap_end - gap_start > 1").groupBy("cell").count()
        oversized_cells = materialize(
            cell_sizes.where(F.col("count") > cell_words).select("cell"), "crowded"
        )
        if oversized_cells.isEmpty():
            return union_by_name([*assigned, entries])
        assigned.append(entries.join(oversized_cells, "cell", "left_anti"))
        entries = materialize(
            entries.join(oversized_cells, "cell", "left_semi"), "cells"
        )


def _halve_gaps(entries: DataFrame) -> DataFrame:
    midpoint = "shiftright(gap_start + gap_end, 1)"
    halves = (
        f"stack(2, gap_start, {midpoint}, {midpoint}, gap_end) AS (gap_start, gap_end)"
    )
    prefix_and_suffix = "left(word, gap_start), right(word, length - gap_end)"
    halved = entries.selectExpr("word", "n", "longer", "length", halves)
    return halved.selectExpr(
        "*", f"xxhash64(length, gap_start, gap_end, {prefix_and_suffix}) AS cell"
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input that is sorted by cell, so that no cell spans a batch boundary."""
    buffer = pa.table(next(batches))
    for batch in batches:
        cells = buffer["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        yield buffer[:last_cell_start]
        buffer = pa.concat_tables([buffer[last_cell_start:], pa.table(batch)])
    yield buffer


def _search_cells(rows: pa.Table, length: int) -> Columns:
    cell_sizes = np.diff(run_offsets(flag_run_starts(rows["cell"].to_numpy())))
    rows = rows.filter(np.repeat(cell_sizes > 1, cell_sizes))
    cells = rows["cell"].to_numpy()
    is_longer = rows["longer"].to_numpy()
    code_points = np.array(rows["word"].to_pylist(), f"U{length + 1}").view(np.uint32)
    alphabet, letter_ids = np.unique(code_points, return_inverse=True)
    letter_ids = letter_ids.reshape(-1, length + 1)

    cell_starts = np.flatnonzero(flag_run_starts(cells))
    index_starts = cell_starts[flag_run_starts(cell_starts // _WORDS_PER_INDEX)]
    candidate_pairs = [np.empty((2, 0), np.int64)]
    for start, end in pairwise([*index_starts, len(cells)]):
        indexed_rows = start + np.flatnonzero(~is_longer[start:end])
        index = PositionIndex(letter_ids[indexed_rows, :length], len(alphabet))
        queries, hits = index.near(letter_ids[start:end], is_longer[start:end])
        candidate_pairs.append(np.stack([start + queries, indexed_rows[hits]]))
    word_idx, other_idx = np.hstack(candidate_pairs)

    # A pair can appear in several cells. Emit it only from the cell whose gap contains its first mismatch.
    is_equal = letter_ids[word_idx, :length] == letter_ids[other_idx, :length]
    first_mismatch = np.logical_and.accumulate(is_equal, axis=1).sum(axis=1)
    keep_mask = (cells[word_idx] == cells[other_idx]) & (
        is_longer[word_idx] | (word_idx < other_idx)
    )
    keep_mask &= rows["gap_start"].to_numpy()[word_idx] <= first_mismatch
    keep_mask &= first_mismatch < rows["gap_end"].to_numpy()[word_idx]
    columns = [
        rows[name].take(side[keep_mask])
        for side in (word_idx, other_idx)
        for name in ("word", "n")
    ]
    return dict(zip(("word", "n", "other", "other_n"), columns, strict=True))


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form, using pointer doubling.

    Counts grow geometrically along a chain of forms, so chains are short and few iterations are needed.
    """
    links = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = links.selectExpr("word AS root", "root AS beyond")
        joined = materialize(
            join_skewed_lookup(links, next_hops, ["root"], "left"), "roots"
        )
        if joined.where("beyond IS NOT NULL").isEmpty():
            return links
        links = joined.selectExpr("word", "nvl(beyond, root) AS root")
