"""Test byte- and word-level substring deduplication against brute-force n-gram counts."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tariffloom.llm.repeated_bytes import remove_repeated_bytes
from tariffloom.llm.repeated_words import remove_repeated_words
from tariffloom.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    prose,
    to_sorted_tuples,
    split_words,
)


def removed_by_brute_force(sequences, length):
    """Yield (size, removed count, maximal removed spans, remaining items) for each sequence."""
    windows = [
        [seq[i : i + length] for i in range(len(seq) - length + 1)] for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    for items, seq_windows in zip(sequences, windows):
        mask, spans, start = [False] * len(items), [], 0
        for i, window in enumerate(seq_windows):
            if counts[window] > 1:
                mask[i : i + length] = [True] * length
        for is_repeated, run in groupby(mask):
            end = start + len(list(run))
            spans = spans + [(start, end)] * is_repeated
            start = end
        yield len(items), sum(mask), spans, [
            x for x, removed in zip(items, mask) if not removed
        ]


def make_duplicate_passage_rows():
    """Build duplicates, near-duplicates, and passages near the length threshold in varied text."""
    rng = random.Random(1)
    passage, rows = prose(1, 90).split(" "), []
    for i in range(120):
        start = rng.randrange(30)
        excerpt = " ".join(passage[start : start + rng.randrange(22, 60)])
        rows.append(
            (
                i,
                f"{prose(100 + i // 2, rng.randrange(30))} {excerpt} {prose(300 + i, 20)}",
            )
        )
    original = prose(2, 400).split(" ")
    for i in range(120, 130):
        edited = [word if rng.random() > 0.02 else "changed" for word in original]
        rows.append((i, rng.choice([" ", "  "]).join(edited)))
    return rows + make_edge_case_rows()


def make_skewed_rows():
    """Build periodic texts and passages with copy counts at, above and far above a part's limit."""
    passages = {count: prose(count, 36) for count in (1024, 1025, 20_000)}
    texts = [
        f"{n // 2} {passages[count]} {n % 999}"
        for count in passages
        for n in range(count)
    ]
    texts += [
        f"{prose(period, period)} " * times
        for period in range(1, 40)
        for times in (2, 60)
    ]
    return list(enumerate([*texts, "x " * 35, "y " * 36, "z " * 50_000]))


def make_small_alphabet_rows(symbols, size):
    """Build random texts over a small alphabet, so that short repeats overlap heavily."""
    rng = random.Random(2)
    return [
        (i, "".join(rng.choices(symbols, k=rng.randrange(size)))) for i in range(60)
    ]


@pytest.mark.parametrize(
    ("rows", "length", "settings"),
    [
        (make_duplicate_passage_rows(), 200, {}),
        (
            make_duplicate_passage_rows(),
            200,
            {"shard_bytes": 20_000, "excerpts_per_part": 3},
        ),
        (make_small_alphabet_rows("a\x00", 200), 12, {"excerpts_per_part": 20}),
        ([(1, "short"), (2, None)], 200, {}),
        ([], 200, {}),
    ],
    ids=["planted", "split anchors", "two symbols", "no window", "empty"],
)
def test_repeated_bytes(spark, rows, length, settings):
    reference = removed_by_brute_force(
        [(text or "").encode() for _, text in rows], length
    )
    expected = [
        (row[0], *stats, bytes(kept)) for row, (*stats, kept) in zip(rows, reference)
    ]
    actual = remove_repeated_bytes(
        make_documents_df(spark, rows), length, **settings
    ).collect()
    assert to_sorted_tuples(expected) == to_sorted_tuples(
        (r.doc_id, r.n_bytes, r.n_removed, list(map(tuple, r.spans)), bytes(r.kept))
        for r in actual
    )


def test_drops_partial_utf8_characters_and_preserves_extra_columns(spark):
    shared_text = prose(3, 60)
    docs_df = make_documents_df(
        spark, [(1, f"aé{shared_text}é."), (2, f"bũ{shared_text}è!")]
    )
    actual = remove_repeated_bytes(docs_df, carry=True).orderBy("doc_id").collect()
    assert [bytes(row.kept) for row in actual] == [b"a\xc3\xa9.", b"b\xc5\xa8!"]
    assert [row.text for row in actual] == ["a.", "b!"]
    assert list(actual[0].others) == CONFLICTING_COLUMNS


@pytest.mark.parametrize(
    ("rows", "length", "settings"),
    [
        (make_duplicate_passage_rows(), 35, {}),
        (
            make_duplicate_passage_rows(),
            35,
            {"shard_bytes": 20_000, "seeds_per_part": 4},
        ),
        (make_small_alphabet_rows(["a ", "b ", "c\n", "d\t", "e "], 150), 6, {}),
        (make_small_alphabet_rows(["a ", "b "], 150), 12, {"seeds_per_part": 7}),
        (make_skewed_rows(), 35, {"shard_bytes": 200_000}),
        ([(1, "short"), (2, None)], 35, {}),
        ([], 35, {}),
    ],
    ids=[
        "planted",
        "crowded seeds",
        "five words",
        "two words",
        "crowds",
        "no window",
        "empty",
    ],
)
def test_repeated_words(spark, rows, length, settings):
    reference = removed_by_brute_force(
        [tuple(split_words(text)) for _, text in rows], length
    )
    expected = [
        (row[0], *stats, " ".join(kept)) for row, (*stats, kept) in zip(rows, reference)
    ]
    actual = remove_repeated_words(
        make_documents_df(spark, rows), length, **settings
    ).collect()
    assert to_sorted_tuples(expected) == to_sorted_tuples(
        (r.doc_id, r.n_words, r.n_removed, list(map(tuple, r.spans)), r.text)
        for r in actual
    )


@given(st.text("ab\x00", max_size=80).map(str.encode), st.integers(1, 90))
def test_suffix_and_lcp_arrays(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        max(n for n in range(min(len(a), len(b)) + 1) if a[:n] == b[:n])
        for a, b in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@given(st.lists(st.sets(st.integers(0, 30))))
def test_merge_runs_returns_all_records_with_duplicate_keys(runs):
    records = [[(key, run) for key in sorted(keys)] for run, keys in enumerate(runs)]
    arrays = [np.array(run, [("key", int), ("run", int)]) for run in records]
    duplicates = {
        record for batch in merge_runs(arrays, "key") for record in batch.tolist()
    }
    counts = Counter(key for keys in runs for key in keys)
    assert duplicates == {
        record for run in records for record in run if counts[record[0]] > 1
    }
