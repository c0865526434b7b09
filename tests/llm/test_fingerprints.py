"""Tests that fingerprint collision rates match the generalised Jaccard similarity."""

import math
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tariffloom.llm.fingerprints import (
    SAMPLE_DIGITS,
    compare_with_edits,
    fingerprints,
    fingerprint_similarity,
)
from tariffloom.llm.succession import with_next_document
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    to_sorted_tuples,
    split_words,
)


def reference_sample(text: str | None, sample_index: int) -> str:
    def gamma_quantile(tail_prob):
        low, high = 0, 40
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (
                (middle, high)
                if (1 + middle) * math.exp(-middle) > tail_prob
                else (low, middle)
            )
        return low

    def rank_term(word, weight):
        term_hash = xxh64_intdigest(word.encode(), 42)
        bits = xxh64_intdigest((term_hash ^ sample_index).to_bytes(8, "little"), 42)
        u1, u2, u3, b = (((bits >> 12 * n & 4095) + 0.5) / 4096 for n in range(4))
        r = -math.log(u1 * u2)
        t = math.floor(math.log(weight) / r + b)
        return (
            math.log(gamma_quantile(u3)) - r * (t - b + 1),
            f"{(term_hash ^ t) % 2**24:06x}",
        )

    return min(
        rank_term(*entry) for entry in Counter(split_words(text) or [""]).items()
    )[1]


def test_samples_match_python_reference(spark):
    rows = make_edge_case_rows()[:-1] + [(i, prose(i, 20 * i)) for i in range(10)]
    expected = [
        (i, "".join(reference_sample(text, k) for k in range(8))) for i, text in rows
    ]
    assert to_sorted_tuples(
        fingerprints(make_documents_df(spark, rows), samples=8).collect()
    ) == to_sorted_tuples(expected)


def test_collision_rate_approximates_weighted_jaccard(spark):
    weights = [
        ([1], [4]),
        ([10, 1], [1, 10]),
        ([3, 3, 0], [2, 5, 1]),
        ([200] + [1] * 200, [200]),
    ]
    trials, rows = 150, []
    for case, pair in enumerate(weights):
        for trial in range(trials):
            for side, counts in enumerate(pair):
                text = "".join(
                    f"t{trial}w{word} " * count for word, count in enumerate(counts)
                )
                rows.append((2 * (case * trials + trial) + side, text))
    fingerprints_df = fingerprints(make_documents_df(spark, rows))
    pairs = fingerprints_df.groupBy(F.expr("doc_id DIV 2 AS pair")).agg(
        fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint")).alias("near")
    )
    collision_rates = dict(
        pairs.groupBy(F.expr(f"pair DIV {trials}")).avg("near").collect()
    )
    for case, pair in enumerate(weights):
        left, right = (Counter(dict(enumerate(counts))) for counts in pair)
        exact_jaccard = (left & right).total() / (left | right).total()
        assert collision_rates[case] == pytest.approx(exact_jaccard, abs=0.02)


def test_every_row_is_fingerprinted_by_bag_of_words_only(spark):
    rows = [*make_edge_case_rows(), (1, "one"), (2, "b a a"), (3, "a\nb  a")]
    actual = fingerprints(
        make_documents_df(spark, rows), ["doc_id", "text", "words"], 16
    ).collect()
    assert to_sorted_tuples(row[:2] for row in actual) == to_sorted_tuples(rows)
    assert {len(row.fingerprint) for row in actual} == {16 * SAMPLE_DIGITS}
    pairs = {(tuple(sorted(split_words(row.text))), row.fingerprint) for row in actual}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprints(make_documents_df(spark, []), samples=4).count() == 0


@pytest.mark.parametrize("count", [0, 1, 200])
def test_compares_each_text_with_its_edit_and_cyclic_successor(spark, count):
    # Rows are listed in ring order: the null id first, with duplicate rows adjacent.
    rows = [(None, prose(0, 30)), (-9, None), (-3, ""), (-1, "a b a"), (-1, "a b a")]
    rows = (rows + [(7 * i, prose(i // 3, 20 + i)) for i in range(count)])[:count]
    ring_df = with_next_document(make_documents_df(spark, rows[::-1])).selectExpr(
        "*", "nullif(left(text, 99), '') AS edited"
    )

    texts = [text or "" for _, text in rows]
    versions = make_documents_df(
        spark, [(0, version) for text in texts for version in (text, text[:99])]
    )
    fingerprint_by_text = dict(fingerprints(versions, ["text"]).collect())

    def compute_similarity(left, right):
        samples = (
            slice(offset, offset + SAMPLE_DIGITS)
            for offset in range(0, len(fingerprint_by_text[left]), SAMPLE_DIGITS)
        )
        return (
            sum(
                fingerprint_by_text[left][sample] == fingerprint_by_text[right][sample]
                for sample in samples
            )
            / 64
        )

    assert to_sorted_tuples(compare_with_edits(ring_df).collect()) == to_sorted_tuples(
        (
            doc_id,
            len(text),
            sha256(text[:99].encode()).hexdigest(),
            fingerprint_by_text[text],
            fingerprint_by_text[text[:99]],
        )
        + (compute_similarity(text, text[:99]), compute_similarity(text, next_text))
        for (doc_id, _), text, next_text in zip(rows, texts, texts[1:] + texts[:1])
    )
