"""Test language model scores against a pure-Python reference trie and word counts."""

import math
from collections import Counter, defaultdict

import pytest

from tariffloom.llm import ppm
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    prose,
    split_words,
)


class ReferencePPMModel:
    """Reference PPM model with escape method D, update exclusion and symbol exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for start in range(order + 1):
                    self.trie[context[start:]][symbol] += 1
                    if self.trie[context[start:]][symbol] > 1:
                        break

    def events(self, text):
        data = b"A" * self.order + ascii_lower(text).encode() + b"A"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, symbol):
        excluded, escape_prob = set(), 1.0
        for start in range(self.order + 1):
            counts = {
                s: n for s, n in self.trie[context[start:]].items() if s not in excluded
            }
            if symbol in counts:
                return escape_prob * (counts[symbol] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
            excluded |= counts.keys()
        return escape_prob / (ppm.ALPHABET_SIZE - len(excluded))

    def score(self, text):
        events = Counter(self.events(text))
        return sum(
            n * math.log10(self.probability(*event)) for event, n in events.items()
        )


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


@pytest.mark.parametrize(("order", "shard_bytes"), [(4, 1 << 20), (2, 800)])
def test_scores_match_reference_model(spark, order, shard_bytes):
    rows = [(i, prose(i, 80)) for i in range(12)] + make_edge_case_rows()
    train_texts = [text for _, text in rows[::2]]
    reference_model = ReferencePPMModel(train_texts, order)
    counts = Counter(t for x in train_texts for t in tokenize(x))
    smoothed_total = counts.total() + len(counts) + 1

    model = ppm.train(make_documents_df(spark, rows[::2]), order)
    actual = ppm.score(make_documents_df(spark, rows), model, shard_bytes).collect()

    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert len(actual) == len(rows)
    rows_by_key = {(row.doc_id, row.n_bytes): row for row in actual}
    for doc_id, text in rows:
        row, tokens = rows_by_key[doc_id, len((text or "").encode())], tokenize(text)
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(base_score)
        assert row.score == pytest.approx(reference_model.score(text))


def test_reference_model_probabilities_sum_to_one():
    reference_model = ReferencePPMModel([prose(1, 300)], 4)
    alphabet = [byte for byte in range(256) if not ord("B") <= byte <= ord("Z")]
    for context in (b" the", b"zzzt", b"AAAA"):
        assert sum(
            reference_model.probability(context, byte) for byte in alphabet
        ) == pytest.approx(1)


def test_unseen_prose_scores_higher_than_reversed_text(spark):
    model = ppm.train(make_documents_df(spark, [(i, prose(i, 200)) for i in range(20)]))
    scores_df = ppm.score(
        make_documents_df(spark, [(0, prose(50, 200)), (1, prose(50, 200)[::-1])]),
        model,
    )
    forward_score, reversed_score = (
        row.score for row in scores_df.orderBy("doc_id").collect()
    )
    assert 2 * forward_score > reversed_score


def test_train_and_score_handle_empty_input(spark):
    model = ppm.train(make_documents_df(spark, []))
    assert ppm.score(make_documents_df(spark, []), model).count() == 0
    (row,) = ppm.score(make_documents_df(spark, [(1, "ab")]), model).collect()
    assert (row.n_known, row.base_score) == (0, 0)
    assert row.score == pytest.approx(-3 * math.log10(ppm.ALPHABET_SIZE))
