"""Test that chunks match the tokenizer's IDs and are all packed into sequences without gaps."""

import random
import struct
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tariffloom.llm.packing import best_two_fit, pack, tokenize_into_pieces
from tariffloom.llm.queries import PACKING_TOKENIZER
from tariffloom.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    to_sorted_tuples,
)


def test_chunks_match_tokenizer_and_are_packed_contiguously(spark):
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    capacity = 128
    rows = [(i, prose(i, i)) for i in range(70)] + make_edge_case_rows()
    rows += [
        (70, "a " * 127),
        (71, "a " * 128),
        (72, "end"),
        (73, ". <|ENDOFTEXT|> x.$ y.'s É"),
    ]
    rows += [(74, "H\u0331a J\u030ca T\u0308a T\u0344a W\u030aa Y\u030aa A\u030aa J")]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )

    actual = pack(
        tokenize_into_pieces(make_documents_df(spark, rows), path, capacity, 1),
        capacity,
        300,
    ).collect()

    assert to_sorted_tuples(
        (*row[:4], bytes(row.ids)) for row in actual
    ) == to_sorted_tuples(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / capacity


def test_empty_input_returns_no_chunks(spark):
    chunks_df = tokenize_into_pieces(
        make_documents_df(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 8, 1
    )
    assert pack(chunks_df, 8).count() == 0


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokenize_into_pieces(
            make_documents_df(spark, []),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            8,
            1,
        )


def test_best_two_fit_uses_fewer_sequences_than_greedy_packing():
    assert list(best_two_fit([4, 4, 3, 3, 3, 3], 10)) == [[4, 3, 3], [4, 3, 3]]


@given(st.lists(st.integers(1, 20)))
def test_every_length_is_packed_once(lengths):
    sequences = list(best_two_fit(lengths, 20))
    assert sorted(sum(sequences, [])) == sorted(lengths)
    assert all(sum(sequence) <= 20 for sequence in sequences)


def test_packing_is_near_optimal_for_large_input():
    rng = random.Random(1)
    lengths = [min(4096, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(20_000)]
    assert len(list(best_two_fit(lengths, 4096))) <= 1.001 * sum(lengths) / 4096
