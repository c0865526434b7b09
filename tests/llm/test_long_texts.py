"""Texts are processed in chunks, which bounds memory usage without changing results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tariffloom.llm import (
    near_duplicates,
    ppm,
    quality,
    queries,
    repeated_bytes,
    repeated_words,
)
from tariffloom.llm.arrays import Tally
from tariffloom.llm.texts import ANYWHERE, AT_BLANKS, Texts
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    to_sorted_tuples,
)

PIECE_BYTES = "tariffloom.llm.texts.PIECE_BYTES"
BATCHES = st.lists(st.text("ab \n", max_size=30), min_size=1, max_size=6)


@given(BATCHES, st.integers(1, 9), st.integers(0, 4))
def test_each_window_is_in_exactly_one_chunk(batch, chunk_size, overlap):
    def sliding_windows(items, offsets):
        starts = (range(a, b - overlap) for a, b in zip(offsets[:-1], offsets[1:]))
        return [
            items[start : start + overlap + 1].tolist()
            for run in starts
            for start in run
        ]

    texts = Texts.of(pa.array(batch))
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(PIECE_BYTES, chunk_size)
        byte_windows = [
            sliding_windows(*chunk.texts) for chunk in texts.pieces(ANYWHERE, overlap)
        ]
        word_windows = [
            sliding_windows(chunk.hashes, chunk.spans.offsets)
            for chunk in texts.hashed_words(overlap)
        ]
        chunks_per_text = texts.map_pieces(AT_BLANKS, Texts.to_arrow).to_pylist()
    assert sum(byte_windows, []) == sliding_windows(*texts)
    assert sum(word_windows, []) == sliding_windows(
        texts.hashes(texts.words()), texts.words().offsets
    )
    assert [b"".join(chunks).decode() for chunks in chunks_per_text] == batch


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    passage = prose(1, 300)
    rows = make_edge_case_rows() + [
        (i, f"{prose(10 + i, 3 * i)} {passage}") for i in range(12)
    ]
    make_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = spark.range(6).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "report",
    [
        queries.language_model_scores,
        queries.packed_sequences,
        queries.repeated_byte_report,
        queries.quality_verdicts,
        queries.byte_pair_round_trip,
        queries.repeated_word_report,
        queries.near_duplicate_report,
    ],
)
def test_results_are_independent_of_chunk_size(spark, corpus, monkeypatch, report):
    unchunked_rows = to_sorted_tuples(report(spark, corpus).collect())
    monkeypatch.setattr(PIECE_BYTES, 150)
    monkeypatch.setattr(near_duplicates, "_SHINGLES_AT_ONCE", 150)
    chunked_rows = to_sorted_tuples(report(spark, corpus).collect())
    assert chunked_rows == [pytest.approx(row, abs=1e-6) for row in unchunked_rows]


@pytest.fixture(scope="module")
def long_text() -> pa.RecordBatch:
    """Return a batch containing a single 40 MB text of synthetic words."""
    words = np.array(prose(2, 5000).split(" "), object)
    return pa.record_batch(
        {"text": [" ".join(np.random.default_rng(2).choice(words, 5_000_000))]}
    )


def _build_word_seeds(batch):
    for words in Texts.of(batch["text"]).hashed_words(34):
        repeated_words._SeedIndex(words, 35, 12)


@pytest.mark.parametrize(
    "step",
    [
        lambda batch: ppm._update_counts(Tally(), Tally(), batch, 4),
        lambda batch: repeated_bytes._winnow_texts(Texts.of(batch["text"]), 200),
        lambda batch: quality._compute_metrics(Texts.of(batch["text"])),
        _build_word_seeds,
        lambda batch: near_duplicates._shingle_sets(Texts.of(batch["text"]), 5),
    ],
    ids=["n-grams", "anchors", "measures", "seeds", "shingles"],
)
def test_peak_memory_is_under_five_times_input_size(long_text, step):
    tracemalloc.start()
    try:
        step(long_text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * long_text.nbytes
