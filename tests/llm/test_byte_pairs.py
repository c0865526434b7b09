"""Tests that byte-pair encoding matches tiktoken and round-trips to the original text."""

import base64
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tariffloom.llm import byte_pairs
from tariffloom.llm.byte_pairs import PrefixTable, Vocabulary
from tariffloom.llm.queries import BYTE_PAIR_RANKS
from tariffloom.llm.texts import Texts
from tariffloom.llm.word_cache import WordCache, resolve_tokenizer_path
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    to_sorted_tuples,
)

TEXT_STRATEGY = st.text("aaeethn é漢-0", max_size=120)
EDITS_SCHEMA = "doc_id long, ids array<int>, start int, end int, text string"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(byte_pairs.read_ranks(resolve_tokenizer_path(BYTE_PAIR_RANKS)))


def build_tiktoken_encoding(vocabulary, pattern):
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def unsplit(vocabulary):
    return build_tiktoken_encoding(vocabulary, r"(?s).+")


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary):
    whitespace_text = "".join(
        f"a {c}b {c} {c}{c} '{c}s" for c in "\t\n\x1c\x1f\x85\xa0  　©"
    )
    rows = [
        *make_edge_case_rows(),
        (1, whitespace_text),
        (2, "I'll've  'd 12 ٣4  \n\n end  "),
        (3, " "),
        (4, "x"),
    ]
    encoded_df = byte_pairs.encode(make_documents_df(spark, rows), vocabulary.ranks)
    actual = encoded_df.withColumn(
        "bytes", byte_pairs.decode("ids", vocabulary.ranks)
    ).collect()
    reference_encode = build_tiktoken_encoding(
        vocabulary, byte_pairs.SPLIT_PATTERN
    ).encode_ordinary
    assert to_sorted_tuples(
        (i, ids, bytes(data)) for i, ids, data in actual
    ) == to_sorted_tuples(
        (i, reference_encode(text or ""), (text or "").encode()) for i, text in rows
    )


def test_unicode_character_classes_match_tiktoken(spark, vocabulary):
    # An apostrophe starts a new pre-token after a letter or digit, and attaches to anything else.
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    words = [f" {chr(code_point)}'s" for code_point in code_points]
    rows = [(i, "".join(words[i : i + 4096])) for i in range(0, len(words), 4096)]
    actual = dict(
        byte_pairs.encode(make_documents_df(spark, rows), vocabulary.ranks).collect()
    )
    reference_encode = build_tiktoken_encoding(
        vocabulary, byte_pairs.SPLIT_PATTERN
    ).encode_ordinary
    assert [i for i, text in rows if actual[i] != reference_encode(text)] == []


def test_encode_handles_empty_input_and_decode_rejects_unknown_id(spark, vocabulary):
    assert (
        byte_pairs.encode(make_documents_df(spark, []), vocabulary.ranks).count() == 0
    )
    unknown_id_df = spark.range(1).selectExpr("array(int(id) + 99999) AS ids")
    with pytest.raises(Exception, match="no token with this id"):
        unknown_id_df.select(byte_pairs.decode("ids", vocabulary.ranks)).collect()


@settings(deadline=None)
@given(parts=st.lists(TEXT_STRATEGY, max_size=4))
def test_incremental_append_matches_full_encoding(vocabulary, unsplit, parts):
    table, text = PrefixTable(vocabulary), ""
    for part in parts:
        text += part
        assert table.append(part.encode()).ids() == unsplit.encode_ordinary(text)


@settings(deadline=None)
@given(head=TEXT_STRATEGY, old=TEXT_STRATEGY, new=TEXT_STRATEGY, tail=TEXT_STRATEGY)
def test_incremental_replace_matches_full_encoding(
    vocabulary, unsplit, head, old, new, tail
):
    table = PrefixTable(vocabulary).append((head + old + 5 * tail).encode())
    table.replace(len(head.encode()), len((head + old).encode()), new.encode())
    assert table.ids() == unsplit.encode_ordinary(head + new + 5 * tail)


def test_apply_edits_matches_encoding_of_edited_text(spark, vocabulary):
    rng = random.Random(3)
    reference_encode = build_tiktoken_encoding(
        vocabulary, byte_pairs.SPLIT_PATTERN
    ).encode_ordinary
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\xa0",
        "the",
        "re",
        "'",
        "s",
        "é",
        "漢",
        "😀",
        "12",
        ".",
    ]

    def generate_text(part_limit):
        return "".join(rng.choices(parts, k=rng.randrange(part_limit)))

    rows, expected = [], {}
    for i, text in enumerate(
        [prose(1, 30_000), *(generate_text(25) for _ in range(3000))]
    ):
        start = rng.randint(0, len(text))
        replacement = generate_text(4)
        end = start + rng.randrange(6)
        rows.append((i, reference_encode(text), start, end, replacement))
        expected[i] = reference_encode(text[:start] + replacement + text[end:])
    edits = spark.createDataFrame(rows, EDITS_SCHEMA).coalesce(2)
    assert dict(byte_pairs.apply_edits(edits, vocabulary.ranks).collect()) == expected


def test_apply_edits_handles_nulls_and_out_of_range_offsets(spark, vocabulary):
    reference_encode = build_tiktoken_encoding(
        vocabulary, byte_pairs.SPLIT_PATTERN
    ).encode_ordinary
    original_ids = reference_encode("one two")
    cases = [
        ((original_ids, None, None, "fold"), "one twofold"),
        ((original_ids, 3, None, "s"), "ones two"),
        ((original_ids, 3, 1, "s"), "ones two"),
        ((original_ids, -4, 4, None), "two"),
        ((original_ids, 50, 60, "!"), "one two!"),
        ((None, 0, 5, "new"), "new"),
        ((None, None, None, None), ""),
    ]
    edits = spark.createDataFrame(
        [(None, *edit) for edit, _ in cases], EDITS_SCHEMA
    ).coalesce(1)
    actual = byte_pairs.apply_edits(edits, vocabulary.ranks).collect()
    assert list(map(tuple, actual)) == [
        (None, reference_encode(text)) for _, text in cases
    ]
    assert byte_pairs.apply_edits(edits.limit(0), vocabulary.ranks).count() == 0


def test_ranks_must_cover_every_byte(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="some byte"):
        byte_pairs.read_ranks(str(tmp_path / "ranks"))


def test_full_cache_still_encodes_every_word():
    def encode_as_bytes(words):
        return pa.array([list(word.encode()) for word in words], pa.list_(pa.int32()))

    cache = WordCache(encode_as_bytes, size=2)
    for text in ("a b c a d", "d c e b", ""):
        texts = Texts.of(pa.array([text]))
        (ids,) = cache.encode(texts, texts.words()).to_pylist()
        assert bytes(ids).decode() == text.replace(" ", "")
