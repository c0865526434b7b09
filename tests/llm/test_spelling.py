"""Test spelling variant detection against brute-force edit generation. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tariffloom.llm import spelling
from tariffloom.llm.position_index import PositionIndex
from tariffloom.session import settings
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    to_sorted_tuples,
)
from tests.support.query_plans import assert_scalable


def extract_letter_runs(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", ascii_lower(text))


def generate_edits(word: str, alphabet: set[str]) -> set[str]:
    splits = [(word[:i], word[j:]) for i in range(len(word) + 1) for j in (i, i + 1)]
    return {
        head + letter + tail for head, tail in splits for letter in ("", *alphabet)
    } - {word}


def variants_by_brute_force(counts: dict[str, int]) -> list[tuple]:
    alphabet = set("".join(counts))
    neighbours = {
        word: generate_edits(word, alphabet) & counts.keys() for word in counts
    }
    best = {
        w: min(neighbours[w], key=lambda other: (-counts[other], other))
        for w in counts
        if neighbours[w]
    }
    forms = {
        word: form for word, form in best.items() if counts[form] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]


def count_frequent_words(words) -> dict[str, int]:
    return {word: n for word, n in Counter(words).items() if len(word) >= 6 and n >= 5}


def create_vocabulary_df(spark, counts: dict[str, int]):
    words_df = spark.createDataFrame(list(counts.items()), "word string, n long")
    return words_df.withColumns(
        {name: F.lit(name) for name in ("form", "root", "cell", "length")}
    )


def test_position_index_finds_exactly_the_words_at_edit_distance_one():
    words = list(product(range(3), repeat=4))
    queries = words + list(product(range(3), repeat=5))
    padded = np.array([(*query, 0)[:5] for query in queries])
    is_longer = np.array([len(query) == 5 for query in queries])
    matches = zip(*PositionIndex(np.array(words), 3).near(padded, is_longer))

    strings = ["".join(map(str, query)) for query in queries]
    expected = [
        (q, w) for q in strings for w in generate_edits(q, set("012")) if len(w) == 4
    ]
    assert sorted((strings[query], strings[word]) for query, word in matches) == sorted(
        expected
    )


@pytest.mark.parametrize("cell_words", [spelling.WORDS_PER_CELL, 12])
def test_groups_dense_vocabulary_with_tied_counts(spark, cell_words):
    rng = random.Random(3)
    words = {"".join(rng.choices("abÉ😀", k=rng.randint(1, 9))) for _ in range(6000)}
    counts = {word: 5 ** rng.randint(0, 4) for word in sorted(words)}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        groups_df = spelling.group_variants(
            create_vocabulary_df(spark, counts), cell_words=cell_words
        )
    assert to_sorted_tuples(groups_df.collect()) == to_sorted_tuples(
        variants_by_brute_force(counts)
    )


def test_long_variant_chain_resolves_to_one_root(spark):
    counts = {"b" * i + "a" * (20 - i): 5**i for i in range(21)}
    counts |= {"lonely": 5, "almost": 5, "almosts": 24, "z" * 5000: 5, "z" * 5001: 25}
    groups = spelling.group_variants(
        create_vocabulary_df(spark, counts | {None: 9, "": 9})
    ).collect()
    assert to_sorted_tuples(groups) == to_sorted_tuples(variants_by_brute_force(counts))
    assert {row.root for row in groups} == {
        "b" * 20,
        "lonely",
        "almost",
        "almosts",
        "z" * 5001,
    }


def test_common_prefix_does_not_skew_cells(spark):
    counts = {
        "interconnect" + "".join(suffix): 5 for suffix in product("abcdefgh", repeat=4)
    }
    words_df = create_vocabulary_df(spark, counts)
    cell_sizes_df = spelling._assign_cells(words_df, 100).groupBy("cell").count()
    max_cell_size, total_entries = cell_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_cell_size <= 100 and total_entries <= 16 * len(counts)

    pairs_df = spelling.find_near_pairs(words_df, 100)
    assert_scalable(pairs_df)
    assert pairs_df.count() == len(counts) * 4 * 7 // 2


def test_groups_variants_from_edge_case_documents(spark):
    rows = (
        make_edge_case_rows()
        + [(1, "ÉCOLES écoles Straße×2 naïve_words" + " École5" * 3)] * 6
    )
    counts = count_frequent_words(
        word for _, text in rows for word in extract_letter_runs(text)
    )
    assert {"Écoles", "écoles", "straße×"} < counts.keys()
    groups_df = spelling.group_variants(
        spelling.count_words(spelling.extract_words(make_documents_df(spark, rows)))
    )
    assert to_sorted_tuples(groups_df.collect()) == to_sorted_tuples(
        variants_by_brute_force(counts)
    )


def test_handles_empty_input_and_rejects_invalid_ratio(spark):
    words_df = spelling.count_words(
        spelling.extract_words(make_documents_df(spark, []))
    )
    assert spelling.group_variants(words_df).collect() == []
    with pytest.raises(ValueError, match="above 1"):
        spelling.group_variants(words_df, ratio=1)
