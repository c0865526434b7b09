"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tariffloom.llm import near_duplicates
from tariffloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tariffloom.session import settings
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    prose,
    to_sorted_tuples,
    split_words,
)
from tests.support.query_plans import get_physical_plan


def groups_by_brute_force(rows, percent):
    texts = [split_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
        for w in texts
    ]
    groups = [{i} for i in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def make_near_duplicate_rows():
    """Build a cluster of variants of one text, a chain of edits to another, and short texts."""
    rng = random.Random(5)

    def replace_random_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"w{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    cluster = [prose(1, 150).split()]
    for _ in range(90):
        cluster.append(
            replace_random_words(
                rng.choice([cluster[0], cluster[0], cluster[-1]]), rng.randrange(5)
            )
        )
    chain = [prose(2, 150).split()]
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 2))
    texts = [" ".join(words) for words in cluster + chain]
    texts += ["a b c", "A  b\nC", "a b", "a b c d e", "a b c d e", "É b", "é b"]
    rng.shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_rows()


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(85), SimilarityConfig(85, block_texts=8)],
    ids=["whole cells", "blocks"],
)
def test_groups_match_brute_force(spark, similarity):
    rows = make_near_duplicate_rows()
    actual = (
        near_duplicate_groups(make_documents_df(spark, rows), similarity)
        .drop("digest")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        groups_by_brute_force(rows, similarity.percent)
    )


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    words = [f"w{i}" for i in range(104)]
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:84], words[21:])
    )
    rows = [
        (3, full_text),
        (2, at_threshold),
        (2, at_threshold),
        (1, below_threshold),
        (7, None),
        (8, None),
        (None, "x"),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (2, at_threshold),
        (1, below_threshold),
        (7, None),
        (8, None),
        (None, "x"),
    ]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark):
    distinct_rows = [(i, prose(i, 40)) for i in range(20)]
    docs = make_documents_df(spark, distinct_rows + distinct_rows[:1] * 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(docs).select("doc_id", "text")
        plan = get_physical_plan(deduplicated_df)
        assert to_sorted_tuples(deduplicated_df.collect()) == to_sorted_tuples(
            distinct_rows
        )
    assert (
        plan.index("LeftSemi") < plan.index("Exchange") < plan.index("partial_min_by")
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_threshold_increases_with_similarity():
    assert [SimilarityConfig(percent).threshold for percent in (80, 85, 100)] == [
        34,
        39,
        64,
    ]


def test_rejects_zero_similarity():
    with pytest.raises(ValueError, match="1 to 100"):
        SimilarityConfig(0)


@pytest.fixture
def tiled(monkeypatch):
    """Capture the tile DataFrames built for cross-block comparisons."""
    captured_dfs = []
    tiles_across_blocks = near_duplicates._tiles_across_blocks

    def spy(members):
        captured_dfs.append(tiles_across_blocks(members))
        return captured_dfs[-1]

    monkeypatch.setattr(near_duplicates, "_tiles_across_blocks", spy)
    return captured_dfs


def fill_template(template, variant_id, positions):
    return " ".join(
        f"w{variant_id}" if i in positions else word for i, word in enumerate(template)
    )


def test_variants_similar_only_to_original_skip_cross_block_tiling(spark, tiled):
    rng = random.Random(7)
    original = prose(3, 150).split()
    rows = [
        (i, fill_template(original, i, rng.sample(range(150), 2))) for i in range(600)
    ]
    rows.append((600, " ".join(original)))
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(85, block_texts=32)
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert tiled == []


def test_pairs_just_below_threshold_are_pruned_without_losing_matches(spark, tiled):
    rng = random.Random(8)
    template = prose(4, 150).split()
    field_positions = [rng.sample(range(5, 145, 6), 3) for _ in range(600)]
    texts = [
        fill_template(template, i, positions)
        for i, positions in enumerate(field_positions)
    ]
    texts += [
        " ".join(template),
        " ".join(template[:135]),
        texts[0] + " more",
        texts[1].split(" ", 9)[9],
    ]
    rows = list(enumerate(texts))
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(85, block_texts=16)
    )
    assert to_sorted_tuples(groups_df.drop("digest").collect()) == to_sorted_tuples(
        groups_by_brute_force(rows, 85)
    )
    (tiles,) = tiled
    assert tiles.count() < 3 * tiles.select("cell", "digest").distinct().count()


def test_templated_texts_are_compared_only_when_sharing_a_field_value(spark, tiled):
    rng = random.Random(10)
    template = prose(5, 150).split()
    field_positions = range(20, 140, 30)

    def generate_word(position):
        return (
            f"entry{rng.randrange(120)}"
            if position in field_positions
            else template[position]
        )

    rows = [(i, " ".join(map(generate_word, range(150)))) for i in range(900)]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(85, block_texts=32)
    )
    assert to_sorted_tuples(groups_df.drop("digest").collect()) == to_sorted_tuples(
        groups_by_brute_force(rows, 85)
    )
    (tiles,) = tiled
    assert tiles.count() < 8 * len(rows)


def test_tiles_are_small_and_cover_all_pairs_within_partner_limit(spark):
    rng = random.Random(9)
    rows = [
        (
            f"cell {i % 2}",
            str(i),
            rng.random() < 0.6,
            rng.randrange(40, 48),
            rng.randrange(36, 50),
        )
        for i in range(400)
    ]
    schema = (
        "cell string, digest string, loose boolean, n_shingles long, partner_limit long"
    )
    members = spark.createDataFrame(rows, schema).selectExpr("*", "0.1 AS load")
    tiles, tile_sizes = defaultdict(set), Counter()
    for cell, digest, side, *tile in near_duplicates._tiles_across_blocks(
        members
    ).collect():
        tiles[digest, side].add((cell, *tile))
        tile_sizes[(cell, *tile)] += 1
    assert max(tile_sizes.values()) <= 40
    for cell, digest, loose, _, limit in rows:
        candidates = [
            row[1] for row in rows if loose and row[0] == cell and row[3] <= limit
        ]
        assert all(tiles[digest, 1] & tiles[candidate, -1] for candidate in candidates)
