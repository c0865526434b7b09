"""Test the manifest against reference Merkle trees built level by level in pure Python."""

from bisect import bisect
from collections import defaultdict
from functools import reduce
from hashlib import sha256
from itertools import count

import numpy as np
import pytest
from pyspark.sql import functions as F

from tariffloom.llm.manifest import Manifest, leaf
from tariffloom.llm.postorder import Tree
from tariffloom.llm.queries import manifest_audit
from tariffloom.session import settings
from tests.llm.corpora import make_edge_case_rows, prose, to_sorted_tuples
from tests.support.frames import values
from tests.support.query_plans import assert_scalable, get_physical_plan

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
CONFLICTING_COLUMNS = [
    "tree",
    "leaf",
    "index",
    "size",
    "block",
    "serial",
    "proof",
    "root",
    "note",
]


def compute_digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return compute_digest(
        "-" if v is None else f"{len(str(v).encode())}:{v}" for v in row
    )


def build_merkle_levels(leaves: list[str], arity: int) -> list[list[str]]:
    levels = [leaves]
    while len(nodes := levels[-1]) > 1:
        levels.append(
            [compute_digest(nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
        )
    return levels


def build_proof_steps(
    levels: list[list[str]], index: int, arity: int
) -> list[tuple[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        start = index - index % arity
        steps.append(
            ("".join(nodes[start:index]), "".join(nodes[index + 1 : start + arity]))
        )
        index //= arity
    return steps


def proofs_by_brute_force(rows, arity: int = 3) -> list[tuple]:
    """Return a (row, subroot, root, proof steps) tuple for each row."""
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_merkle_levels(list(map(leaf_of, by_source[source])), arity)
        for source in sources
    ]
    top_tree = build_merkle_levels([tree[-1][0] for tree in trees], arity)
    return [
        (
            row,
            tree[-1][0],
            top_tree[-1][0],
            build_proof_steps(tree, index, arity)
            + build_proof_steps(top_tree, source_index, arity),
        )
        for source_index, (source, tree) in enumerate(zip(sources, trees))
        for index, row in enumerate(by_source[source])
    ]


def audit_by_brute_force(rows, transform_row) -> list[tuple]:
    audit_rows = []
    for row, subroot, root, steps in proofs_by_brute_force(rows):
        node = leaf_of(transform_row(row))
        for left, right in steps:
            node = compute_digest([left, node, right])
        siblings_digest = compute_digest(left + right for left, right in steps)
        audit_rows.append(
            (row[0], leaf_of(row), subroot, root, siblings_digest, node, node == root)
        )
    return audit_rows


def traverse_postorder(levels: list[list], arity: int, level: int, index: int = 0):
    if level:
        for child in range(
            index * arity, min((index + 1) * arity, len(levels[level - 1]))
        ):
            yield from traverse_postorder(levels, arity, level - 1, child)
    yield level, index


def documents(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_mixed_source_rows() -> list[tuple]:
    """Build rows for sources sized near powers of three, plus edge cases with a null source."""
    sizes = {"": 1, "-": 2, "a": 3, "B": 4, "é": 9, "\uffff": 10, "😀": 28, "hot": 250}
    ids = count(1000, -7)
    rows = [
        (i := next(ids), s, "en", 9, prose(i, 9))
        for s in sizes
        for _ in range(sizes[s])
    ]
    rows += [
        (doc_id, None, None, text and len(text), text)
        for doc_id, text in make_edge_case_rows()
        if text
    ]
    return rows + [(1, None, "", 0, ""), (1, None, None, None, None), (None,) * 5] * 12


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_tree_position_and_append_match_postorder_traversal(arity):
    for size in range(1, 131):
        tree, levels = Tree(size, arity), build_merkle_levels(
            list(map(str, range(size))), arity
        )
        traversal = list(traverse_postorder(levels, arity, len(levels) - 1))
        assert tree.position(*np.array(traversal).T).tolist() == list(
            range(len(traversal))
        )
        expected_log = [levels[level][index] for level, index in traversal]
        assert tree.append(levels[0], 0, range(tree.height())) == (
            list(range(len(traversal))),
            expected_log,
        )


@pytest.mark.parametrize(("arity", "block_levels"), [(3, 7), (3, 2), (2, 3)])
def test_proofs_and_log_are_independent_of_block_size(spark, arity, block_levels):
    rows = make_mixed_source_rows()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = Manifest.build(
            documents(spark, rows), arity=arity, block_levels=block_levels
        )
    proof_rows = manifest.prove().collect()
    assert to_sorted_tuples(
        (r.leaf, r.subroot, r.root, list(map(tuple, r.proof))) for r in proof_rows
    ) == (
        to_sorted_tuples(
            (leaf_of(row), *rest) for row, *rest in proofs_by_brute_force(rows, arity)
        )
    )

    levels = build_merkle_levels(
        [leaf_of(row) for row in sorted(r for r in rows if r[1] == "hot")], arity
    )
    expected_log = [
        levels[level][index]
        for level, index in traverse_postorder(levels, arity, len(levels) - 1)
    ]
    log_df = manifest.documents.log().where("tree = ':hot'").drop("tree")
    assert sorted(log_df.collect()) == list(enumerate(expected_log))
    (max_block_size,) = (
        manifest.documents.tiers[0].agg(F.max(F.size("digests"))).first()
    )
    assert max_block_size < 2 * arity**block_levels


def test_audit_flags_exactly_the_modified_texts(spark):
    rows = make_mixed_source_rows()
    docs = documents(spark, rows).selectExpr("*", r"replace(text, '\n') AS later")
    audit_df = manifest_audit(docs, "later")
    expected = audit_by_brute_force(
        rows, lambda r: (*r[:4], r[4] and r[4].replace("\n", ""))
    )
    assert to_sorted_tuples(audit_df.collect()) == to_sorted_tuples(expected)
    assert {row[-1] for row in expected} == {True, False}
    assert_scalable(audit_df)
    assert (
        "Exchange" not in get_physical_plan(audit_df).split("FlatMapCoGroupsInArrow")[0]
    )


def test_stored_manifest_verifies_later_delivery(spark, tmp_path):
    rows = [(i, f"source {i % 2}", "en", 5, prose(i, 5)) for i in range(40)]
    root = Manifest.build(documents(spark, rows), str(tmp_path), block_levels=2).root()
    with pytest.raises(FileExistsError):
        Manifest.build(documents(spark, rows), str(tmp_path))

    manifest = Manifest.load(spark, str(tmp_path))
    delivery_df = documents(spark, [rows[3], (*rows[30][:2], "fr", *rows[30][3:])])
    joined_df = manifest.entries.join(
        delivery_df.select("doc_id", leaf().alias("found")), "doc_id"
    )
    result_df = manifest.verify(joined_df, "found").select("doc_id", "root", "verified")
    assert sorted(result_df.collect()) == [(3, root, True), (30, root, False)]


def test_append_matches_full_build_and_rebuilds_only_partial_blocks(spark, tmp_path):
    # Cumulative row count per source after each of three batches. A block holds nine leaves.
    sizes = {
        "grows": (20, 27, 85),
        "full": (9, 9, 10),
        "rests": (11, 11, 11),
        None: (0, 1, 2),
    }
    rows = [
        (i, source, "en", 5, prose(i, 5))
        for source in sizes
        for i in range(sizes[source][-1])
    ]
    initial_df, *incremental_dfs = (
        documents(
            spark, [row for row in rows if bisect(sizes[row[1]], row[0]) == batch_index]
        )
        for batch_index in range(3)
    )
    root = Manifest.build(initial_df, str(tmp_path), block_levels=2).root()
    stored_manifest = Manifest.load(spark, str(tmp_path))
    manifest = reduce(Manifest.append, incremental_dfs, stored_manifest)

    proof_rows = manifest.prove().collect()
    assert to_sorted_tuples(
        (r.leaf, r.subroot, r.root, list(map(tuple, r.proof))) for r in proof_rows
    ) == (
        to_sorted_tuples(
            (leaf_of(row), *rest) for row, *rest in proofs_by_brute_force(rows)
        )
    )
    size_at_build_df = (
        manifest.documents.tiers[0]
        .where("tree = ':grows'")
        .orderBy("block")
        .select("size")
    )
    assert values(size_at_build_df) == [20, 20, 27] + [85] * 7
    assert stored_manifest.root() == root


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    row = (7, "web", "en", 2, "hé")
    (proof_row,) = Manifest.build(documents(spark, [row])).prove().collect()
    assert (
        proof_row.leaf
        == proof_row.subroot
        == proof_row.root
        == compute_digest("1:73:web2:en1:23:hé")
    )
    assert proof_row.proof == []

    empty_manifest = Manifest.build(documents(spark, []))
    assert empty_manifest.root() is None and empty_manifest.prove().collect() == []


def test_reconcile_reports_status_per_document(spark):
    def make_docs(*rows):
        docs = spark.createDataFrame(
            [(i, source, "en", 1, text) for source, i, text in rows], SCHEMA
        )
        return docs.withColumns(
            {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, "listed", "verdict")}
        )

    unchanged_rows = [
        ("a", 1, "x" * 100_000),
        (None, None, None),
        ("a", 2, "tied"),
        ("a", 2, "ids"),
    ]
    duplicate_rows = [("a", 3, "twice")] * 2
    manifest = Manifest.build(
        make_docs(*unchanged_rows, *duplicate_rows, ("a", 4, None), ("a", 5, "moved"))
    )
    delivery_df = make_docs(
        *unchanged_rows, duplicate_rows[0], ("a", 4, ""), ("b", 5, "moved")
    )
    assert to_sorted_tuples(
        manifest.reconcile(delivery_df).collect()
    ) == to_sorted_tuples(
        [
            ("a", 1, 1, 1, 1, "intact"),
            (None, None, 1, 1, 1, "intact"),
            ("a", 2, 2, 2, 2, "intact"),
            ("a", 3, 2, 1, 1, "missing"),
            ("a", 4, 1, 1, 0, "changed"),
            ("a", 5, 1, 0, 0, "missing"),
            ("b", 5, 0, 1, 0, "unlisted"),
        ]
    )
    assert set(values(manifest.reconcile(make_docs()).select("verdict"))) == {"missing"}
