"""Build a Merkle manifest: a root digest for a corpus and a short inclusion proof per document.

Each source has a Merkle tree over its documents, and a top-level tree combines the sources'
*subroots* into the *root*. Trees are stored as segmented postorder logs. Each segment is the
subtree over one aligned block of nodes, and the segment roots are the input to the next tier.
Proofs are built top-down: each segment receives the path above its root and adds its own siblings.

Tasks process one block at a time, regardless of source size. Text is hashed map-side, and neither
the text nor the finished proofs are ever shuffled. The nodes and positions of a complete block are
immutable, so appending documents only rebuilds the segments on a tree's right edge.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffloom.llm.arrays import lengths_to_offsets
from tariffloom.llm.postorder import Tree
from tariffloom.llm.texts import to_list_array
from tariffloom.operators.relational import (
    join_skewed_lookup,
    prevent_broadcast,
    union_by_name,
)
from tariffloom.sources.parquet_files import save_parquet
from tariffloom.sources.storage import StoragePath
from tariffloom.sources.workspace import materialize, create_scratch_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Each proof step holds the sibling digests to the left and right of the path at one level.
_PROOF_TYPE = "array<struct<before: string, after: string>>"
_BLOCK_KEY = ["tree", "block"]
_SEGMENTS_SCHEMA = """
    tree string, block long, size long, arity long, lowest long, highest long,
    positions array<long>, digests array<string>, digest string"""


def leaf(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Return a row's SHA-256 digest, encoding values as ``<byte length>:<text>``, null as ``-``."""
    string_cols = (
        (F.col(field) if type(field) is str else field).cast("string")
        for field in fields
    )
    length_prefixed = (
        F.concat(F.octet_length(col).cast("string"), F.lit(":"), col)
        for col in string_cols
    )
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def fold(digest: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root from a leaf digest and proof. It matches only if neither was altered."""
    return F.aggregate(
        proof,
        digest,
        lambda acc, step: F.sha2(F.concat(step.before, acc, step.after), 256),
    )


class TreeConfig(NamedTuple):
    """The number of children per node and the number of tree levels per block."""

    arity: int
    block_levels: int


@dataclass(frozen=True)
class Forest:
    """Persisted Merkle trees, with leaves in ``entries`` and one DataFrame of segments per tier.

    A row's ``size`` is the leaf count of its tree at the time the row was created.
    """

    entries: DataFrame
    tiers: Sequence[DataFrame]

    @classmethod
    def grow(
        cls,
        leaves: DataFrame,
        order: Sequence[str],
        folder: str,
        config: TreeConfig,
        earlier: "Forest | None" = None,
    ) -> "Forest":
        """Build a tree for each ``tree`` value, from its ``leaf`` digests in the given order.

        If an ``earlier`` forest is given, append to its leaves and reuse its complete segments.
        """
        arity, block_levels = config
        block_id = F.expr(f"index DIV {arity**block_levels}")
        indexed_leaves = _with_leaf_index(leaves, order)
        indexed_leaves = (
            earlier._followed_by(indexed_leaves) if earlier else indexed_leaves
        )
        entries = save_parquet(
            indexed_leaves.withColumn("block", block_id), f"{folder}/entries"
        )
        (max_size,) = entries.selectExpr("nvl(max(size), 0)").first()

        nodes = entries.selectExpr(*_BLOCK_KEY, "size", "index", "leaf AS digest")
        tiers = []
        earlier_tiers = iter(earlier.tiers if earlier else ())
        for start_level in range(0, Tree(max_size, arity).height() or 1, block_levels):
            levels = range(start_level, start_level + block_levels)
            segments = _build_tier(nodes, arity, levels, next(earlier_tiers, None))
            tiers.append(save_parquet(segments, f"{folder}/log/tier-{len(tiers)}"))
            nodes = _roots_as_nodes(tiers[-1], "size", "digest")
        return cls(entries, tiers)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forest":
        """Load the forest that :meth:`grow` wrote to ``folder``."""
        tier_ids = range(len(StoragePath(spark, f"{folder}/log").children("tier-*")))
        tiers = [
            spark.read.parquet(f"{folder}/log/tier-{tier_id}") for tier_id in tier_ids
        ]
        return cls(spark.read.parquet(f"{folder}/entries"), tiers)

    def roots(self) -> DataFrame:
        """Return each ``tree`` with its ``root`` digest."""
        return self.tiers[-1].selectExpr("tree", "digest AS root")

    def log(self) -> DataFrame:
        """Return one row per node with its ``tree``, postorder ``position`` and ``digest``."""
        nodes_sql = "arrays_zip(positions, digests)"
        non_root_nodes_sql = f"inline(slice({nodes_sql}, 1, size(digests) - 1))"
        lower_dfs = [
            tier.selectExpr("tree", non_root_nodes_sql) for tier in self.tiers[:-1]
        ]
        top_df = self.tiers[-1].selectExpr("tree", f"inline({nodes_sql})")
        return union_by_name([*lower_dfs, top_df]).toDF("tree", "position", "digest")

    def prove(self, entries: DataFrame, subroot_proofs: DataFrame) -> DataFrame:
        """Add each entry's tree ``subroot`` and inclusion ``proof``.

        ``subroot_proofs`` has both columns for each ``tree``: its root and the steps above it.
        """
        parent_proofs = subroot_proofs.selectExpr(
            "tree", "0L AS block", "subroot", "proof"
        )
        for upper_tier, lower_tier in pairwise(reversed(self.tiers)):
            proofs_df = _extract_proofs(
                _roots_as_nodes(lower_tier), upper_tier, parent_proofs
            )
            parent_proofs = proofs_df.selectExpr(
                "tree", "index AS block", "subroot", "proof"
            )
        return _extract_proofs(entries, self.tiers[0], parent_proofs)

    def _followed_by(self, new_entries: DataFrame) -> DataFrame:
        """Union existing and new entries, offsetting the new ones by each tree's current size."""
        tree_sizes = self.tiers[-1].selectExpr("tree", "size AS held")
        offset_cols = {
            name: F.col(name) + F.zeroifnull("held") for name in ("index", "size")
        }
        reindexed_df = (
            join_skewed_lookup(new_entries, tree_sizes, ["tree"], "left")
            .withColumns(offset_cols)
            .drop("held")
        )
        return union_by_name([self.entries, reindexed_df])


@dataclass(frozen=True)
class Manifest:
    """Merkle trees over each source's ``documents``, plus a top-level tree over the ``sources``."""

    documents: Forest
    sources: Forest
    shape: TreeConfig

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        *,
        arity: int = 3,
        block_levels: int = 7,
        note: Column | None = None,
    ) -> "Manifest":
        """Hash the ``FIELDS`` of every row, and store the trees in a new folder or scratch space.

        Leaves are sorted by ``doc_id``, nulls first, with ties broken by digest. Duplicate rows
        each get a leaf. Sources are sorted bytewise; null is its own source and sorts first. Null
        and empty values hash differently, and text is never truncated. Other columns are ignored,
        but an optional ``note`` computed from them is stored with each entry.

        A block spans ``block_levels`` levels, which bounds task memory without affecting digests.
        """
        if arity < 2 or block_levels < 1:
            raise ValueError(
                "A node needs two children or more, and a builder one level or more."
            )
        return cls._grow(docs, folder, TreeConfig(arity, block_levels), note)

    def append(self, docs: DataFrame, folder: str | None = None) -> "Manifest":
        """Return a new manifest with ``docs`` appended after each source's existing documents.

        This is equivalent to a full :meth:`build` if the new ids are higher than the existing ones.
        Existing text is not reread, and this manifest and its proofs remain valid.
        """
        return self._grow(docs, folder, self.shape, earlier=self.documents)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load a complete manifest that :meth:`build` or :meth:`append` wrote to ``folder``."""
        config_json = StoragePath(spark, f"{folder}/shape.json").read_text()
        if config_json is None:
            raise FileNotFoundError(f"{folder} holds no complete manifest.")
        forests = (
            Forest.load(spark, f"{folder}/{subfolder}")
            for subfolder in ("documents", "sources")
        )
        return cls(*forests, TreeConfig(**json.loads(config_json)))

    @property
    def entries(self) -> DataFrame:
        """One row per document with its ``source``, ``doc_id``, ``leaf`` digest and leaf index."""
        return self.documents.entries

    def root(self) -> str | None:
        """Return the root digest of the corpus, or None if the corpus is empty."""
        return self.sources.roots().agg(F.max("root")).first()[0]

    def prove(self, entries: DataFrame | None = None) -> DataFrame:
        """Add the inclusion ``proof``, ``subroot`` and ``root`` to ``entries`` (default: all)."""
        empty_proof = F.expr(f"CAST(array() AS {_PROOF_TYPE}) AS proof")
        root_proof = self.sources.roots().select(
            "tree", F.col("root").alias("subroot"), empty_proof
        )
        source_proofs = self.sources.prove(self.sources.entries, root_proof)
        subroot_proofs = source_proofs.selectExpr(
            "subtree AS tree", "leaf AS subroot", "proof"
        )
        doc_proofs = self.documents.prove(
            self.entries if entries is None else entries, subroot_proofs
        )
        return doc_proofs.withColumn("root", F.lit(self.root()).cast("string"))

    def verify(self, entries: DataFrame, leaf_digest: Column | str) -> DataFrame:
        """Build proofs for ``entries`` and flag whether ``leaf_digest`` reproduces the root."""
        recomputed_df = self.prove(entries).withColumn("folded_root", fold(leaf_digest))
        return recomputed_df.withColumn(
            "verified", F.col("folded_root") == F.col("root")
        )

    def reconcile(self, delivered_docs: DataFrame) -> DataFrame:
        """Compare a full delivery with the manifest, detecting changed, missing and extra rows.

        For each ``source`` and ``doc_id``, including nulls, count the rows that are ``listed``,
        ``delivered`` and ``matched`` on all fields. The ``verdict`` is 'intact' if all rows match,
        'missing' if only listed rows are unmatched, 'unlisted' if only delivered rows are, and
        'changed' if both. Aggregating a union instead of joining avoids fan-out on duplicate keys.
        """
        key_cols = [F.col("source").cast("string"), F.col("doc_id").cast("long")]
        listed_df = self.entries.select(*key_cols, "leaf", F.lit(True).alias("listed"))
        delivered_df = delivered_docs.select(
            *key_cols, leaf().alias("leaf"), F.lit(True).alias("delivered")
        )
        sides = ("listed", "delivered")
        verdict_sql = """CASE
            WHEN matched = listed AND matched = delivered THEN 'intact'
            WHEN matched = delivered THEN 'missing'
            WHEN matched = listed THEN 'unlisted'
            ELSE 'changed' END"""
        matched_count = F.sum(F.least(*sides)).alias("matched")
        return (
            union_by_name([listed_df, delivered_df])
            .groupBy("source", "doc_id", "leaf")
            .agg(*(F.count(side).alias(side) for side in sides))
            .groupBy("source", "doc_id")
            .agg(*(F.sum(side).alias(side) for side in sides), matched_count)
            .withColumn("verdict", F.expr(verdict_sql))
        )

    @classmethod
    def _grow(
        cls,
        docs: DataFrame,
        folder: str | None,
        config: TreeConfig,
        note: Column | None = None,
        earlier: Forest | None = None,
    ) -> "Manifest":
        spark = docs.sparkSession
        if folder and StoragePath(spark, folder).children():
            raise FileExistsError(
                f"A manifest is never replaced, and {folder} is not empty."
            )
        folder = folder or create_scratch_folder(spark, "manifest")
        leaves = docs.select(
            F.expr("nvl(':' || string(source), '') AS tree"),
            F.col("source").cast("string"),
            F.col("doc_id").cast("long"),
            leaf().alias("leaf"),
            *([] if note is None else [note.alias("note")]),
        )
        documents = Forest.grow(
            leaves, ["doc_id", "leaf"], f"{folder}/documents", config, earlier
        )
        subroots = documents.roots().selectExpr(
            "'' AS tree", "tree AS subtree", "root AS leaf"
        )
        sources = Forest.grow(subroots, ["subtree"], f"{folder}/sources", config)
        StoragePath(spark, f"{folder}/shape.json").write_text(
            json.dumps(config._asdict())
        )
        return cls(documents, sources, config)


def _with_leaf_index(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each leaf's ``index`` and its tree's ``size``, spreading large trees across tasks.

    Leaves are numbered within sorted range partitions, and the window runs only over per-partition
    counts. A unique id breaks ties so that equal rows can span partitions. The generated ids are
    materialized to keep them stable across task retries.
    """
    row_id = F.monotonically_increasing_id()
    sort_keys = ["tree", *order, "serial"]
    leaves_with_id = materialize(leaves.withColumn("serial", row_id), "leaves")
    sorted_df = leaves_with_id.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    position_cols = {"stretch": F.spark_partition_id(), "serial": row_id}
    numbered_df = materialize(sorted_df.withColumns(position_cols), "stretches")

    tree_window = Window.partitionBy("tree")
    row_count = F.col("length")
    offset = (
        F.sum(row_count).over(tree_window.orderBy("stretch"))
        - row_count
        - F.col("first")
    )
    partition_offsets = (
        numbered_df.groupBy("tree", "stretch")
        .agg(F.min("serial").alias("first"), F.count("*").alias("length"))
        .select(
            "tree",
            "stretch",
            offset.alias("shift"),
            F.sum(row_count).over(tree_window).alias("size"),
        )
    )
    joined_df = numbered_df.join(partition_offsets, ["tree", "stretch"])
    return joined_df.selectExpr(*leaves.columns, "serial + shift AS index", "size")


def _roots_as_nodes(segments: DataFrame, *columns: str) -> DataFrame:
    return segments.selectExpr("tree", "parent AS block", "block AS index", *columns)


def _build_tier(
    nodes: DataFrame, arity: int, levels: range, earlier: DataFrame | None
) -> DataFrame:
    """Build each block's segment with its ``parent``, reusing complete ``earlier`` segments."""
    if earlier is None:
        parent_sql = f"block DIV {arity ** len(levels)} AS parent"
        return _build_segments(nodes, arity, levels).selectExpr("*", parent_sql)
    complete_df = earlier.where(f"block < size DIV {arity**levels.stop}")
    return complete_df.union(
        _build_tier(
            nodes.join(complete_df, _BLOCK_KEY, "left_anti"), arity, levels, None
        )
    )


def _build_segments(nodes: DataFrame, arity: int, levels: range) -> DataFrame:
    """Build one segment per block. A tree that is already complete passes its root through."""

    def build_segment(block: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        (first_row,) = block.slice(0, 1).to_pylist()
        tree = Tree(pc.max(block["size"]).as_py(), arity)
        start_level, end_level = (
            min(level, tree.height()) for level in (levels.start, levels.stop)
        )
        input_digests = block["digest"].to_pylist()
        positions, digests = tree.append(
            input_digests, first_row.pop("index"), range(start_level, end_level)
        )
        metadata = tree._asdict() | {"lowest": start_level, "highest": end_level}
        log_fields = {"positions": positions, "digests": digests, "digest": digests[-1]}
        return pa.Table.from_pylist([first_row | metadata | log_fields])

    return nodes.groupBy(*_BLOCK_KEY).applyInArrow(build_segment, _SEGMENTS_SCHEMA)


def _extract_proofs(
    nodes: DataFrame, segments: DataFrame, parent_proofs: DataFrame
) -> DataFrame:
    """Build each node's proof from its siblings in the segment, then the segment root's proof."""

    def add_proofs(block_nodes: pa.Table, segment: pa.Table) -> pa.Table:
        if not block_nodes.num_rows:
            return pa.table({})
        subroots = pa.repeat(segment["subroot"][0], block_nodes.num_rows)
        proofs = _build_proof_array(segment, block_nodes["index"].to_numpy())
        return block_nodes.append_column("subroot", subroots).append_column(
            "proof", proofs
        )

    segments_with_proofs = prevent_broadcast(segments).join(parent_proofs, _BLOCK_KEY)
    proof_fields = StructType.fromDDL(f"subroot string, proof {_PROOF_TYPE}")
    schema = StructType([*nodes.schema, *proof_fields])
    return (
        nodes.groupBy(*_BLOCK_KEY)
        .cogroup(segments_with_proofs.groupBy(*_BLOCK_KEY))
        .applyInArrow(add_proofs, schema)
    )


def _build_proof_array(segment: pa.Table, indexes: np.ndarray) -> pa.ListArray:
    (metadata,) = segment.select(["size", "arity", "lowest", "highest"]).to_pylist()
    segment_positions, digests, parent_proof = (
        segment[name][0].values for name in ("positions", "digests", "proof")
    )
    levels = range(metadata["lowest"], metadata["highest"])
    sibling_positions, sides = Tree(metadata["size"], metadata["arity"]).siblings(
        indexes, levels
    )

    def concat_siblings(mask: np.ndarray) -> pa.Array:
        sibling_digests = digests.take(
            np.searchsorted(segment_positions.to_numpy(), sibling_positions[mask])
        )
        return pc.binary_join(
            to_list_array(lengths_to_offsets(mask.sum(axis=1)), sibling_digests), ""
        )

    local_steps = pa.StructArray.from_arrays(
        [concat_siblings(sides < 0), concat_siblings(sides > 0)],
        fields=parent_proof.type,
    )
    local_indexes = np.arange(len(local_steps)).reshape(len(indexes), len(levels))
    parent_indexes = np.tile(
        len(local_steps) + np.arange(len(parent_proof)), (len(indexes), 1)
    )
    step_indexes = np.hstack([local_indexes, parent_indexes])
    offsets = np.arange(len(indexes) + 1) * step_indexes.shape[1]
    return to_list_array(
        offsets,
        pa.concat_arrays([local_steps, parent_proof]).take(step_indexes.ravel()),
    )
