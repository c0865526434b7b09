"""Group near-duplicate texts by an inverted-index join on their MinHash signatures.

Two texts collide on a signature coordinate with a probability equal to the Jaccard similarity of
their shingles, so similar texts reach a collision count that dissimilar texts rarely do.

1. Deduplicate exact copies, and index each distinct text by its (coordinate, value) pairs.
2. Apply prefix filtering: with pairs sorted by ascending frequency, texts that reach the threshold
   must share a pair in their *prefixes*. Only those posting lists are merged; the long ones are
   just probed for candidates that can still reach the threshold (Li, Lu and Lu, 2008).
3. Merge posting lists with the same leader text into one *cell*, so a group of near-duplicates is
   compared about once rather than once per list. Cells are split into blocks of bounded size.
4. Verify the remaining candidates on their full shingle sets. Tasks return only spanning edges,
   never all pairs, and these are merged into connected components.
5. Compare texts that their own block did not link to the cell's leader with the other blocks too.
   Texts in these unresolved cells are repartitioned by their rarest shared shingles. The rank of
   such a shingle bounds the size of a matching text (Xiao et al., 2008). So filled-in copies of a
   template, all similar but below the threshold, are compared only if they share a filled-in value.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.llm.arrays import (
    GOLDEN_GAMMA,
    flag_run_starts,
    count_per_segment,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    label_components,
    window_hashes,
)
from tariffloom.llm.shards import (
    Shards,
    answers,
    flatten_messages,
    map_batches,
    count_repeated_keys,
    shard_count,
    stream_groups,
    build_count_messages,
)
from tariffloom.llm.texts import (
    Spans,
    Texts,
    chunks,
    id_and_text_columns,
    to_list_array,
)
from tariffloom.operators.graphs import find_connected_components, with_root
from tariffloom.operators.relational import (
    fan_out_join,
    join_skewed_lookup,
    prevent_broadcast,
    repartition_for_expansion,
)
from tariffloom.sources.workspace import materialize

_POSTINGS_SCHEMA = """
    digest string, doc_id long, n_shingles long, collisions double, prefix array<long>,
    sketch array<short>
"""
_RARE_SHINGLES_SCHEMA = """
    digest string, loose boolean, n_shingles long, shingles array<long>, limits array<long>
"""
_SIGNATURES_PER_SHARD = 16_384
_SHARD_BYTES = 4 << 20
_MATRIX_CELLS = 1 << 22
_SHINGLES_AT_ONCE = 1 << 21
# Salt buckets per cell for aggregations and joins; a window over a cell has at most this many rows.
_CELL_SALTS = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Texts match if the Jaccard similarity of their ``width``-word shingles is at least ``percent``.
    A pair exactly at that bound misses the collision threshold with a probability below
    ``miss_rate``. A block has about ``block_texts`` texts, or fewer if they are long.
    """

    percent: int = 80
    width: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-6
    block_texts: int = 512
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be from 1 to 100 percent.")

    @property
    def threshold(self) -> int:
        """The minimum number of collisions for a candidate pair."""
        num_hashes = self.coordinates
        collision_prob = self.percent / 100
        miss_prob = 0.0
        for hits in range(num_hashes):
            miss_prob += (
                math.comb(num_hashes, hits)
                * collision_prob**hits
                * (1 - collision_prob) ** (num_hashes - hits)
            )
            if miss_prob > self.miss_rate:
                return max(hits, 1)
        return num_hashes


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and text ``digest`` per row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    width forms a single shingle. A null or blank text has no shingles and matches nothing.
    ``component_id`` is the smallest non-null id in the connected component, and ``kept`` is true
    if it equals the row's own id. Duplicate rows get identical results. A long text is tokenized
    in chunks, and only its word hashes are held in memory in full.
    """
    texts = docs.select(id_and_text_columns())
    signatures = materialize(
        _compute_minhash_signatures(texts, similarity), "signatures"
    )
    non_empty = signatures.where("n_shingles > 0")
    distinct = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"),
    )
    num_shards = shard_count(signatures, signatures.count(), _SIGNATURES_PER_SHARD)
    prefixes = materialize(
        _filter_by_prefix(Shards(distinct, num_shards, ["digest"]), similarity),
        "postings",
    )
    roots = _find_component_roots(
        prefixes, _join_candidate_texts(prefixes, texts), similarity
    )

    with_roots = join_skewed_lookup(
        signatures.withColumnRenamed("digest", "node"), roots, ["node"], "left"
    )
    root = F.when(F.col("n_shingles") > 0, F.coalesce("root", "node"))
    with_roots = materialize(
        with_roots.select("doc_id", "n_shingles", "node", root.alias("root")), "roots"
    )
    min_ids = with_roots.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    component_id = F.coalesce("smallest", "doc_id")
    return join_skewed_lookup(with_roots, min_ids, ["root"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.col("node").alias("digest"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one copy of the row with the smallest id in each group, with all its columns."""
    representatives = near_duplicate_groups(docs, similarity).where("kept")
    rows = docs.select(*id_and_text_columns(), F.struct("*").alias("row"))
    rows = rows.select(_row_key(F.md5("text")), "row")
    # Aggregate before the join so that duplicate rows are combined map-side.
    deduplicated = rows.groupBy("identity").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return deduplicated.join(
        representatives.select(_row_key(F.col("digest"))), "identity", "semi"
    ).select("row.*")


def _row_key(digest: Column) -> Column:
    """Build a key that identifies a row even when ids are null or duplicated."""
    return F.concat_ws(":", "doc_id", digest).alias("identity")


def _shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and their offsets."""
    shingles, offsets = _hash_shingles(texts, width)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_duplicate = np.append(~flag_run_starts(shingles), False)
    is_duplicate[offsets] = False
    return shingles[~is_duplicate[:-1]], offsets - lengths_to_offsets(
        count_per_segment(is_duplicate, offsets)
    )


def _hash_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.zeros(len(texts.offsets) - 1, np.int64)
    hashes = []
    for words in texts.lower().hashed_words():
        lengths += np.diff(words.spans.offsets)
        hashes.append(words.hashes)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    hashes = np.insert(
        np.concatenate(hashes), np.repeat(lengths_to_offsets(lengths)[1:], padding), 0
    )
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        windows = window_hashes(
            hashes[start : start + _SHINGLES_AT_ONCE + width - 1], width
        )
        hashes[start : start + len(windows)] = windows
    bounds = lengths_to_offsets(lengths + padding)
    has_words = lengths > 0
    valid_spans = Spans(
        bounds[:-1][has_words],
        bounds[1:][has_words] - width + 1,
        lengths_to_offsets(has_words),
    )
    return hashes[valid_spans.mask(len(hashes))], lengths_to_offsets(
        valid_spans.totals()
    )


def _compute_minhash_signatures(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each coordinate as the minimum permuted shingle, hashed with the coordinate."""
    width = similarity.width
    multipliers = (
        mix64(np.arange(1, similarity.coordinates + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        | 1
    )

    def compute_signatures(batches):
        for chunk in chunks(batches):
            shingles, offsets = _shingle_sets(Texts.of(chunk["text"]), width)
            sizes = np.diff(offsets)
            starts = offsets[:-1][sizes > 0]
            min_hashes = [
                np.minimum.reduceat(shingles * factor, starts) for factor in multipliers
            ]
            pairs = mix64(np.column_stack(min_hashes) + multipliers).view(np.int64)
            yield {
                "doc_id": chunk["doc_id"],
                "digest": chunk["digest"],
                "n_shingles": sizes,
                "signature": to_list_array(
                    lengths_to_offsets((sizes > 0) * len(multipliers)), pairs.ravel()
                ),
            }

    schema = "doc_id long, digest string, n_shingles long, signature array<long>"
    return map_batches(
        texts.withColumn("digest", F.md5("text")), compute_signatures, schema
    )


def _filter_by_prefix(signatures: Shards, similarity: SimilarityConfig) -> DataFrame:
    """Keep texts that share a prefix posting, adding those postings and a compact sketch."""
    num_hashes = similarity.coordinates
    num_buckets = signatures.count
    prefix_length = num_hashes - similarity.threshold + 1

    def count_pairs(shard, rows):
        return build_count_messages(
            shard, num_buckets, flatten_messages(rows, "signature")
        )

    def select_prefixes(_, rows, replies):
        pairs = flatten_messages(rows, "signature").reshape(-1, num_hashes)
        frequency = answers(replies)(pairs)
        rarest = np.lexsort((pairs, frequency))[:, :prefix_length]
        is_shared = np.take_along_axis(frequency, rarest, 1) > 0
        prefix = to_list_array(
            lengths_to_offsets(is_shared.sum(axis=1)),
            np.take_along_axis(pairs, rarest, 1)[is_shared],
        )
        sketch = to_list_array(
            np.arange(len(pairs) + 1) * num_hashes, pairs.astype(np.int16).ravel()
        )
        rows = rows.append_column("prefix", prefix).append_column("sketch", sketch)
        rows = rows.append_column("collisions", pa.array(frequency.sum(axis=1)))
        rows = rows.filter(is_shared.any(axis=1))
        return dict(zip(rows.column_names, rows.columns))

    return signatures.map_with(
        count_repeated_keys(signatures, count_pairs), select_prefixes, _POSTINGS_SCHEMA
    )


def _join_candidate_texts(prefixes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text per candidate digest.

    Including the id in the join key spreads a text's exact copies across tasks, and duplicates with
    the same id are combined before the shuffle.
    """
    digest = F.col("digest")
    keyed = texts.withColumn("digest", F.md5("text")).select(
        _row_key(digest), "digest", "text"
    )
    deduplicated = keyed.dropDuplicates(["identity"])
    candidates = deduplicated.join(
        prefixes.select(_row_key(digest)), "identity", "semi"
    )
    return materialize(candidates.drop("identity"), "candidate-texts")


def _find_component_roots(
    prefixes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each linked digest as ``node``, with the ``root`` of its connected component."""
    members = materialize(_assign_cells(prefixes, similarity), "cells")
    blocks = materialize(_with_block_counts(members), "blocks")
    is_leader = F.col("digest") == F.col("cell")

    def find_edges(tiles):
        tiles = tiles.select(
            "digest", "side", F.xxhash64("cell", "one", "other").alias("tile")
        )
        candidates = _find_candidate_groups(
            tiles.join(prevent_broadcast(prefixes), "digest"), similarity
        )
        return _verify_candidates(
            candidates.join(prevent_broadcast(texts), "digest"), similarity
        )

    block_id = F.expr("pmod(xxhash64(digest), blocks)")
    assigned_blocks = F.when(is_leader, F.expr("sequence(0L, blocks - 1)")).otherwise(
        F.array(block_id)
    )
    intra_block_tiles = blocks.withColumn("one", F.explode(assigned_blocks)).selectExpr(
        "*", "one AS other", "0 AS side"
    )
    roots = find_connected_components(find_edges(intra_block_tiles))

    unresolved = materialize(
        _filter_unresolved_cells(blocks.where("blocks > 1"), roots), "unsettled-cells"
    )
    if unresolved.isEmpty():
        return roots
    unresolved_digests = unresolved.groupBy("digest").agg(
        F.bool_or("loose").alias("loose")
    )
    postings = materialize(
        _rare_shingles(texts.join(unresolved_digests, "digest"), similarity),
        "rare-shingles",
    )
    members = materialize(_shingle_cells(postings, similarity), "shingle-cells")
    return find_connected_components(
        roots.union(find_edges(_tiles_across_blocks(members)))
    )


def _assign_cells(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each posting list's texts to the cell of its leader, the text with most collisions.

    Among edited copies the leader is the original, which matches more of them than any copy does.
    """
    pair = F.explode("prefix").alias("pair")
    postings = prefixes.select(
        "digest", "collisions", _block_fraction(similarity), pair
    )
    leaders = postings.groupBy("pair").agg(
        F.max(F.struct("collisions", "digest"))["digest"].alias("cell"),
        F.count("*").alias("texts"),
    )
    with_leaders = join_skewed_lookup(postings, leaders.where("texts > 1"), ["pair"])
    return with_leaders.select("cell", "digest", "load").distinct()


def _block_fraction(similarity: SimilarityConfig) -> Column:
    """Return the fraction of a block a text fills, as a decimal so sums are order-independent."""
    shingle_fraction = F.col("n_shingles") / similarity.block_shingles
    load = F.greatest(F.lit(1 / similarity.block_texts), shingle_fraction)
    return load.cast("decimal(20, 10)").alias("load")


def _with_block_counts(members: DataFrame) -> DataFrame:
    """Add each member's ``salt`` and the number of ``blocks`` its cell is split into."""
    salted = members.withColumn(
        "salt", F.pmod(F.xxhash64("digest"), F.lit(_CELL_SALTS))
    )
    partial_loads = salted.groupBy("cell", "salt").agg(F.sum("load").alias("load"))
    block_counts = partial_loads.selectExpr(
        "cell", "salt", "bigint(ceil(sum(load) OVER (PARTITION BY cell))) AS blocks"
    )
    return join_skewed_lookup(salted, block_counts, ["cell", "salt"])


def _filter_unresolved_cells(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep all members of cells that have a ``loose`` text: one not yet linked to the leader."""
    with_roots = with_root(members.withColumn("node", F.col("digest")), roots)
    partial_roots = with_roots.groupBy("cell", "salt").agg(
        F.expr("max(IF(digest = cell, root, NULL)) AS leading_root"),
        F.min("root").alias("low"),
        F.max("root").alias("high"),
    )
    cells = partial_roots.selectExpr(
        "cell",
        "salt",
        "max(leading_root) OVER (PARTITION BY cell) AS leading_root",
        "min(low) OVER (PARTITION BY cell) != max(high) OVER (PARTITION BY cell) AS unsettled",
    )
    unresolved = join_skewed_lookup(
        with_roots, cells.where("unsettled"), ["cell", "salt"]
    )
    return unresolved.selectExpr("cell", "digest", "root != leading_root AS loose")


def _rare_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``shingles`` that can be the rarest a text shares with a match, with ``limits``.

    Sets of sizes a and b with c shared shingles match if c * (100 + percent) >= percent * (a + b).
    With shingles sorted by ascending frequency, c is at most the count from the first shared one
    onward. Each shingle thus has an upper bound on b, which is satisfiable only in a short prefix.
    """
    width = similarity.width
    percent = similarity.percent
    shards = Shards.holding(texts, ["digest"], F.octet_length("text"), _SHARD_BYTES)
    num_buckets = shards.count

    def count_shingles(shard, rows):
        return build_count_messages(
            shard, num_buckets, _shingle_sets(Texts.of(rows["text"]), width)[0]
        )

    def select_prefixes(_, rows, replies):
        shingles, offsets = _shingle_sets(Texts.of(rows["text"]), width)
        frequency = answers(replies)(shingles)
        text_ids = offsets_to_segment_ids(offsets)
        sizes = np.diff(offsets)
        order = np.lexsort((frequency, text_ids))
        remaining = offsets[text_ids + 1] - np.arange(len(text_ids))
        limits = remaining * (100 + percent) // percent - sizes[text_ids]
        prefix_indices = np.flatnonzero(
            (frequency[order] > 0) & (100 * limits >= percent * sizes[text_ids])
        )
        prefix_offsets = np.searchsorted(prefix_indices, offsets)
        return {
            "digest": rows["digest"],
            "loose": rows["loose"],
            "n_shingles": sizes,
            "shingles": to_list_array(
                prefix_offsets, shingles[order[prefix_indices]].view(np.int64)
            ),
            "limits": to_list_array(prefix_offsets, limits[prefix_indices]),
        }

    return shards.map_with(
        count_repeated_keys(shards, count_shingles),
        select_prefixes,
        _RARE_SHINGLES_SCHEMA,
    )


def _shingle_cells(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Merge the shingle posting lists where a ``loose`` text could match into cells, by leader."""
    postings = texts.selectExpr(
        "digest",
        "loose",
        "n_shingles",
        "size(shingles) AS posted",
        "inline(arrays_zip(shingles, limits)) AS (shingle, partner_limit)",
    )
    leaders = postings.groupBy("shingle").agg(
        F.max(F.struct("posted", "digest"))["digest"].alias("cell"),
        F.min("n_shingles").alias("shortest"),
        F.count("*").alias("texts"),
        F.expr("max(partner_limit) FILTER (WHERE loose) AS reach"),
    )
    return (
        join_skewed_lookup(
            postings, leaders.where("texts > 1 AND reach >= shortest"), ["shingle"]
        )
        .where("partner_limit >= shortest")
        .groupBy("cell", "digest", "loose", "n_shingles")
        .agg(F.max("partner_limit").alias("partner_limit"))
        .select("*", _block_fraction(similarity))
    )


def _tiles_across_blocks(members: DataFrame) -> DataFrame:
    """Build tiles pairing each ``loose`` text with its cell's texts within its ``partner_limit``.

    The ``loose`` texts (side 1) are sorted by descending limit, and all texts (side -1) by
    ascending size. Both sides are split into blocks, so a text needs only the other's first blocks.
    """
    with_sides = members.withColumn(
        "side", F.expr("explode(IF(loose, array(1, -1), array(-1)))")
    )
    entries = with_sides.selectExpr(
        "cell",
        "digest",
        "load",
        "side",
        "IF(side = 1, partner_limit, n_shingles) AS size",
    )
    loads_by_size = entries.groupBy("cell", "size").agg(
        F.expr("sum(IF(side = 1, load, 0)) AS seekers"),
        F.expr("sum(IF(side = -1, load, 0)) AS partners"),
    )
    cumulative_loads = loads_by_size.selectExpr(
        "*",
        "sum(seekers) OVER (PARTITION BY cell ORDER BY size DESC) AS seekers_end",
        "sum(partners) OVER (PARTITION BY cell ORDER BY size) AS partners_end",
    )
    with_positions = fan_out_join(
        entries, cumulative_loads, ["cell", "size"]
    ).selectExpr(
        "*",
        "IF(side = 1, seekers_end, partners_end) AS own_end",
        "bigint(ceil(IF(side = 1, partners_end, seekers_end))) AS blocks_to_meet",
        "IF(side = 1, seekers, partners) * pmod(xxhash64(digest), 1000000) / 1000000D AS lead",
    )
    block_pairs = with_positions.where("blocks_to_meet > 0").selectExpr(
        "*",
        "bigint(least(floor(own_end - lead), ceil(own_end) - 1)) AS block",
        "explode(sequence(0L, blocks_to_meet - 1)) AS met",
    )
    tile_exprs = [
        "IF(side = 1, block, met) AS one",
        "IF(side = 1, met, block) AS other",
    ]
    return block_pairs.selectExpr("cell", "digest", "side", *tile_exprs)


def _count_overlaps(size: int, set_ids: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Count the items shared by each pair of ``size`` sets, by merging the items' posting lists."""
    _, item_ids, counts = np.unique(items, return_inverse=True, return_counts=True)
    is_shared = counts[item_ids] > 1
    set_ids = set_ids[is_shared]
    column_ids = (np.cumsum(counts > 1) - 1)[item_ids[is_shared]]
    overlaps = np.zeros((size, size), np.int64)
    num_columns = np.count_nonzero(counts > 1)
    step = max(1, _MATRIX_CELLS // size)
    for start in range(0, num_columns, step):
        incidence = np.zeros((size, min(step, num_columns - start)), np.float32)
        in_chunk = (column_ids >= start) & (column_ids < start + step)
        incidence[set_ids[in_chunk], column_ids[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _count_common_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of sets, one hash partition at a time."""
    partition_bits = (len(shingles) // _SHINGLES_AT_ONCE).bit_length()
    overlaps = 0
    for partition in range(1 << partition_bits):
        indices = np.flatnonzero(shingles & ((1 << partition_bits) - 1) == partition)
        set_ids = offsets_to_segment_ids(np.searchsorted(indices, offsets))
        overlaps += _count_overlaps(len(offsets) - 1, set_ids, shingles[indices])
    return overlaps


def _find_candidate_groups(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group the texts in each tile that are connected by pairs reaching the collision threshold."""
    num_hashes = similarity.coordinates
    threshold = similarity.threshold

    def group_candidates(tile, batches):
        rows = pa.Table.from_batches(batches).sort_by("digest")
        row_indices = pc.list_parent_indices(rows["prefix"]).to_numpy()
        prefixes_overlap = (
            _count_overlaps(len(rows), row_indices, flatten_messages(rows, "prefix"))
            > 0
        )
        side = rows["side"].to_numpy()
        left, right = np.nonzero(
            np.triu(prefixes_overlap & (side[:, None] == -side), 1)
        )

        sketches = flatten_messages(rows, "sketch").reshape(-1, num_hashes)
        collisions = 0
        for start in range(0, num_hashes, 32):
            sketch_slice = sketches[:, start : start + 32]
            collisions = collisions + (sketch_slice[left] == sketch_slice[right]).sum(
                axis=1
            )
            can_match = collisions + max(num_hashes - start - 32, 0) >= threshold
            left = left[can_match]
            right = right[can_match]
            collisions = collisions[can_match]

        if len(left):
            candidate_rows = np.union1d(left, right)
            group_ids = label_components(len(rows), left, right)[candidate_rows] ^ tile
            yield {"group": group_ids, "digest": rows["digest"].take(candidate_rows)}

    partitioned = repartition_for_expansion(
        tiles.select("tile", "side", "digest", "prefix", "sketch"), "tile"
    )
    return stream_groups(
        partitioned, "tile", group_candidates, "group long, digest string"
    )


def _verify_candidates(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare the full shingle sets in each group and return spanning edges for the matches."""
    width = similarity.width
    percent = similarity.percent

    def verify_group(_, batches):
        rows = pa.Table.from_batches(batches).sort_by("digest")
        shingles, offsets = _shingle_sets(Texts.of(rows["text"]), width)
        sizes = np.diff(offsets)
        overlaps = _count_common_shingles(shingles, offsets)
        is_similar = 100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)
        roots = label_components(len(rows), *np.nonzero(np.triu(is_similar, 1)))
        non_roots = np.flatnonzero(roots != np.arange(len(rows)))
        if len(non_roots):
            yield {
                "node": rows["digest"].take(non_roots),
                "root": rows["digest"].take(roots[non_roots]),
            }

    return stream_groups(
        repartition_for_expansion(groups, "group"),
        "group",
        verify_group,
        "node string, root string",
    )
