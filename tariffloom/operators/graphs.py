"""Distributed connected components for graphs that may not fit on a single machine.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). Each step is an aggregation and a join, so even a node with a third
of all edges is not a bottleneck, and long paths shrink geometrically. Before each iteration, edges
are also contracted locally within each partition, in chunks of bounded size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.operators.relational import join_skewed_lookup
from tariffloom.sources.workspace import materialize

EDGES_PER_CHUNK = 500_000


def find_connected_components(
    input_edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has two string columns; rows containing a null are ignored. The result has no
    rows for the root nodes themselves.
    """
    edges = _orient_edges(input_edges.toDF("node", "root"))
    while True:
        edges = materialize(_contract_chunks(edges, chunk_size), "links")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``node``, defaulting to the node itself if absent from ``roots``."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = ("greatest(node, root) AS node", "least(node, root) AS root")
    return edges.where("node != root").selectExpr(*endpoints).distinct()


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest out-neighbor, if there is one."""
    joined = join_skewed_lookup(
        edges,
        _get_min_neighbors(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its out-neighbors to the smallest of those neighbors."""
    joined = join_skewed_lookup(edges, _get_min_neighbors(edges), ["node"])
    return _orient_edges(
        joined.selectExpr("explode(array(node, root)) AS node", "lowest AS root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return node_status.where("unsettled").isEmpty()


def _contract_chunks(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Replace each chunk of edges with a star forest that has the same connected components.

    The helpers are nested so they are pickled by value, and executors need only NumPy and Arrow
    installed.
    """

    def to_star_forest(chunk: pa.Table) -> pa.RecordBatch:
        node_ids = pc.unique(
            pa.chunked_array(chunk["node"].chunks + chunk["root"].chunks)
        ).sort()
        src, dst = (
            pc.index_in(column, node_ids).to_numpy() for column in chunk.columns
        )
        parent = np.arange(len(node_ids))
        while (parent[src] != parent[dst]).any():
            endpoint_roots = np.sort([parent[src], parent[dst]], axis=0)
            np.minimum.at(parent, endpoint_roots[1], endpoint_roots[0])
            while (parent != parent[parent]).any():
                parent = parent[parent]
        leaves = np.flatnonzero(parent != np.arange(len(node_ids)))
        return pa.record_batch(
            {"node": node_ids.take(leaves), "root": node_ids.take(parent[leaves])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = (
                pa.concat_tables([buffer, pa.table(batch)])
                if buffer
                else pa.table(batch)
            )
            while buffer.num_rows >= chunk_size:
                yield to_star_forest(buffer[:chunk_size])
                buffer = buffer[chunk_size:]
        if buffer:
            yield to_star_forest(buffer)

    return edges.mapInArrow(contract_partition, "node string, root string")
