"""Test connected components against a reference that merges sets one edge at a time."""

from itertools import pairwise
from random import Random

import pytest

from tariffloom.operators.graphs import find_connected_components
from tariffloom.sources.reports import create_report_df
from tests.support.frames import collect_row_counts


def expected_roots(edges: list[tuple]) -> dict[tuple[str, str], int]:
    components: list[set] = []
    for edge in edges:
        if None not in edge:
            merged = set(edge).union(
                *(nodes for nodes in components if nodes & set(edge))
            )
            components = [nodes for nodes in components if not nodes & merged] + [
                merged
            ]
    return {
        (node, min(nodes)): 1
        for nodes in components
        for node in nodes
        if node != min(nodes)
    }


@pytest.mark.parametrize("chunk_size", [1, 25, 10_000])
def test_finds_components_of_path_star_and_degenerate_graphs(spark, chunk_size):
    rng = Random(3)
    path_nodes = [f"chain {i}" for i in rng.sample(range(60), 60)]
    edges = [
        *pairwise(path_nodes),
        *(("spoke 5", f"spoke {i}") for i in range(80)),
        *((str(rng.randrange(60)), str(rng.randrange(60))) for _ in range(45)),
        *[
            ("", "\U0001f50c"),
            ("\U0001f50c", "Ａ"),
            ("", "\U0001f50c"),
            ("self", "self"),
        ],
        *[("alone", None), (None, None)],
    ]
    edges_df = create_report_df(spark, edges, "one string, other string").repartition(3)
    assert collect_row_counts(
        find_connected_components(edges_df, chunk_size)
    ) == expected_roots(edges)
