"""Tests for the graph algorithms against a pure-Python breadth-first search."""

import random
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from firstcart.operators import graph
from firstcart.plans.households.linking import buyer_distance
from tests.builders import days_ago, write_tables
from tests.compare import to_sorted_rows


def make_edge_case_graph():
    """Build a long shuffled chain with leaves, a star, cycles, a self-loop, and duplicate and random edges."""
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(-300, 300), 600)))
    edges += [(node, node + 6000) for node in range(-300, 300, 2)]
    edges += [(1000, leaf) for leaf in range(1001, 1200)]
    edges += pairwise([*range(2000, 2012), 2000])
    edges += pairwise([*range(2100, 2108), 2100])
    edges += pairwise([2200, 2201, 2202, 2203, 2204, 2202])
    edges += [(3000, 3000), (3001, 3002), (3002, 3001), (3001, 3002)]
    return edges + [
        (rng.randrange(4000, 4120), rng.randrange(4000, 4120)) for _ in range(110)
    ]


def create_edges_df(spark, edges):
    return spark.createDataFrame(
        pa.table(list(zip(*edges)), names=["node", "neighbor"])
    )


def compute_distances(start, edges):
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in neighbors[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


@pytest.fixture
def passes(monkeypatch):
    """Record the Parquet output path of each algorithm iteration."""
    written_paths = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, folder, **options):
        written_paths.append(folder)
        original_write(writer, folder, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_paths


@pytest.mark.parametrize("remaining_links", [0, 500])
def test_connected_components_match_bfs_in_few_iterations(
    spark, passes, monkeypatch, remaining_links
):
    monkeypatch.setattr(graph, "MAX_REMAINING_LINKS", remaining_links)
    edges = make_edge_case_graph()
    nodes_by_component = defaultdict(set)
    assignments = to_sorted_rows(
        graph.connected_components(create_edges_df(spark, edges))
    )
    for node, component in assignments:
        nodes_by_component[component].add(node)
    non_isolated_nodes = {node for a, b in edges if a != b for node in (a, b)}
    assert [node for node, _ in assignments] == sorted(non_isolated_nodes)
    for component, nodes in nodes_by_component.items():
        assert nodes == compute_distances(component, edges).keys()
    assert sum("-links-" in folder for folder in passes) < 20


def test_nearest_sources_match_bfs_in_few_iterations(spark, passes):
    edges = make_edge_case_graph()
    sources = {
        edges[0][0],
        edges[100][0],
        1005,
        1007,
        2100,
        2104,
        2200,
        9999,
        *range(4000, 4010),
    }
    shortest_paths = {}
    for source in sources:
        for node, distance in compute_distances(source, edges).items():
            shortest_paths[node] = min(
                shortest_paths.get(node, (distance, source)), (distance, source)
            )
    expected = sorted(
        (node, *path) for node, path in shortest_paths.items() if node not in sources
    )

    sources_df = spark.createDataFrame(pa.table({"node": sorted(sources)}))
    assert (
        to_sorted_rows(
            graph.find_nearest_sources(create_edges_df(spark, edges), sources_df)
        )
        == expected
    )
    assert shortest_paths[edges[598][1]] == (499, edges[100][0])
    assert len(passes) < 25


def test_chain_with_two_cards_per_edge_converges_in_few_iterations(
    spark, passes, tmp_path
):
    now = days_ago(0)
    source = write_tables(
        tmp_path,
        client_cards=[
            (n, 2 * n + card, now, now) for n in range(1000) for card in range(4)
        ],
        receipts=[(1, 0, now, None, now)],
        online_sales=[(1, 1, now)],
        registry=[(n,) for n in range(1000)],
    )
    assert to_sorted_rows(buyer_distance(spark, source)) == [
        (n, n, 0) for n in range(1, 1000)
    ]
    assert len(passes) < 30
