"""Algorithms on undirected graphs, given as edge lists of ``node`` and ``neighbor``.

They run to convergence, with no limit on iterations, node degree or component size. The number of
edges held by any task is bounded, and each iteration is materialized to shared storage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from firstcart.operators.joins import lookup_join
from firstcart.storage.folders import materialize, create_scratch_folder
from firstcart.storage.stored_table import StoredTable

# This many edges take 16 MB, and one task solves them faster than the overhead of another iteration.
MAX_REMAINING_LINKS = 1_000_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "neighbor")
    reverse = struct(col("neighbor").alias("node"), col("node").alias("neighbor"))
    return (
        edges.filter("node != neighbor")
        .select(inline(array(forward, reverse)))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated integer ``node`` with a ``component`` ID, which is one of its nodes.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node is merged into the
    member of its neighborhood with the lowest hash, and these representatives form the next graph.
    Each iteration shrinks the graph by a constant factor regardless of its shape, so even a long
    chain needs only logarithmically many. Once an iteration leaves at most ``MAX_REMAINING_LINKS``
    edges, a single task solves the rest.
    """
    levels = []
    remaining_edges = materialize(_symmetrize_edges(edges), "links")
    while not levels or remaining_edges.count() > MAX_REMAINING_LINKS:
        levels.append(
            materialize(
                _select_representatives(remaining_edges, seed=len(levels)), "leaders"
            )
        )
        remaining_edges = materialize(
            _contract_edges(remaining_edges, levels[-1]), "links"
        )

    components = _solve_components_locally(remaining_edges)
    for level in reversed(levels):
        parent_labels = components.toDF("leader", "final")
        components = lookup_join(level, parent_labels, "leader", "left").select(
            "node", coalesce("final", "leader").alias("leader")
        )
    return components.toDF("node", "component")


def _solve_components_locally(edges: DataFrame) -> DataFrame:
    """Label each node of a small graph with its component's minimum, by hooking and pointer jumping."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = np.hstack(
            [np.zeros((2, 0), np.int64), *[np.array(b.columns) for b in batches]]
        )
        nodes = np.unique(endpoints)
        (src, dst), roots = nodes.searchsorted(endpoints), np.arange(len(nodes))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, roots[src], roots[dst])
            while (roots != roots[roots]).any():
                roots = roots[roots]
        yield pa.record_batch({"node": nodes, "leader": nodes[roots]})

    return edges.coalesce(1).mapInArrow(label_components, "node bigint, leader bigint")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    neighborhoods = edges.select(
        "node", explode(array("node", "neighbor")).alias("nearby")
    )
    representative = min_by("nearby", xxhash64(lit(seed), "nearby"))
    return neighborhoods.groupBy("node").agg(representative.alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    def relabel_and_reverse(df: DataFrame) -> DataFrame:
        return lookup_join(df, representatives, "node").selectExpr(
            "neighbor AS node", "leader AS neighbor"
        )

    return _symmetrize_edges(
        relabel_and_reverse(relabel_and_reverse(edges.filter("node < neighbor")))
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nearest of the distinct ``sources`` for each reachable non-source ``node``.

    ``distance`` is the number of edges on the shortest path, and ties go to the smallest ``source``.
    Chains of degree-2 nodes are first compressed by pointer jumping, so the number of iterations
    grows with a path's branch points and the logarithm of its length, not with the length itself.
    Each iteration writes only the nodes whose path improved.
    """
    non_source_edges = lookup_join(
        _symmetrize_edges(edges), sources, "node", "left_anti"
    )
    arcs = _compress_chains(_prune_leaf_edges(materialize(non_source_edges, "links")))

    frontier = sources.selectExpr("node", "0L AS distance", "node AS source")
    folder = create_scratch_folder(edges.sparkSession, "distances")
    distance_table = StoredTable(
        edges.sparkSession,
        folder,
        frontier.schema.toNullable().toDDL(),
        _keep_shortest_paths,
    )
    while not frontier.isEmpty():
        known_paths = distance_table.read().selectExpr(
            "node", "struct(distance, source) AS known"
        )
        paths = _keep_shortest_paths(_relax_arcs(arcs, frontier)).join(
            known_paths, "node", "left"
        )
        frontier = distance_table.append(
            paths.filter("known IS NULL OR struct(distance, source) < known")
        )
    return distance_table.read()


def _prune_leaf_edges(edges: DataFrame) -> DataFrame:
    """Drop edges into leaf nodes, which are dead ends but make their neighbors look like branches."""
    leaves = edges.groupBy(col("node").alias("neighbor")).count().filter("count = 1")
    return lookup_join(edges, leaves, "neighbor", "left_anti")


def _compress_chains(edges: DataFrame) -> DataFrame:
    """Extend each edge through degree-2 nodes, returning ``node``, ``target`` and ``length``.

    Every iteration completes some arcs of each chain, so fewer are extended in the next. Once that
    count stops falling, only cycles remain, and these cannot reach a source.
    """
    arcs = _initialize_arcs(edges)
    prev_num_extended = None
    while True:
        arcs = materialize(_double_arcs(arcs), "arcs")
        num_extended = arcs.filter("grew").count()
        if num_extended in (0, prev_num_extended):
            return arcs.selectExpr("node", "last_edge[1] AS target", "length")
        prev_num_extended = num_extended


def _initialize_arcs(edges: DataFrame) -> DataFrame:
    """Convert each edge to an arc whose ``last_edge`` is the edge by which it reaches its target.

    An arc out of a degree-2 node extends all arcs that arrive by the node's other edge, its ``entry``.
    """
    chain_nodes = (
        edges.groupBy("node")
        .agg(
            count("*").alias("n"),
            F.min("neighbor").alias("a"),
            F.max("neighbor").alias("b"),
        )
        .filter("n = 2")
    )
    return lookup_join(edges, chain_nodes, "node", "left").selectExpr(
        "node",
        "CASE neighbor WHEN a THEN array(b, node) WHEN b THEN array(a, node) END AS entry",
        "array(node, neighbor) AS last_edge",
        "1L AS length",
    )


def _double_arcs(arcs: DataFrame) -> DataFrame:
    next_arcs = arcs.filter("entry IS NOT NULL").selectExpr(
        "entry AS last_edge", "last_edge AS next_edge", "length AS added"
    )
    return lookup_join(arcs, next_arcs, "last_edge", "left").selectExpr(
        "node",
        "entry",
        "coalesce(next_edge, last_edge) AS last_edge",
        "length + coalesce(added, 0) AS length",
        "added IS NOT NULL AS grew",
    )


def _relax_arcs(arcs: DataFrame, frontier: DataFrame) -> DataFrame:
    targets = frontier.selectExpr("node AS target", "distance", "source")
    paths = lookup_join(arcs, targets, "target")
    return paths.selectExpr("node", "distance + length AS distance", "source")


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    shortest = F.min(struct("distance", "source")).alias("best")
    return paths.groupBy("node").agg(shortest).select("node", "best.*")
