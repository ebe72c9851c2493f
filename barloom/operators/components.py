"""Distributed and in-memory connected components algorithms."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.skew import salted_join
from barloom.session import materialize, materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in a polylogarithmic number of iterations even on
    a long chain. Joins are salted to handle skew from high-degree nodes. Each iteration is written
    to a table because a checkpoint would inherit the planner's size estimate, whose number of
    digits doubles with each join.
    """
    src, dst = edges.columns
    graph = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("peer")
    )
    graph = materialize(graph.filter(F.col("node") != F.col("peer")).distinct())
    while not _is_star_forest(graph):
        graph = materialize_as_table(
            _small_star(materialize(_large_star(graph))), "links"
        )
    roots = graph.select(F.col("peer").alias("node"), "peer").distinct()
    return graph.union(roots).toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("peer", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    is_unconverged = (F.min("peer") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged.alias("tangled"))
    )
    return nodes.filter("tangled").isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("peer")).alias("lowest")
    )
    return salted_join(edges, min_neighbours, ["node"], "peer")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_peers = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("peer") > F.col("node")
    )
    return larger_peers.select("peer", "lowest").toDF("node", "peer").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_src = F.when(F.col("peer") == F.col("lowest"), F.col("node")).otherwise(
        F.col("peer")
    )
    return (
        _with_min_neighbour(edges)
        .select(new_src, "lowest")
        .toDF("node", "peer")
        .distinct()
    )


def local_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node in its component."""
    root = np.arange(num_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root
