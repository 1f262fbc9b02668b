"""Distributed connected components for graphs that may not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.operators.joins import join_null_safe
from stintwise.sources.scratch import materialize, release

# Each edge points from the larger node ID (``node``) to the smaller one (``root``).
EDGE_SCHEMA = "node long, root long"

_MAX_EDGES_IN_MEMORY = 1_000_000


def find_local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component, for an in-memory graph with nodes numbered from 0."""
    root = np.arange(n_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def contract_edges(edge_batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract a task's edges, given as arrays of shape ``(2, n)``, into star graphs with the same connectivity."""

    def contract_to_stars(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
        nodes, endpoint_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = nodes[
            find_local_components(len(nodes), *endpoint_indices.reshape(2, -1))
        ]
        return pa.record_batch(
            {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
        )

    pending, n_pending = [], 0
    for edges in edge_batches:
        pending.append(edges)
        n_pending += edges.shape[1]
        if n_pending >= _MAX_EDGES_IN_MEMORY:
            yield contract_to_stars(pending)
            pending, n_pending = [], 0
    if n_pending:
        yield contract_to_stars(pending)


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    child = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("root")
    )
    return join_null_safe(edges, _find_parents(edges), ["node"]).select(
        child.alias("node"), F.col("parent").alias("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = join_null_safe(
        edges, _find_parents(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", F.coalesce("parent", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    node_roots = edges.select("node", "root").union(edges.select("root", "root"))
    return (
        node_roots.groupBy("node")
        .agg((F.min("root") < F.max("root")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized table that maps each non-root ``node`` to ``root``, the smallest node in its component.

    The input must match ``EDGE_SCHEMA``. The algorithm alternates small-star and large-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). Each step aggregates a per-node minimum and joins it back,
    so high-degree nodes are split like any other skewed join key. Each iteration is materialized, so losing an
    executor costs at most one iteration of recomputation.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_large_star(_small_star(edges)).distinct())
        release(previous_edges)
    return edges
