"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import frames, tasks

CHUNK_EDGES = 1 << 19


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Map each non-root ``node`` in the edges (``a``, ``b``) to ``root``, its component's minimum.

    The number of iterations is logarithmic in component size. Neighbours are aggregated to their
    minimum rather than collected, so high-degree nodes are not a bottleneck. Between iterations,
    tasks contract their edges locally in chunks of ``chunk_edges``, which saves most iterations.
    """
    edges = _contract_chunks(edges, chunk_edges)
    while not _has_converged(edges):
        edges = _run_iteration(edges, chunk_edges)
    return edges


@frames.stored
def _run_iteration(edges: DataFrame, chunk_edges: int) -> DataFrame:
    return _contract_chunks(_small_star(_large_star(edges)), chunk_edges)


@frames.stored
def _contract_chunks(edges: DataFrame, chunk_edges: int) -> DataFrame:
    """Orient edges toward the smaller node and contract chunks to stars, preserving connectivity."""
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    edges = frames.store(
        edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )
    chunks = edges.coalesce(max(1, math.ceil(edges.count() / chunk_edges)))
    return tasks.map_chunks(
        chunks, _contract_to_stars, "node BIGINT, root BIGINT", chunk_edges
    )


def _contract_to_stars(nodes: pa.Array, roots: pa.Array) -> tasks.Columns:
    """Link each tree to its smallest neighbour and compress paths until no edge spans two trees."""
    node_ids, endpoints = np.unique(np.stack([nodes, roots]), return_inverse=True)
    parent = np.arange(len(node_ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(node_ids))
    return {"node": node_ids[is_non_root], "root": node_ids[parent[is_non_root]]}


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.select("node", F.lit(1).alias("up")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("up"), F.min("up").alias("is_leaf")
    )
    return degrees.where(F.col("up") > F.col("is_leaf")).limit(1).count() == 0


@frames.stored
def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("node").alias("of")).agg(F.min("root").alias("lowest"))


@frames.stored
def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges), F.col("root") == F.col("of"), "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    min_neighbours = _min_neighbours(edges)
    joined = edges.join(min_neighbours, F.col("node") == F.col("of"))
    return joined.select(F.col("root").alias("a"), F.col("lowest").alias("b")).union(
        min_neighbours
    )
