"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations is logarithmic in the length of the longest path, and the edge count never grows.
Adjacency lists are never collected: each step is a partial aggregation and a join. Between steps, each task
contracts its own bounded partition of the edges, which eliminates most iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.sql import exprs
from brinkwatch.operators.joins import salted_join
from brinkwatch.runtime import written

EDGES_PER_TASK = 500_000

_BIDIRECTIONAL_EDGES = (
    "inline(array(struct(node, root), struct(root AS node, node AS root)))"
)


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``0..n_nodes-1``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest node reachable through this partition's edges."""
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    endpoints = pa.concat_arrays(edges.columns)
    nodes = endpoints.unique().sort()
    endpoint_indices = (
        pa.concat_arrays([nodes, endpoints])
        .dictionary_encode()
        .indices.to_numpy()[len(nodes) :]
    )
    roots = find_local_roots(
        len(nodes), *np.split(endpoint_indices.astype(np.int64), 2)
    )
    non_root_indices = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch(
        [nodes.take(non_root_indices), nodes.take(roots[non_root_indices])],
        schema=edges.schema,
    )


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum of each edge's node and all of that node's roots."""
    min_neighbors = edges.groupBy("node").agg(
        F.expr("least(node, min(root)) AS lowest")
    )
    return salted_join(edges, min_neighbors, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    neighbors = _with_min_neighbor(edges.selectExpr(_BIDIRECTIONAL_EDGES))
    return (
        neighbors.where("root > node")
        .selectExpr("root AS node", "lowest AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    return (
        _with_min_neighbor(edges)
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself the root of another node."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1 AS outgoing), struct(root AS node, 0 AS outgoing)))"
    )
    degrees = endpoints.groupBy("node").agg(
        *exprs("max(outgoing) AS outgoing", "count(*) AS degree")
    )
    return degrees.where("outgoing = 1 AND degree > 1").isEmpty()


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in two-column ``edges``. A root is its component's minimum."""
    src_col, dst_col = edges.columns
    oriented_edges = edges.where(f"{src_col} != {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    edges = written(oriented_edges.distinct())
    n_partitions = max(1, math.ceil(edges.count() / edges_per_task))

    def contract_partitions(df: DataFrame) -> DataFrame:
        return written(
            df.repartition(n_partitions).mapInArrow(_contract_local_edges, df.schema)
        )

    edges = contract_partitions(edges)
    while n_partitions > 1 and not _is_star_forest(edges):
        edges = contract_partitions(
            _small_star(contract_partitions(_large_star(edges)))
        )
    return edges
