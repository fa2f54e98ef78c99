"""Connected components of a graph whose edges never cross block boundaries.

Each task resolves all of its blocks locally in one step. Only a block too large for one task is split
across several; its partial results are then merged by alternating small-star and large-star steps
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The number of iterations grows
logarithmically with the length of the longest path.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from forecourt.operators.skew import CHUNK, HotKeys, skew_safe_join
from forecourt.workspace import materialize

_EDGES_PER_BUCKET = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row of their own.

    `edges` has `node` and `root` columns, with `root` < `node`. Without a `block` column, all edges form one block.
    """
    edges = materialize(
        edges if "block" in edges.columns else edges.withColumn("block", lit(0))
    )
    n_buckets = edges.count() // _EDGES_PER_BUCKET + 1
    hot_keys = HotKeys.find(edges, ["block"], ["root", "node"], _EDGES_PER_BUCKET)
    if hot_keys is None:
        return _contract_by_bucket(edges, ["block"], n_buckets)
    hot_edges, regular_edges = hot_keys.separate(edges)
    partial_components = _contract_by_bucket(
        hot_keys.cut(hot_edges), ["block", CHUNK], n_buckets
    )
    return _contract_by_bucket(regular_edges, ["block"], n_buckets).unionByName(
        _merge_components(partial_components)
    )


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, for edges held in memory by one task.

    Repeatedly hooks each tree under its smallest adjacent root and compresses paths, until no edge joins two trees.
    """
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.append(left, right), return_inverse=True)
    roots = nodes[find_local_roots(len(nodes), *endpoints.reshape(2, -1))]
    return nodes[nodes != roots], roots[nodes != roots]


def _contract_by_bucket(edges: DataFrame, keys: list[str], n_buckets: int) -> DataFrame:
    bucketed = edges.select(
        "node", "root", pmod(xxhash64(*keys), n_buckets).alias("bucket")
    )
    return bucketed.groupBy("bucket").applyInArrow(
        _contract_edges, edges.select("node", "root").schema
    )


def _contract_edges(edges: pa.Table) -> pa.Table:
    nodes = (
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks).unique().sort()
    )
    roots = find_local_roots(
        len(nodes),
        *(pc.index_in(edges[column], nodes).to_numpy() for column in ("node", "root")),
    )
    non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(non_root_idx), "root": nodes.take(roots[non_root_idx])}
    )


def _merge_components(edges: DataFrame) -> DataFrame:
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        skew_safe_join(edges, _find_min_neighbours(edges), ["node"], "inner")
        .select(
            explode(array("node", "root")).alias("node"), col("least").alias("root")
        )
        .where("node != root")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        skew_safe_join(edges, min_neighbours, ["root"])
        .select("node", coalesce("least", "root").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True if every node with an outgoing edge appears in no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    return (
        endpoints.groupBy("end")
        .agg(expr("max(points) = 1 AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )
