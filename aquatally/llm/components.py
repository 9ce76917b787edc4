"""Connected components for skewed graphs, where one node may have a large share of all edges."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquatally.operators.joins import join_lookup
from aquatally.workspace import materialize, release_materialized

EDGE_SCHEMA = "node long, parent long"


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an ``EDGE_SCHEMA`` edge from each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root][has_parent]}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` must match ``EDGE_SCHEMA``. Alternates the large-star and small-star steps of Kiveris
    et al. (2014); the iteration count is logarithmic in component size. Each step is a minimum with
    map-side partial aggregation and a splittable join, so a node's neighbours are never collected
    in one place. Between iterations, :func:`build_star_edges` reduces each batch of edges, which
    removes duplicates and eliminates most iterations.
    """
    canonical_exprs = "greatest(node, parent) AS node", "least(node, parent) AS parent"
    edges = materialize(edges.filter("node <> parent").selectExpr(*canonical_exprs))
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = _reduce_edges(_small_star(_large_star(edges)))
        release_materialized(previous_edges)
    return edges.distinct().withColumnRenamed("parent", "root")


def _reduce_edges(edges: DataFrame) -> DataFrame:
    def reduce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield build_star_edges(batch["node"].to_numpy(), batch["parent"].to_numpy())

    return materialize(edges.mapInArrow(reduce_batches, EDGE_SCHEMA))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (node, other)"
    )
    neighbour_bounds = symmetric_edges.groupBy("node").agg(
        F.min("other").alias("low"), F.max("other").alias("high")
    )
    return neighbour_bounds.filter("low < node AND low <> high").count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_lookup(edges, grandparents, ["parent"], "left")
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = join_lookup(edges, _min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
