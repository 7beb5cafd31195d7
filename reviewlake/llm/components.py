"""Distributed connected components using alternating star contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from reviewlake.operators.joins import lookup_join
from reviewlake.workspace import checkpoint

LINKS = "node bigint, root bigint"

# Number of edges a task buffers before contracting them.
CONTRACTED_LINKS = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected ``edges`` (``node``, ``root``) to the smallest node in its component.

    The root itself gets no row. Each iteration contracts the edges within each task, connecting all smaller
    neighbours of a node, and then repoints every edge from its root to that root's smallest neighbour. Path lengths
    at least halve per iteration. Edges are partitioned by their larger endpoint, so the centre of a large star does
    not become a hot key.
    """
    edges = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    while True:
        stars = checkpoint(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, LINKS)
        )
        endpoints = stars.selectExpr(
            "inline(array(struct(node AS root, root AS above), struct(root, null AS above)))"
        )
        degrees = endpoints.groupBy("root").agg(
            F.min("above").alias("above"), count("*").alias("degree")
        )
        unconverged = checkpoint(
            degrees.filter("above IS NOT NULL AND degree > 1").drop("degree")
        )
        if unconverged.isEmpty():
            return stars
        edges = lookup_join(stars, unconverged, "root").select(
            "node", coalesce("above", "root").alias("root")
        )


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Convert a ``(2, n)`` edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def edges_to_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": edges[0], "root": edges[1]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges sorted by node. A chunk's last node may have more edges, so its star edge is carried over."""
    edges = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack([edges, [column.to_numpy() for column in batch.columns]])
        if edges.shape[1] >= CONTRACTED_LINKS:
            stars = to_star_edges(edges)
            is_last_node = stars[0] == edges[0, -1]
            yield edges_to_batch(stars[:, ~is_last_node])
            edges = stars[:, is_last_node]
    yield edges_to_batch(to_star_edges(edges))
