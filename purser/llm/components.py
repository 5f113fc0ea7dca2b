"""Distributed connected components for graphs too large for one machine.

Alternating large-star and small-star steps (Kiveris et al., 2014) turn every component into a star
centered on its smallest node. Each task also contracts its own edges locally, which eliminates
most of the iterations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.llm.workers import ship_library
from purser.operators.joins import lookup
from purser.sources.scratch import stage

EDGES_SCHEMA = "node bigint, parent bigint"
"""Each edge points from a node to a parent with a smaller id."""

_MAX_EDGES_IN_MEMORY = 2**20


def _compute_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return a (2, n) array of edges from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.stack([nodes, nodes[roots]])
    return star_edges[:, star_edges[0] != star_edges[1]]


def contract_edge_chunks(chunks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract (2, n) edge arrays into ``EDGES_SCHEMA`` batches, preserving connectivity."""
    buffer = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for chunk in chunks:
        buffer.append(_compute_star_edges(chunk))
        n_buffered += buffer[-1].shape[1]
        if n_buffered >= _MAX_EDGES_IN_MEMORY:
            yield pa.record_batch(
                list(_compute_star_edges(np.hstack(buffer))), ["node", "parent"]
            )
            buffer, n_buffered = buffer[:1], 0
    yield pa.record_batch(
        list(_compute_star_edges(np.hstack(buffer))), ["node", "parent"]
    )


def _contract_edges(edges: DataFrame, links_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edge_chunks(
            np.stack([batch["node"], batch["parent"]]) for batch in batches
        )

    n_partitions = 1 + edges.count() // links_per_task
    return stage(
        edges.coalesce(n_partitions).mapInArrow(contract_partition, EDGES_SCHEMA),
        "links",
    )


def _find_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    min_parents = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )
    return stage(min_parents, "parents")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    joined = lookup(edges, _find_min_parents(edges, "parent"), "parent")
    new_edges = joined.select("node", F.coalesce("least", "parent").alias("parent"))
    return stage(new_edges.distinct(), "links")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent and connect its other parents to that one."""
    joined = lookup(edges, _find_min_parents(edges, "node"), "node")
    node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    new_edges = joined.select(node.alias("node"), F.col("least").alias("parent"))
    return stage(new_edges.distinct(), "links")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("n")
    )
    return degrees.where((F.col("side") == 0) & (F.col("n") > 1)).isEmpty()


def connected_components(
    edges: DataFrame, *, links_per_task: int = _MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each node to its root, the smallest node in its connected component.

    Input and output use ``EDGES_SCHEMA``. In the output, roots appear only as ``parent``. Each step
    is staged in the shared scratch directory, so losing an executor recomputes at most one step.
    """
    ship_library(edges.sparkSession)
    edges = stage(edges, "links")
    while not _is_star_forest(edges := _contract_edges(edges, links_per_task)):
        edges = _small_star(_large_star(edges))
    return edges
