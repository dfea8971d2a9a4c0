"""Connected components by alternating star contractions (based on Kiveris et al., 2014)."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.frames import skew_left_join
from foldwise.runtime import checkpoint, ship_package, checkpoint_to_parquet

_EDGES_SCHEMA = "node bigint, parent bigint"
_ROUNDS_PER_TABLE = 8


def connected_components(input_edges: DataFrame, task_links: int = 2**20) -> DataFrame:
    """Return `(node, parent)` for every non-root node, where `parent` is its component's root (smallest node).

    `input_edges` is a materialized DataFrame of integer pairs. Each iteration partitions the edges by their larger
    endpoint, about `task_links` per task, contracts each partition into stars and repoints every edge to its
    parent's parent. The edge count never grows and a hub's edges are never gathered in one task, so a single
    component can contain most of the nodes.
    """
    ship_package(input_edges.sparkSession)
    n_partitions = math.ceil(input_edges.count() / task_links) or 1
    edges = input_edges.select(
        F.greatest(*input_edges.columns).alias("node"),
        F.least(*input_edges.columns).alias("parent"),
    )
    for iteration in count(1):
        contracted = edges.repartition(n_partitions, "node").mapInArrow(
            _contract_edges, _EDGES_SCHEMA
        )
        edges = (
            checkpoint(contracted)
            if iteration % _ROUNDS_PER_TABLE
            else checkpoint_to_parquet(contracted, "links")
        )
        endpoints = edges.selectExpr(
            "stack(2, node, parent, parent, bigint(NULL)) AS (parent, above)"
        )
        nodes = endpoints.groupBy("parent").agg(
            F.min("above").alias("above"), F.count("*").alias("links")
        )
        internal_nodes = checkpoint(nodes.filter("links > 1").coalesce(n_partitions))
        # Converged when every component is a star: a node with a parent has no other edge.
        if not internal_nodes.filter("above IS NOT NULL").count():
            return edges
        with_grandparents = skew_left_join(
            edges, internal_nodes, "parent", uses="links"
        )
        edges = with_grandparents.select(
            "node", F.coalesce("above", "parent").alias("parent")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each non-root node to the smallest node in its local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes != nodes[root]
    yield pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )
