"""Connected components for graphs with 64-bit node ids, using local edge contraction within each task."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keyed import shuffle_lookup_join
from ledgerloom.workspace import materialize, materialize_with_metric

# Target edges per task when coalescing small files. Spreading edges over small partitions would take more iterations.
EDGES_PER_TASK = 100_000


def label_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (a representative node) for both endpoints of each edge (``node``, ``other``).

    Each iteration contracts every batch of edges to its local roots, and roots that share a node become the edges of
    the next iteration, so the edge count never grows. Roots are picked in a new hash order each time, so chains shrink
    by a constant factor. High-degree nodes are reduced by partial aggregation. No component has to fit in one task.
    """
    edges_df, num_edges = materialize_with_metric(edges_df.distinct(), "count(1)")
    mappings = []
    while num_edges:
        coalesced_df = edges_df.coalesce(math.ceil(num_edges / EDGES_PER_TASK))
        roots_df = materialize(
            coalesced_df.mapInArrow(
                partial(_contract_edges, len(mappings)),
                "node long, root long, order long",
            )
        )
        mappings.append(
            roots_df.groupBy("node").agg(F.min_by("root", "order").alias("component"))
        )
        cross_edges_df = shuffle_lookup_join(roots_df, mappings[-1], ["node"]).filter(
            "root != component"
        )
        contracted_df = cross_edges_df.selectExpr("root AS node", "component AS other")
        edges_df, num_edges = materialize_with_metric(
            contracted_df.distinct(), "count(1)"
        )
    labels_df = edges_df.toDF("node", "component").limit(0)
    for mapping_df in reversed(mappings):
        joined_df = shuffle_lookup_join(
            mapping_df, labels_df.toDF("component", "later"), ["component"]
        )
        labels_df = joined_df.selectExpr(
            "node", "coalesce(later, component) AS component"
        )
    return materialize(labels_df)


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given edges and the minimum node id in each node's connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints.reshape(2, len(left))
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return nodes, nodes[parent]


def _contract_edges(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Multiplying by an odd number permutes the 64-bit integers, and multiplying by its modular inverse restores them.
    odd = int(np.random.default_rng(seed).integers(1 << 63)) | 1
    multiplier, inverse = np.array([odd, pow(odd, -1, 1 << 64)], np.uint64).view(
        np.int64
    )
    for batch in batches:
        nodes, roots = find_local_components(
            batch["node"].to_numpy() * multiplier,
            batch["other"].to_numpy() * multiplier,
        )
        yield pa.record_batch(
            {"node": nodes * inverse, "root": roots * inverse, "order": roots}
        )
