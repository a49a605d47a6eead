"""Connected components by randomised contraction.

Implements the algorithm from Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration hashes the nodes with a new seed and merges every node into the nearby node with the lowest
hash. This shrinks the graph by a constant factor regardless of its shape, and fully contracted components
drop out, so the total cost is a small multiple of the first iteration. Adjacency lists are never collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from listingloom.operators.keys import join_lookup
from listingloom.storage import materialize

# Number of Arrow batches a task processes at a time: one million edges at the default batch size.
_BATCHES_PER_CHUNK = 100


def label_components(nodes: DataFrame, node_column: str, links: DataFrame) -> DataFrame:
    """Add a connected ``component`` label to distinct ``nodes``, given the two-column edge list ``links``.

    The label is an arbitrary node of the component.
    """
    edges = _distinct_edges(links.toDF("one", "other"))
    merge_maps = []
    while not edges.isEmpty():
        merge_map = materialize(_choose_merge_targets(edges, seed=len(merge_maps)))
        merge_maps.append(merge_map)
        for endpoint in edges.columns:
            edges = (
                join_lookup(edges, merge_map.toDF(endpoint, "into"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("into", endpoint)
            )
        edges = _distinct_edges(edges)

    if not merge_maps:
        return nodes.withColumn("component", col(node_column))
    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        resolved = join_lookup(merge_map, labels.toDF("into", "final"), ["into"])
        labels = materialize(
            resolved.select("node", coalesce("final", "into").alias("into"))
        )
    labelled = nodes.join(labels.toDF(node_column, "component"), node_column, "left")
    return labelled.withColumn("component", coalesce("component", node_column))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    )
    return materialize(ordered.filter(col("one") != col("other")).distinct())


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its merge target ``into``: the lowest-hash node that any task can reach from it."""
    hashed_edges = edges.select(
        "one",
        "other",
        *[
            xxhash64(lit(seed), endpoint).alias(f"{endpoint}_lot")
            for endpoint in edges.columns
        ],
    )
    node_type = edges.schema["one"].dataType.simpleString()
    candidates = hashed_edges.mapInArrow(
        _propose_merge_targets, f"node {node_type}, into {node_type}, lot bigint"
    )
    return candidates.groupBy("node").agg(
        min_by("into", struct("lot", "into")).alias("into")
    )


def _propose_merge_targets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a chunk of edges to the node with the lowest hash (``lot``) reachable within that chunk."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints, endpoint_hashes = (
            pa.concat_arrays([batch[name] for name in names for batch in chunk])
            for names in (("one", "other"), ("one_lot", "other_lot"))
        )
        encoded = endpoints.dictionary_encode()
        hashes = np.empty(len(encoded.dictionary), np.int64)
        hashes[encoded.indices] = endpoint_hashes
        hash_order = np.argsort(hashes)
        nodes = encoded.dictionary.take(hash_order)
        ranks = np.argsort(hash_order)
        min_ranks = _find_component_minima(
            ranks[encoded.indices].reshape(2, -1), len(nodes)
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "into": nodes.take(min_ranks),
                "lot": hashes[hash_order][min_ranks],
            }
        )


def _find_component_minima(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's component. ``edges`` has shape ``(2, num_edges)``."""
    parents = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents
