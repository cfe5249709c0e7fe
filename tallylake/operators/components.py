"""Connected components by iterative graph contraction.

Each node merges with its neighbor of lowest random priority, and the edges are remapped to the merged
nodes. A hub merges with all its leaves at once and a chain shrinks by a constant factor, so the number of
iterations is logarithmic in a component's size rather than linear in its diameter. Once few edges remain
between the merged nodes, a single task labels them, avoiding many iterations dominated by overhead.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from tallylake.sources.scratch import RollingCheckpoint, distil, materialize


def connected_components(edges: DataFrame, few_edges: int = 200_000) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a ``component``, identified by one of its nodes.

    Self-loops are ignored. ``few_edges`` is the maximum number of edges to process in a single task.
    """
    edges = edges.select("a", "b").filter(col("a") != col("b"))
    merge_history = []
    checkpoint = RollingCheckpoint()
    for seed in count():
        merged = distil(_merge_with_neighbors, edges, seed)
        merge_history.append(merged)
        edges = checkpoint.advance(_contract_edges, edges, merged)
        if (edge_count := edges.count()) <= few_edges:
            break
    labels = (
        materialize(_label_in_single_partition(edges))
        if edge_count
        else merge_history.pop()
    )
    for mapping in reversed(merge_history):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _merge_with_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    def priority_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("priority"), col(node_col).alias("node")
        )

    symmetric_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    # Materialize so both sides of the next join are plain shuffles, which lets Spark split partitions skewed by a hub.
    min_neighbors = materialize(
        symmetric_edges.groupBy("node").agg(
            F.min(priority_key("neighbour"))["node"].alias("first")
        )
    )
    return min_neighbors.join(min_neighbors.toDF("first", "second"), "first").select(
        "node",
        least(priority_key("first"), priority_key("second"))["node"].alias("component"),
    )


def _contract_edges(edges: DataFrame, merged: DataFrame) -> DataFrame:
    return (
        edges.join(merged.toDF("a", "new_a"), "a")
        .join(merged.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def _label_in_single_partition(edges: DataFrame) -> DataFrame:
    # A nested function is pickled by value, so this library does not need to be installed on the executors.
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_table = pa.Table.from_batches(batches)
        nodes = pa.concat_arrays(
            edge_table["a"].chunks + edge_table["b"].chunks
        ).dictionary_encode()
        endpoints = nodes.indices.to_numpy().reshape(2, -1)
        root = np.arange(len(nodes.dictionary))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes.dictionary, "component": nodes.dictionary.take(root)}
        )

    return edges.coalesce(1).mapInArrow(
        label_components, edges.toDF("node", "component").schema
    )
