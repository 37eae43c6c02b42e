"""Connected components of an arbitrary graph by iterative contraction.

Each iteration partitions the edges evenly, regardless of node degree, and every task merges the
nodes connected by its own edges into one *root*. A node in several partitions gets several roots;
linking those gives the smaller graph for the next iteration. Roots are chosen with a new hash seed
each time, so even a chain shrinks by a constant factor, and a hub leaves at most one edge per task.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode

from shelfscope.cluster import checkpoint, pickle_by_value

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, the id of one member.

    Nodes must be non-null strings. Edge direction and duplicate edges are ignored.
    """
    edges = checkpoint(edges.select("a", "b").distinct())
    label_history = []
    while edge_count := edges.count():
        partitioned = edges.repartition(
            math.ceil(edge_count / edges_per_task), "a", "b"
        )
        find_roots = partial(
            pickle_by_value(_find_partition_roots), seed=len(label_history)
        )
        local_roots = partitioned.mapInPandas(find_roots, "node string, root string")
        # A node has at most one root per task, regardless of its degree.
        roots = checkpoint(
            local_roots.groupBy("node").agg(collect_set("root").alias("roots"))
        )
        roots = roots.withColumn("component", array_min("roots"))
        label_history.append(roots.select("node", "component"))
        root_edges = roots.select(
            col("component").alias("a"), explode("roots").alias("b")
        )
        edges = root_edges.where("a <> b").distinct()

    if not label_history:
        return edges.toDF("node", "component")
    labels = label_history.pop()
    for prev_labels in reversed(label_history):
        labels = prev_labels.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = labels.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return checkpoint(labels) if label_history else labels


def _find_partition_roots(
    batches: Iterator[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    """Find the root of each node within one partition of edges.

    Roots depend on the set of edges and not on their order, so task retries are deterministic.
    """
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames).astype("string[pyarrow]")
    endpoints, nodes = pd.factorize(pd.concat([edges["a"], edges["b"]]), sort=True)
    hashes = pd.util.hash_array(
        nodes.to_numpy(), hash_key=f"{seed:016d}", categorize=False
    )
    hash_order = np.argsort(hashes, kind="stable")
    left, right = np.split(np.argsort(hash_order)[endpoints], 2)
    nodes = nodes[hash_order]
    yield pd.DataFrame(
        {"node": nodes, "root": nodes[least_connected(left, right, len(nodes))]}
    )


def least_connected(left: np.ndarray, right: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest index in each node's component, given edges ``left[i]``-``right[i]``."""
    parent = np.arange(node_count)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent
