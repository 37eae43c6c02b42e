"""Approximate k-nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Nodes are initialized with the nearest of a
few random candidates. In each iteration, every node is the *pivot* of a group made up of itself,
its neighbours and its reverse neighbours. The group is joined with its members' vectors, each member
gets as candidates the nearest members that improve on its current neighbours, and the neighbour
lists are updated. Groups are processed in blocks, so an iteration shuffles a vector once per block
that needs it rather than once per compared pair.

Identical vectors share one node, and reverse neighbours are resampled in each iteration, so neither
duplicates nor hubs skew the group sizes. Each iteration ends with a checkpoint.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    dense_rank,
    exp,
    explode,
    inline,
    lit,
    log,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from shelfscope.cluster import checkpoint
from shelfscope.llm.arrays import expand_group_indices, flatten_bytes, run_start_mask
from shelfscope.llm.frames import map_batches

DEGREE = 24
MAX_ITERATIONS = 12

# Stop once an iteration reduces the geometric mean squared distance by less than this fraction.
MIN_IMPROVEMENT = 0.02

_CANDIDATES_PER_GROUP = 2
_RANDOM_GROUPINGS = 2
_BYTES_PER_BLOCK = 96 * 1024 * 1024
_PAIRS_PER_BATCH = 4096
_NODES_PER_TASK = 20_000


class VectorLayout(NamedTuple):
    """Binary layout of a packed vector. Spark transfers binary values much faster than arrays."""

    dimension: int
    number_type: str

    @property
    def size(self) -> int:
        return self.dimension * np.dtype(self.number_type).itemsize

    def pack(self, vectors: pa.Array) -> pa.Array:
        matrix = (
            vectors.flatten()
            .to_numpy()
            .astype(self.number_type)
            .reshape(-1, self.dimension)
        )
        return pa.array([row.tobytes() for row in matrix], pa.binary())

    def unpack(self, packed: pa.Array) -> np.ndarray:
        return (
            flatten_bytes(packed)[0].view(self.number_type).reshape(-1, self.dimension)
        )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise squared Euclidean distances, bitwise reproducible for any given pair."""
    return np.square(np.subtract(left, right, dtype=float)).sum(axis=1)


def checkpoint_iteration(state_df: DataFrame, nodes: int) -> DataFrame:
    """Checkpoint a graph iteration's state, scaling the partition count with ``nodes``.

    Upstream shuffle files are cleaned up immediately so they do not accumulate on disk.
    """
    parallelism = state_df.sparkSession.sparkContext.defaultParallelism
    state_df = state_df.coalesce(max(parallelism, nodes // _NODES_PER_TASK))
    checkpointed_df = checkpoint(state_df)
    state_df.rdd.cleanShuffleDependencies()
    return checkpointed_df


def build_knn_graph(
    df: DataFrame,
    layout: VectorLayout,
    degree: int = DEGREE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return one ``node`` per distinct ``embedding``, with its packed ``vector`` and ``links``.

    A node's id is its smallest ``vec_id``. It links to the ``degree`` nearest neighbours found and
    to up to twice as many reverse neighbours.
    """
    distinct_df = df.groupBy("embedding").agg(F.min("vec_id").alias("node"))
    nodes = checkpoint(
        distinct_df.select(
            "node",
            map_batches(layout.pack, col("embedding"), "binary").alias("vector"),
            array()
            .cast("array<struct<distance double, neighbour long>>")
            .alias("nearest"),
        )
    )
    count = nodes.count()
    refine = partial(_refine_neighbours, layout=layout, degree=degree, count=count)

    n_initial_candidates = math.ceil(degree * 1.5 / _RANDOM_GROUPINGS)
    nodes = refine(
        nodes, _assign_random_groups(nodes, count, 2 * degree), n_initial_candidates
    )
    mean_length = _geometric_mean_edge_length(nodes)
    for seed in range(max_iterations):
        groups = _build_neighbourhoods(nodes, 2 * degree, seed).union(
            nodes.select("node", "node")
        )
        nodes = refine(nodes, groups, _CANDIDATES_PER_GROUP)
        mean_length, prev_mean_length = _geometric_mean_edge_length(nodes), mean_length
        if mean_length >= prev_mean_length * (1 - MIN_IMPROVEMENT):
            break

    groups = _build_neighbourhoods(nodes, 3 * degree).groupBy(col("pivot").alias("own"))
    links = groups.agg(collect_set("node").alias("links")).withColumnRenamed(
        "own", "node"
    )
    return checkpoint_iteration(
        nodes.drop("nearest").join(links, "node", "left"), count
    )


def _assign_random_groups(nodes: DataFrame, count: int, size: int) -> DataFrame:
    """Assign each ``node`` to a few random groups of about ``size`` members, keyed by ``pivot``."""
    n_groups = max(1, count // size)
    group_ids = (
        pmod(xxhash64("node", lit(seed)), lit(n_groups)) + seed * n_groups
        for seed in range(_RANDOM_GROUPINGS)
    )
    return nodes.select(explode(array(*group_ids)).alias("pivot"), "node")


def _build_neighbourhoods(nodes: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Select up to ``size`` nodes per ``pivot``: neighbours, then sampled reverse neighbours."""
    bidirectional_expr = """inline(array(
        named_struct('pivot', node, 'node', neighbour, 'is_reverse', false),
        named_struct('pivot', neighbour, 'node', node, 'is_reverse', true)))"""
    edges = nodes.selectExpr("node", "explode(nearest.neighbour) AS neighbour")
    edges = edges.selectExpr(bidirectional_expr)
    sample_key = F.hash("pivot", "node", lit(seed))
    rank = row_number().over(
        Window.partitionBy("pivot").orderBy("is_reverse", sample_key, "node")
    )
    return (
        edges.withColumn("place", rank)
        .filter(col("place") <= size)
        .select("pivot", "node")
    )


def _refine_neighbours(
    nodes: DataFrame,
    groups: DataFrame,
    offers: int,
    layout: VectorLayout,
    degree: int,
    count: int,
) -> DataFrame:
    """Update each node's neighbour list with up to ``offers`` candidates from each of its groups."""
    node_states = nodes.selectExpr(
        "node",
        "vector",
        "nearest.neighbour AS known",
        f"coalesce(get(nearest, {degree - 1}).distance, double('inf')) AS radius",
    )
    n_blocks = 1 + count * 2 * degree * (layout.size + 8 * degree) // _BYTES_PER_BLOCK
    members = groups.groupBy(
        "node", pmod(xxhash64("pivot"), lit(n_blocks)).alias("block")
    )
    members = members.agg(collect_set("pivot").alias("pivots")).join(
        node_states, "node"
    )

    def generate_block_candidates(block: pa.Table) -> pa.Table:
        return _generate_candidates(block, layout, offers)

    schema = "node long, distance double, neighbour long"
    candidates = members.groupBy("block").applyInArrow(
        generate_block_candidates, schema
    )
    rank = dense_rank().over(
        Window.partitionBy("node").orderBy("distance", "neighbour")
    )
    top_k = candidates.withColumn("place", rank).filter(col("place") <= degree)
    top_k = top_k.groupBy("node").agg(
        collect_set(struct("distance", "neighbour")).alias("new")
    )
    merge_expr = (
        f"slice(sort_array(nearest || coalesce(new, array())), 1, {degree}) AS nearest"
    )
    return checkpoint_iteration(
        nodes.join(top_k, "node", "left").selectExpr("node", "vector", merge_expr),
        count,
    )


def _geometric_mean_edge_length(nodes: DataFrame) -> float:
    """Return the geometric mean edge length, which weights dense and sparse regions equally."""
    return (
        nodes.select(inline("nearest")).agg(exp(avg(log("distance")))).first()[0] or 0.0
    )


def _generate_candidates(
    block: pa.Table, layout: VectorLayout, offers: int
) -> pa.Table:
    """Find each node's nearest group members that are within its radius and not yet neighbours."""
    (rows,) = block.sort_by("node").combine_chunks().to_batches()
    ids = rows["node"].to_numpy()
    radii = rows["radius"].to_numpy()
    vectors = layout.unpack(rows["vector"])
    # Pad neighbour lists with the node's own id, which must also be excluded as a candidate.
    row_indices, col_indices = expand_group_indices(
        rows["known"].value_lengths().to_numpy()
    )
    neighbour_ids = np.repeat(ids[:, None], col_indices.max(initial=0) + 2, axis=1)
    neighbour_ids[row_indices, col_indices] = rows["known"].flatten().to_numpy()

    pivots = rows["pivots"].flatten().to_numpy()
    order = np.argsort(pivots, kind="stable")
    members = expand_group_indices(rows["pivots"].value_lengths().to_numpy())[0][order]
    group_pairs = [
        group[
            _nearest_candidates_in_group(
                ids[group], vectors[group], neighbour_ids[group], radii[group], offers
            )
        ]
        for group in np.split(
            members, np.flatnonzero(run_start_mask(pivots[order]))[1:]
        )
    ]
    pairs = np.concatenate(group_pairs, axis=1)
    batches = np.array_split(pairs, 1 + pairs.shape[1] // _PAIRS_PER_BATCH, axis=1)
    distances = np.concatenate(
        [squared_distances(*vectors[batch]) for batch in batches]
    )
    return pa.table(
        {"node": ids[pairs[0]], "distance": distances, "neighbour": ids[pairs[1]]}
    )


def _nearest_candidates_in_group(
    ids: np.ndarray,
    vectors: np.ndarray,
    neighbour_ids: np.ndarray,
    radii: np.ndarray,
    offers: int,
) -> np.ndarray:
    """Return the indices of (member, candidate) pairs within a group. ``ids`` must be sorted."""
    # Centre the vectors to limit floating-point cancellation when subtracting dot products.
    centred = np.subtract(vectors, vectors[0], dtype=float)
    gram = centred @ centred.T
    distances = gram.diagonal()[:, None] + gram.diagonal() - 2 * gram
    positions = np.searchsorted(ids[:-1], neighbour_ids)
    is_in_group = ids[positions] == neighbour_ids
    distances[np.nonzero(is_in_group)[0], positions[is_in_group]] = np.inf
    thresholds = np.sort(distances, axis=1)[:, min(offers, len(ids)) - 1]
    is_candidate = (distances <= thresholds[:, None]) & (distances < radii[:, None])
    return np.array(np.nonzero(is_candidate))
