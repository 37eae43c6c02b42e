"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard has many virtual nodes on a hash ring, and a key maps to the first node at or after its
hash. A shard accepts keys up to its capacity; the rest overflow clockwise to the next node whose
shard has room. This bounds the load per shard, and changing the number of shards moves few keys.

All keys on the arc before a node follow the same probe sequence. Overflow is therefore computed
from one row count per arc, and a row's rank within its arc determines its shard. Rows are processed
with built-in functions only and are shuffled once.
"""

import hashlib
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from shelfscope.cluster import checkpoint
from shelfscope.llm.frames import broadcast_if_small, typed_literal

VIRTUAL_NODES = 256

# Target rows per salt bucket. Buckets are ranked separately, which splits large arcs and hot keys.
ROWS_PER_SALT = 100_000

_ROUTES_SCHEMA = "array<struct<arc int, first long, size long, shard int, first_slot long, hops int>>"


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    ties: Sequence[str] = (),
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
    lane_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Add each row's ``shard``, its ``slot`` in the shard (contiguous from 0) and its ``hops``.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean
    by that fraction, and fewer keys overflow to another node.

    Every input row is assigned, and empty input gives empty output. Null is treated as a regular
    key. Rows with duplicate keys get separate slots and overflow like any others. If keys are not
    unique, pass tie-breaker columns as ``ties``: they make the order deterministic and spread a hot
    key across salt buckets of about ``lane_rows`` rows. Existing columns with the three output
    names are overwritten. The key and tie-breaker columns are scanned twice up front, to count the
    rows per arc and per salt bucket.
    """
    if min(num_shards, virtual_nodes, lane_rows) < 1 or slack < 0:
        raise ValueError(
            "shards, nodes and lane rows must be positive, and slack not negative"
        )
    positions, node_shards = build_hash_ring(num_shards, virtual_nodes)
    with_arcs = df.select(
        struct("*").alias("row"),
        struct(key, *ties).alias("identity"),
        _find_arc_index(xxhash64(key), positions).alias("arc"),
    )

    # Safe to collect: at most one row per virtual node, regardless of table size.
    arc_sizes = dict(with_arcs.groupBy("arc").count().collect())
    routes = route_arcs(
        arc_sizes,
        node_shards,
        compute_shard_capacities(sum(arc_sizes.values()), num_shards, slack),
    )
    route_table = df.sparkSession.range(1).select(
        inline(typed_literal(routes, _ROUTES_SCHEMA))
    )

    salt_counts = [
        math.ceil(arc_sizes.get(arc, 1) / lane_rows) for arc in range(len(node_shards))
    ]
    arc_salt_count = typed_literal(salt_counts, "array<int>")[col("arc")]
    with_arcs = with_arcs.withColumn("lane", pmod(F.hash("identity"), arc_salt_count))
    bucket_sizes = checkpoint(with_arcs.groupBy("arc", "lane").count())
    bucket_end = F.sum("count").over(Window.partitionBy("arc").orderBy("lane"))
    bucket_offsets = bucket_sizes.select(
        "arc", "lane", (bucket_end - col("count")).alias("lane_start")
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("arc", "lane").orderBy("identity")) - 1
    )
    assigned = (
        with_arcs.withColumn("in_lane", rank_in_bucket)
        .join(broadcast_if_small(bucket_offsets, sum(salt_counts)), ["arc", "lane"])
        .join(broadcast_if_small(route_table, len(routes)), "arc")
        .withColumn("on_route", expr("lane_start + in_lane - first"))
        .filter("on_route >= 0 AND on_route < size")
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in df.drop("shard", "slot", "hops").columns
    ]
    return assigned.select(
        *passthrough_cols, "shard", expr("first_slot + on_route AS slot"), "hops"
    )


def build_hash_ring(
    num_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> tuple[list[int], list[int]]:
    """Return the virtual node positions in clockwise order and the shard that owns each node."""
    nodes = sorted(
        (
            int.from_bytes(
                hashlib.sha256(b"%d/%d" % (shard, node)).digest()[:8], signed=True
            ),
            shard,
        )
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )
    return [position for position, _ in nodes], [shard for _, shard in nodes]


def compute_shard_capacities(
    total_rows: int, num_shards: int, slack: float
) -> list[int]:
    """Return the maximum number of rows for each shard."""
    if slack:
        return [math.ceil((1 + slack) * total_rows / num_shards)] * num_shards
    return [
        total_rows // num_shards + (shard < total_rows % num_shards)
        for shard in range(num_shards)
    ]


def route_arcs(
    arc_sizes: Mapping[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> list[dict]:
    """Assign ranges of each arc's ranks to shards, giving priority to keys with fewer hops.

    A range ends when its arc is exhausted or its shard is full, so the number of routes is at most
    the number of arcs plus the number of shards.
    """
    loads = [0] * len(capacities)
    pending = dict(sorted(arc_sizes.items()))
    routes = []
    for hops in range(len(node_shards)):
        for arc, remaining in pending.items():
            shard = node_shards[(arc + hops) % len(node_shards)]
            if size := min(remaining, capacities[shard] - loads[shard]):
                rank_range = {
                    "arc": arc,
                    "first": arc_sizes[arc] - remaining,
                    "size": size,
                }
                routes.append(
                    rank_range
                    | {"shard": shard, "first_slot": loads[shard], "hops": hops}
                )
                loads[shard] += size
                pending[arc] -= size
        pending = {arc: remaining for arc, remaining in pending.items() if remaining}
    return routes


def _find_arc_index(position: Column, positions: list[int]) -> Column:
    """Binary search for the index of the first node at or after ``position``."""
    nodes = typed_literal(positions, "array<long>")
    steps = [1 << bit for bit in reversed(range(len(positions).bit_length()))]
    lower_bound = aggregate(
        lit(steps),
        lit(0),
        lambda idx, step: when(
            get(nodes, idx + step - 1) < position, idx + step
        ).otherwise(idx),
    )
    return lower_bound % len(positions)
