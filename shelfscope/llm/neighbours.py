"""Approximate nearest neighbour search using beam search over a k-NN graph (see ``descent``).

Each query keeps a *beam* of the nearest nodes visited so far. Each iteration expands the newly
added nodes of all queries in a single join with the graph, until no beam changes. The graph is
stored as a DataFrame, so neither it nor the vectors have to fit on one machine.

The required beam width depends on the data, so the search measures recall against brute force on a
sample of probe queries and widens the beam until it reaches the target recall.
"""

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    every,
    exists,
    explode,
    expr,
    forall,
    lit,
    row_number,
    when,
    xxhash64,
)

from shelfscope.cluster import checkpoint
from shelfscope.llm.descent import (
    DEGREE,
    VectorLayout,
    checkpoint_iteration,
    build_knn_graph,
    squared_distances,
)
from shelfscope.llm.frames import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    map_batches,
    deduplicate_by_key,
)

BEAM_WIDTH = 256

# Target recall on the probe queries. Set above 0.9 to allow for sampling error.
TARGET_RECALL = 0.92
MAX_PROBE_QUERIES = 100

# Every query also starts from a fixed set of random entry points, one per this many beam slots.
_BEAM_SLOTS_PER_ENTRY_POINT = 8

# Maximum nodes to look up with a broadcast join. Kept low because each iteration rebroadcasts.
_SMALL_GRAPH_NODES = 50_000

_log = logging.getLogger(__name__)


class NeighbourGraph(NamedTuple):
    """A k-NN index over ``rows``. ``nodes`` holds ``size`` nodes, one per distinct vector."""

    rows: DataFrame
    nodes: DataFrame
    size: int
    layout: VectorLayout
    max_links: int


def build_graph(embeddings: DataFrame, degree: int = DEGREE) -> NeighbourGraph:
    """Build a k-NN graph over all rows with a ``vec_id`` and a valid ``embedding``.

    A vector is invalid if it is null or all zeros, contains a null or non-finite value, or does not
    have the most common dimension. Rows are deduplicated by id, keeping the vector that sorts
    first. Other columns are ignored, and empty input produces a graph that returns no results.
    """
    valid_df = embeddings.filter(_is_valid_embedding())
    length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    is_float32 = dict(valid_df.dtypes)["embedding"] == "array<float>"
    layout = VectorLayout(
        most_common.length if most_common else 1, "float32" if is_float32 else "float64"
    )
    valid_df = _filter_valid_rows(embeddings, layout)
    nodes = build_knn_graph(valid_df, layout, degree)
    num_nodes, max_links = nodes.agg(count("*"), F.max(F.size("links"))).first()
    return NeighbourGraph(valid_df, nodes, num_nodes, layout, max_links or 1)


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = BEAM_WIDTH,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. ``queries`` follow the
    same schema and validation rules as in ``build_graph`` and need not be in the graph. Rows with
    the query's own id are excluded. The score is the Euclidean distance between the original
    vectors in double precision, and ties are broken by ascending id.
    """
    queries = checkpoint(
        _filter_valid_rows(queries, graph.layout).select(
            col("vec_id").alias("query_id"),
            col("embedding").alias("query"),
            map_batches(graph.layout.pack, col("embedding"), "binary").alias("target"),
        )
    )
    beam_search = _BeamSearch(graph, queries)
    ground_truth = checkpoint(_compute_ground_truth(graph, queries, k))
    width = max(beam_width, k + 1)
    beams = beam_search.explore(beam_search.own_nodes(), width)
    while (
        _compute_recall(beams, ground_truth) < target_recall
        and width < _BEAM_SLOTS_PER_ENTRY_POINT * graph.size
    ):
        width *= 2
        beams = beam_search.explore(beams, width)
    return _rank_results(graph, queries, beams, k)


class _BeamSearch:
    """Runs beam search over a graph for one set of queries."""

    def __init__(self, graph: NeighbourGraph, queries: DataFrame):
        row_bytes = NARROW_ROW_BYTES + graph.layout.size
        self.graph = graph
        self.query_ids = queries.select("query_id")
        self.targets = broadcast_if_small(
            queries.drop("query"), queries.count(), row_bytes
        )

    def own_nodes(self) -> DataFrame:
        """Return the node that exactly matches each query vector, if there is one."""
        return self.graph.nodes.join(self.targets, expr("vector = target"))

    def explore(self, start_nodes: DataFrame, width: int) -> DataFrame:
        """Search from ``start_nodes`` and the shared entry points, returning converged beams."""
        shuffled_nodes = self.graph.nodes.select("node").orderBy(xxhash64("node"))
        entry_points = [
            row.node
            for row in shuffled_nodes.limit(
                1 + width // _BEAM_SLOTS_PER_ENTRY_POINT
            ).collect()
        ]
        entry_pairs = self.query_ids.withColumn(
            "node", explode(lit(entry_points).cast("array<long>"))
        )
        candidates = entry_pairs.union(
            start_nodes.select("query_id", "node")
        ).withColumn("radius", lit(np.inf))
        scored = self._measure(candidates)
        while True:
            beams = checkpoint_iteration(_prune_beams(scored, width), self.graph.size)
            frontier = beams.filter("is_new")
            if not (frontier_size := frontier.count()):
                return beams
            use_broadcast = frontier_size * self.graph.max_links <= _SMALL_GRAPH_NODES
            frontier_links = self.graph.nodes.join(
                broadcast(frontier) if use_broadcast else frontier, "node"
            )
            candidates = frontier_links.select(
                "query_id", explode("links").alias("node"), "radius"
            )
            visited = beams.selectExpr(
                "query_id", "node", "distance", "false AS is_new"
            )
            scored = visited.union(
                self._measure(broadcast(candidates) if use_broadcast else candidates)
            )

    def _measure(self, candidates: DataFrame) -> DataFrame:
        """Compute squared query-to-node distances and keep the candidates within their radius."""
        pairs = (
            self.graph.nodes.drop("links")
            .join(candidates, "node")
            .join(self.targets, "query_id")
        )
        schema = "query_id long, node long, distance double, is_new boolean"
        return pairs.mapInArrow(
            partial(_filter_within_radius, layout=self.graph.layout), schema
        )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < np.inf, lit(False)))
    return is_finite & exists("embedding", lambda x: x != 0)


def _filter_valid_rows(df: DataFrame, layout: VectorLayout) -> DataFrame:
    valid_df = df.filter(
        _is_valid_embedding() & (F.size("embedding") == layout.dimension)
    )
    return deduplicate_by_key(
        valid_df.selectExpr("bigint(vec_id)", "embedding"), "vec_id", "embedding"
    )


def _place() -> Column:
    return dense_rank().over(Window.partitionBy("query_id").orderBy("distance", "node"))


def _prune_beams(candidates: DataFrame, width: int) -> DataFrame:
    """Keep each query's ``width`` nearest nodes and add ``radius``, the cutoff for new nodes."""
    nearest = candidates.withColumn("place", _place()).filter(col("place") <= width)
    max_distance = F.max(when(col("place") == width, col("distance")))
    radius = coalesce(max_distance.over(Window.partitionBy("query_id")), lit(np.inf))
    beams = nearest.withColumn("radius", radius)
    beams = beams.groupBy("query_id", "node", "distance", "place", "radius")
    return beams.agg(every("is_new").alias("is_new"))


def _compute_ground_truth(
    graph: NeighbourGraph, queries: DataFrame, k: int
) -> DataFrame:
    """Run brute-force k-NN for up to ``MAX_PROBE_QUERIES`` queries, excluding exact matches."""
    probes = (
        queries.drop("query")
        .orderBy(xxhash64("query_id"))
        .limit(MAX_PROBE_QUERIES)
        .collect()
    )
    find_nearest = partial(
        _nearest_in_batches, probes=dict(probes), layout=graph.layout, k=k
    )
    candidates = graph.nodes.drop("links").mapInArrow(
        find_nearest, "query_id long, node long, distance double"
    )
    return (
        candidates.withColumn("place", _place())
        .filter(col("place") <= k)
        .select("query_id", "node")
    )


def _compute_recall(beams: DataFrame, ground_truth: DataFrame) -> float:
    num_expected = ground_truth.count()
    num_found = beams.join(
        broadcast_if_small(ground_truth, num_expected), ["query_id", "node"]
    ).count()
    _log.info(
        "The search found %d of the probes' %d nearest nodes", num_found, num_expected
    )
    return num_found / num_expected if num_expected else 1.0


def _rank_results(
    graph: NeighbourGraph, queries: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    """Map nodes back to rows and rank them. Only the first ``k + 1`` rows per vector can rank."""
    duplicate_window = Window.partitionBy("embedding").orderBy("vec_id")
    rows = graph.rows.withColumn("copy", row_number().over(duplicate_window)).filter(
        col("copy") <= k + 1
    )
    rows = rows.withColumn("node", F.min("vec_id").over(duplicate_window))
    # Keep twice as many nodes as needed, since rounding in the exact scores can reorder ties.
    candidates = (
        beams.filter(col("place") <= 2 * (k + 1))
        .join(rows, "node")
        .join(queries, "query_id")
    )
    score_expr = """sqrt(aggregate(zip_with(query, embedding, (a, b) -> double(a) - double(b)),
        0D, (total, gap) -> total + gap * gap)) AS score"""
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    scored = candidates.filter("vec_id <> query_id").selectExpr(
        "query_id", "vec_id", score_expr
    )
    ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _filter_within_radius(
    batches: Iterator[pa.RecordBatch], layout: VectorLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = squared_distances(
            *map(layout.unpack, (batch["vector"], batch["target"]))
        )
        candidates = batch.select(["query_id", "node"]).append_column(
            "distance", pa.array(distances)
        )
        within_radius = candidates.filter(distances <= batch["radius"].to_numpy())
        yield within_radius.append_column("is_new", pa.repeat(True, len(within_radius)))


def _nearest_in_batches(
    batches: Iterator[pa.RecordBatch],
    probes: dict[int, bytes],
    layout: VectorLayout,
    k: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        vectors = layout.unpack(batch["vector"])
        for query_id, target in probes.items():
            distances = squared_distances(
                vectors, np.frombuffer(target, layout.number_type)
            )
            order = np.lexsort((nodes, distances))
            top_k = order[distances[order] > 0][:k]
            query_ids = np.full(len(top_k), query_id)
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "node": nodes[top_k],
                    "distance": distances[top_k],
                }
            )
