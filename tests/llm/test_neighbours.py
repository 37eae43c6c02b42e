import math

import numpy as np
import pytest

from shelfscope.llm.neighbours import build_graph, search
from tests.support import collect_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors, queries, k=10):
    return [
        (query_id, rank, vec_id, pytest.approx(distance, rel=1e-12))
        for query_id, query in sorted(queries.items())
        for rank, (distance, vec_id) in enumerate(
            sorted(
                (math.dist(query, v), n) for n, v in vectors.items() if n != query_id
            )[:k],
            1,
        )
    ]


@pytest.fixture(scope="module")
def vectors():
    """Return random vectors with a tight cluster and one vector repeated in a third of the rows."""
    rng = np.random.default_rng(19)
    matrix = rng.normal(size=(1800, 16)).astype(np.float32)
    matrix[:200] = matrix[0] + matrix[:200] / 100
    matrix[-600:] = matrix[-1]
    return dict(enumerate(rng.permutation(matrix).tolist()))


@pytest.fixture(scope="module")
def graph(table, vectors):
    return build_graph(table(vectors.items(), EMBEDDINGS_SCHEMA), degree=12)


def test_nn_descent_links_distinct_vectors_to_nearest_neighbours(graph, vectors):
    adjacency = {row.node: row.links for row in graph.nodes.collect()}
    node_vectors = {node: vectors[node] for node in adjacency}
    expected = brute_force(node_vectors, dict(list(node_vectors.items())[:100]), k=5)
    assert graph.size == 1201 and max(map(len, adjacency.values())) <= 3 * 12
    assert (
        np.mean([neighbour in adjacency[node] for node, _, neighbour, _ in expected])
        > 0.9
    )


def test_search_widens_beam_until_target_recall_is_reached(table, graph, vectors):
    unindexed_vectors = (
        np.random.default_rng(20).normal(size=(30, 16)).astype(np.float32).tolist()
    )
    queries = {n: vectors[n] for n in range(0, 1800, 60)} | dict(
        enumerate(unindexed_vectors, start=5000)
    )
    result_df = search(
        graph,
        table(queries.items(), EMBEDDINGS_SCHEMA),
        beam_width=11,
        target_recall=0.99,
    )
    scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_sorted_tuples(result_df)
    }
    expected = brute_force(vectors, queries)
    assert len(scores) == len(expected)
    assert (
        np.mean(
            [
                scores.get((query_id, vec_id)) == score
                for query_id, _, vec_id, score in expected
            ]
        )
        >= 0.98
    )


def test_search_skips_invalid_rows_and_breaks_ties_by_lowest_id(table, as_if_large):
    valid_vectors = {
        0: [1, 0],
        1: [1, 1],
        2: [1, -1],
        3: [1, 0],
        4: [2, 0],
        5: [-3e38, 3e38],
    }
    valid_vectors = {
        vec_id: np.float32(vector).tolist() for vec_id, vector in valid_vectors.items()
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (0, [1.0, 0.0]),
        (4, [9.0, 9.0]),
        (None, [1.0, 0.0]),
    ]
    rows += enumerate(invalid_vectors, start=6)
    df = table(
        [(*row, "x", "y") for row in rows],
        f"{EMBEDDINGS_SCHEMA}, node string, score string",
    )
    assert collect_sorted_tuples(search(build_graph(df), df)) == brute_force(
        valid_vectors, valid_vectors
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(table, rows):
    df = table(rows, "vec_id long, embedding array<double>")
    assert search(build_graph(df), df).collect() == []
