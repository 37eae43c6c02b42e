"""Compare connected components and record linkage with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pandas as pd
import pytest

from shelfscope.operators import components
from shelfscope.operators.typos import min_within_one_edit
from shelfscope.plans.linking import brand_alias_groups, duplicate_listing_groups
from tests.support import collect_sorted_tuples


def reference_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(members) for members in component_by_node.values()}


def groups_from_labels(labels):
    nodes_by_label = defaultdict(set)
    for node, label in labels:
        nodes_by_label[label].add(node)
    assert all(label in group for label, group in nodes_by_label.items())
    return set(map(frozenset, nodes_by_label.values()))


def mixed_graph():
    rng = random.Random(3)
    chain = pairwise(f"c{n:04d}" for n in range(600))
    star = [("hub", f"s{n}") for n in range(400)]
    clique = combinations([f"q{n}" for n in range(15)], 2)
    sparse = [(f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(250)]
    special_cases = [("loop", "loop"), ("", "👢"), ("a\0b", "x"), ("a\0c", "y")]
    return [*chain, *star, *clique, *sparse, *special_cases]


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_components_of_chains_stars_and_cliques(table, edges_per_task):
    edges = mixed_graph()
    labels_df = components.connected_components(
        table(edges * 2, "a string, b string"), edges_per_task
    )
    nodes = {node for edge in edges for node in edge}
    labels = collect_sorted_tuples(labels_df)
    assert len(labels) == len(nodes)
    assert groups_from_labels(labels) == reference_components(nodes, edges)


def test_task_retry_finds_same_roots_regardless_of_edge_order():
    edges = pd.DataFrame(mixed_graph(), columns=["a", "b"])
    (first_roots,) = components._find_partition_roots(iter([edges]), seed=4)
    (retry_roots,) = components._find_partition_roots(
        iter([edges[700:][::-1], edges[:700]]), seed=4
    )
    assert first_roots.equals(retry_roots)


def test_links_ids_transitively_by_barcode_ignoring_placeholders(table):
    rows = [("c", "1"), ("b", "1"), ("b", "01"), ("a", "01"), (None, "1"), ("1", None)]
    rows += [(id_, barcode) for id_ in "xy" for barcode in ("", "000", None)]
    assert collect_sorted_tuples(
        duplicate_listing_groups(table(rows, "id string, barcode string"))
    ) == [
        ("1", "1", 1),
        *((id_, "a", 3) for id_ in "abc"),
        *((id_, id_, 1) for id_ in "xy"),
    ]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_brand_alias_groups_match_brute_force(as_if_large, table):
    rng = random.Random(5)
    spellings = [
        "".join(
            rng.choices("aAb👢 .'", [5, 1, 6, 1, 1, 0.2, 0.2], k=rng.randint(7, 11))
        )
        for _ in range(400)
    ]
    counts = Counter(rng.choices(spellings, k=700))
    normalized = {b: "".join(c for c in b.lower() if c not in " \t.'") for b in counts}

    def is_alias(a, b):
        return a == b or (min(len(a), len(b)) >= 8 and edit_distance(a, b) == 1)

    edges = [
        (a, b)
        for a, b in combinations(counts, 2)
        if is_alias(normalized[a], normalized[b])
    ]
    expected = [
        (brand, counts[brand], min(group, key=lambda b: (-counts[b], b)), len(group))
        for group in reference_components(counts, edges)
        for brand in group
    ]
    raw_df = table(
        [(None,), *((brand,) for brand in counts.elements())], "brand string"
    )
    assert len(edges) > 50
    assert collect_sorted_tuples(brand_alias_groups(raw_df)) == sorted(expected)


def test_typo_corrections_match_brute_force_and_handle_long_strings(table):
    rng = random.Random(19)
    queries, vocabulary = (
        sorted({"".join(rng.choices("abé👢", k=rng.randint(2, 7))) for _ in range(150)})
        for _ in range(2)
    )
    expected = [
        (query, matches[0])
        for query in queries
        if (
            matches := [
                n
                for n, term in enumerate(vocabulary)
                if edit_distance(query, term) <= 1
            ]
        )
    ]
    # Generating every single-character deletion of the last string would take hours.
    queries += ["x" * 700 + "y", "z" * 2_000_000]
    matched_df = min_within_one_edit(
        table([(query,) for query in queries], "text string"),
        table(enumerate([*vocabulary, "x" * 700]), "number int, text string"),
        "text",
        "number",
    )
    assert collect_sorted_tuples(matched_df) == sorted(
        [*expected, (queries[-2], len(vocabulary))]
    )
