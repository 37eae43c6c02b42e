"""Compare substring search and itemset counting with brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from shelfscope.operators.itemsets import find_frequent_itemsets, count_pairs
from shelfscope.operators.joins import Lookup
from shelfscope.operators.substrings import find_occurrences
from tests.support import plan_of, recorded_steps, collect_sorted_tuples


@pytest.fixture(autouse=True, params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("as_if_large")


def test_every_occurrence_is_found_once(table):
    rng = random.Random(6)

    def generate_text(max_length):
        return "".join(rng.choices("aab é👢.,", k=rng.randint(0, max_length)))

    texts = [
        *(generate_text(30) for _ in range(80)),
        "a" * 300,
        "b" * 20_000 + "the very end",
    ]
    needles = {
        *(generate_text(5) for _ in range(80)),
        "a" * 200,
        "the very end",
        texts[0][2:],
    }
    actual_df = find_occurrences(
        table([*enumerate(texts), (-1, None)], "number int, text string"),
        "text",
        Lookup(table([(needle,) for needle in needles], "needle string"), "needle"),
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        (number, needle, text.startswith(f"{needle} ", start))
        for number, text in enumerate(texts)
        for needle in needles - {""}
        for start in range(len(text))
        if text.startswith(needle, start)
    )


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(7)
    members = [f"m{n:02d}" for n in range(25)]
    weights = [1 / (n + 1) for n in range(25)]
    sampled_baskets = [
        sorted(set(rng.choices(members, weights, k=rng.randrange(8))))
        for _ in range(200)
    ]
    return [(members, 2), *((basket, rng.randint(1, 3)) for basket in sampled_baskets)]


def count_itemsets(baskets, sizes):
    counts = Counter()
    for members, n in baskets:
        counts.update(
            {subset: n for size in sizes for subset in combinations(members, size)}
        )
    return counts


def test_pair_counts(table, baskets):
    actual_df = count_pairs(table(baskets, "members array<string>, n bigint"))
    assert collect_sorted_tuples(actual_df) == sorted(
        (*pair, n) for pair, n in count_itemsets(baskets, [2]).items()
    )


def test_frequent_itemsets(table, baskets):
    actual_df = find_frequent_itemsets(
        table(baskets, "members array<string>, n bigint"), 14, max_size=4
    )
    counts = count_itemsets(baskets, [1, 2, 3, 4])
    expected = sorted((members, n) for members, n in counts.items() if n >= 14)
    assert {len(members) for members, _ in expected} == {1, 2, 3, 4}
    assert collect_sorted_tuples(actual_df) == expected


def test_long_baskets_are_pruned_and_suffixes_merged_between_levels(table):
    rng = random.Random(8)
    members = [f"m{n:02d}" for n in range(20)]
    baskets = [([*sorted(rng.sample(members, 16)), f"rare {n}"], 1) for n in range(60)]
    with recorded_steps() as steps:
        actual_df = find_frequent_itemsets(
            table(baskets, "members array<string>, n bigint"), 5, max_size=4
        )
    counts = count_itemsets(baskets, [1, 2, 3, 4])
    assert collect_sorted_tuples(actual_df) == sorted(
        (members, n) for members, n in counts.items() if n >= 5
    )
    levels = [step.rows for step in steps if "rest" in step.rows.columns]
    assert ["REPARTITION_BY_NUM" in plan_of(level) for level in levels] == [True] * 3
    assert (
        levels[0]
        .filter("exists(members || rest, member -> member LIKE 'rare%')")
        .isEmpty()
    )
