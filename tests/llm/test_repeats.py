import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest

from shelfscope.llm.repeats import remove_duplicate_substrings
from shelfscope.llm.suffixes import longest_previous_factors
from tests.llm.corpus import edge_case_rows, prose
from tests.support import collect_sorted_tuples


def brute_force(rows, length):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        )
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                tuple((run[0], run[-1] + 1) for run in runs),
                kept_bytes,
            )
        )
    return results


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(15)
    passage, line = prose(rng, 120), prose(rng, 9)
    texts = [
        *(
            prose(rng, 30) + passage[rng.randrange(50) : rng.randrange(90, 800)]
            for _ in range(60)
        ),
        *(f"{prose(rng, 20)} {line} {prose(rng, 20)}" for _ in range(100)),
        *(f"{n}<{'0123456789' * 10}"[: 101 + n % 2] + ">" for n in range(4)),
        *("z" * size for size in (99, 99, 100, 101, 70_000)),
        *("é" * 51, "\0" * 150, "abc" * 45, prose(rng, 7) * 4, passage, passage),
        prose(rng, 12_000) + passage,
    ]
    return list(zip(rng.sample(range(-500, 2**40, 2**30), len(texts)), texts))


def test_removed_bytes_match_brute_force(documents, rows):
    assert collect_sorted_tuples(
        remove_duplicate_substrings(documents(rows))
    ) == brute_force(rows, 100)


@pytest.mark.parametrize("length", [100, 13])
def test_splitting_skewed_anchors_does_not_change_result(
    documents, rows, as_if_large, length
):
    result_df = remove_duplicate_substrings(
        documents(rows), length, suffixes_per_array=300
    )
    assert collect_sorted_tuples(result_df) == brute_force(rows, length)


def test_substring_deduplication_handles_edge_case_rows(odd_documents):
    unique_rows = dict(row for row in edge_case_rows() if row[0]).items()
    assert collect_sorted_tuples(
        remove_duplicate_substrings(odd_documents)
    ) == brute_force(unique_rows, 100)


def test_substring_deduplication_handles_empty_input(documents):
    assert remove_duplicate_substrings(documents([])).collect() == []


@pytest.mark.parametrize("size", [1, 2, 3, 64, 65, 300])
def test_longest_previous_factors_match_brute_force(size):
    data = bytes(random.Random(size).choices(b"\0\0a\xff", k=size + 7))
    factors = longest_previous_factors(
        np.frombuffer(data, np.uint8), np.arange(size), 8
    )
    suffixes = [data[start : start + 8] for start in range(size)]
    assert factors.tolist() == [
        max(
            (len(commonprefix([suffix, earlier])) for earlier in suffixes[:start]),
            default=0,
        )
        for start, suffix in enumerate(suffixes)
    ]
