import random
import re

import numpy as np
import pytest

from shelfscope.llm.jaccard import drop_near_duplicates, jaccard_join
from shelfscope.llm.minhash import Banding, ngram_sets, intersection_sizes
from tests.llm.corpus import words
from tests.support import collect_sorted_tuples


def ngrams(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)} or {
        tuple(tokens) or text
    }


def brute_force(texts):
    sets = [ngrams(text) for text in texts]
    adjacency = [
        [n for n, b in enumerate(sets) if len(a & b) / len(a | b) >= 0.8] for a in sets
    ]
    class_ids = list(range(len(texts)))
    while class_ids != (
        updated_ids := [
            min(class_ids[n] for n in neighbours) for neighbours in adjacency
        ]
    ):
        class_ids = updated_ids
    return [(n, class_ids[n], len(adjacency[n]) - 1) for n in range(len(texts))]


def apply_random_edits(rng, base_words, num_edits):
    edited_words = list(base_words)
    for word in words(rng, num_edits):
        edited_words[rng.randrange(len(edited_words))] = word
    return " ".join(edited_words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    cluster_words = words(rng, 150)
    chain_words = words(rng, 400)
    shared_prefix = words(rng, 60)
    samples = [
        *(apply_random_edits(rng, cluster_words, rng.randrange(4)) for _ in range(120)),
        *(" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)),
        *(" ".join(shared_prefix + words(rng, 25)) for _ in range(40)),
        *(" ".join(words(rng, 80)) for _ in range(40)),
        *(
            "a b c d e f g h",
            "A, b c d e f g h i!",
            "two words",
            "Two  words.",
            "?",
            "?",
            "!",
        ),
    ]
    return rng.sample(samples, len(samples))


def test_jaccard_join_matches_brute_force(documents, texts):
    assert collect_sorted_tuples(
        jaccard_join(documents(enumerate(texts)))
    ) == brute_force(texts)


def test_group_spanning_many_tiles_counts_each_link_once(documents, texts, as_if_large):
    joined_df = jaccard_join(documents(enumerate(texts)), block_documents=16)
    assert collect_sorted_tuples(joined_df) == brute_force(texts)


def test_near_duplicate_detection_handles_edge_case_rows(odd_documents):
    expected = [(1, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 1), (5, 4, 1), (6, 6, 0)]
    assert collect_sorted_tuples(jaccard_join(odd_documents)) == expected
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "first")) == [
        (n, "kept") for n in (1, 3, 4, 6)
    ]


def test_jaccard_join_handles_empty_input(documents):
    assert jaccard_join(documents([])).collect() == []


def test_intersection_sizes_match_python_sets(texts):
    long_doc_words = words(random.Random(13), 6000)
    samples = [
        *texts[:30],
        " ".join(long_doc_words),
        *texts[30:40],
        " ".join(long_doc_words[1000:]),
    ]
    sets = ngram_sets(samples, 5)
    reference_sets = [ngrams(text) for text in samples]
    expected = np.array([[len(a & b) for b in reference_sets] for a in reference_sets])
    assert [len(ngram_set) for ngram_set in sets] == expected.diagonal().tolist()
    assert (np.triu(intersection_sizes(sets), 1) == np.triu(expected, 1)).all()
    assert (intersection_sizes(sets[:35], sets[35:]) == expected[:35, 35:]).all()


def test_banding_reaches_target_recall_at_threshold():
    banding = Banding.for_recall(0.8, 0.9)
    assert (
        banding.recall(0.8)
        >= 0.9
        > banding._replace(bands=banding.bands - 1).recall(0.8)
    )
    ngram_hashes = np.random.default_rng(14).integers(0, 2**64, (3000, 100), np.uint64)
    left, right = (
        banding.band_hashes(list(sets))
        for sets in (ngram_hashes[:, :90], ngram_hashes[:, 10:])
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.02
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.01, 0.999)
