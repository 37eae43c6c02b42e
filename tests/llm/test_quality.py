"""Test quality scoring and calibration. The low-quality text is synthetic."""

import random

import numpy as np
import pytest

from shelfscope.llm.calibration import fit_logistic_curve, fit_isotonic_curve
from shelfscope.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.llm.corpus import prose, words
from tests.support import plan_of, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def junk(rng, count):
    return rng.choice([" | ", "!! ", "### "]).join(words(rng, count)).upper()


@pytest.fixture(scope="module")
def corpus(documents):
    rng = random.Random(9)
    return documents(
        (n, (prose if n % 4 else junk)(rng, rng.randint(30, 400))) for n in range(600)
    )


@pytest.fixture(scope="module")
def labels(table):
    return table([(n, int(n % 4 > 0)) for n in range(400)], LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(corpus, labels):
    return fit_quality_model(corpus, labels)


def test_classifies_held_out_texts_without_shuffle(corpus, model):
    scored_df = score_quality(corpus.filter("doc_id >= 400"), model)
    assert (
        np.mean(
            [(row.score - (row.doc_id % 4 > 0)) ** 2 for row in scored_df.collect()]
        )
        < 0.01
    )
    assert "Exchange" not in plan_of(scored_df)


def test_long_texts_are_not_scored_by_prefix_alone(documents, model):
    rng = random.Random(10)
    texts = [junk(rng, 500) + prose(rng, 30_000), prose(rng, 500) + junk(rng, 30_000)]
    assert collect_sorted_tuples(
        filter_by_quality(documents(enumerate(texts)), model).select("doc_id")
    ) == [(0,)]


def test_training_sample_is_bounded_and_independent_of_row_order(corpus, labels):
    small_model = fit_quality_model(corpus, labels, sample_bytes=20_000)
    assert (
        10_000
        < sum(
            len(dictionary) for pair in small_model.dictionaries for dictionary in pair
        )
        <= 20_000
    )
    assert small_model == fit_quality_model(
        corpus.repartition(3), labels, sample_bytes=20_000
    )


def test_scores_all_edge_case_rows(odd_documents, model):
    scores = [row.score for row in score_quality(odd_documents, model).collect()]
    assert (
        all(0.5 < score <= 1 for score in scores)
        and len(scores) == odd_documents.count()
    )
    assert scores[1] == scores[2] and scores[4] == scores[5]
    assert collect_sorted_tuples(
        filter_by_quality(odd_documents, model)
    ) == collect_sorted_tuples(odd_documents)


def test_handles_null_conflicting_and_unmatched_labels(odd_documents, table):
    labels_df = table(
        [(None, 1), (1, 1), (2, None), (4, 1), (4, 0), (5, 1), (99, 0)], LABELS_SCHEMA
    )
    scored_df = score_quality(
        odd_documents, fit_quality_model(odd_documents, labels_df)
    )
    assert all(0 <= row.score <= 1 for row in scored_df.collect())


def test_scores_default_to_one_half_without_training_data(corpus, labels):
    untrained_model = fit_quality_model(corpus.limit(0), labels)
    assert {
        row.score for row in score_quality(corpus.limit(5), untrained_model).collect()
    } == {0.5}
    assert score_quality(corpus.limit(0), untrained_model).collect() == []


def test_logistic_curve_recovers_known_coefficients():
    rng = np.random.default_rng(11)
    scores = rng.normal(size=20_000) / 100
    probabilities = 1 / (1 + np.exp(1 - 200 * scores))
    curve = fit_logistic_curve(scores, rng.random(len(scores)) < probabilities)
    assert curve == pytest.approx((200, -1), rel=0.05)


def test_isotonic_curve_fits_step_function_despite_label_noise():
    rng = np.random.default_rng(12)
    scores = rng.uniform(-1, 9, 20_000)
    curve = fit_isotonic_curve(
        scores, rng.random(len(scores)) < np.where(scores > 0, 0.9, 0.05)
    )
    probabilities = curve.probability(np.array([-0.5, 0.5, 5.0, 5.01]))
    assert probabilities == pytest.approx([0.05, 0.9, 0.9, 0.9], abs=0.07)
    assert (np.diff(probabilities) > 0).all()
