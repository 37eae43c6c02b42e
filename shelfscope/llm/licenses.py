"""Detect license notices with a trained paragraph classifier.

Paragraphs are represented by binary unigram and bigram features. A multinomial logistic regression
scores the license families against an *unknown* class, trained on corpus paragraphs, notices of
other licenses and passing mentions. The top family's log odds are calibrated on held-out examples,
and paragraphs with a probability below 0.5 are classified as unknown.

A prediction is *confirmed* if the paragraph also contains most of the bigrams in one of that
family's templates. This check down-weights bigrams common to many families, such as "licensed
under", and ignores version numbers. Scanning requires no shuffle.
"""

import random
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, xxhash64

from shelfscope.llm import license_texts
from shelfscope.llm.arrays import run_start_mask
from shelfscope.llm.calibration import LogisticCurve, fit_logistic_curve
from shelfscope.llm.frames import broadcast_if_small, map_batches, text_or_empty
from shelfscope.llm.words import Hashes, hash_ngrams, hash_words

UNKNOWN = "unknown"

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7

SAMPLE_DOCUMENTS = 500
SAMPLE_PARAGRAPHS = 2000

# A paragraph ends at a line break after a sentence or before a line without words. Other line
# breaks are treated as line wrapping.
_PARAGRAPH_BREAK = re.compile(r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[^\w\n]*\n))")

_NUMBER = re.compile(r"\b\d+\b")
_UNKNOWN_WORD = "whatever"

_VARIANTS_PER_TEXT = 8
_HOLDOUT_FRACTION = 0.25
_WORD_DROPOUT_RATE = 0.1
_FILTER_BITS = 18

_NOTICE_SCHEMA = (
    "struct<start int, end int, family string, probability double, similarity double,"
    " confirmed boolean>"
)
_NOTICE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "confirmed": pa.bool_(),
    }
)


class Vocabulary:
    """A mapping from the unigrams and bigrams of the given texts to feature ids."""

    def __init__(self, texts: Sequence[str]):
        words = hash_words(texts)
        self.hashes = np.union1d(words.values, hash_ngrams(words, 2).values)
        self.is_pair = ~np.isin(self.hashes, words.values)
        self._might_be_known = np.zeros(1 << _FILTER_BITS, bool)
        self._might_be_known[self.hashes >> 64 - _FILTER_BITS] = True

    def features(self, texts: Sequence[str]) -> Hashes:
        """Return the distinct feature ids of each text."""
        words = hash_words(texts)
        vocab_size = len(self.hashes)
        flat_indices = []
        for hashes, text_indices in (words, hash_ngrams(words, 2)):
            candidates = np.flatnonzero(
                self._might_be_known[hashes >> 64 - _FILTER_BITS]
            )
            feature_ids = np.searchsorted(self.hashes[:-1], hashes[candidates])
            flat_indices.append(
                (text_indices[candidates] * vocab_size + feature_ids)[
                    self.hashes[feature_ids] == hashes[candidates]
                ]
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        text_indices, feature_ids = np.divmod(
            flat_indices[run_start_mask(flat_indices)], vocab_size
        )
        return Hashes(feature_ids, text_indices)

    def features_by_text(self, texts: Sequence[str]) -> list[np.ndarray]:
        return self.features(texts).by_text(len(texts))


class Templates:
    """Normalized bigram weights for every template in each license family."""

    def __init__(
        self, texts_by_family: Mapping[str, Sequence[str]], vocabulary: Vocabulary
    ):
        bigram_masks = [
            np.zeros((len(texts), len(vocabulary.hashes)), bool)
            for texts in texts_by_family.values()
        ]
        for mask, texts in zip(bigram_masks, texts_by_family.values()):
            unversioned = [_NUMBER.sub(_UNKNOWN_WORD, text) for text in texts]
            feature_ids, text_indices = vocabulary.features(unversioned)
            mask[text_indices, feature_ids] = vocabulary.is_pair[feature_ids]
        inverse_freq = 1 / np.maximum(1, sum(mask.any(axis=0) for mask in bigram_masks))
        self.families = list(texts_by_family)
        self._columns = [np.flatnonzero(mask.any(axis=0)) for mask in bigram_masks]
        weights = [
            (mask * inverse_freq)[:, cols]
            for mask, cols in zip(bigram_masks, self._columns)
        ]
        self._shares = [
            matrix / matrix.sum(axis=1, keepdims=True) for matrix in weights
        ]

    def similarity(self, family_id: int, features: np.ndarray) -> float:
        """Return the highest weighted coverage of any of the family's templates by ``features``."""
        return min(
            1.0,
            (
                self._shares[family_id] @ np.isin(self._columns[family_id], features)
            ).max(),
        )


class LicenseModel(NamedTuple):
    """A trained classifier. ``weights`` has shape (features, classes), with unknown last."""

    vocabulary: Vocabulary
    templates: Templates
    weights: np.ndarray
    intercepts: np.ndarray
    curve: LogisticCurve

    def leads(self, features: Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, top family and its log odds for each text that has features."""
        starts = np.flatnonzero(run_start_mask(features.owners))
        logits = (
            np.add.reduceat(self.weights[features.values], starts) + self.intercepts
        )
        top_family = logits[:, :-1].argmax(axis=1)
        relative_odds = np.exp(
            logits - logits[np.arange(len(top_family)), top_family, None], dtype=float
        )
        relative_odds[np.arange(len(top_family)), top_family] = 0
        return features.owners[starts], top_family, -np.log(relative_odds.sum(axis=1))

    def scan(self, texts: pa.Array) -> pa.Array:
        paragraphs_by_text = [
            _PARAGRAPH_BREAK.split(text) for text in texts.to_pylist()
        ]
        paragraphs = [paragraph for group in paragraphs_by_text for paragraph in group]
        text_starts = np.cumsum([0, *map(len, paragraphs_by_text)])
        offsets = np.cumsum([0, *map(len, paragraphs)]) + np.arange(len(paragraphs) + 1)
        features = self.vocabulary.features(paragraphs)
        paragraph_indices, family_ids, log_odds = self.leads(features)
        probabilities = self.curve.probability(log_odds)

        notices = [[] for _ in texts]
        for i in np.flatnonzero(probabilities >= MIN_PROBABILITY):
            paragraph_idx = paragraph_indices[i]
            family_id = family_ids[i]
            feature_ids = features.values[
                slice(
                    *np.searchsorted(
                        features.owners, [paragraph_idx, paragraph_idx + 1]
                    )
                )
            ]
            similarity = self.templates.similarity(family_id, feature_ids)
            text_idx = np.searchsorted(text_starts, paragraph_idx, side="right") - 1
            start = offsets[paragraph_idx] - offsets[text_starts[text_idx]]
            span = (start, start + len(paragraphs[paragraph_idx]))
            family = self.templates.families[family_id]
            notices[text_idx].append(
                (
                    *span,
                    family,
                    probabilities[i],
                    similarity,
                    similarity >= MIN_SIMILARITY,
                )
            )
        return pa.array(notices, pa.list_(_NOTICE_ARROW_TYPE))


def fit_license_model(
    docs: DataFrame,
    texts_by_family: Mapping[str, Sequence[str]] | None = None,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_paragraphs: int = SAMPLE_PARAGRAPHS,
) -> LicenseModel:
    """Train a classifier on ``texts_by_family`` (the built-in templates by default) and ``docs``.

    The corpus supplies negative examples and background context for notices, and may be empty. Up
    to ``sample_paragraphs`` paragraphs are sampled deterministically from up to
    ``sample_documents`` documents.
    """
    texts_by_family = texts_by_family or license_texts.templates()
    texts_by_class = [*texts_by_family.values(), license_texts.build_hard_negatives()]
    vocabulary = Vocabulary([text for texts in texts_by_class for text in texts])
    templates = Templates(texts_by_family, vocabulary)
    background = [
        features
        for features in _sample_paragraph_features(
            docs, vocabulary, sample_documents, sample_paragraphs
        )
        if all(
            templates.similarity(i, features) < MIN_SIMILARITY
            for i in range(len(texts_by_family))
        )
    ]

    rng = random.Random(0)
    examples = [(len(texts_by_family), features) for features in background]
    for label, texts in enumerate(texts_by_class):
        variants = [
            _apply_word_dropout(text, rng)
            for text in texts
            for _ in range(_VARIANTS_PER_TEXT)
        ]
        for features in vocabulary.features_by_text(variants):
            context = (
                rng.choice(background)
                if background and rng.random() < 0.5
                else features
            )
            examples.append((label, np.union1d(features, context)))
    rng.shuffle(examples)
    n_holdout = int(len(examples) * _HOLDOUT_FRACTION)

    params = _fit_logistic_regression(
        docs.sparkSession, examples[n_holdout:], len(vocabulary.hashes)
    )
    model = LicenseModel(vocabulary, templates, *params, LogisticCurve(1.0, 0.0))
    labels, features = zip(*examples[:n_holdout])
    example_indices = np.repeat(np.arange(n_holdout), [len(ids) for ids in features])
    scored_indices, family_ids, log_odds = model.leads(
        Hashes(np.concatenate(features), example_indices)
    )
    is_correct = family_ids == np.array(labels)[scored_indices]
    return model._replace(curve=fit_logistic_curve(log_odds, is_correct))


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Add a ``notices`` column listing the paragraphs of ``text`` classified as a known family.

    Each notice has ``start`` and ``end`` offsets in code points, a ``family`` with its calibrated
    ``probability``, the ``similarity`` to that family's templates, and a ``confirmed`` flag.
    Each paragraph is assigned one family, with ties going to the first in the model.

    Null and empty texts have no notices, and long texts are not truncated. All rows are preserved,
    including duplicates, and any existing ``notices`` column is overwritten.
    """
    return docs.withColumn(
        "notices", map_batches(model.scan, text_or_empty(), f"array<{_NOTICE_SCHEMA}>")
    )


def _sample_paragraph_features(
    docs: DataFrame, vocabulary: Vocabulary, max_docs: int, size: int
) -> list[np.ndarray]:
    """Sample paragraph features, selecting document ids first to limit the texts processed."""

    def featurize(texts: pa.Array) -> pa.Array:
        features = [
            vocabulary.features_by_text(_PARAGRAPH_BREAK.split(text))
            for text in texts.to_pylist()
        ]
        return pa.array(features, pa.list_(pa.list_(pa.int64())))

    sampled_ids = docs.select("doc_id").orderBy(xxhash64("doc_id")).limit(max_docs)
    sampled_docs = docs.join(
        broadcast_if_small(sampled_ids, max_docs), "doc_id", "left_semi"
    )
    doc_features = sampled_docs.select(
        map_batches(featurize, text_or_empty(), "array<array<long>>").alias("all")
    )
    paragraphs = doc_features.select(explode("all").alias("features")).distinct()
    sampled_paragraphs = paragraphs.orderBy(xxhash64("features")).limit(size)
    return [np.array(row.features, np.int64) for row in sampled_paragraphs.collect()]


def _apply_word_dropout(text: str, rng: random.Random) -> str:
    """Randomly replace lowercase words with an out-of-vocabulary token, preserving names."""
    words = text.split()
    drop_mask = (word.islower() and rng.random() < _WORD_DROPOUT_RATE for word in words)
    return " ".join(
        _UNKNOWN_WORD if dropped else word for word, dropped in zip(words, drop_mask)
    )


def _fit_logistic_regression(
    spark: SparkSession, examples: Sequence[tuple[int, np.ndarray]], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a multinomial logistic regression and return its weights and intercepts."""
    rows = [
        (float(label), Vectors.sparse(size, features, np.ones(len(features))))
        for label, features in examples
    ]
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60, tol=1e-3
    )
    # One partition is enough: there are only a few thousand small rows, regardless of corpus size.
    model = estimator.fit(
        spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    )
    weights = np.ascontiguousarray(model.coefficientMatrix.toArray().T, np.float32)
    return weights, model.interceptVector.toArray().astype(np.float32)
