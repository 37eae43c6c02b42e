"""Compression-based text quality classifier.

Zstandard dictionaries are trained separately on good and bad examples. A text resembles the class
whose dictionary compresses it better. Its *advantage* is the number of bytes the good dictionary
saves over the bad one, per byte of text. Isotonic calibration maps this to a probability.

Texts are compressed in small blocks. Otherwise a long text would mostly be compressed against its
own earlier content, and its advantage would shrink with length. Separate dictionaries are trained
for each fold, so the calibration curve is fitted only on out-of-fold advantages. Scoring requires
no shuffle.
"""

import zlib
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, xxhash64

from shelfscope.cluster import checkpoint
from shelfscope.llm.calibration import IsotonicCurve, fit_isotonic_curve
from shelfscope.llm.frames import broadcast_if_small, map_batches, text_or_empty

SAMPLE_ROWS = 8000
SAMPLE_BYTES = 32 * 1024 * 1024
MIN_QUALITY_SCORE = 0.3

DICTIONARY_BYTES = 64 * 1024
BLOCK_BYTES = 512
FOLDS = 3

# Shorter texts carry little signal, so they are smoothed towards the median advantage, as if
# padded to this size with typical text.
MIN_INFORMATIVE_BYTES = 384

_COMPRESSION_LEVEL = 3


class QualityModel(NamedTuple):
    """Per-fold (bad, good) dictionary pairs, with a smoothing prior and a calibration curve."""

    dictionaries: Sequence[tuple[bytes, bytes]]
    typical_advantage: float
    curve: IsotonicCurve

    def score(self, texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() for text in texts.cast(pa.large_binary()))
        savings, sizes = _compression_savings(encoded, self.dictionaries)
        advantages = _smoothed_savings_per_byte(
            savings.mean(axis=1), sizes, self.typical_advantage
        )
        return pa.array(self.curve.probability(advantages))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Fit a model on ``docs`` joined to ``labels`` by ``doc_id``, where 1 is good and 0 is bad.

    Training uses a deterministic random sample of untruncated texts, capped at ``sample_rows`` rows
    and ``sample_bytes`` bytes. Null ids and labels are ignored, documents with conflicting labels
    are treated as bad, and examples are deduplicated. With no examples, every text scores 0.5.
    """
    examples = _sample_examples(docs, labels, label_col, sample_rows, sample_bytes)
    texts = [text for text, _ in examples]
    is_good = np.array([label for _, label in examples], bool)
    folds = np.array([zlib.crc32(text) % FOLDS for text in texts], int)
    dictionaries = [
        tuple(
            _train_dictionary(
                [texts[i] for i in np.flatnonzero((folds == fold) & class_mask)]
            )
            for class_mask in (~is_good, is_good)
        )
        for fold in range(FOLDS)
    ]
    savings, sizes = _compression_savings(texts, dictionaries)
    out_of_fold_savings = (
        savings.sum(axis=1) - savings[np.arange(len(texts)), folds]
    ) / (FOLDS - 1)
    median_advantage = (
        float(np.median(out_of_fold_savings / np.maximum(sizes, 1))) if texts else 0.0
    )
    curve = fit_isotonic_curve(
        _smoothed_savings_per_byte(out_of_fold_savings, sizes, median_advantage),
        is_good,
    )
    return QualityModel(dictionaries, median_advantage, curve)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` is of good quality.

    Null and empty texts carry no signal and are scored at the median advantage. All rows are kept,
    identical texts get the same score, and an existing ``score`` column is replaced.
    """
    return docs.withColumn("score", map_batches(model.score, text_or_empty(), "double"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, leaving their columns unchanged."""
    return docs.filter(map_batches(model.score, text_or_empty(), "double") >= min_score)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, size: int
) -> list[tuple[bytes, bool]]:
    """Sample distinct examples. Ids are sampled first so that only selected texts are shuffled."""
    doc_labels = labels.filter(col(label_col).isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.min(label_col).cast("int") == 1).alias("good"))
    sample_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    texts = texts.join(broadcast_if_small(sampled_labels, max_rows), "doc_id").filter(
        length("text") <= size
    )
    texts = checkpoint(texts.groupBy("doc_id", "good").agg(F.min("text").alias("text")))
    cumulative_bytes = F.sum(length("text")).over(Window.orderBy(*sample_order))
    ids_within_limit = texts.select("doc_id", cumulative_bytes.alias("so_far")).filter(
        col("so_far") <= size
    )
    sample_df = texts.join(
        broadcast_if_small(ids_within_limit, max_rows), "doc_id", "left_semi"
    )
    return sorted({(bytes(row.text), row.good) for row in sample_df.collect()})


def _split_blocks(text: bytes) -> list[bytes]:
    """Split ``text`` into blocks of nearly equal size, each at most ``BLOCK_BYTES``."""
    num_blocks = -(-len(text) // BLOCK_BYTES)
    return [
        text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    ]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a Zstandard dictionary on ``texts``, or concatenate them if they already fit in one."""
    blocks = [
        block for text in sorted(texts, key=zlib.crc32) for block in _split_blocks(text)
    ]
    if sum(map(len, blocks)) <= DICTIONARY_BYTES:
        return b"".join(blocks)
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
    )
    return dictionary.as_bytes()


def _compression_savings(
    texts: Iterable[bytes], dictionaries: Sequence[tuple[bytes, bytes]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes saved by the good vs. the bad dictionary per text and fold, and text sizes."""
    compressors = [
        zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for pair in dictionaries
        for dictionary in pair
    ]
    sizes, compressed_sizes = [], []
    for text in texts:
        blocks = _split_blocks(text)
        sizes.append(len(text))
        compressed_sizes.append(
            [sum(map(len, map(compress, blocks))) for compress in compressors]
        )
    sizes_by_class = np.array(compressed_sizes, float).reshape(
        len(sizes), len(dictionaries), 2
    )
    return sizes_by_class[..., 0] - sizes_by_class[..., 1], np.array(sizes, float)


def _smoothed_savings_per_byte(
    savings: np.ndarray, sizes: np.ndarray, prior: float
) -> np.ndarray:
    padding = np.maximum(MIN_INFORMATIVE_BYTES - sizes, 0)
    return (savings + prior * padding) / (sizes + padding)
