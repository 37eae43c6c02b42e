"""Credential detection and redaction using regex patterns and randomness tests.

Every long run of key characters is a *candidate* and is scored by ``randomness_p_value``. The
p-value threshold depends on the candidate's *stratum*, that is, its encoding and length, because
the tests have less power on short strings than on long ones.

Thresholds are fitted on all distinct candidates in the corpus. Random strings have uniformly
distributed p-values while others cluster near zero, so the upper range estimates how many strings
in a stratum are random (Storey, 2002). Anything a lower threshold accepts beyond their expected
share is a false discovery, and the threshold is lowered as far as the false discovery rate allows.
"""

import math
import re
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    when,
)

from shelfscope.llm.frames import map_batches, text_or_empty
from shelfscope.llm.randomness import infer_encoding, randomness_p_value

# Common secret formats: an assigned value, a cloud access key, a long hexadecimal string.
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY_PATTERN = re.compile(r"[0-9a-f]{24,}")

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[REDACTED]"

# A key may contain punctuation or be delimited by it, as in a path, so both forms are candidates.
_CANDIDATE_PATTERN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
_ALPHANUMERIC_PATTERN = re.compile(r"[A-Za-z0-9]{20,}")

# Level n covers p-values from 2^-n up to 2^-(n-1). Natural text rarely falls in the first four.
_RANDOM_LEVEL = 4
_MAX_LEVEL = 12

_SCORE_TYPE = pa.struct(
    {"encoding": pa.string(), "length_class": pa.int32(), "level": pa.int32()}
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

# The highest level classified as random in each stratum. Missing strata accept no candidates.
Thresholds = Mapping[tuple[str, int], int]


def find_secrets(
    docs: DataFrame, bars: Thresholds | None = None, whole_assignments: bool = False
) -> DataFrame:
    """Add a ``secrets`` column of spans with ``kind``, ``start`` and ``end``, in code points.

    For an assignment, the span covers the value; with ``whole_assignments`` it starts at the
    keyword instead. Spans are ordered by start and then by kind. Pattern matches may overlap; a
    random string is added unless another span already contains it. If the ``bars`` thresholds are
    omitted, they are fitted on ``docs``.

    Null and empty texts have no secrets, and long texts are scanned in full. All rows are kept,
    including duplicates, and an existing ``secrets`` column is overwritten.
    """
    bars = fit_thresholds(docs) if bars is None else bars
    scan = partial(_scan_texts, bars=bars, whole_assignments=whole_assignments)
    return_type = "array<struct<kind string, start int, end int>>"
    return docs.withColumn("secrets", map_batches(scan, text_or_empty(), return_type))


def redact_secrets(
    docs: DataFrame, bars: Thresholds | None = None, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret in ``text``, or each group of overlapping secrets, with ``placeholder``.

    All rows are kept. Other columns and null texts are unchanged.
    """
    bars = fit_thresholds(docs) if bars is None else bars
    redact = partial(_redact_texts, bars=bars, placeholder=placeholder)
    return docs.withColumn("text", map_batches(redact, col("text"), "string"))


def fit_thresholds(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Thresholds:
    """Fit a threshold for each stratum on all of ``docs``. Duplicate strings are counted once."""
    candidates = docs.select(
        explode(regexp_extract_all("text", lit(_CANDIDATE_PATTERN.pattern), 0)).alias(
            "run"
        )
    ).distinct()
    return_type = "array<struct<encoding string, length_class int, level int>>"
    scored = candidates.select(
        map_batches(_score_candidates, col("run"), return_type).alias("grades")
    )
    level_counts = (
        scored.select(inline("grades"))
        .groupBy("encoding", "length_class", "level")
        .count()
    )

    stratum_window = Window.partitionBy("encoding", "length_class")
    high_p_count = F.sum(when(col("level") <= _RANDOM_LEVEL, col("count"))).over(
        stratum_window
    )
    estimated_random = (high_p_count + 1) / (1 - 2.0**-_RANDOM_LEVEL)
    expected_true_positives = estimated_random * (1 - F.pow(2.0, -col("level")))
    accepted_count = F.sum("count").over(stratum_window.orderBy("level"))
    thresholds = (
        level_counts.filter(col("level") <= _MAX_LEVEL)
        .withColumn("false_share", 1 - expected_true_positives / accepted_count)
        .filter(col("false_share") <= false_discovery_rate)
        .groupBy("encoding", "length_class")
        .agg(greatest(F.max("level"), lit(_RANDOM_LEVEL)))
    )
    # Safe to collect: at most one row per encoding and length class.
    return {
        (encoding, length): level for encoding, length, level in thresholds.collect()
    }


def find_secret_spans(
    text: str, bars: Thresholds, whole_assignments: bool = False
) -> list[tuple[str, int, int]]:
    """Return the kind, start and end of each secret in ``text``."""
    assignments = (
        match
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= MIN_VALUE_LENGTH
    )
    detections = [
        *(
            ("assign", *match.span(0 if whole_assignments else 2))
            for match in assignments
        ),
        *(("access", *match.span()) for match in ACCESS_KEY_PATTERN.finditer(text)),
        *(("hex", *match.span()) for match in HEX_KEY_PATTERN.finditer(text)),
    ]
    for candidate in _find_candidates(text):
        encoding, length_class, level = _score_candidate(candidate[0])
        if level <= bars.get((encoding, length_class), 0):
            detections.append((RANDOM_KIND, *candidate.span()))

    spans, max_end = [], 0
    for kind, start, end in sorted(detections, key=lambda span: span[1]):
        if kind != RANDOM_KIND or end > max_end:
            spans.append((kind, start, end))
            max_end = max(max_end, end)
    return spans


def _find_candidates(text: str) -> Iterator[re.Match]:
    for match in _CANDIDATE_PATTERN.finditer(text):
        yield match
        if not match[0].isalnum():
            yield from _ALPHANUMERIC_PATTERN.finditer(text, *match.span())


def _score_candidate(token: str) -> tuple[str, int, int]:
    """Return a candidate's encoding, length class (two per doubling) and p-value level."""
    encoding = infer_encoding(token)
    p_value = max(randomness_p_value(token, encoding), 2.0 ** -(_MAX_LEVEL + 1))
    return (
        encoding,
        int(2 * math.log2(len(token))),
        max(1, math.ceil(-math.log2(p_value))),
    )


def _score_candidates(runs: pa.Array) -> pa.Array:
    scores = [
        [_score_candidate(match[0]) for match in _find_candidates(run)]
        for run in runs.to_pylist()
    ]
    return pa.array(scores, pa.list_(_SCORE_TYPE))


def _scan_texts(texts: pa.Array, bars: Thresholds, whole_assignments: bool) -> pa.Array:
    spans = [find_secret_spans(text.as_py(), bars, whole_assignments) for text in texts]
    return pa.array(spans, pa.list_(_SPAN_TYPE))


def _redact_texts(texts: pa.Array, bars: Thresholds, placeholder: str) -> pa.Array:
    def redact(text: str) -> str:
        parts, max_end = [], 0
        for _, start, end in find_secret_spans(text, bars):
            if start >= max_end:
                parts += [text[max_end:start], placeholder]
            max_end = max(max_end, end)
        return "".join(parts) + text[max_end:]

    return pa.array(
        [redact(text.as_py()) if text.is_valid else None for text in texts], texts.type
    )
