"""Test secret detection and redaction. All credentials are fake test data."""

import random

import pytest

from shelfscope.llm import randomness
from shelfscope.llm.randomness import ALPHABETS
from shelfscope.llm.secrets import (
    find_secrets,
    fit_thresholds,
    redact_secrets,
    find_secret_spans,
)
from tests.llm.corpus import prose, words
from tests.support import collect_sorted_tuples

HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015"


def random_key(rng, encoding, length):
    return "".join(rng.choices(ALPHABETS[encoding], k=length))


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("👢 PassWord' : 'hunter22'", [("assign", 15, 23)]),
        ("token=abcde apikey=abcdef", [("assign", 19, 25)]),
        ("token:token: abcdefgh", []),
        ("to\N{KELVIN SIGN}en=abcdef, token\t=abcdef", []),
        (f"AKIA{'Q' * 15} xAKIA{'Q' * 16}", [("access", 21, 41)]),
        (f"{HEX_SECRET[:23]} x{HEX_SECRET[:24]}", [("hex", 25, 49)]),
        (f"secret={HEX_SECRET}", [("assign", 7, 39), ("hex", 7, 39)]),
    ],
)
def test_detects_common_secret_patterns(text, spans):
    assert find_secret_spans(text, {}) == spans


def test_chi_squared_tail_matches_published_quantiles():
    for degrees_of_freedom, quantile in {
        1: 3.841,
        2: 5.991,
        8: 15.507,
        15: 24.996,
        63: 82.529,
    }.items():
        assert randomness.chi_squared_tail(
            quantile, degrees_of_freedom
        ) == pytest.approx(0.05, abs=1e-4)


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62", "base64"])
def test_p_values_of_random_strings_are_approximately_uniform(encoding):
    rng = random.Random(5)
    p_values = [
        randomness.randomness_p_value(random_key(rng, encoding, 32), encoding)
        for _ in range(1000)
    ]
    for threshold in (0.05, 0.5):
        assert sum(p < threshold for p in p_values) / 1000 == pytest.approx(
            threshold, abs=0.07
        )


def test_each_randomness_test_detects_its_target_pattern():
    probabilities = dict.fromkeys("ab", 0.5)
    assert randomness.uniformity_test("a" * 30 + "b" * 2, probabilities) < 1e-5
    assert randomness.uniformity_test("ab" * 16, probabilities) == 1
    assert randomness.runs_test("ab" * 16, probabilities) < 1e-5
    assert randomness.runs_test("a" * 16 + "b" * 16, probabilities) < 1e-5
    assert (
        randomness.serial_correlation_test(ALPHABETS["base62"], ALPHABETS["base62"])
        < 1e-5
    )


def test_detects_random_keys_with_high_recall_and_precision(documents):
    rng = random.Random(6)
    encodings = ["base62", "base64", "base64_url", "base32", "hex_upper", "base36"]
    keys = [
        random_key(rng, encodings[n % 6], rng.choice([24, 40, 64])) for n in range(600)
    ]
    formatters = [
        "".join,
        "/".join,
        lambda parts: "".join(parts).upper(),
        lambda parts: "".join(map(str.title, parts)) + str(rng.randrange(100)),
        lambda parts: "_".join(parts) + "-2024",
    ]
    non_secrets = [
        rng.choice(formatters)([*filter(str.isascii, words(rng, 8))])
        for _ in range(4000)
    ]
    texts = [f"see {token} there" for token in keys + non_secrets]
    flagged_rows = (
        find_secrets(documents(enumerate(texts))).filter("size(secrets) > 0").collect()
    )
    true_positives = [row for row in flagged_rows if row.doc_id < len(keys)]
    assert len(true_positives) >= 0.95 * len(keys) and len(
        true_positives
    ) >= 0.95 * len(flagged_rows)
    exact_matches = [
        row
        for row in true_positives
        if row.secrets[0] == ("random", 4, len(row.text) - 6)
    ]
    assert len(exact_matches) >= 0.9 * len(keys)


def test_thresholds_adapt_to_distinct_borderline_keys_but_not_duplicates(documents):
    rng = random.Random(7)
    keys = [random_key(rng, "base62", 20) for _ in range(50)]
    borderline_keys = (random_key(rng, "base62", 20) for _ in range(9000))
    borderline_keys = [
        key
        for key in borderline_keys
        if 0.002 < randomness.randomness_p_value(key, "base62") < 0.02
    ]

    def fit_base62_threshold(texts):
        return fit_thresholds(documents(enumerate(texts)))["base62", 8]

    assert fit_base62_threshold(keys + borderline_keys) < fit_base62_threshold(
        keys + borderline_keys[:1] * 200
    )


def test_redaction_merges_overlapping_spans(documents):
    texts = [f'a token="{HEX_SECRET}" b {HEX_SECRET}', "clean", None]
    assert collect_sorted_tuples(redact_secrets(documents(enumerate(texts)))) == [
        (0, 'a token="[REDACTED]" b [REDACTED]'),
        (1, "clean"),
        (2, None),
    ]


def test_detects_secret_at_end_of_long_text(documents):
    text = f"{prose(random.Random(8), 50_000)} {'x' * 100_000} {HEX_SECRET}"
    (row,) = find_secrets(documents([(1, text)])).collect()
    assert row.secrets == [("hex", len(text) - len(HEX_SECRET), len(text))]


def test_edge_case_rows_pass_through_unchanged(odd_documents):
    result_df = find_secrets(odd_documents)
    assert [row.secrets for row in result_df.collect()] == [[]] * odd_documents.count()
    assert collect_sorted_tuples(
        redact_secrets(odd_documents, {})
    ) == collect_sorted_tuples(odd_documents)
    assert find_secrets(odd_documents.limit(0)).collect() == []
