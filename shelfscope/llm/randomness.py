"""Statistical tests of whether a string was drawn at random from its encoding's alphabet.

Each test returns a p-value that is approximately uniform for random strings and near zero for
words, identifiers, paths and counters.
"""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Alphabets commonly used to encode keys, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64_url": _BASE62 + "-_",
    "mixed": _BASE62 + "+/-_",
}

# Maps each character to one of three classes: lowercase, uppercase, or digit/punctuation.
_CHAR_CLASS_TABLE = str.maketrans(
    ALPHABETS["mixed"], "0" * 10 + "A" * 26 + "a" * 26 + "0" * 4
)


def infer_encoding(token: str) -> str:
    """Return the encoding with the smallest alphabet that covers ``token``.

    Uppercase letters alone are not evidence of base32, so it is skipped for all-letter tokens.
    """
    chars = set(token)
    return next(
        name
        for name, alphabet in ALPHABETS.items()
        if chars.issubset(alphabet) and not (name == "base32" and token.isalpha())
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Run all randomness tests and combine their p-values using Fisher's method."""
    alphabet = ALPHABETS[encoding]
    classes = token.translate(_CHAR_CLASS_TABLE)
    class_probs = _shares(alphabet.translate(_CHAR_CLASS_TABLE))
    p_values = (
        uniformity_test(token, _shares(alphabet)),
        uniformity_test(classes, class_probs),
        runs_test(classes, class_probs),
        serial_correlation_test(token, alphabet),
    )
    statistic = -2 * sum(math.log(max(p, 1e-300)) for p in p_values)
    return chi_squared_tail(statistic, 2 * len(p_values))


def uniformity_test(symbols: str, probs: dict[str, float]) -> float:
    """Return the p-value of Pearson's chi-squared test of symbol frequencies against ``probs``."""
    n = len(symbols)
    statistic = (
        sum(
            count * count / (n * probs[symbol])
            for symbol, count in Counter(symbols).items()
        )
        - n
    )
    return chi_squared_tail(statistic, len(probs) - 1)


def runs_test(symbols: str, probs: dict[str, float]) -> float:
    """Return the two-sided p-value for the number of runs, assuming independent draws."""
    num_pairs = len(symbols) - 1
    p_equal_pair, p_equal_triple = (
        sum(p**power for p in probs.values()) for power in (2, 3)
    )
    variance = num_pairs * p_equal_pair * (1 - p_equal_pair) + 2 * (num_pairs - 1) * (
        p_equal_triple - p_equal_pair**2
    )
    transitions = sum(a != b for a, b in pairwise(symbols))
    return chi_squared_tail(
        (transitions - num_pairs * (1 - p_equal_pair)) ** 2 / variance, 1
    )


def serial_correlation_test(token: str, alphabet: str) -> float:
    """Return the two-sided p-value for lag-1 autocorrelation of the symbols' alphabet indices."""
    mean = (len(alphabet) - 1) / 2
    variance = (len(alphabet) ** 2 - 1) / 12
    product_sum = sum(
        a * b for a, b in pairwise(alphabet.index(symbol) - mean for symbol in token)
    )
    return chi_squared_tail((product_sum / variance) ** 2 / (len(token) - 1), 1)


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared survival function at ``statistic`` with ``dof`` degrees of freedom."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    is_odd = dof % 2
    powers = (i + is_odd / 2 for i in range(dof // 2))
    terms = (
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, is_odd * math.erfc(math.sqrt(half)) + sum(terms))


def _shares(symbols: str) -> dict[str, float]:
    return {symbol: count / len(symbols) for symbol, count in Counter(symbols).items()}
