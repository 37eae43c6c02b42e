"""Vectorized pre-tokenization for byte-level BPE.

A word (pre-token) is a run of letters, digits or other symbols with an optional leading space; an
English contraction such as ``'ll``; or a run of whitespace, excluding its last character if a word
follows. These rules are applied to all characters in a batch as array operations.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that form a separate word after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _BORDER, _SPACE, _LETTER, _DIGIT, _SIGN = range(6)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}


class PreTokenizer:
    """Splits texts into words, caching the character class of each code point it sees.

    Character classes come from the tokenizer library because they vary between Unicode versions.
    """

    def __init__(self):
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._library = ByteLevel(add_prefix_space=False)

    def cut(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all words as UTF-8, and the indices of the separators added around each text."""
        joined = "\0" + "\0".join(texts) + "\0"
        code_points = np.frombuffer(f"{joined}\0".encode("utf-32-le"), np.uint32)
        separators = np.cumsum([0, *(len(text) + 1 for text in texts)])
        char_classes = self._kinds_of(code_points[:-1])
        char_classes[separators] = _BORDER

        is_start = np.r_[True, char_classes[1:] != char_classes[:-1]]
        is_start[separators] = True
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE) & (char_classes[1:] > _SPACE)
        )
        is_start[last_spaces] = True
        is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")
        apostrophes = np.flatnonzero(is_start & (code_points[:-1] == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        data = np.frombuffer(joined.encode(), np.uint8)
        is_boundary = data & 0xC0 != 0x80
        is_boundary[is_boundary] = is_start
        byte_offsets = np.append(np.flatnonzero(is_boundary), len(data))
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)
        return words, np.searchsorted(np.flatnonzero(is_start), separators)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds[code_points]
        cache_misses = np.flatnonzero(char_classes == _UNSEEN)
        for code_point in np.unique(code_points[cache_misses]).tolist():
            matching_classes = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(self._library.pre_tokenize_str(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, _SPACE)
        char_classes[cache_misses] = self._kinds[code_points[cache_misses]]
        return char_classes


def bytes_to_unicode() -> list[str]:
    """Return the vocabulary character for each byte.

    Visible characters map to themselves; the rest map to consecutive code points from U+0100.
    """
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]
