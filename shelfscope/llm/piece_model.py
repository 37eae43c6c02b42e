"""SentencePiece model parsing and batched Viterbi segmentation.

Iterating over sorted words is equivalent to a depth-first traversal of their trie. The search keeps
one forward state per depth, so each word reuses the states of the prefix it shares with the previous
word and only computes those of the remaining suffix.

A *unigram* model selects the path with the highest total score. A *BPE* model's scores are merge
priorities, so summing them is meaningless. Its encoding is instead the unique path on which every
pair of adjacent pieces stays separate when BPE is applied to that pair alone, so the same search
applies with all other transitions disallowed. Both produce the same ids as ``sentencepiece``.
"""

import math
import struct
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# SentencePiece whitespace symbol, which marks the start of a word.
MARK = "▁"

CACHED_STEPS = 1_000_000

# Protobuf field numbers and enum values in a model file.
_PIECES = 1
_TRAINER_SETTINGS = 2
_NORMALIZER_SETTINGS = 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _UNKNOWN_SURFACE = 3, 44
_ADDS_MARK, _TRIMS_SPACES = 3, 4
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNKNOWN_PENALTY = 10.0


class _Edge(NamedTuple):
    """A lattice edge for one piece. ``follows`` caches whether it may follow a given piece."""

    length: int
    text: str
    score: float
    reversed_ids: tuple[int, ...]
    follows: dict[str, bool]


class _Ending(NamedTuple):
    """The longest suffix read so far that is a piece prefix, and the ``edges`` that end there."""

    text: str
    edges: list[_Edge]
    successors: dict[str, "_Ending"]


class PieceModel:
    """A parsed unigram or BPE model file. ``surfaces`` maps each id to its decoded bytes."""

    def __init__(self, content: bytes):
        fields = list(_fields(content))
        trainer_spec, normalizer_spec = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER_SETTINGS, _NORMALIZER_SETTINGS)
        )
        if trainer_spec.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.is_bpe = trainer_spec.get(_MODEL_TYPE) == _BPE
        self.trims_spaces = bool(normalizer_spec.get(_TRIMS_SPACES, True))
        self.adds_mark = bool(normalizer_spec.get(_ADDS_MARK, True))
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        self.surfaces: list[bytes] = []
        pieces = (
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        )
        for piece_id, piece in enumerate(pieces):
            text = piece[_TEXT].decode()
            piece_type = piece.get(_KIND, _NORMAL)
            if piece_type == _NORMAL and MARK not in text.lstrip(MARK):
                self.ids[text] = piece_id
                self.scores[text] = struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0]
                self.surfaces.append(text.replace(MARK, " ").encode())
            elif piece_type == _BYTE:
                self.byte_ids[int(text[3:5], 16)] = piece_id
                self.surfaces.append(bytes.fromhex(text[3:5]))
            elif piece_type == _UNKNOWN:
                self.unknown_id = piece_id
                self.surfaces.append(trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()))
            elif piece_type == _CONTROL:
                self.surfaces.append(b"")
            else:
                raise ValueError(
                    f"the piece {text!r} is user-defined, unused or spans words"
                )


class TrieSearch:
    """Segments sorted words into pieces, caching vocabulary lookups across calls."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.beginnings = {
            text[:n] for text in model.ids for n in range(1, len(text) + 1)
        }
        self.unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._forget()

    def segment(self, words: Iterable[str]) -> tuple[array, array]:
        """Return the concatenated piece ids of ``words`` and the offsets delimiting each word."""
        ids, offsets = array("i"), array("i", [0])
        is_bpe = self.model.is_bpe
        prev_word, states = "", [(self.root, 0.0, "", ())]
        for word in words:
            if self.cached_steps > CACHED_STEPS:
                self._forget()
                prev_word, states = "", [(self.root, 0.0, "", ())]
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            prev_word = word

            # Each state is (matched suffix, forward score, last piece's text, its reversed ids).
            del states[prefix_len + 1 :]
            suffix = states[-1][0]
            for char in word[prefix_len:]:
                suffix = suffix.successors.get(char) or self._extend(suffix, char)
                best = None
                for length, text, score, reversed_ids, follows in suffix.edges:
                    _, forward_score, prev_piece, _ = states[-length]
                    if is_bpe:
                        if (allowed := follows.get(prev_piece)) is None:
                            allowed = follows[prev_piece] = self._stay_apart(
                                prev_piece, text
                            )
                        if allowed:
                            best = (suffix, forward_score, text, reversed_ids)
                            break
                    elif best is None or forward_score + score > best[1]:
                        best = (suffix, forward_score + score, text, reversed_ids)
                states.append(best)

            path, depth = [], len(word)
            while depth:
                _, _, text, reversed_ids = states[depth]
                path += reversed_ids
                depth -= len(text)
            ids.fromlist(path[::-1])
            offsets.append(len(ids))
        return ids, offsets

    def _forget(self) -> None:
        self.root = _Ending("", [], {})
        self.endings = {"": self.root}
        self.histories: dict[str, list[tuple[float, str, str]]] = {}
        self.cached_steps = 0

    def _extend(self, suffix: _Ending, char: str) -> _Ending:
        self.cached_steps += 1
        successor = suffix.successors[char] = self._ending(suffix.text + char)
        return successor

    def _ending(self, text: str) -> _Ending:
        """Return the longest matching suffix of ``text``, with its edges ordered longest first.

        Every single character has an edge, even if it is out of vocabulary.
        """
        while len(text) > 1 and text not in self.beginnings:
            text = text[1:]
        if text not in self.endings:
            self.endings[text] = _Ending(
                text, self._edge(text) + self._ending(text[1:]).edges, {}
            )
        return self.endings[text]

    def _edge(self, text: str) -> list[_Edge]:
        """Return a list containing the edge for ``text``, or an empty list if there is none."""
        model = self.model
        if text in model.ids:
            is_reachable = not model.is_bpe or self._history(text)[-1][1] == text
            edge = _Edge(len(text), text, model.scores[text], (model.ids[text],), {})
            return [edge] if is_reachable else []
        if len(text) > 1:
            return []
        byte_ids = (
            [model.byte_ids[byte] for byte in text.encode()] if model.byte_ids else []
        )
        return [
            _Edge(
                1,
                text,
                self.unknown_score,
                (*byte_ids[::-1],) or (model.unknown_id,),
                {},
            )
        ]

    def _history(self, text: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each BPE step on ``text``."""
        if text not in self.histories:
            get_score = self.model.scores.get
            symbols = list(text)
            steps = []
            while not steps or steps[-1][0] > -math.inf:
                scores = [
                    get_score(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
                ]
                steps.append((max(scores, default=-math.inf), symbols[0], symbols[-1]))
                pos = scores.index(steps[-1][0]) if scores else 0
                symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
            self.histories[text] = steps
        return self.histories[text]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return True if BPE on ``left + right`` never merges across the piece boundary."""
        self.cached_steps += 1
        if not left:
            return True
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_score, _, left_tail), (right_score, right_head, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self.model.scores.get(left_tail + right_head, -math.inf)
            # On tied scores, the leftmost pair is merged first.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_score, _, left_tail = next(left_steps)
            else:
                right_score, right_head, _ = next(right_steps)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a Protocol Buffers message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while message[at] & 0x80:
        value |= (message[at] & 0x7F) << shift
        at, shift = at + 1, shift + 7
    return value | message[at] << shift, at + 1
