"""SentencePiece encoding and decoding for DataFrames.

Each task splits a batch of texts into words at whitespace markers, deduplicates and sorts them,
segments them in one trie traversal (see ``piece_model``), and maps the ids back to each occurrence.
No shuffle is required. The ``sentencepiece`` library is only used for text normalisation.
"""

import re
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from shelfscope.llm.arrays import flatten_bytes, chunk_values
from shelfscope.llm.frames import CHUNK_BYTES, map_batches, text_or_empty
from shelfscope.llm.piece_model import MARK, PieceModel, TrieSearch

# Bytes of text processed per trie. Larger values reduce repeated work but use more memory.
BYTES_PER_TRIE = 6 * 1024 * 1024

_WORDS_PER_BATCH = 1 << 14
_SURROGATE_ESCAPE = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model_file: str, output: str = "ids") -> DataFrame:
    """Encode ``text`` as token ids in the ``output`` column, without BOS or EOS tokens.

    Null and empty texts produce an empty array, and long texts are not truncated. All rows are
    kept, including duplicates, and an existing ``output`` column is replaced. The model file is
    only read by the calling process.
    """
    codec = PieceCodec(Path(model_file).read_bytes())
    ids = map_batches(codec.encode, text_or_empty(), "array<int>", BYTES_PER_TRIE)
    return docs.withColumn(output, ids)


def encode_and_verify(
    docs: DataFrame, model_file: str, output: str = "encoded"
) -> DataFrame:
    """Like ``encode``, but write a struct of the ``ids`` and a ``round_trip`` flag.

    The flag is true if decoding reproduces the text, which holds unless normalisation changes it.
    """
    codec = PieceCodec(Path(model_file).read_bytes())
    schema = "struct<ids array<int>, round_trip boolean>"
    return docs.withColumn(
        output, map_batches(codec.verify, text_or_empty(), schema, BYTES_PER_TRIE)
    )


def decode(
    df: DataFrame, model_file: str, ids_col: str = "ids", output: str = "text"
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into the ``output`` column, replacing it if it exists.

    Null arrays and control tokens decode to the empty string. Null or out-of-range ids are treated
    as the unknown token, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    codec = PieceCodec(Path(model_file).read_bytes())
    id_lists = coalesce(ids_col, array())
    return df.withColumn(output, map_batches(codec.decode, id_lists, "string"))


class PieceCodec:
    """Converts Arrow batches between texts and token ids."""

    def __init__(self, content: bytes):
        self.content = content
        self.model = PieceModel(content)

    def encode(self, texts: pa.Array) -> pa.Array:
        words_by_text = pa.concat_arrays(
            map(self._marked_words, chunk_values(texts, CHUNK_BYTES))
        )
        words = words_by_text.flatten().dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        sorted_words = chain.from_iterable(
            words.dictionary.take(order[start : start + _WORDS_PER_BATCH]).to_pylist()
            for start in range(0, len(order), _WORDS_PER_BATCH)
        )
        ids, offsets = (
            np.asarray(values, np.int32)
            for values in self._search.segment(sorted_words)
        )
        ids_by_word = (
            pa.ListArray.from_arrays(offsets, ids)
            .take(np.argsort(order))
            .take(words.indices)
        )
        text_offsets = np.r_[
            0, np.cumsum(pc.list_value_length(words_by_text).to_numpy())
        ]
        ids = ids_by_word.flatten().to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[text_offsets]
        if not self.model.byte_ids:
            ids, offsets = _collapse_runs(ids, offsets, self.model.unknown_id)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        model = self.model
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        text_offsets = np.r_[
            0, np.cumsum(pc.list_value_length(id_lists).to_numpy())
        ].tolist()
        fallback_ids = {model.unknown_id, *model.byte_ids.values()}
        is_control = byte_offsets[1:] == byte_offsets[:-1]
        texts = []
        for start, end in pairwise(text_offsets):
            byte_start = byte_offsets[start] + self._leading_marks(
                ids[start:end], fallback_ids
            )
            # Split at control tokens so that a multi-byte character cannot span one.
            splits = [
                byte_start,
                *byte_offsets[start:end][is_control[start:end]].clip(byte_start),
                byte_offsets[end],
            ]
            texts.append(
                "".join(_decode_utf8(data[a:b].tobytes()) for a, b in pairwise(splits))
            )
        return pa.array(texts, pa.string())

    def verify(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        round_trip = pc.equal(self.decode(ids), texts)
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    @cached_property
    def _search(self) -> TrieSearch:
        return TrieSearch(self.model)

    @cached_property
    def _normalizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self.model.surfaces, pa.large_binary())

    def _marked_words(self, texts: pa.Array) -> pa.Array:
        """Normalise each text and split it before every run of ``MARK``. No piece spans a split."""
        normalized = [self._normalizer.normalize(text) for text in texts.to_pylist()]
        data, text_offsets = flatten_bytes(pa.array(normalized, pa.string()))
        byte0, byte1, byte2 = MARK.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marker_offsets] = True
        is_boundary[marker_offsets + 3] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets), words
        )

    def _leading_marks(self, ids: np.ndarray, fallback_ids: set[int]) -> int:
        """Count the leading spaces in the decoded ``ids`` that were added by normalisation."""
        model, num_markers = self.model, 0
        for piece_id in ids if model.adds_mark or model.trims_spaces else ():
            if surface := model.surfaces[piece_id]:
                has_marker = surface.startswith(b" ") and piece_id not in fallback_ids
                num_markers += has_marker
                if not (has_marker and surface == b" " and model.trims_spaces):
                    break
        return num_markers


def _collapse_runs(
    ids: np.ndarray, offsets: np.ndarray, piece_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive occurrences of ``piece_id`` within each text into one."""
    keep = np.ones(len(ids) + 1, bool)
    keep[1:-1] = (ids[1:] != piece_id) | (ids[:-1] != piece_id)
    keep[offsets] = True
    return ids[keep[:-1]], (np.cumsum(keep) - 1)[offsets]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _SURROGATE_ESCAPE.sub("�", data.decode(errors="surrogateescape"))
