"""Token counts for a byte-level BPE vocabulary, without materialising the tokens.

Each text is pre-tokenized into words. A word starts as a linked list of its bytes, and a min-heap
yields the lowest-ranked adjacent pair to merge next, so a word of n bytes takes O(n log n) steps.
Its token count is its byte length minus the number of merges. Each task caches its per-word counts,
and no shuffle is needed.
"""

import json
import re
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscope.llm.byte_level import PreTokenizer, bytes_to_unicode
from shelfscope.llm.frames import map_batches, text_or_empty

CACHED_WORDS = 1_000_000
LONGEST_CACHED_WORD = 64

_BYTES_AT_ONCE = 2 * 1024 * 1024

# Two symbols, or a rank and a position, are packed into one integer.
_SHIFT = 32
_LOW_HALF = (1 << _SHIFT) - 1


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` according to a ``tokenizers`` JSON file.

    No BOS or EOS token is added; a special token that appears literally in the text counts as one.
    Null and empty texts have zero tokens, and long texts are not truncated. All rows are kept,
    including duplicates, and an existing ``n_tokens`` column is overwritten. The file is read only
    by the calling process.
    """
    counter = TokenCounter(json.loads(Path(tokenizer_file).read_text(encoding="utf-8")))
    counts = map_batches(counter.count_texts, text_or_empty(), "long", _BYTES_AT_ONCE)
    return docs.withColumn("n_tokens", counts)


class TokenCounter(dict):
    """Cache that maps each word to its token count, computed on first access."""

    def __init__(self, tokenizer: dict):
        super().__init__()
        _require_byte_level_bpe(tokenizer)
        vocab = tokenizer["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        ]
        self.byte_symbols = [vocab[char] for char in bytes_to_unicode()]
        self.ranks = {
            vocab[a] << _SHIFT | vocab[b]: rank for rank, (a, b) in enumerate(merges)
        }
        self.merged_symbols = [vocab[a + b] for a, b in merges]
        special_tokens = sorted(
            (token["content"] for token in tokenizer["added_tokens"]), key=len
        )
        self.special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text, including special tokens."""
        parts = [self.special.split(text) for text in texts.to_pylist()]
        words, boundaries = self._cutter.cut(
            [part for text_parts in parts for part in text_parts]
        )
        encoded = words.dictionary_encode()
        counts = np.array([self[word] for word in encoded.dictionary.to_pylist()])
        counts = counts[encoded.indices.to_numpy()]
        counts[boundaries] = 0
        part_offsets = np.cumsum([0, *map(len, parts)])
        return pa.array(
            np.add.reduceat(counts, boundaries[part_offsets[:-1]])
            + np.diff(part_offsets)
            - 1
        )

    @cached_property
    def _cutter(self) -> PreTokenizer:
        return PreTokenizer()

    def __missing__(self, word: bytes) -> int:
        symbols = [self.byte_symbols[byte] for byte in word]
        count = len(symbols) - self._merge(symbols)
        if len(word) <= LONGEST_CACHED_WORD:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def _merge(self, symbols: list[int]) -> int:
        """Apply BPE merges, lowest rank first and then left to right, and return their count."""
        get_rank = self.ranks.get
        merged_symbols = self.merged_symbols
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        # Current rank of the pair starting at each position. Heap entries that differ are stale.
        ranks = [get_rank(a << _SHIFT | b) for a, b in zip(symbols, symbols[1:])] + [
            None
        ]
        heap = [
            rank << _SHIFT | pos for pos, rank in enumerate(ranks) if rank is not None
        ]
        heapify(heap)
        merge_count = 0
        while heap:
            entry = heappop(heap)
            pos = entry & _LOW_HALF
            if ranks[pos] != entry >> _SHIFT:
                continue
            merge_count += 1
            symbol = symbols[pos] = merged_symbols[ranks[pos]]
            removed_pos = next_pos[pos]
            ranks[pos] = ranks[removed_pos] = None
            left = prev_pos[pos]
            right = next_pos[pos] = next_pos[removed_pos]
            if right < end:
                prev_pos[right] = pos
                rank = ranks[pos] = get_rank(symbol << _SHIFT | symbols[right])
                if rank is not None:
                    heappush(heap, rank << _SHIFT | pos)
            if left >= 0:
                rank = ranks[left] = get_rank(symbols[left] << _SHIFT | symbol)
                if rank is not None:
                    heappush(heap, rank << _SHIFT | left)
        return merge_count


def _require_byte_level_bpe(tokenizer: dict) -> None:
    """Reject configurations for which the counts would differ from the actual tokenizer's."""
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token.get(name)
            for token in tokenizer["added_tokens"]
            for name in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be counted")
