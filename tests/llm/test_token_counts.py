import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfscope.llm import token_counts
from shelfscope.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import tokenizer_file
from tests.support import plan_of

TOKENIZER_PATH = tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.fixture
def counter():
    return TokenCounter(json.loads(Path(TOKENIZER_PATH).read_text()))


def test_counts_match_reference_at_pretokenization_boundaries(counter, library):
    rng = random.Random(1)
    fragments = [*"  ''stmd\n\t\r\0\x1c\x85\xa0a1!é²日👢́", "re", "ve", "ll", "the"]
    fragments += ["<|endoftext|>", "<|"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)]
    assert counter.count_texts(pa.array(texts)).to_pylist() == list(map(library, texts))


def test_counts_match_reference_for_assigned_and_unassigned_code_points(
    counter, library
):
    code_points = [
        *range(0, 0xD800, 97),
        *range(0xE000, 0x110000, 1009),
        0x88F,
        0x323B0,
    ]
    texts = [f"a{char}'s 1{char} {char}!" for char in map(chr, code_points)]
    assert counter.count_texts(pa.array(texts)).to_pylist() == list(map(library, texts))


def test_counts_match_reference_for_long_words_with_tied_merge_ranks(counter, library):
    texts = ["a" * 50_001, "ab" * 9_999, " " * 3_000, "=" * 777, "9" * 5_000]
    assert counter.count_texts(pa.array(texts)).to_pylist() == list(map(library, texts))
    assert max(map(len, counter)) <= token_counts.LONGEST_CACHED_WORD


def test_cache_size_is_bounded(counter, library, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_WORDS", 10)
    text = " ".join(map(str, range(500)))
    assert counter.count_texts(pa.array([text])).to_pylist() == [library(text)]
    assert len(counter) <= 10


def test_counts_tokens_for_edge_case_rows_without_shuffle(odd_documents, library):
    counts_df = count_tokens(odd_documents, TOKENIZER_PATH)
    expected = [library(row.text or "") for row in odd_documents.collect()]
    assert [row.n_tokens for row in counts_df.collect()] == expected
    assert counts_df.columns == odd_documents.columns and "Exchange" not in plan_of(
        counts_df
    )
    assert count_tokens(odd_documents.limit(0), TOKENIZER_PATH).collect() == []


def test_rejects_non_byte_level_tokenizers(odd_documents):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(odd_documents, tokenizer_file("word_bpe_49k.json"))
