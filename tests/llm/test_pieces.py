import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from shelfscope.llm import piece_model, pieces
from shelfscope.llm.pieces import PieceCodec
from tests.llm.corpus import prose, tokenizer_file
from tests.support import plan_of

TOKENIZER_PATH = tokenizer_file("piece_bpe_32k.model")
BPE_MODEL = Path(TOKENIZER_PATH).read_bytes()


def build_unigram_model(*extra_pieces: tuple[str, float, int]) -> bytes:
    """Serialise a small unigram model with synthetic pieces and scores and no byte fallback."""
    rng = random.Random(2)
    random_pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abth", k=n % 4 + 1))
        for n in range(90)
    }
    scored_pieces = [
        (text, -rng.uniform(1, 9), 1) for text in sorted({*random_pieces, *"▁ab"})
    ]
    entries = [
        b"\n%c%b\x15%b\x18%c"
        % (len(text.encode()), text.encode(), struct.pack("<f", score), piece_type)
        for text, score, piece_type in [
            ("<unk>", 0, 2),
            ("<s>", 0, 3),
            ("</s>", 0, 3),
            *scored_pieces,
            *extra_pieces,
        ]
    ]
    return b"".join(b"\n%c%b" % (len(entry), entry) for entry in entries)


def edge_case_texts() -> list[str]:
    rng = random.Random(3)
    fragments = [*"    aabth\n\t\0é▁ﬁＡ日🫨1=-", "the", "ing", "<s>", "<unk>", "<0x41>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ]
    return [*random_texts, *(" " * n + "x" for n in range(40)), prose(rng, 500)]


def test_bpe_ids_match_sentencepiece():
    texts = [*edge_case_texts(), "a" * 20_001, "=-" * 3_000]
    ids = PieceCodec(BPE_MODEL).encode(pa.array(texts)).to_pylist()
    assert ids == SentencePieceProcessor(model_proto=BPE_MODEL).encode(texts)


def test_unigram_segmentation_scores_match_sentencepiece():
    texts = edge_case_texts()
    reference = SentencePieceProcessor(model_proto=build_unigram_model())
    ids = PieceCodec(build_unigram_model()).encode(pa.array(texts)).to_pylist()
    # Ignore order: permutations of the same pieces tie on score, and rounding may favour any of them.
    assert list(map(sorted, ids)) == list(map(sorted, reference.encode(texts)))
    assert reference.decode(ids) == reference.decode(reference.encode(texts))


@pytest.mark.parametrize(
    "content", [BPE_MODEL, build_unigram_model()], ids=["bpe", "unigram"]
)
def test_decoding_random_ids_matches_sentencepiece(content):
    rng = random.Random(4)
    reference = SentencePieceProcessor(model_proto=content)
    candidate_ids = [
        *range(min(300, len(reference))),
        *[0, 1, 2, reference.piece_to_id("▁")] * 20,
    ]
    id_sequences = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(2000)]
    decoded = PieceCodec(content).decode(pa.array(id_sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids) for ids in id_sequences]


def test_cache_eviction_does_not_change_ids(monkeypatch):
    texts = pa.array(edge_case_texts()[:200])
    expected = PieceCodec(BPE_MODEL).encode(texts)
    monkeypatch.setattr(piece_model, "CACHED_STEPS", 50)
    assert PieceCodec(BPE_MODEL).encode(texts) == expected


@pytest.mark.parametrize("piece", [("a▁b", -1, 1), ("<sep>", 0, 4)])
def test_rejects_models_incompatible_with_per_word_encoding(piece):
    with pytest.raises(ValueError, match="piece"):
        PieceCodec(build_unigram_model(piece))


def test_edge_case_rows_round_trip_without_shuffle(odd_documents):
    encoded_df = pieces.encode(odd_documents, TOKENIZER_PATH)
    rows = pieces.decode(encoded_df, TOKENIZER_PATH, output="again").collect()
    reference = SentencePieceProcessor(model_proto=BPE_MODEL)
    texts = [row.text or "" for row in odd_documents.collect()]
    assert [(row.ids, row.again) for row in rows] == list(
        zip(reference.encode(texts), texts)
    )
    assert encoded_df.columns == odd_documents.columns and "Exchange" not in plan_of(
        encoded_df
    )
    assert pieces.encode(odd_documents.limit(0), TOKENIZER_PATH).collect() == []


def test_round_trip_fails_when_normalisation_changes_text(documents):
    verified_df = pieces.encode_and_verify(
        documents([(1, "a b"), (2, "a▁b"), (3, None)]), TOKENIZER_PATH
    )
    assert [row.encoded.round_trip for row in verified_df.collect()] == [
        True,
        False,
        True,
    ]


def test_null_and_out_of_range_ids_decode_as_unknown(table):
    ids_df = table([(None,), ([None],), ([-1, 32_000],)], "ids array<int>")
    assert [row.text for row in pieces.decode(ids_df, TOKENIZER_PATH).collect()] == [
        "",
        " ⁇ ",
        " ⁇  ⁇ ",
    ]
