"""Synthetic text data for tests."""

import os
import random
from pathlib import Path

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ka lo mi tu ren sé bor an üb qui zel na ot ish".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count)) + "."


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long text, and duplicate rows, ids and texts."""
    rng = random.Random(0)
    duplicate_text = f"a {prose(rng, 60)}"
    unique_text = f"b {prose(rng, 60)}"
    return [
        (None, prose(rng, 60)),
        (1, None),
        (2, ""),
        (3, prose(rng, 40_000)),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, unique_text),
        (5, duplicate_text),
        (6, " \n👢\0"),
    ]


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
