"""Small corpora that the tests make up: random words, edited copies and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def edited(rng: random.Random, text: list[str], edits: int) -> list[str]:
    out = list(text)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"x{rng.randrange(10**6)}"
    return out


def frame(spark, texts, first_id: int = 1):
    """Documents with the given texts, numbered; a pair gives its own id."""
    rows = [t if isinstance(t, tuple) else (first_id + i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "made", len(t) if t is not None else None) for i, t in rows], SCHEMA)


ODD_TEXTS = [None, "", "  \n\t ", "word", "é" * 50, "same same same", "same same same", "a " * 30_000]
