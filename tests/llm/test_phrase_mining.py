"""Phrase mining against a plain count of all phrases in memory."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from corpus import ODD_TEXTS, SCHEMA
from ordersync.llm.phrase_mining import collocations


def plain_collocations(docs: list[tuple], at_least: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in docs:
        count = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            count[()] += len(words)
            count.update(tuple(words[i : i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= at_least}
        dropped = {
            p[i:j]
            for p, f in candidates.items()
            for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * f >= 80 * count[p[i:j]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in dropped:
                score, _, l, r = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, count[()], -score))
    return sorted(out)


def made_documents(rng: random.Random) -> list[tuple]:
    words = ["New", "york", "city", "of", "the", "É", "é", "a b", "x", "\x00"]
    ends = [" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n"]
    docs = []
    for _ in range(120):
        text = ""
        for _ in range(rng.randrange(60)):
            text += rng.choice(["new York city", "state of the art", rng.choice(words)]) + rng.choice(ends)
        docs.append((text, rng.choice(["en", "en", "de", None, "und"])))
    return docs + [(t, "en") for t in ODD_TEXTS] + docs[:20]


@pytest.mark.parametrize("bits", [64, 7])
def test_matches_plain_count(spark, bits):
    docs = made_documents(random.Random(3))
    frame = spark.createDataFrame([(None, t, lang, "x", None) for t, lang in docs], SCHEMA)
    got = collocations(frame.withColumnRenamed("source", "pointer"), at_least=8, most=40, bits=bits)
    assert sorted(map(tuple, got.collect())) == plain_collocations(docs, 8, 40)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).collect() == []
