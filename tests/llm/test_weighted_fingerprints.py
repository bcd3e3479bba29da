"""Fingerprints agree as often as the generalised Jaccard similarity of their texts says."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from corpus import ODD_TEXTS, edited, frame, words
from ordersync.llm.weighted_fingerprints import DIGITS, likeness, term_weights, text_fingerprints


def similarity(one: list[str], other: list[str]) -> float:
    a, b = Counter(one), Counter(other)
    return sum((a & b).values()) / sum((a | b).values())


def test_likeness_estimates_generalised_jaccard(spark):
    rng = random.Random(5)
    pairs = []
    for edits in [0, 5, 20, 60, 200] * 6:
        text = words(rng, 200, 60)
        pairs.append((text, edited(rng, text, edits)))
    texts = frame(spark, [" ".join(t) for pair in pairs for t in pair], first_id=0)
    prints = {r.doc_id: r.fingerprint for r in text_fingerprints(texts, samples=256).collect()}
    rows = [(prints[2 * i], prints[2 * i + 1], similarity(*pair)) for i, pair in enumerate(pairs)]
    measured = spark.createDataFrame(rows, "one string, other string, true double")
    errors = [r.found - r.true for r in measured.select(likeness(F.col("one"), F.col("other")).alias("found"), "true").collect()]
    assert max(map(abs, errors)) < 0.13  # four standard deviations of 256 samples
    assert abs(sum(errors) / len(errors)) < 0.02


def test_weights_count_words(spark):
    got = frame(spark, ["b a B\tc  a\n", "  ", None]).select(term_weights(F.col("text")).alias("w")).collect()
    assert sorted(t.weight for t in got[0].w) == [1, 2, 2] and got[1].w is None and got[2].w is None


def test_odd_texts(spark):
    texts = frame(spark, ODD_TEXTS + [(1, None), (None, "word"), (None, "WORD "), (None, "word")])
    got = text_fingerprints(texts.withColumn("kept_0", F.lit(1)).withColumn("term", F.lit("x")), samples=8).collect()
    by_id = {r.doc_id: r.fingerprint for r in got if r.doc_id is not None}
    assert by_id[1] == by_id[2] == by_id[3] == "" and len(by_id) == len(ODD_TEXTS)
    assert by_id[6] == by_id[7] and all(len(by_id[i]) == 8 * DIGITS for i in (4, 5, 6, 8))
    assert [r.fingerprint for r in got if r.doc_id is None] == [by_id[4]] * 2  # two texts; their repeated row once
    assert text_fingerprints(texts.limit(0)).count() == 0


def test_likeness_of_empty_fingerprints(spark):
    row = spark.range(1).select(likeness(F.lit(""), F.lit("")), likeness(F.lit(""), F.lit("00ff"))).first()
    assert tuple(row) == (1.0, 0.0)
