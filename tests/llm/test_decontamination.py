"""Benchmark passages: equal to a search for every window, in one block or many."""

from __future__ import annotations

import random

import pytest
from corpus import ODD_TEXTS, frame, words

from ordersync.llm.decontamination import SuffixAutomaton, benchmark_hits, remove_benchmark_passages
from ordersync.llm.words import plain_words


def made(spark):
    rng = random.Random(2)
    items = [words(rng, n, 60) for n in (3, 9, 10, 11, 25, 40)] + [[], ["w1", "w2"]]
    texts = [words(rng, 80, 60) for _ in range(40)]
    for k, text in enumerate(texts[:30]):
        item = items[k % 6]
        at, start = rng.randrange(60), rng.randrange(max(1, len(item) - 10))
        text[at:at] = item[start:]
    texts = [" ".join(t).replace("w1 ", "W1, ") for t in texts] + ODD_TEXTS
    benchmark = spark.createDataFrame([(f"i{k}", " ".join(t)) for k, t in enumerate(items)] + [("null", None)], "item_id string, text string")
    return texts, items, frame(spark, texts), benchmark


def expected(text, items):
    found, hit, of = plain_words(text and text.encode()), set(), set()
    for k, item in enumerate(items):
        item = [w.encode() for w in item]
        size = min(10, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(found) - size + 1):
            if tuple(found[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                of.add(f"i{k}")
    return len(found), hit, sorted(of)


@pytest.mark.parametrize("block_words", [200_000, 30])
def test_hits_equal_brute_force(spark, block_words):
    texts, items, docs, benchmark = made(spark)
    rows = {r.doc_id: r for r in benchmark_hits(docs, benchmark, block_words=block_words).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts, 1):
        r = rows[doc_id]
        ranges = [*zip(r.starts, r.ends, strict=True)]
        assert (r.n_words, {i for a, b in ranges for i in range(a, b)}, r["items"]) == expected(text, items)


def test_removal_cuts_passages_and_keeps_the_rest(spark):
    item = " ".join(f"q{i}" for i in range(12))
    benchmark = spark.createDataFrame([("i", item)], "item_id string, text string")
    clean = "nothing of it, here. " * 3
    docs = frame(spark, [f"before this {item.upper()}, after it " + clean, item, clean, None, ""])
    for block_words in (200_000, 5):
        rows = {r.doc_id: r for r in remove_benchmark_passages(docs, benchmark, block_words=block_words).collect()}
        assert rows.keys() == {1, 3, 4, 5}
        assert rows[1].text == "before this , after it " + clean and rows[1].n_chars == len(rows[1].text)
        assert (rows[3].text, rows[4].text, rows[5].text) == (clean, None, "")


def test_empty_tables(spark):
    _, _, docs, benchmark = made(spark)
    assert benchmark_hits(docs.limit(0), benchmark).count() == 0
    assert benchmark_hits(docs, benchmark.limit(0)).where("size(items) > 0").count() == 0


@pytest.mark.parametrize("block_words", [200_000, 4])
def test_tasks_build_the_blocks_and_items_may_lack_an_id(spark, monkeypatch, block_words):
    def refuse(*_):
        raise AssertionError("built on the driver")

    monkeypatch.setattr(SuffixAutomaton, "__init__", refuse)
    benchmark = spark.createDataFrame([(None, "one two three"), ("b", "four five six"), ("c", "seven eight nine ten")], "item_id string, text string")
    docs = frame(spark, ["so one two three, four five six", "so one two three, four five six", (1, "so one two three, four five six"), "none"])
    rows = sorted((r.doc_id, r.starts, r.ends, r["items"]) for r in benchmark_hits(docs, benchmark, block_words=block_words).collect())
    assert rows == [(1, [1], [7], ["", "b"])] * 2 + [(2, [1], [7], ["", "b"]), (4, [], [], [])]
