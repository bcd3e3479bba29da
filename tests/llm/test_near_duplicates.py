"""Near-duplicate groups: equal to comparing every pair of full shingle sets."""

from __future__ import annotations

import random

import pytest
from corpus import ODD_TEXTS, edited, frame, words

from ordersync.llm import near_duplicates


def brute_force(texts, size):
    sets = {}
    for doc_id, text in enumerate(texts, 1):
        found = (text or "").lower().split()
        sets[doc_id] = {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), g) for i, g in group.items()}


@pytest.mark.parametrize("block", [1_000_000, 2_000])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rng = random.Random(3)
    base, other = words(rng, 120, 5000), words(rng, 90, 5000)
    texts = [edited(rng, base, rng.randrange(9)) for _ in range(60)] + [edited(rng, other, rng.randrange(5)) for _ in range(20)]
    texts = [" ".join(t) for t in texts + [words(rng, 50, 5000) for _ in range(20)]]
    texts += [texts[0], texts[0].upper(), *ODD_TEXTS]
    rows = near_duplicates.near_duplicate_groups(frame(spark, texts), shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_one_of_each_group_stays_and_odd_rows_pass(spark):
    text = "one two three four five six seven"
    docs = frame(spark, [(5, text), (3, text), (None, text), (7, None), (8, "other words"), (8, "other words")])
    kept = near_duplicates.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 7, 8, 8]
    assert near_duplicates.first_of_each_group(docs.limit(0)).count() == 0


def test_comparison_stops_only_below_the_miss_probability():
    fewest = near_duplicates.fewest_matches
    assert fewest(32, 0.8, 1e-5) < fewest(64, 0.8, 1e-5) < fewest(128, 0.8, 1e-5) < 0.8 * 128
    assert fewest(128, 0.8, 1e-9) < fewest(128, 0.8, 1e-3)
