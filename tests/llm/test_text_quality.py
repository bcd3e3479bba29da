"""Quality counts against plain Python, and the verdict on junk."""

from __future__ import annotations

import random
import re
from collections import Counter

from corpus import ODD_TEXTS, frame, words

from ordersync.llm.text_quality import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    found = WORD.findall(text or "")
    windows = Counter(zip(found, found[1:], found[2:]))
    covered = {i + d for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for d in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(found), sum(map(len, found)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len({*lines}), len(covered))


def test_counts_and_verdict(spark):
    rng = random.Random(5)
    texts = [" ".join(words(rng, 120)).replace("w1 ", "the ").replace("w2 ", ".\n") for _ in range(30)]
    repeated = ["a b c d a b c x b c d\na b\n a b\na b\n\n|#", " ".join(["to be or not"] * 40)]
    junk = " ".join(f"{w}###$$$" for w in words(rng, 200))
    texts += [*repeated, *ODD_TEXTS, junk]
    rows = {r.doc_id: r for r in judge_quality(frame(spark, texts)).collect()}
    for doc_id, text in enumerate(texts, 1):
        r = rows[doc_id]
        want = counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert all(rows[i].kept for i in range(1, 31))
    assert not rows[len(texts)].base_failed and not rows[len(texts)].kept


def test_no_documents(spark):
    assert judge_quality(frame(spark, [])).count() == 0
