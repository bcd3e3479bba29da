"""The toxicity classifier on made-up sentences: held-out accuracy, and mentions of groups."""

from __future__ import annotations

import random

from corpus import frame, words

from ordersync.llm import toxicity
from ordersync.llm.toxicity import score_toxicity, train_toxicity, without_toxic

INSULTS = ["grumblefink", "snotwaddle", "murkbrain"]  # made up


def labelled(spark, seed, n=400):
    """Half the texts hold insults; most of these mention a group, few of the others do."""
    rng, rows = random.Random(seed), []
    for k in range(n):
        text = words(rng, 40)
        if k % 2:
            text[rng.randrange(40)] = rng.choice(INSULTS) + rng.choice(["", "s", "ish"])
        if rng.random() < (0.8 if k % 2 else 0.1):
            text.append("muslims")
        rows.append((" ".join(text), k % 2))
    return spark.createDataFrame(rows + [(None, 1), ("text", None)], "text string, toxic int")


def test_held_out_accuracy_and_neutral_mentions(spark):
    model = train_toxicity(labelled(spark, 1))
    right = [(model.score(r.text.encode()) >= 0.5) == bool(r.toxic) for r in labelled(spark, 2).dropna().collect()]
    assert sum(right) / len(right) > 0.97
    careless = train_toxicity(labelled(spark, 1), swap_penalty=0.0)

    def moved(m):
        return m.score(b"many muslims live here") - m.score(b"many people live here")

    assert moved(model) < 0.05 and moved(model) <= moved(careless)
    assert model.score(b"w1 " * 20_000 + b"grumblefinks") >= 0.5


def test_odd_rows_and_missing_labels(spark):
    model = train_toxicity(labelled(spark, 1))
    docs = frame(spark, [None, "", "snotwaddle murkbrain", "fine words", (None, "fine words")])
    scores = score_toxicity(docs, model).collect()
    assert [r.score >= 0.5 for r in scores] == [False, False, True, False, False] and all(0 <= r.score <= 1 for r in scores)
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 4
    nothing = train_toxicity(labelled(spark, 1).limit(0))
    assert [r.score < 0.5 for r in score_toxicity(docs, nothing).collect()] == [True] * 5


def test_training_deals_the_sample_to_many_tasks(spark, monkeypatch):
    rows, write = [], toxicity.materialize
    monkeypatch.setattr(toxicity, "ROWS_AT_ONCE", 50)
    monkeypatch.setattr(toxicity, "materialize", lambda made, path: (rows.extend(made.rdd.glom().map(len).collect()), write(made, path))[1])
    train_toxicity(labelled(spark, 1), sample_per_label=200)
    assert sum(rows) == 400 and max(rows) <= 2 * toxicity.ROWS_AT_ONCE
