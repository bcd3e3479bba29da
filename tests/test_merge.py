"""The horizon upsert: updates, inserts, NULL keys, duplicates and schema evolution."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest

from ordersync.operators.merge import horizon_cutoff, merge_change_counts, merge_change_feed, merge_upsert

AS_OF = datetime(2024, 1, 20, 12, 0)
CUTOFF = horizon_cutoff(AS_OF, 3)


def d(day):
    return None if day is None else date(2024, 1, day)


TARGET = [(1, d(20), "old"), (2, d(17), "old"), (3, d(16), "old"), (4, None, "old"), (5, d(18), "old"),
          (5, d(19), "old"), (6, d(19), "old"), (None, d(20), "old")]
SOURCE = [(1, d(20), "new"), (2, d(17), "new"), (3, d(16), "new"), (4, d(20), "new"), (5, d(19), "new"),
          (7, d(20), "new"), (None, d(20), "new")]
EXPECTED = sorted(
    [(1, d(20), "new"), (2, d(17), "new"), (3, d(16), "old"), (3, d(16), "new"), (4, None, "old"), (4, d(20), "new"),
     (5, d(19), "new"), (5, d(19), "new"), (6, d(19), "old"), (7, d(20), "new"), (None, d(20), "old"),
     (None, d(20), "new")],
    key=str,
)


@pytest.mark.parametrize("broadcast_source", [False, True])
def test_merge_cases(spark, broadcast_source):
    t = spark.createDataFrame(TARGET, "id bigint, dt date, v string")
    s = spark.createDataFrame(SOURCE, "id bigint, dt date, v string")
    out = merge_upsert(t, s, ["id"], cutoff=CUTOFF, broadcast_source=broadcast_source)
    assert sorted(map(tuple, out.collect()), key=str) == EXPECTED


def test_cutoff_is_utc_date_minus_horizon():
    assert CUTOFF == date(2024, 1, 17)
    assert horizon_cutoff(AS_OF, None) is None


@pytest.mark.parametrize("broadcast_source", [False, True])
def test_schema_evolution(spark, broadcast_source):
    t = spark.createDataFrame([(1, d(20), "old", "L1"), (6, d(19), "old", "L6")], "id bigint, dt date, v string, legacy string")
    s = spark.createDataFrame([(1, d(20), "new", "E1"), (7, d(20), "new", "E7")], "id bigint, dt date, v string, extra string")
    out = merge_upsert(t, s, ["id"], cutoff=CUTOFF, broadcast_source=broadcast_source)
    assert out.columns == ["id", "dt", "v", "legacy", "extra"]
    got = {r.id: (r.v, r.legacy, r.extra) for r in out.collect()}
    assert got == {1: ("new", "L1", "E1"), 6: ("old", "L6", None), 7: ("new", None, "E7")}


def test_source_null_overwrites_and_types_follow_target(spark):
    t = spark.createDataFrame([(1, d(20), 5.0)], "id bigint, dt date, x double")
    s = spark.createDataFrame([(1, d(20), None)], "id bigint, dt date, x float")
    out = merge_upsert(t, s, ["id"], cutoff=CUTOFF)
    assert out.schema["x"].dataType.simpleString() == "double"
    assert out.collect()[0].x is None


def test_no_horizon_lets_every_row_match(spark):
    t = spark.createDataFrame(TARGET, "id bigint, dt date, v string")
    s = spark.createDataFrame(SOURCE, "id bigint, dt date, v string")
    out = merge_upsert(t, s, ["id"], cutoff=None)
    got = sorted(map(tuple, out.collect()), key=str)
    assert (3, d(16), "old") not in got and (4, None, "old") not in got
    assert got.count((5, d(19), "new")) == 2


def test_replay_inside_horizon_changes_nothing(spark):
    t = spark.createDataFrame([(i, d(19 + i % 2), "old") for i in range(20)], "id bigint, dt date, v string")
    s = spark.createDataFrame([(i, d(20), "new") for i in range(0, 30, 3)], "id bigint, dt date, v string")
    once = merge_upsert(t, s, ["id"], cutoff=CUTOFF)
    twice = merge_upsert(once, s, ["id"], cutoff=CUTOFF)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_change_feed_and_counts(spark):
    t = spark.createDataFrame([(i, d, v, datetime(2024, 1, 1, i % 24) if i is not None else None)
                               for i, d, v in TARGET], "id bigint, dt date, v string, updated timestamp_ntz")
    s = spark.createDataFrame([(i, d, v, datetime(2024, 1, 5)) for i, d, v in SOURCE],
                              "id bigint, dt date, v string, updated timestamp_ntz")
    feed = {r.id: (r.action, r.replaced_rows) for r in
            merge_change_feed(t, s, ["id"], version_col="updated", cutoff=CUTOFF).collect()}
    assert feed == {1: ("update", 1), 2: ("update", 1), 3: ("insert_beside", 0), 4: ("insert_beside", 0),
                    5: ("update", 2), 7: ("insert", 0), None: ("insert", 0)}
    counts = merge_change_counts(t, merge_change_feed(t, s, ["id"], version_col="updated", cutoff=CUTOFF)).first()
    merged = merge_upsert(t, s, ["id"], cutoff=CUTOFF).count()
    assert (counts.target_before, counts.updated, counts.inserted_new, counts.inserted_beside) == (8, 4, 2, 2)
    assert counts.target_after == merged == 12


def _merge_model(target, source, cutoff):
    """The merge rules on plain tuples ``(id, dt, v, legacy, extra)``; source rows carry no ``legacy``."""
    by_key = {s[0]: s for s in source if s[0] is not None}
    out, matched = [], set()
    for t in target:
        live = t[0] is not None and (cutoff is None or (t[1] is not None and t[1] >= cutoff))
        if live and t[0] in by_key:
            s = by_key[t[0]]
            out.append((s[0], s[1], s[2], t[3], s[4]))
            matched.add(t[0])
        else:
            out.append(t)
    out += [s for s in source if s[0] is None or s[0] not in matched]
    return out


def _random_runs(rng, runs, keys, no_horizon):
    """Random target and per-run sources (one row per run and key), with NULL keys, NULL dates and duplicates."""
    def day():
        return None if rng.random() < 0.08 else d(rng.randint(10, 25))

    target = []
    for k in range(keys):
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            target.append((k, day(), f"t{k}", f"L{k}", None))
    target += [(None, day(), "tnull", "Lnull", None) for _ in range(2)]
    cutoffs = [None] * runs if no_horizon else sorted(d(rng.randint(12, 22)) for _ in range(runs))
    sources = []
    for r in range(runs):
        picked = rng.sample(range(keys + 5), rng.randint(0, keys // 2))
        rows = [(k, day(), f"r{r}k{k}", None, f"e{r}") for k in picked]
        if rng.random() < 0.5:
            rows.append((None, day(), f"r{r}null", None, f"e{r}"))
        sources.append(rows)
    return target, cutoffs, sources


@pytest.mark.parametrize("seed,no_horizon,broadcast_source", [(1, False, False), (2, False, True), (3, True, False)])
def test_several_runs_equal_the_model(spark, seed, no_horizon, broadcast_source):
    target, cutoffs, sources = _random_runs(random.Random(seed), runs=4, keys=40, no_horizon=no_horizon)
    expected = [(i, dt, v, legacy, None) for i, dt, v, legacy, *_ in target]
    merged = spark.createDataFrame([row[:4] for row in target], "id bigint, dt date, v string, legacy string")
    for cutoff, rows in zip(cutoffs, sources):
        expected = _merge_model(expected, rows, cutoff)
        source = spark.createDataFrame([(i, dt, v, extra) for i, dt, v, _, extra in rows], "id bigint, dt date, v string, extra string")
        merged = merge_upsert(merged, source, ["id"], cutoff=cutoff, broadcast_source=broadcast_source)
        merged = spark.createDataFrame(merged.collect(), merged.schema)  # a short plan for the next run
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(expected, key=str)


def test_null_keys_match_on_request(spark):
    target = spark.createDataFrame([(None, "old"), (1, "one")], "id bigint, v string").selectExpr("id", "date'2025-03-01' dt", "v")
    source = spark.createDataFrame([(None, "new")], "id bigint, v string").selectExpr("id", "date'2025-03-02' dt", "v")
    rows = {flag: merge_upsert(target, source, ["id"], null_keys_match=flag).select("id", "v").collect() for flag in (False, True)}
    assert sorted(map(tuple, rows[False]), key=str) == [(1, "one"), (None, "new"), (None, "old")]
    assert sorted(map(tuple, rows[True]), key=str) == [(1, "one"), (None, "new")]
