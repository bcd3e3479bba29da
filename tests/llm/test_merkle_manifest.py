"""The Merkle manifest against a plain tree built in memory."""

from __future__ import annotations

import hashlib
import random

import pytest

from corpus import ODD_TEXTS, SCHEMA
from ordersync.llm.merkle_manifest import COLUMNS, row_proofs


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = [None if row[c] is None else str(row[c]) for c in COLUMNS]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def plain_tree(leaves: list[str], fan_out: int) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf the siblings before and after it on every level."""
    ways = [[] for _ in leaves]
    members = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        parents, above = [], []
        for at in range(0, len(leaves), fan_out):
            run = leaves[at : at + fan_out]
            for k in range(len(run)):
                for i in members[at + k]:
                    ways[i].append((run[:k], run[k + 1 :]))
            parents.append(digest(*run))
            above.append([i for m in members[at : at + fan_out] for i in m])
        leaves, members = parents, above
    return leaves[0], ways


def expected(rows: list[dict], fan_out: int) -> list[tuple]:
    groups: dict = {}
    for r in rows:
        groups.setdefault(r["lang"], []).append((r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])], fan_out) for g in order}
    if not order:
        return []
    root, top_ways = plain_tree([trees[g][0] for g in order], fan_out)
    out = []
    for g, top in zip(order, top_ways):
        subroot, ways = trees[g]
        for (known, doc_id, leaf), way in zip(sorted(groups[g]), ways):
            siblings = "".join("".join(before + after) for before, after in way + top)
            out.append((doc_id if known else None, leaf, subroot, root, digest(siblings), root, True))
    return out


def made_rows(n: int) -> list[dict]:
    rng = random.Random(n)
    langs = ["en"] * 6 + ["fr", "é", None, ""]
    rows = [
        {"doc_id": i * 7 % 1009, "text": rng.choice(["Some Text", "é", "", None]), "lang": rng.choice(langs),
         "source": rng.choice(["web", None]), "n_chars": rng.choice([None, i])}
        for i in range(n)
    ]
    return rows + ([{**rows[0]}, {**rows[0], "doc_id": None}, {**rows[0], "lang": "alone"}] if n else [])


@pytest.mark.parametrize(("n", "fan_out"), [(0, 8), (1, 8), (150, 2), (700, 8)])
def test_matches_plain_tree(spark, n, fan_out):
    rows = made_rows(n)
    frame = spark.createDataFrame([tuple(r[c.split()[0]] for c in SCHEMA.split(", ")) for r in rows], SCHEMA)
    got = [tuple(r) for r in row_proofs(frame, fan_out=fan_out).collect()]
    assert sorted(got, key=str) == sorted(expected(rows, fan_out), key=str)


def test_changed_rows_miss_the_root(spark):
    docs = spark.createDataFrame(
        [(i, t, "x" if i % 2 else t, i) for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string, came string, tree int"
    )
    got = row_proofs(docs, ["doc_id", "text"], group="tree", received={"text": "came"}).collect()
    assert {r.doc_id: r.verified for r in got} == {i: not i % 2 for i in range(len(ODD_TEXTS))}
