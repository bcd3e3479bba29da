"""Licence statements, secrets, pseudonyms and repeated lines. All credentials and personal data are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from corpus import ODD_TEXTS, frame, words
from pyspark.sql import functions as F

from ordersync.llm.license_scan import parse_expression, scan_licenses
from ordersync.llm.pseudonyms import luhn_digit, permute, pseudonymize, pseudonymize_documents
from ordersync.llm.repeated_units import documents_without_repeated_lines, repeated_lines, repeated_passages, repeated_units, without_repeated_units
from ordersync.llm.secret_scan import find_secrets, without_secrets


@pytest.mark.parametrize(
    "text,found",
    [
        ("MIT", ({"mit"}, True)),
        ("(MIT OR GPL-2.0-only) AND BSD-3-Clause", ({"mit", "gpl", "bsd"}, True)),
        ("MIT or GPL-3.0 and Apache-2.0", ({"mit", "gpl", "apache"}, True)),
        ("MIT and GPL-3.0 or GPL-2.0+", ({"mit", "gpl"}, False)),
        ("GPL-2.0 WITH Classpath-exception-2.0 and more", ({"gpl", "more"}, False)),
        ("((MIT", ({"mit"}, True)),
        ("MIT AND", ({"mit"}, True)),
        (") or", None),
        ("", None),
    ],
)
def test_license_expressions(text, found):
    assert parse_expression(text) == found


def test_license_places(spark):
    texts = ["The MIT\nlicense, mit license. GNU General Public License", "permit licenses", "SPDX-License-Identifier: Apache-2.0 OR MIT\nrest", *ODD_TEXTS]
    rows = {r.doc_id: r for r in scan_licenses(frame(spark, texts)).collect()}
    first = rows[1]
    assert (first.n_words, first.n_base, first.first_word, first.last_word) == (9, 3, 1, 6)
    assert first.base_labels == first.labels == "gpl,mit" and not first.permissive
    assert (rows[2].n_base, rows[2].first_word, rows[2].labels, rows[2].score) == (0, None, "", 0.0)
    assert (rows[3].base_labels, rows[3].labels, rows[3].permissive, rows[3].score) == ("", "apache,mit", True, 1.0)
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows.values())


def test_secrets_are_told_from_lookalikes_and_masked(spark):
    rng = random.Random(6)
    token = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    secrets = [token(32) for _ in range(60)]
    texts = [f'some words token = "{s}" and more' for s in secrets] + [f"order {rng.randrange(10**15, 10**16)} shipped" for _ in range(60)]
    held = token(32)
    docs = frame(spark, [*texts, f"here password={held} twice {held}", *ODD_TEXTS])
    found = find_secrets(docs).collect()
    assert {r.value for r in found if r.secret} == {*secrets, held} and len(found) == 121
    masked = {r.doc_id: r.text for r in without_secrets(docs).collect()}
    assert len(masked) == docs.count() and masked[121] == "here password=[secret] twice [secret]" and masked[61] == texts[60]
    assert without_secrets(docs.limit(0)).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    key = b"made up"
    card = "411111111111111"
    card += luhn_digit(card)
    text = f"mail a.b7@site.example, card {card}, born 1984-02-29, call +1 (017) 555-7713, at 10.1.2.3 not 999.1.2.3 or {card[:-1]}{(int(card[-1]) + 1) % 10}"
    new, kinds = pseudonymize(text, key)
    assert kinds == ["email", "card", "iso_date", "phone", "ip"] and new != text and pseudonymize(new, key, undo=True)[0] == text
    assert sorted(permute(i, 1000, key, "test") for i in range(1000)) == list(range(1000))
    rows = pseudonymize_documents(frame(spark, [f"x {card}", f"y {card}", *ODD_TEXTS]), key).collect()
    assert rows[0].text[2:] == rows[1].text[2:] != card and [r.text for r in rows[2:]] == ODD_TEXTS


def test_repeated_lines_keep_the_first(spark):
    line = "one two three four five six seven eight"
    docs = frame(spark, [(4, f"é start\n{line.upper()}!\nend"), (2, f"x\n{line}\n{line}"), (9, "short\nshort"), (None, None), (5, "")])
    rows = sorted((r.doc_id, r.start, r.end, r.first_doc_id, r.first_start, r.n_occurrences) for r in repeated_units(docs).collect())
    assert rows == [(2, 2 + len(line) + 1, 3 + 2 * len(line), 2, 2, 3), (4, 8, 9 + len(line), 2, 2, 3)]
    kept = {r.doc_id: r for r in without_repeated_units(docs).collect()}
    assert kept[4].text == "é start\nend" and kept[2].text == f"x\n{line}" and kept[9].text == "short\nshort" and kept[None].text is None
    assert [tuple(s) for s in kept[4].kept_spans] == [(0, 7), (len(line) + 10, len(line) + 13)]
    assert repeated_units(docs.limit(0)).count() == 0


def test_short_lines_repeat_too(spark, scratch):
    lines = [f"line {k}" for k in range(3000)]
    docs = frame(spark, ["Menu\n\n" + "\n".join(lines), "menu!\n\nother", "own\nMENU\nline 7", *ODD_TEXTS[:3]])
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = sorted((r.doc_id, r.start, r.end, r.first_doc_id, r.n_occurrences) for r in repeated_lines(spark, scratch).collect())
    assert rows == [(2, 0, 5, 1, 3), (3, 4, 8, 1, 3), (3, 9, 15, 1, 2)]


def test_dates_with_slashes_in_either_order():
    key = b"made up"
    for k in range(1, 29):
        for text in (f"born on {k:02}/12/1999 in town", f"born on 12/{k:02}/1999 in town", f"on 02.{k:02}.2004"):
            new, kinds = pseudonymize(text, key)
            assert kinds == ["day_date"] and new != text and pseudonymize(new, key, undo=True)[0] == text
            assert pseudonymize(f"{text} a@b.example", key)[0].startswith(new)
    assert pseudonymize("on 13/13/1999 or 02/30/1999", key) == ("on 13/13/1999 or 02/30/1999", [])


@pytest.mark.parametrize("others", [0, 60])
def test_whatever_is_assigned_to_a_secret_word_is_judged(spark, others):
    # All credentials here are made up.
    rng = random.Random(7)
    values = ["hunter2", "Tr0ub4dor&3", "abcDEFghiJKLmnopQRSTuvwx", "two words", "cat"]
    texts = ['a cat: password = "hunter2", hunter2', "password: Tr0ub4dor&3.", 'token = "abcDEFghiJKLmnopQRSTuvwx"', "{'api_key': 'two words'}", 'a cat, pwd="cat"']
    more = [f'token = "{rng.randrange(16**31, 16**32):x}"' for _ in range(others)] + [f"order {rng.randrange(10**15, 10**16)} sent" for _ in range(others)]
    docs = frame(spark, [*texts, *more])
    found = {r.doc_id: (r.value, r.start, r.secret) for r in find_secrets(docs).collect()}
    assert [found[k + 1] for k in range(5)] == [(v, t.index(v, 5), True) for v, t in zip(values, texts, strict=True)]
    masked = {r.doc_id: r.text for r in without_secrets(docs).collect()}
    expected = ['a cat: password = "[secret]", [secret]', "password: [secret].", 'token = "[secret]"', "{'api_key': '[secret]'}", 'a cat, pwd="[secret]"']
    assert [masked[k + 1] for k in range(5)] == expected


def test_documents_lose_repeated_lines_of_any_length(spark, scratch):
    frame(spark, ["Menu\n\nfirst", "menu\nsecond", None]).write.parquet(f"{scratch}/documents.parquet")
    rows = sorted((r.doc_id, r.text, [tuple(s) for s in r.kept_spans]) for r in documents_without_repeated_lines(spark, scratch).collect())
    assert rows[:2] == [(1, "Menu\n\nfirst", [(0, 4), (5, 5), (6, 11)]), (2, "second", [(5, 11)])] and rows[2][1] is None


def test_documents_without_ids_keep_what_is_their_own(spark):
    docs = frame(spark, [(None, "shared line\nunique one"), (None, "unique two\nshared line"), (None, "unique one more\nshared line")])
    texts = {r.text for r in without_repeated_units(docs.withColumn("cut_starts", F.lit(1)), fewest_words=1).collect()}
    assert all(any(own in t for t in texts) for own in ("unique one", "unique two", "unique one more"))
    assert sum("shared line" in t for t in texts) == 1


def test_repeated_passages_match_a_plain_search(spark):
    rng = random.Random(11)
    shared = [[" ".join(words(rng, 9)) for _ in range(5)] for _ in range(4)]
    texts = []
    for k in range(60):
        own = [" ".join(words(rng, rng.randrange(3, 20))) for _ in range(6)] + ["Menu", "of"]
        at = rng.randrange(len(own))
        texts.append(". ".join(own[:at] + (shared[k % 4] if k % 3 == 0 else []) + own[at:]) + ".\n\n")
    texts += [*ODD_TEXTS[:5], (7, texts[6])]
    docs = frame(spark, texts)
    rows = docs.collect()
    units = [[(m.start(), m.end(), m[0].lower().split()) for m in re.finditer(r"[^\n.!?]+", r.text or "") if m[0].split()] for r in rows]
    places = defaultdict(set)
    for r, parts in zip(rows, units):
        for start, _, unit in parts:
            places[" ".join(unit)].add((r.doc_id, r.text, start))
    expected = set()
    for r, parts in zip(rows, units):
        run = []
        for start, end, unit in [*parts, (0, 0, [])]:
            if unit and len(places[" ".join(unit)]) > 1:
                run.append((start, end, len(unit)))
                continue
            if sum(n for *_, n in run) >= 30:
                expected.add((r.doc_id, run[0][0], run[-1][1], sum(n for *_, n in run)))
            run = []
    got = repeated_passages(docs).collect()
    assert {(r.doc_id, r.start, r.end, r.n_words) for r in got} == expected and len(got) == len(expected) >= 20
    assert sum(r.kept for r in got) >= 1
