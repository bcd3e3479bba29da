"""Find licence statements in texts: identifier tags with expressions, and notice phrases.

One Aho-Corasick automaton over all phrases reads each text once. What follows an
identifier tag is a licence expression; a shunting-yard parser turns it into
the licences it names and whether it can be satisfied with permissive ones alone.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordersync.llm.batches import map_batches, type_of
from ordersync.llm.words import plain_words

#: Notice phrases, as lower-case words, and the licence each stands for.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
NOTICE_PHRASES = {
    "all rights reserved": "proprietary",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "eclipse public license": "epl",
    "isc license": "isc",
    "public domain": "public-domain",
}
IDENTIFIER_TAGS = ("spdx-license-identifier:", "license-expression:")

#: Families of identifiers, by how the identifier begins, and those that ask for no more than attribution.
FAMILIES = ("agpl", "apache", "bsd", "cc-by-nc", "cc-by-sa", "cc-by", "cc0", "epl", "gpl", "isc", "lgpl", "mit", "mpl")
PERMISSIVE = {"apache", "bsd", "cc-by", "cc0", "isc", "mit", "public-domain", "unlicense", "zlib"}

EXPRESSION_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
#: Operators from weakest to strongest.
PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str:
    """The licence family of an identifier, or the identifier itself."""
    name = identifier.lower()
    return next((f for f in FAMILIES if name == f or name.startswith((f + "-", f + "+"))), name)


def parse_expression(text: str) -> tuple[set[str], bool] | None:
    """The licences that an expression at the start of ``text`` names, and whether permissive ones satisfy it.

    The expression ends where the next token can't continue it, so prose may follow.
    None if no expression stands there.
    """
    values: list[tuple[set[str], bool]] = []
    operators: list[str] = []
    tokens = EXPRESSION_TOKEN.findall(text)
    wants_value = True

    def apply() -> None:
        right, left, operator = values.pop(), values.pop(), operators.pop()
        if operator == "with":  # an exception only adds permissions
            values.append(left)
        else:
            values.append((left[0] | right[0], (any if operator == "or" else all)((left[1], right[1]))))

    for token in tokens:
        word = token.lower()
        if wants_value:
            if word in PRECEDENCE or word == ")":
                break
            if word == "(":
                operators.append(word)
            else:
                values.append(({family(word)}, family(word) in PERMISSIVE))
                wants_value = False
        elif word == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif word in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[word]:
                apply()
            operators.append(word)
            wants_value = True
        else:
            break
    if wants_value and operators and operators[-1] in PRECEDENCE:
        operators.pop()  # the text ends after an operator
    while operators:
        if operators[-1] == "(":
            operators.pop()
        elif len(values) > 1:
            apply()
        else:
            break
    return values[-1] if values else None


@cache
def phrase_automaton() -> ahocorasick.Automaton:
    """All notice phrases, each between spaces."""
    automaton = ahocorasick.Automaton()
    for phrase in BASE_PHRASES | NOTICE_PHRASES:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


@cache
def tag_automaton() -> ahocorasick.Automaton:
    """All identifier tags."""
    automaton = ahocorasick.Automaton()
    for tag in IDENTIFIER_TAGS:
        automaton.add_word(tag, tag)
    automaton.make_automaton()
    return automaton


def scan_text(text: str) -> dict[str, object]:
    """Word count, base phrases, labels and score of one text; see ``scan_licenses``."""
    words = plain_words(text.encode())
    line = f" {b' '.join(words).decode()} "
    found = [(end, phrase) for end, phrase in phrase_automaton().iter(line)]
    base = [(line.count(" ", 0, end - len(phrase)) - 1, phrase) for end, phrase in found if phrase in BASE_PHRASES]
    base_labels = {BASE_PHRASES[phrase] for _, phrase in base}
    notices = Counter(NOTICE_PHRASES[phrase] for _, phrase in found if phrase in NOTICE_PHRASES)
    tagged: set[str] = set()
    permissive = []
    for end, _ in tag_automaton().iter(text.lower()) if ":" in text else ():
        parsed = parse_expression(text[end + 1 :].split("\n", 1)[0])
        if parsed:
            tagged |= parsed[0]
            permissive.append(parsed[1])
    labels = base_labels | set(notices) | tagged
    places = len(base) + notices.total()
    return {
        "n_words": len(words),
        "n_base": len(base),
        "first_word": min(base)[0] if base else None,
        "last_word": max(base)[0] if base else None,
        "base_labels": ",".join(sorted(base_labels)),
        "labels": ",".join(sorted(labels)),
        "score": 1.0 if tagged else 1 - 0.5**places,
        "permissive": (all(permissive) if tagged else labels <= PERMISSIVE) if labels else None,
    }


LICENSE_COLUMNS = {
    "n_words": "bigint",
    "n_base": "bigint",
    "first_word": "bigint",
    "last_word": "bigint",
    "base_labels": "string",
    "labels": "string",
    "score": "double",
    "permissive": "boolean",
}


def scan_licenses(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The licence statements of each document.

    Returns per row: doc_id; n_words; n_base, first_word and last_word (places of the base
    phrases and their smallest and largest first word, null without one); base_labels and labels
    (distinct, sorted, comma-joined; labels adds other notices and tagged expressions); score
    (0 without a statement, nearer to 1 with each notice, 1 with a valid tag) and permissive
    (whether permissive licences satisfy all that is stated; null without a statement).
    Null texts count as empty; repeated rows come back repeated.
    """

    def scan(batch: pa.RecordBatch) -> dict[str, object]:
        rows = [scan_text(t or "") for t in batch.column(1).to_pylist()]
        return {"doc_id": batch.column(0)} | {c: [r[c] for r in rows] for c in LICENSE_COLUMNS}

    return map_batches(docs, {"doc_id": doc_id, "text": text}, scan, {"doc_id": type_of(docs, doc_id)} | LICENSE_COLUMNS)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licence statements of all documents."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
