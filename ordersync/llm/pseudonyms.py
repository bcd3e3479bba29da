"""Replace personal numbers, addresses and dates by pseudonyms of the same format.

A value becomes a number among all values of its format, a keyed Feistel network permutes that
number, and the result is written back in the format. So a pseudonym looks like the original and
passes the same checks; equal values get equal pseudonyms in every document, without a table of
them; and who has the key can undo it.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Callable
from datetime import date
from functools import cache, lru_cache
from ipaddress import IPv4Address

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordersync.llm.batches import map_batches, type_of

ROUNDS = 8
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

#: What may be personal. Numbers must not continue on either side.
CANDIDATE = re.compile(
    r"""(?<![\w.+-])(?:
      (?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24})
    | (?P<iso_date>\d{4}-\d\d-\d\d)
    | (?P<day_date>\d\d[/.]\d\d[/.]\d{4})
    | (?P<ssn>\d{3}-\d\d-\d{4})
    | (?P<ip>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})
    | (?P<card>\d(?:[ -]?\d){12,18})
    | (?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4})
    )(?![\w-]|\.\d)""",
    re.VERBOSE,
)
MAY_HOLD = re.compile(r"@|\d[\d ()./-]{5}")


def permute(number: int, size: int, key: bytes, kind: str, undo: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``.

    A Feistel network permutes all numbers of the next even count of bits; results beyond
    ``size`` are permuted again until one lies below, which keeps it a permutation.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    order = range(ROUNDS)[::-1] if undo else range(ROUNDS)

    def mixed(n: int, value: int) -> int:
        digest = hmac.digest(key, f"{kind} {size} {n} {value}".encode(), "sha256")
        return int.from_bytes(digest, "big") & mask

    while True:
        left, right = number >> half, number & mask
        for n in order:
            left, right = (right ^ mixed(n, left), left) if undo else (right, left ^ mixed(n, right))
        number = left << half | right
        if number < size:
            return number


def permute_characters(text: str, key: bytes, kind: str, undo: bool = False) -> str:
    """``text`` with its digits and letters permuted together, each within its kind; the rest stays."""
    alphabets = [next((a for a in (DIGITS, LOWER, LOWER.upper()) if c in a), "") for c in text]
    number, size = 0, 1
    for c, a in zip(text, alphabets, strict=True):
        if a:
            number, size = number * len(a) + a.index(c), size * len(a)
    form = "".join(a[:1] or c for c, a in zip(text, alphabets, strict=True))
    number = permute(number, size, key, f"{kind} {form}", undo)
    made = []
    for c, a in zip(reversed(text), reversed(alphabets), strict=True):
        if a:
            number, at = divmod(number, len(a))
        made.append(a[at] if a else c)
    return "".join(reversed(made))


def luhn_digit(digits: str) -> str:
    """The check digit that makes a card number valid."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def card(text: str, key: bytes, undo: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = permute_characters(digits[:-1], key, "card", undo)
    new = iter(body + luhn_digit(body))
    return "".join(next(new) if c.isdigit() else c for c in text)


def day(text: str, key: bytes, undo: bool, order: tuple[int, int, int], form: str, first: int = 1) -> str | None:
    """Dates from the day ``first`` of a month on become such dates again; others are left."""
    parts = [int(p) for p in re.split(r"\D", text)]
    try:
        made = date(*(parts[i] for i in order))
    except ValueError:
        return None
    if made.day < first or not FIRST_DAY <= made.toordinal() <= LAST_DAY:
        return None
    while True:
        number = permute(made.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date", undo)
        made = date.fromordinal(FIRST_DAY + number)
        if made.day >= first:
            break
    return made.strftime(form.replace("/", text[2]) if form[2] == "/" else form)


def day_or_month_first(text: str, key: bytes, undo: bool) -> str | None:
    """Day first where that is a date, else month first; the latter keep a day over 12, so they are read the same way again."""
    return day(text, key, undo, (2, 1, 0), "%d/%m/%Y") or day(text, key, undo, (2, 0, 1), "%m/%d/%Y", first=13)


def address(text: str, key: bytes, undo: bool) -> str | None:
    try:
        return str(IPv4Address(permute(int(IPv4Address(text)), 2**32, key, "ip", undo)))
    except ValueError:
        return None


def mailbox(text: str, key: bytes, undo: bool) -> str:
    name, _, host = text.partition("@")
    return f"{permute_characters(name, key, 'email', undo)}@{host}"


def phone(text: str, key: bytes, undo: bool) -> str | None:
    """The country code stays."""
    code = re.match(r"\+\d{1,3}(?=\D)|", text)[0]
    if not 7 <= len(re.sub(r"\D", "", text)) <= 15:
        return None
    return code + permute_characters(text[len(code) :], key, "phone", undo)


def social_security(text: str, key: bytes, undo: bool) -> str | None:
    if text[:3] in ("000", "666") or text[0] == "9" or text[4:6] == "00" or text[7:] == "0000":
        return None
    number = ((int(text[:3]) - 1 - (text[:3] > "666")) * 99 + int(text[4:6]) - 1) * 9999 + int(text[7:]) - 1
    rest, serial = divmod(permute(number, 898 * 99 * 9999, key, "ssn", undo), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


@cache
def replacers() -> dict[str, Callable[[str, bytes, bool], str | None]]:
    """For each kind of value what replaces it; None leaves a value that isn't valid."""
    return {
        "email": mailbox,
        "iso_date": lambda t, k, u: day(t, k, u, (0, 1, 2), "%Y-%m-%d"),
        "day_date": day_or_month_first,
        "ssn": social_security,
        "ip": address,
        "card": card,
        "phone": phone,
    }


@lru_cache(100_000)
def replaced(kind: str, value: str, key: bytes, undo: bool) -> str | None:
    return replacers()[kind](value, key, undo)


def pseudonymize(text: str | None, key: bytes, undo: bool = False) -> tuple[str | None, list[str]]:
    """The text with pseudonyms for its personal values, and the kinds of these in order."""
    kinds: list[str] = []

    def replace(match: re.Match) -> str:
        new = replaced(match.lastgroup, match[0], key, undo)
        if new is None:
            return match[0]
        kinds.append(match.lastgroup)
        return new

    if not text or not MAY_HOLD.search(text):
        return text, kinds
    return CANDIDATE.sub(replace, text), kinds


def pseudonymize_documents(docs: DataFrame, key: bytes, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with pseudonyms for e-mail addresses, card, phone and social security numbers, IP addresses and dates.

    Card numbers must pass their check digit, dates and addresses must exist; what doesn't is left.
    Returns per row: doc_id, text, n_replaced and kinds (in order of the text). Null and empty texts
    stay so; repeated rows come back repeated.
    """

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        made = [pseudonymize(t, key) for t in batch.column(1).to_pylist()]
        texts, kinds = [t for t, _ in made], [k for _, k in made]
        return {"doc_id": batch.column(0), "text": texts, "n_replaced": [len(k) for k in kinds], "kinds": kinds}

    outputs = {"doc_id": type_of(docs, doc_id), "text": "string", "n_replaced": "int", "kinds": "array<string>"}
    return map_batches(docs, {"doc_id": doc_id, "text": text}, run, outputs)


def pseudonymous_documents(spark: SparkSession, tables: str, key: bytes = b"replace this key in production") -> DataFrame:
    """All documents with pseudonyms for the personal values in their texts."""
    return pseudonymize_documents(spark.read.parquet(f"{tables}/documents.parquet"), key)
