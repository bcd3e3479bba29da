"""Plain words of UTF-8 text: what several operators count and match."""

from __future__ import annotations

import re

#: Words are runs of ASCII digits and letters and of all characters beyond ASCII, with A-Z lower-cased.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a text in order; none for a null text."""
    return (text or b"").translate(WORD_BYTES).split()
