"""Packing: ids as the tokenizer gives them, whole pieces, gapless and well filled sequences."""

from __future__ import annotations

import os
import random
import unicodedata
import zlib
from collections import defaultdict

import numpy as np
from corpus import ODD_TEXTS, frame, words
from tokenizers import Tokenizer

from ordersync.llm.best_fit_packing import WordEncoder, id_bytes, pack_best_fit, tokenized_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_is_packed_once(spark):
    rng = random.Random(1)
    texts = [" ".join(words(rng, rng.randrange(1, 300))) for _ in range(200)]
    texts += [*ODD_TEXTS, "Don't <|endoftext|> stop, ΟΔΟΣ 12,5 😀", "é x"]
    rows = pack_best_fit(tokenized_pieces(frame(spark, texts), FILE, sequence_length=256, keep_ids=True), sequence_length=256).collect()
    tokenizer = Tokenizer.from_file(FILE)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert 1 <= r.length <= 256 and len(r.token_ids) == 4 * r.length and zlib.crc32(r.token_ids) == r.ids_crc32
        pieces[r.doc_id].append((r.piece, r.start, np.frombuffer(r.token_ids, np.uint32).tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(texts, 1):
        found = sorted(pieces[doc_id])
        assert [p for p, _, _ in found] == list(range(len(found))) and all(s == 256 * p for p, s, _ in found)
        assert [i for _, _, ids in found for i in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 256 + 8


def test_few_open_sequences_still_place_everything(spark):
    pieces = tokenized_pieces(frame(spark, ["a " * n for n in range(1, 120)]), FILE, sequence_length=128)
    rows = pack_best_fit(pieces, sequence_length=128, open_sequences=2, lookahead=5).collect()
    assert len(rows) == 119 and len({(r.sequence_id, r.offset) for r in rows}) == 119


def test_no_documents(spark):
    assert pack_best_fit(tokenized_pieces(frame(spark, []), FILE)).count() == 0


def test_ids_of_all_characters():
    characters = [c for c in map(chr, range(1, 0x30000)) if unicodedata.category(c) not in ("Cn", "Cs", "Co", "Zs", "Zl", "Zp")]
    texts = ["".join(f"a{c}B " for c in characters[k : k + 500]) for k in range(0, len(characters), 500)]
    tokenizer = Tokenizer.from_file(FILE)
    encoder = WordEncoder(FILE)
    for text in texts:
        assert encoder.encode(text.encode()) == id_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
