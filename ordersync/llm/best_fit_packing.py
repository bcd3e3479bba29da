"""Pack tokenised documents into training sequences of a fixed length.

Documents are tokenised and ended with an end id where they are read; only
their lengths travel further. Packing is online best-fit in bounded space:
each task keeps a fixed number of open sequences, found through a bit set keyed
by free space. A piece goes to the open sequence it fills best; when too many
are open, the fullest closes first.

Tokenising goes word by word with a cache. It serves tokenizer files that drop
white space and split at it, so that a word's ids don't depend on its neighbours.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ordersync.llm.batches import map_batches, type_of, utf8_values

ID_BYTES = 4
CACHED_WORDS = 400_000
FAR_CHARACTERS = re.compile(r"[^\t-\r\x20-\u024f]")
"""Control characters and those beyond Latin, where Python and a tokenizer file may disagree."""


class KnownWords(dict):
    """Words and their ids. A word that is missing is taken from ``older`` words, or else encoded, and then known."""

    def __init__(self, encode: Callable[[str], bytes], older: dict[bytes, bytes]):
        super().__init__()
        self.encode, self.older = encode, older

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word.decode("utf-8", "replace"))
        self[word] = ids
        return ids


class WordEncoder:
    """Token ids of white-space separated words as little-endian 32-bit integers, cached by word.

    A new word is normalised and split as the tokenizer file says, and the file's model
    turns each part into ids; parts are cached too, as words share them. Words beyond Latin and the few
    whose result depends on more than that go through the whole tokenizer. When the cache is full it becomes the older one, and
    words that are met again move on to the new one, so frequent words are never forgotten.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self.parts = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self.byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known = KnownWords(self.encode_word, {})
        self.known_parts: dict[str, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text, end to end."""
        if len(self.known) > CACHED_WORDS:
            self.known = KnownWords(self.encode_word, self.known)
            self.known.older.older = {}
            self.known_parts = {}
        return b"".join(map(self.known.__getitem__, text.split()))

    def encode_word(self, word: str) -> bytes:
        if "<|" in word or FAR_CHARACTERS.search(word):  # special tokens, other scripts
            return id_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        ids = []
        plain = word.isascii()
        for part in self.parts.findall(word.lower() if plain else unicodedata.normalize("NFC", word).lower()):
            if part not in self.known_parts:
                # Printable ASCII characters stand for their own bytes; control characters don't.
                spelled = part if plain and part.isprintable() else self.byte_level.pre_tokenize_str(part)[0][0]
                self.known_parts[part] = id_bytes([t.id for t in self.tokenizer.model.tokenize(spelled)])
            ids.append(self.known_parts[part])
        return b"".join(ids)


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker for a file, loaded once."""
    if tokenizer_file not in ENCODERS:
        ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
    return ENCODERS[tokenizer_file]


def tokenized_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    sequence_length: int = 2048,
    end_id: int = 0,
    keep_ids: bool = False,
) -> DataFrame:
    """Every document's ids and ``end_id``, cut into pieces of at most ``sequence_length`` ids.

    Returns doc_id, piece (from 0), start (the document's ids before the piece), length
    and ids_crc32 (of the ids as little-endian unsigned 32-bit integers); with
    ``keep_ids`` also token_ids, those integers as binary. A null text is an empty one:
    its single piece holds the end id alone. Repeated rows give repeated pieces.
    """
    step = sequence_length * ID_BYTES
    end = end_id.to_bytes(ID_BYTES, "little")

    def cut(batch: pa.RecordBatch) -> dict[str, object]:
        encoder = word_encoder(tokenizer_file)
        rows, piece, start, length, crc, ids = [], [], [], [], [], []
        for row, value in enumerate(utf8_values(batch, "text")):
            whole = memoryview(encoder.encode(value or b"") + end)
            for k, at in enumerate(range(0, len(whole), step)):
                part = whole[at : at + step]
                rows.append(row)
                piece.append(k)
                start.append(at // ID_BYTES)
                length.append(len(part) // ID_BYTES)
                crc.append(zlib.crc32(part))
                if keep_ids:
                    ids.append(bytes(part))
        made = {"doc_id": batch.column(0).take(pa.array(rows, pa.int64())), "piece": piece, "start": start}
        made |= {"length": length, "ids_crc32": crc}
        return made | ({"token_ids": ids} if keep_ids else {})

    outputs = {"doc_id": type_of(docs, doc_id), "piece": "int", "start": "bigint", "length": "bigint"}
    outputs |= {"ids_crc32": "bigint"} | ({"token_ids": "binary"} if keep_ids else {})
    return map_batches(docs, {"doc_id": doc_id, "text": text}, cut, outputs)


class OpenSequences:
    """The open sequences of one task: a bit for each amount of free space that some sequence has."""

    def __init__(self, sequence_length: int, most: int):
        self.sequence_length, self.most = sequence_length, most
        self.free = 0
        self.by_free: list[list[int]] = [[] for _ in range(sequence_length + 1)]
        self.count = self.opened = 0

    def take(self, free: int) -> int:
        """Remove one open sequence with exactly this free space."""
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free &= ~(1 << free)
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece: the fullest sequence that holds it, or a new one."""
        fitting = self.free >> length
        if fitting:
            free = (fitting & -fitting).bit_length() - 1 + length
            sequence = self.take(free)
        else:
            free, sequence = self.sequence_length, self.opened
            self.opened += 1
        left = free - length
        if left:
            if self.count == self.most:
                self.take((self.free & -self.free).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.sequence_length - free


def pack_best_fit(
    pieces: DataFrame, *, sequence_length: int = 2048, open_sequences: int = 8192, lookahead: int = 8192
) -> DataFrame:
    """Give each piece a sequence_id and its offset there.

    ``pieces`` has doc_id, piece and length (1 to ``sequence_length``); its other columns stay.
    Pieces are dealt over tasks by a hash, so a hot document or source is spread, and
    each task packs its share in one pass: ``lookahead`` pieces at a time, longest first,
    into at most ``open_sequences`` open sequences. Both bounds limit memory, not the result:
    every piece is placed, and offsets in a sequence leave no gaps. Sequence ids
    are unique but not consecutive. A retried task repeats its own placement.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 40
        packing = OpenSequences(sequence_length, open_sequences)
        for batch in batches:
            for at in range(0, batch.num_rows, lookahead):
                part = batch.slice(at, lookahead)
                lengths = part.column("length").to_pylist()
                sequences, offsets = [0] * len(lengths), [0] * len(lengths)
                for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
                    sequence, offsets[i] = packing.place(lengths[i])
                    sequences[i] = first_id + sequence
                added = [pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *added], names=[*part.schema.names, "sequence_id", "offset"]
                )

    order = F.xxhash64("doc_id", "piece")
    dealt = pieces.repartition("doc_id", "piece").sortWithinPartitions(order, "doc_id", "piece")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(pack, f"{schema}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_best_fit(tokenized_pieces(docs, tokenizer_file))
