"""Phrases that a corpus uses far more often than their parts, per language.

Every n-gram is known by a Rabin-Karp fingerprint: words are hashed, numpy turns the hashes of
many texts into prefix sums of a polynomial, and two of those give the fingerprint of any n-gram.
Only fingerprints are shuffled, each with its count, a second fingerprint and a pointer to one text
that holds the n-gram. Words are read back for frequent phrases alone, from the texts their pointers name.

A frequent phrase of three or four words has only frequent word pairs, so other n-grams of that length stay in
their task. The pairs are looked up in a bit map of fixed size; a wrong hit costs a row, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersync.llm.batches import utf8_values
from ordersync.workspace import materialize, new_work_dir

SEPARATORS = b".,;:!?\n\x0b\x0c\r"
PIECE_END = b"\xff"  # no byte of a UTF-8 text
FOLDED = bytes(c + 32 if 65 <= c <= 90 else 255 if c in SEPARATORS else c for c in range(256))
END_HASH = np.frombuffer(xxhash.xxh3_128_digest(PIECE_END), "<u8")
BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], "<u8")  # odd, so that they can be divided by
INVERSES = np.array([pow(int(b), -1, 2**64) for b in BASES], "<u8")
COUNTS = "print bigint, proof int, n bigint, pointer int"


def phrase_tokens(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, with ``PIECE_END`` wherever no phrase goes on."""
    return text.translate(FOLDED).replace(PIECE_END, b" \xff ").split()


class Words:
    """The words of some texts as hashes, ready to fingerprint their n-grams.

    ``seeds`` has a number per text that keeps its language's phrases apart from the same phrases elsewhere.
    ``bits`` cuts the first fingerprint of n-grams.
    """

    def __init__(self, texts: Sequence[bytes], seeds: np.ndarray, bits: int = 64):
        digests = [b"".join(map(xxhash.xxh3_128_digest, phrase_tokens(t))) for t in texts]
        hashes = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
        text = np.repeat(np.arange(len(texts), dtype="<i4"), [len(d) // 16 for d in digests])
        del digests
        ends = hashes[:, 0] == END_HASH[0]
        self.at = np.flatnonzero(~ends)
        self.text = text[self.at]
        self.piece = (np.cumsum(ends, dtype="<i4") + text)[self.at]
        self.seeds, self.bits = seeds, np.uint64(2**bits - 1)
        size = len(self.at)
        self.sums, self.shifts = [], []
        for k in (0, 1):
            powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, BASES[k])]))
            sums = np.cumsum(hashes[self.at, k] * powers[:-1])
            self.sums.append(np.concatenate([[np.uint64(0)], sums]))
            self.shifts.append(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, INVERSES[k])])))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first word of every n-gram, and both fingerprints."""
        starts = np.arange(max(len(self.at) - n + 1, 0))
        starts = starts[self.piece[starts] == self.piece[starts + n - 1]]
        first, second = (
            (self.sums[k][starts + n] - self.sums[k][starts]) * self.shifts[k][starts] + self.seeds[self.text[starts]]
            for k in (0, 1)
        )
        return starts, first & self.bits, second


def seeds_of(langs: Sequence[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(lang) for lang in langs], "<u8")


def counted(prints: np.ndarray, proofs: np.ndarray, n: np.ndarray, pointers: np.ndarray) -> list[pa.Array]:
    """One row per fingerprint and run of equal proofs, with the sum of ``n`` and the smallest pointer."""
    order = np.argsort(prints, kind="stable")
    prints, proofs = prints[order], proofs[order]
    firsts = np.flatnonzero(np.concatenate([[True], (prints[1:] != prints[:-1]) | (proofs[1:] != proofs[:-1])]))
    return [
        pa.array(prints[firsts].view("<i8")), pa.array(proofs[firsts]),
        pa.array(np.add.reduceat(n[order], firsts)), pa.array(np.minimum.reduceat(pointers[order], firsts)),
    ]


def count_rows(*columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of ``counted`` in batches."""
    rows = pa.RecordBatch.from_arrays(counted(*columns), names=["print", "proof", "n", "pointer"])
    for first in range(0, rows.num_rows, 200_000):
        yield rows.slice(first, 200_000)


def gram_counts(
    docs: DataFrame, sizes: Sequence[int], pairs: object = None, bits: int = 64, words_at_once: int = 3_000_000
) -> DataFrame:
    """Fingerprints of the n-grams of these sizes, counted over all of ``docs`` (text, lang, pointer).

    Size 0 counts a language's words. With ``pairs``, a broadcast bit map, an n-gram counts only if the map has all its
    word pairs. Returns print, n, pointer and ``mixed``: whether different phrases share the fingerprint.
    """

    def count(texts: list[bytes], langs: list[bytes], pointers: list[int]) -> Iterator[pa.RecordBatch]:
        words = Words(texts, seeds_of(langs), bits)
        at = np.array(pointers, "<i4")
        if not len(words.at):
            return
        known = None
        if pairs is not None:
            starts, prints, _ = words.grams(2)
            known = np.zeros(len(words.at) + max(sizes), bool)
            known[starts] = pairs.value[slot_of(prints) >> np.uint64(6)] >> (slot_of(prints) & np.uint64(63)) & np.uint64(1)
        for size in sizes:
            if size == 0:
                n = np.bincount(words.text, minlength=len(texts)).astype("<i8")
                yield from count_rows(words.seeds, np.zeros(len(texts), "<i4"), n, at)
                continue
            starts, prints, proofs = words.grams(size)
            if known is not None:
                may = np.logical_and.reduce([known[starts + k] for k in range(size - 1)])
                starts, prints, proofs = starts[may], prints[may], proofs[may]
            proofs = (proofs >> np.uint64(32)).astype("<u4").view("<i4")
            if len(starts):  # one size at a time, which bounds the memory
                yield from count_rows(prints, proofs, np.ones(len(starts), "<i8"), at[words.text[starts]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, langs, pointers, size = [], [], [], 0
        for batch in batches:
            for text, lang, pointer in zip(utf8_values(batch, "text"), utf8_values(batch, "lang"), batch.column(2).to_pylist()):
                texts.append(text)
                langs.append(lang)
                pointers.append(pointer)
                size += len(text)
                if size > 6 * words_at_once:
                    yield from count(texts, langs, pointers)
                    texts, langs, pointers, size = [], [], [], 0
        if texts:
            yield from count(texts, langs, pointers)

    totals = docs.select("text", "lang", "pointer").mapInArrow(run, COUNTS).groupBy("print").agg(
        F.sum("n").alias("n"), F.min("pointer").alias("pointer"), F.min("proof").alias("low"), F.max("proof").alias("high")
    )
    return totals.select("print", "n", "pointer", (F.col("low") != F.col("high")).alias("mixed"))


PAIR_BITS = 26
"""The map of word pairs has two to the power of this many bits: 8 MB."""


def slot_of(prints: np.ndarray) -> np.ndarray:
    return prints & np.uint64(2**PAIR_BITS - 1)


def pair_map(frequent: DataFrame) -> object:
    """The bit map of frequent fingerprints, broadcast. However many there are, its 64-bit cells are at most 2^20."""
    slot = F.col("print").bitwiseAND(F.lit(2**PAIR_BITS - 1))
    bit = F.expr("shiftleft(1L, cast((print & 63) AS int))")
    cells = frequent.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(2 ** (PAIR_BITS - 6), "<u8")
    bits[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view("<u8")
    return frequent.sparkSession.sparkContext.broadcast(bits)


def phrase_texts(docs: DataFrame, sizes: Sequence[int], bits: int) -> DataFrame:
    """lang, phrase and print of n-grams in ``docs``: those in the column ``wanted``, or all if there is none."""
    chosen = "wanted" in docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = utf8_values(batch, "text"), utf8_values(batch, "lang")
            for row, (text, lang) in enumerate(zip(texts, langs)):
                words = Words([text], seeds_of([lang]), bits)
                tokens = [t for t in phrase_tokens(text) if t != PIECE_END]
                wanted = batch.column(2)[row].values.to_numpy().view("<u8") if chosen else None
                phrases, prints = [], []
                for size in sizes if tokens else ():
                    starts, found, _ = words.grams(size) if size else (np.zeros(1, int), words.seeds, None)
                    if chosen:
                        found, firsts = np.unique(found, return_index=True)
                        starts, hit = starts[firsts], np.isin(found, wanted)
                        starts, found = starts[hit], found[hit]
                    phrases += [b" ".join(tokens[i : i + size]) for i in starts]
                    prints.append(found.view("<i8"))
                if phrases:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(phrases)).cast(pa.string()), pa.array(phrases).cast(pa.string()), pa.array(np.concatenate(prints))],
                        names=["lang", "phrase", "print"],
                    )

    columns = ["text", "lang", *(["wanted"] if chosen else [])]
    return docs.select(*columns).mapInArrow(run, "lang string, phrase string, print bigint")


def frequent_phrases(docs: DataFrame, longest: int, at_least: int, bits: int = 64) -> DataFrame:
    """lang, phrase and its count ``f`` for every phrase of up to ``longest`` words that occurs ``at_least`` times.

    ``docs`` has text and lang without nulls. The phrase of no words has its language's number of words.
    A fingerprint that different phrases share is found out by its second one and counted again by text.
    """
    work = new_work_dir(docs.sparkSession, "phrases")
    docs = docs.withColumn("pointer", F.hash("text"))
    enough = F.col("n") >= at_least
    short = materialize(gram_counts(docs, (0, 1, 2), bits=bits).where(enough), f"{work}/short")
    pairs = pair_map(short)
    long = gram_counts(docs, tuple(range(3, longest + 1)), pairs, bits).where(enough)
    prints = short.unionByName(materialize(long, f"{work}/long"))

    clear = prints.where(~F.col("mixed"))
    wanted = clear.groupBy("pointer").agg(F.collect_list("print").alias("wanted"))  # no more than a text has n-grams
    sizes = tuple(range(longest + 1))
    texts = phrase_texts(docs.join(wanted, "pointer"), sizes, bits).dropDuplicates(["print"])
    found = texts.join(clear, "print").select("lang", "phrase", F.col("n").alias("f"))

    mixed = prints.where("mixed").select("print").distinct()
    if not mixed.isEmpty():
        again = phrase_texts(docs, sizes[1:], bits).join(mixed, "print", "left_semi")
        found = found.unionByName(again.groupBy("lang", "phrase").agg(F.count("*").alias("f")).where(F.col("f") >= at_least))
    return materialize(found, f"{work}/phrases")


def part(first: Column, length: Column) -> Column:
    """Some words of a phrase: from the ``first`` (from 1), ``length`` of them."""
    return F.array_join(F.slice("words", first, length), " ")


def collocations(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    longest: int = 4,
    at_least: int = 30,
    most: int = 2000,
    bits: int = 64,
) -> DataFrame:
    """The ``most`` phrases per language whose words belong together most.

    Phrases have 2 to ``longest`` lower-cased words without punctuation between them and occur
    ``at_least`` times. A phrase's score is 2,000,000 a / (l + r), rounded down: a is its count, l and r are those
    of its two parts where it is cut at the weakest place. Phrases that mostly (80 %) occur within one longer phrase are left out.

    Returns lang, rank, phrase, a, l, r, n (the language's words) and score. A null text is an
    empty one, a null language is ``und``. Repeated rows count each time, and texts of any length are read whole.
    Other columns, whatever their names, are not read. ``bits`` shortens fingerprints, which changes the work but no result.
    """
    docs = docs.select(
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang")
    )
    phrases = frequent_phrases(docs, longest, at_least, bits)
    words = F.split("phrase", " ")
    candidates = phrases.where(F.size(words) > 1).select("lang", "phrase", F.col("f").alias("a"), words.alias("words"))
    size = F.size("words")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size).alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr("(cast(a AS decimal(20, 0)) * 2000000) div (l + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.where(size > 2).select("*", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("first"))
    inner = inner.groupBy("lang", part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("within"))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where("within IS NULL OR 100 * within < 80 * a")

    totals = phrases.where("phrase = ''").select("lang", F.col("f").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
