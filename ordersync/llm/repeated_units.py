"""Find lines or paragraphs that repeat across the corpus, and keep each only where it comes first.

Every unit is reduced to its plain words and hashed. Digests are grouped over all
documents; the occurrence with the smallest document id and position stays, the others are
reported with their place in the original text. Only digests and positions are shuffled, never texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersync.llm.batches import map_batches, type_of
from ordersync.llm.words import plain_words
from ordersync.workspace import materialize, new_work_dir


SENTENCE = re.compile(r"[^\n.!?]+")


def divided(separator: str, text: str) -> Iterator[tuple[int, str]]:
    """The units between separators, each with its first character's place."""
    at = 0
    for unit in text.split(separator):
        yield at, unit
        at += len(unit) + len(separator)


def sentences(text: str) -> Iterator[tuple[int, str]]:
    """The sentences of every line, each with its first character's place."""
    return ((m.start(), m[0]) for m in SENTENCE.finditer(text))


def hashed_units(
    docs: DataFrame, units: Callable[[str], Iterator[tuple[int, str]]], fewest_words: int, doc_id: str, text: str
) -> DataFrame:
    """Every unit of at least ``fewest_words`` words: its document, place, length and digest.

    Returns doc_id, whole (a hash of the document's text, which tells documents without an id apart), place (from 0,
    among the document's units), start and end (in characters), n_words and digest.
    """

    def split(batch: pa.RecordBatch) -> dict[str, object]:
        rows, places, starts, ends, counts, digests = [], [], [], [], [], []
        for row, value in enumerate(batch.column(1).to_pylist()):
            place = 0
            for at, unit in units(value or ""):
                words = plain_words(unit.encode())
                if len(words) >= fewest_words:
                    rows.append(row)
                    places.append(place)
                    starts.append(at)
                    ends.append(at + len(unit))
                    counts.append(len(words))
                    digests.append(xxhash.xxh3_128_digest(b" ".join(words)))
                    place += 1
        of, whole = (batch.column(k).take(pa.array(rows, pa.int64())) for k in (0, 2))
        return {"doc_id": of, "whole": whole, "place": places, "start": starts, "end": ends, "n_words": counts, "digest": digests}

    outputs = {"doc_id": type_of(docs, doc_id), "whole": "bigint", "place": "int", "start": "bigint", "end": "bigint"}
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), F.xxhash64(f"`{text}`").alias("whole"))
    return map_batches(rows, {c: c for c in rows.columns}, split, outputs | {"n_words": "int", "digest": "binary"})


def occurrences(units: DataFrame) -> DataFrame:
    """The units whose digest occurs at several places, the first occurrence included, with ``first`` and ``n_occurrences``."""
    units = materialize(units, new_work_dir(units.sparkSession, "units"))
    at = F.struct("doc_id", "whole", "start")
    groups = units.groupBy("digest").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n_occurrences"))
    groups = materialize(groups.where("first != last").drop("last"), new_work_dir(units.sparkSession, "repeated"))
    # Fewer than 1000 digests can each hold over a thousandth of all units. They are broadcast, so no task gets all of one.
    frequent = F.col("n_occurrences") > units.count() / 1000
    hot, others = F.broadcast(groups.where(frequent)), groups.where(~frequent)
    return units.join(hot, "digest").unionByName(units.join(hot, "digest", "left_anti").join(others, "digest"))


def is_first() -> Column:
    """Whether an occurrence is the one to keep."""
    return F.struct("doc_id", "whole", "start").eqNullSafe(F.col("first"))


def repeated_units(
    docs: DataFrame, *, separator: str = "\n", fewest_words: int = 8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The units that repeat an earlier one, of the same or another document.

    Units are what ``separator`` divides; two are equal if their words are, whatever the case and
    punctuation. Shorter ones than ``fewest_words`` are left alone. Returns one row per repetition: doc_id,
    start and end (characters of the original text, end exclusive), first_doc_id and first_start
    (the occurrence to keep: the smallest doc_id, then position; a null id comes first),
    n_occurrences and whole (the hash of the document's text). Null and empty texts have no units. Rows with equal ids and texts are one document.
    """
    found = occurrences(hashed_units(docs, partial(divided, separator), fewest_words, doc_id, text))
    return found.where(~is_first()).select(
        "doc_id",
        "start",
        "end",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.start").alias("first_start"),
        "n_occurrences",
        "whole",
    )


def repeated_passages(
    docs: DataFrame, *, fewest_words: int = 30, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Passages of at least ``fewest_words`` words that occur at several places of the corpus.

    Every sentence of every line is hashed, and neighbouring sentences that each occur elsewhere too make a
    passage, so a short line that many documents share is none by itself. Returns doc_id, start and end (characters of the original text, end exclusive),
    n_words and kept: whether all of the passage stands here first, so that it stays when repetitions are removed.
    Null and empty texts have no passages. Rows with equal ids and texts are one document.
    """
    found = occurrences(hashed_units(docs, sentences, 1, doc_id, text)).withColumn("kept", is_first())
    found = found.select("doc_id", "whole", "place", "start", "end", "n_words", "kept").distinct()
    within = Window.partitionBy("doc_id", "whole").orderBy("place")
    runs = found.withColumn("run", F.col("place") - F.row_number().over(within)).groupBy("doc_id", "whole", "run")
    passages = runs.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_words").alias("n_words"), F.bool_and("kept").alias("kept")
    )
    return passages.where(F.col("n_words") >= fewest_words).drop("whole", "run")


def without_repeated_units(docs: DataFrame, *, separator: str = "\n", fewest_words: int = 8, text: str = "text") -> DataFrame:
    """``docs``, identified by doc_id, with repeated units cut out of their texts.

    Adds kept_spans, an array of (start, end): the places in the original text that the new text
    consists of, joined by ``separator``. A text that loses all its units becomes empty; null texts stay null.
    """
    found = repeated_units(docs, separator=separator, fewest_words=fewest_words, text=text)
    names = docs.columns
    at, width = names.index(text), len(names)
    spans = found.groupBy(F.col("doc_id").alias("__cut_id"), F.col("whole").alias("__cut_text")).agg(F.collect_set("start").alias("__cuts"))
    same = F.col("doc_id").eqNullSafe(F.col("__cut_id")) & (F.xxhash64(f"`{text}`") == F.col("__cut_text"))
    rows = docs.join(spans, same, "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept = [], []
            for value, starts in zip(batch.column(at).to_pylist(), batch.column("__cuts").to_pylist(), strict=True):
                gone, place, units = set(starts or ()), 0, []
                for unit in (value or "").split(separator):
                    if place not in gone:
                        units.append((place, place + len(unit)))
                    place += len(unit) + len(separator)
                texts.append(None if value is None else separator.join(value[a:b] for a, b in units))
                kept.append([{"start": a, "end": b} for a, b in units])
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns[:width])]
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, span)], names=[*names, "kept_spans"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return rows.mapInArrow(cut, f"{schema}, kept_spans array<struct<start: bigint, end: bigint>>")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every passage of 30 words or more that occurs at several places of the documents."""
    return repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line with a word in it that repeats an earlier one, over all documents."""
    return repeated_units(spark.read.parquet(f"{tables}/documents.parquet"), fewest_words=1).drop("whole")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with each line only where it comes first, and the places of what is left in the original text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return without_repeated_units(docs, fewest_words=1)
