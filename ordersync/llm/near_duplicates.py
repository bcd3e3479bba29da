"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each document becomes its set of hashed shingles, and of that a MinHash signature.
   Documents with equal sets form a class; from here on only classes are compared.
2. Signatures are cut into bands. Classes that share a band are candidates. In each band the
   best connected class is the hub, and candidates meet in the group of their hub.
3. In a group every member is compared with the hub. What this leaves apart is compared
   with the rest; what is connected already isn't. So n copies cost about n comparisons.
4. Comparisons are sequential: signatures are read in batches, and a pair is dropped once its
   posterior chance of being similar enough falls below a miss probability. Survivors are
   checked on their full sets, and only those checks make links.
5. Connected components of the links are the result. Large groups are cut into blocks: first
   each block is linked to the hub, then what is still apart meets the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.llm.batches import map_batches, type_of, utf8_values
from ordersync.workspace import materialize, new_work_dir

#: 24 bands of 4 values: a pair of similarity 0.8 shares no band three times in a million.
BANDS, BAND_SIZE = 24, 4
SIGNATURE = 128
SIGNATURE_BATCH = 32
CACHED_WORDS = 200_000
SHINGLES_AT_ONCE = 4096
#: Shingles that a block of a group holds, about.
BLOCK_SHINGLES = 1_000_000

_RANDOM = np.random.default_rng(20)
FACTORS = _RANDOM.integers(0, 2**32, SIGNATURE, dtype=np.uint32) | np.uint32(1)
MASKS = _RANDOM.integers(0, 2**32, SIGNATURE, dtype=np.uint32)
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, with well spread bits

WORD_HASHES: dict[bytes, int] = {}


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    try:
        return np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    except KeyError:
        if len(WORD_HASHES) > CACHED_WORDS:
            WORD_HASHES.clear()
        WORD_HASHES.update((w, xxhash.xxh3_64_intdigest(w)) for w in set(words))
        return np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, as sorted hashes; of fewer words, the whole sequence is one.

    Words stand between ASCII white space; A-Z counts as a-z.
    """
    hashes = word_hashes((text or b"").lower().split())
    size = min(size, len(hashes))
    if not size:
        return hashes
    made = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        made = (made ^ (made >> np.uint64(29))) * MIX + hashes[k : len(hashes) - size + 1 + k]
    return np.unique(made)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a set that isn't empty."""
    short = ((shingles ^ (shingles >> np.uint64(31))) * MIX >> np.uint64(32)).astype(np.uint32)[:, None]
    parts = (short[at : at + SHINGLES_AT_ONCE] for at in range(0, len(short), SHINGLES_AT_ONCE))
    return np.min([((p ^ MASKS) * FACTORS).min(axis=0) for p in parts], axis=0)


def sketches(docs: DataFrame, shingle_words: int, doc_id: str, text: str) -> DataFrame:
    """Per document: its set's size and key, the keys of its bands, and a byte of each signature value.

    Documents without a word have a null set_key and no bands.
    """

    def sketch(batch: pa.RecordBatch) -> dict[str, object]:
        sets = [shingle_set(t, shingle_words) for t in utf8_values(batch, "text")]
        full = [s for s in sets if len(s)]
        signatures = np.array([signature(s) for s in full], np.uint32).reshape(-1, SIGNATURE)
        values = signatures[:, : BANDS * BAND_SIZE].reshape(-1, BANDS, BAND_SIZE)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
        for k in range(BAND_SIZE):
            keys = (keys ^ (keys >> np.uint64(29))) * MIX + values[:, :, k]
        ends = np.cumsum([0, *(BANDS * bool(len(s)) for s in sets)]).astype(np.int32)
        low = iter(signatures.astype(np.uint8))
        return {
            "doc_id": batch.column(0),
            "n_shingles": [len(s) for s in sets],
            "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
            "bands": pa.ListArray.from_arrays(ends, keys.reshape(-1).view(np.int64)),
            "sketch": [next(low).tobytes() if len(s) else None for s in sets],
        }

    outputs = {"doc_id": type_of(docs, doc_id), "n_shingles": "bigint", "set_key": "binary"}
    outputs |= {"bands": "array<bigint>", "sketch": "binary"}
    return map_batches(docs, {"doc_id": doc_id, "text": text}, sketch, outputs)


@cache
def fewest_matches(compared: int, similarity: float, miss: float) -> int:
    """The fewest equal values among ``compared`` at which a pair may still be similar enough.

    With a uniform prior, the chance that the true rate is at least ``rate`` after m matches
    is that of at most m successes in ``compared`` + 1 trials at that rate.
    """
    rate = similarity + (1 - similarity) / 256  # one byte of two different values is equal now and then
    chance = 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * rate**m * (1 - rate) ** (compared + 1 - m)
        if chance >= miss:
            return m
    return compared


def likely_similar(a: np.ndarray, b: np.ndarray, similarity: float, miss: float) -> np.ndarray:
    """Positions of the pairs of sketch rows that no batch rules out."""
    alive = np.arange(len(a))
    matches = np.zeros(len(a), np.int64)
    for at in range(0, SIGNATURE, SIGNATURE_BATCH):
        part = slice(at, at + SIGNATURE_BATCH)
        matches = matches + (a[alive, part] == b[alive, part]).sum(axis=1)
        passed = matches >= fewest_matches(at + SIGNATURE_BATCH, similarity, miss)
        alive, matches = alive[passed], matches[passed]
    return alive


def sketch_rows(column: pa.Array) -> np.ndarray:
    """A column of sketches as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SIGNATURE)


def block_links(table: pa.Table, similarity: float, miss: float) -> list[tuple[int, int]]:
    """Row pairs of one block that are similar enough and join what is apart, the first row being the hub.

    ``component`` says what is connected before. Similarities are compared in whole hundredths,
    so that a bound such as 0.8 is exact.
    """
    sketch = sketch_rows(table["sketch"].combine_chunks())
    sets = table["shingles"].combine_chunks()
    ends = sets.offsets.to_numpy()
    sizes = np.diff(ends)
    _, shingle = np.unique(sets.values.to_numpy()[ends[0] : ends[-1]], return_inverse=True)
    starts = ends - ends[0]
    marked = np.zeros(len(shingle) + 1, bool)
    component = np.unique(table["component"].to_numpy(), return_inverse=True)[1]
    made = []
    main = None  # once the hub is compared, what is connected to most others needs no comparisons of its own
    for i in range(len(sizes)):
        if component[i] == main:
            continue
        apart = np.flatnonzero(component != component[i])
        apart = apart[likely_similar(np.broadcast_to(sketch[i], (len(apart), SIGNATURE)), sketch[apart], similarity, miss)]
        own = shingle[starts[i] : starts[i + 1]]
        marked[own] = True
        for j in apart.tolist():
            if component[j] != component[i]:
                common = int(np.count_nonzero(marked[shingle[starts[j] : starts[j + 1]]]))
                if 100 * common >= round(100 * similarity) * int(sizes[i] + sizes[j] - common):
                    made.append((i, j))
                    component[component == component[i]] = component[j]
        marked[own] = False
        if main is None:
            main = np.bincount(component).argmax()
    return made


def links(blocks: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Links (a, b) that join the classes of each block; see ``block_links``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            made = block_links(table, similarity, miss)
            rep = table["rep"].combine_chunks()
            sides = [rep.take(pa.array([pair[k] for pair in made], pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(sides, names=["a", "b"])

    kind = type_of(blocks, "rep")
    dealt = blocks.repartition("block").sortWithinPartitions("block", F.col("rep") != F.col("hub"), "rep")
    return dealt.select("block", "rep", "component", "sketch", "shingles").mapInArrow(compare, f"a {kind}, b {kind}")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of the edges (a, b), as rep and component.

    Each round links every node's neighbours to the smallest of them, first those above the node,
    then those below, until nothing changes. Chains shrink to stars in a few rounds, and no
    node's neighbours ever meet in one task.
    """
    spark = edges.sparkSession

    def linked(rows: DataFrame, which: Column) -> DataFrame:
        smallest = rows.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        near = rows.where(which).join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        return near.unionByName(smallest.select("a", F.col("root").alias("b")))

    def saved(rows: DataFrame) -> tuple[DataFrame, tuple]:
        rows = materialize(rows.where("a != b").distinct(), new_work_dir(spark, "links"))
        return rows, tuple(rows.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    rows, before = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while before[0]:
        both_ways = rows.unionByName(rows.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = linked(both_ways, F.col("b") > F.col("a")).where("a != b").distinct()
        rows, now = saved(linked(large, F.lit(True)))
        if now == before:
            break
        before = now
    return rows.select(F.col("a").alias("rep"), F.col("b").alias("component"))


def hub_groups(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Each hub with itself and the classes that share a band it is the hub of, their sets and their block.

    A band's hub is the member that shares bands with most others.
    """
    degree = members.groupBy("rep").agg(F.sum("n").alias("degree"))
    hubs = members.join(degree, "rep").groupBy("band").agg(F.max(F.struct("degree", "rep")).rep.alias("hub"))
    groups = members.join(hubs, "band").select("hub", "rep").distinct()
    groups = groups.join(sets.select("rep", "n_shingles"), "rep")
    blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks")
    sized = groups.join(groups.groupBy("hub").agg(blocks), "hub")
    return sized.withColumn("own_block", F.pmod(F.xxhash64("rep"), "blocks")).drop("n_shingles")


def first_blocks(groups: DataFrame) -> DataFrame:
    """Each class in its own block of the group, and the hub in all."""
    every = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    at = F.explode(F.when(F.col("rep") == F.col("hub"), every).otherwise(F.array("own_block")))
    dealt = groups.withColumn("at", at)
    return dealt.select("hub", "rep", F.col("rep").alias("component"), F.xxhash64("hub", "at").alias("block"))


def cross_blocks(groups: DataFrame, found: DataFrame) -> DataFrame:
    """For groups of several blocks: each block with each block of the classes that are not connected to the hub yet."""
    large = groups.where("blocks > 1").join(found, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    of_hub = large.where("rep = hub").select("hub", F.col("component").alias("hub_component"))
    large = large.join(of_hub, "hub").withColumn("apart", F.col("component") != F.col("hub_component"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    block = F.xxhash64("hub", "at", "apart_at").alias("block")
    apart = large.where("apart").withColumns({"apart_at": F.col("own_block"), "at": every})
    filled = apart.select("hub", "apart_at").distinct()
    rest = large.withColumn("at", F.col("own_block")).join(filled, "hub")
    rows = [r.select("hub", "rep", "component", block) for r in (apart, rest)]
    return rows[0].unionByName(rows[1]).distinct()


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The groups of equal keys in sorted batches, each whole."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for start, end in pairwise(cuts):
            yield table.slice(start, end - start)
        rest = table.slice(cuts[-1])
    if rest is not None and len(rest):
        yield rest


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss: float = 1e-5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The group of near duplicates of each document.

    Documents link if the Jaccard similarity of their shingle sets is at least ``similarity``
    (in whole hundredths); ``miss`` is the chance at which a similar pair may be dropped before
    the exact check. ``doc_id`` is an integer. Returns per row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, itself included) and kept (doc_id = component_id).
    Null, empty and blank texts have no shingles and link with nothing, nor do rows
    without an id, which have a null component and are kept. Repeated rows come back repeated.
    """
    spark = docs.sparkSession
    made = materialize(sketches(docs, shingle_words, doc_id, text), new_work_dir(spark, "sketches"))
    known = made.where("doc_id is not null and set_key is not null")
    same = [F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch")]
    classes = known.groupBy("set_key").agg(F.min("doc_id").alias("rep"), *same)
    classes = materialize(classes, new_work_dir(spark, "classes"))
    banded = classes.select("rep", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("rep").alias("n")).where("n > 1")
    members = materialize(banded.join(shared, "band"), new_work_dir(spark, "members"))

    sets = candidate_sets(docs, members.select("rep").distinct(), shingle_words, doc_id, text)
    sets = sets.join(classes.select("rep", "set_key", "n_shingles", "sketch"), ["rep", "set_key"]).drop("set_key")
    sets = materialize(sets, new_work_dir(spark, "sets"))

    groups = materialize(hub_groups(members, sets), new_work_dir(spark, "groups"))
    with_sets = sets.drop("n_shingles")
    near = links(first_blocks(groups).join(with_sets, "rep"), similarity, miss)
    near = materialize(near, new_work_dir(spark, "links"))
    components = connected_components(near)
    if groups.where("blocks > 1").limit(1).count():
        far = links(cross_blocks(groups, components).join(with_sets, "rep"), similarity, miss)
        components = connected_components(near.unionByName(far))

    of_class = classes.select("set_key", "rep").join(components, "rep", "left")
    of_class = of_class.select("set_key", F.coalesce("component", "rep").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        made.select("doc_id", "n_shingles", "set_key")
        .join(of_class, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def candidate_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int, doc_id: str, text: str) -> DataFrame:
    """rep, set_key and shingles of the documents with a wanted id."""

    def read(batch: pa.RecordBatch) -> dict[str, object]:
        sets = [shingle_set(t, shingle_words) for t in utf8_values(batch, "text")]
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
        keys = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
        return {"rep": batch.column(0), "set_key": keys, "shingles": pa.ListArray.from_arrays(ends, values)}

    texts = docs.select(F.col(doc_id).alias("rep"), F.col(text).alias("text")).join(wanted, "rep", "left_semi")
    outputs = {"rep": type_of(texts, "rep"), "set_key": "binary", "shingles": "array<bigint>"}
    return map_batches(texts.dropDuplicates(["rep", "text"]), {"rep": "rep", "text": "text"}, read, outputs)


def first_of_each_group(docs: DataFrame, **options: object) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Takes the options of ``near_duplicate_groups``. Repeated rows of a kept document become one.
    """
    doc_id = str(options.get("doc_id", "doc_id"))
    gone = near_duplicate_groups(docs, **options).where("not kept").select(F.col("doc_id").alias(doc_id))
    return docs.join(gone.distinct(), doc_id, "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document: shingles of four words, similarity 0.8."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=4)
