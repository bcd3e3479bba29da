"""Find and remove passages of benchmark items in training documents.

The benchmark's items, as sequences of words, become a generalised suffix
automaton. Document words stream through it while it tracks the length of the
longest passage that ends at each word and occurs in some item. Wherever that
length reaches a window, the words of the window are hit.

The benchmark is kept as a table of blocks of bounded size. One block at a time is sent to the
tasks, which build its automaton, so neither they nor the driver hold more as the benchmark
grows; every block meets every document.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.llm.batches import map_batches, type_of, utf8_values
from ordersync.llm.words import WORD, plain_words
from ordersync.workspace import materialize, new_work_dir

class SuffixAutomaton:
    """Every passage of the given items, with the items in which each window occurs.

    A window is ``window`` consecutive words of an item, or the whole of a shorter item.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes], bool]], window: int):
        """``items``: id, words and whether these are the whole item, not a part of a longer one."""
        items = list(items)
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words, _ in items:
            last = 0
            for word in words:
                last = self.extend(last, word)
        self.words = {w for _, words, _ in items for w in words}
        self.windows: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        for item, words, whole in items:
            size = min(window, len(words)) if whole else window
            for _, state, found in self.matches(words):
                if size and found >= size:
                    self.windows[size][self.suffix(state, size)].add(item)
        self.windows = {size: dict(states) for size, states in self.windows.items()}
        self.shortest = min(self.windows, default=0)

    def add_state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.next.append(following)
        self.link.append(link)
        return len(self.length) - 1

    def split(self, state: int, word: bytes) -> int:
        """The state for what ``state`` ends with plus ``word``, apart from longer passages."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self.add_state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def extend(self, last: int, word: bytes) -> int:
        """Add ``word`` after the passage of ``last``; returns the new passage's state."""
        if word in self.next[last]:
            return self.split(last, word)
        new = self.add_state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self.split(last, word)
        return new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """For each position: the state and length of the longest passage that ends there."""
        state = found = 0
        for at, word in enumerate(words):
            while word not in self.next[state] and state:
                state = self.link[state]
                found = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                found += 1
            yield at, state, found

    def suffix(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of a match."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def known_runs(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Runs of words that all occur in items and are long enough for a window.

        Any such run covers a position just before a multiple of the shortest window,
        so only those positions are looked up first.
        """
        step, end = self.shortest, 0
        for at in range(step - 1, len(words), step):
            if at >= end and words[at] in self.words:
                start = at
                while start > end and words[start - 1] in self.words:
                    start -= 1
                end = at + 1
                while end < len(words) and words[end] in self.words:
                    end += 1
                if end - start >= step:
                    yield start, end

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Disjoint word ranges covered by windows, in order, and the items they come from."""
        ranges: list[tuple[int, int]] = []
        items: set = set()
        if self.shortest:
            for start, end in self.known_runs(words):
                for at, state, found in self.matches(words[start:end]):
                    for size, states in self.windows.items():
                        if found >= size and (of := states.get(self.suffix(state, size))):
                            items |= of
                            ranges.append((start + at + 1 - size, start + at + 1))
        return merged(ranges), items


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of ranges as disjoint ranges in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_blocks(
    benchmark: DataFrame, window: int, block_words: int, *, item_id: str = "item_id", text: str = "text"
) -> tuple[DataFrame, int]:
    """All items in blocks of about ``block_words`` words: a table of their parts, and how many blocks it has.

    The table has block, item (the id as a string, '' for none), words and whole. Items longer than a tenth of that are cut into parts that overlap by a window less one
    word, which keeps every window.
    """
    step = max(window, block_words // 10)

    def parts(batch: pa.RecordBatch) -> dict[str, object]:
        made: dict[str, list] = {"item": [], "words": [], "n": [], "whole": []}
        for item, value in zip(batch.column(0).to_pylist(), utf8_values(batch, "text"), strict=True):
            words = plain_words(value)
            for at in range(0, max(1, len(words) - window + 1), step):
                part = words[at : at + step + window - 1]
                for k, v in zip(made, (item, b" ".join(part), len(part), len(part) == len(words)), strict=True):
                    made[k].append(v)
        return made

    source = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    outputs = {"item": "string", "words": "binary", "n": "bigint", "whole": "boolean"}
    rows = map_batches(source, {"item": "item", "text": "text"}, parts, outputs).where("n > 0").distinct()
    rows = materialize(rows, new_work_dir(benchmark.sparkSession, "items"))
    blocks = max(1, -(-(rows.agg(F.sum("n")).first()[0] or 0) // block_words))
    block = F.pmod(F.xxhash64("item", "words"), F.lit(blocks)).cast("int")
    table = rows.select("item", "words", "whole", block.alias("block"))
    folder = new_work_dir(benchmark.sparkSession, "blocks")
    table.write.partitionBy("block").parquet(folder)
    return benchmark.sparkSession.read.schema(table.schema).parquet(folder), blocks


def shared_block(table: DataFrame, block: int) -> Broadcast:
    """The parts of items in one block, for all tasks."""
    rows = table.where(F.col("block") == block).select("item", "words", "whole").collect()
    return table.sparkSession.sparkContext.broadcast([(r.item, bytes(r.words), r.whole) for r in rows])


def automaton_in_task(shared: Broadcast, window: int) -> Callable[[], SuffixAutomaton]:
    """A function that gives the automaton of a block; each task builds it once, when it first needs it."""
    built: list[SuffixAutomaton] = []

    def automaton() -> SuffixAutomaton:
        if not built:
            built.append(SuffixAutomaton([(item, words.split(), whole) for item, words, whole in sorted(shared.value)], window))
        return built[0]

    return automaton


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_words: int = 200_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The words of each document that lie inside a window of some benchmark item.

    Returns per document row: doc_id, text_key (MD5 of the text, null for a null text), n_words,
    starts and ends (word positions of the disjoint hit ranges, ends exclusive) and items
    (ids of items with a window there, as sorted strings). Null and empty texts have no
    words; items without words match nothing, and items without an id count as ''.
    Repeated rows come back repeated.
    """
    return scan_blocks(docs, *benchmark_blocks(benchmark, window, block_words), window, doc_id, text)


def scan_blocks(docs: DataFrame, table: DataFrame, blocks: int, window: int, doc_id: str, text: str) -> DataFrame:
    """The hits of each document in all blocks of the benchmark; see ``benchmark_hits``.

    With several blocks, the hits in each are written to the shared folder before the next is sent.
    """
    outputs = {"doc_id": type_of(docs, doc_id), "text_key": "string", "n_words": "bigint"}
    outputs |= {"starts": "array<bigint>", "ends": "array<bigint>", "items": "array<string>"}

    def scan(shared: Broadcast) -> DataFrame:
        automaton = automaton_in_task(shared, window)

        def find(batch: pa.RecordBatch) -> dict[str, object]:
            made: dict[str, object] = {k: [] for k in outputs} | {"doc_id": batch.column(0)}
            for value in utf8_values(batch, "text"):
                words = plain_words(value)
                ranges, items = automaton().hits(words)
                made["text_key"].append(None if value is None else hashlib.md5(value).hexdigest())
                made["n_words"].append(len(words))
                made["starts"].append([a for a, _ in ranges])
                made["ends"].append([b for _, b in ranges])
                made["items"].append(sorted(items))
            return made

        return map_batches(docs, {"doc_id": doc_id, "text": text}, find, outputs)

    if blocks == 1:
        return scan(shared_block(table, 0))
    folder = new_work_dir(docs.sparkSession, "hits")
    for block in range(blocks):
        shared = shared_block(table, block)
        rows = scan(shared).withColumn("block", F.lit(block))
        # The first block's rows stand for all documents, the others' only for those with hits.
        rows.where((F.col("block") == 0) | (F.size("items") > 0)).write.mode("append").parquet(folder)
        shared.destroy()
    return merge_blocks(docs.sparkSession.read.schema(rows.schema).parquet(folder), outputs)


def merge_blocks(rows: DataFrame, outputs: dict[str, str]) -> DataFrame:
    """One row per document row from its rows for the benchmark's blocks."""

    def merge(batch: pa.RecordBatch) -> dict[str, object]:
        starts, ends, items = (batch.column(c).to_pylist() for c in ("starts", "ends", "items"))
        ranges = [merged(zip(a, b, strict=True)) for a, b in zip(starts, ends, strict=True)]
        made = {c: batch.column(c) for c in ("doc_id", "text_key", "n_words")}
        made |= {"starts": [[a for a, _ in r] for r in ranges], "ends": [[b for _, b in r] for r in ranges]}
        return made | {"items": [sorted(set(i)) for i in items]}

    lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends", "items")]
    each = rows.groupBy("doc_id", "text_key", "n_words").agg(F.count_if(F.col("block") == 0).alias("n"), *lists)
    copies = F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))
    return map_batches(each.withColumn("copy", copies), {c: c for c in outputs}, merge, outputs)


def without_words(text: str, ranges: Iterable[tuple[int, int]]) -> str:
    """``text`` without the given word ranges and what stands between their words."""
    raw = text.encode()
    spans = [m.span() for m in WORD.finditer(raw)]
    kept, at = [], 0
    for start, end in ranges:
        kept.append(raw[at : spans[start][0]])
        at = spans[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    most_coverage: float = 0.5,
    block_words: int = 200_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` without the benchmark passages of ``window`` words or more.

    A document of which more than ``most_coverage`` is hit goes as a whole; in others the
    passages are cut out and the rest stays, with all columns. n_chars, where there is
    one, follows the new text. Documents without a hit come back unchanged, null texts too.
    """
    table, blocks = benchmark_blocks(benchmark, window, block_words)
    if blocks == 1:
        automaton = automaton_in_task(shared_block(table, 0), window)

        def found(batch: pa.RecordBatch) -> Iterator[tuple[int, list[tuple[int, int]]]]:
            for value in utf8_values(batch, text):
                words = plain_words(value)
                yield len(words), automaton().hits(words)[0]

        return cut_passages(docs, docs, found, text, most_coverage)

    # Too large a benchmark for one task: find the hits block by block, then bring them to their texts.
    hits = scan_blocks(docs, table, blocks, window, doc_id, text).where(F.size("items") > 0).distinct()
    hits = hits.select([F.col(c).alias(f"hit_{c}") for c in ("doc_id", "text_key", "n_words", "starts", "ends")])
    same = docs[doc_id].eqNullSafe(hits.hit_doc_id) & (F.md5(docs[text]) == hits.hit_text_key)

    def joined(batch: pa.RecordBatch) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        n_words, starts, ends = (batch.column(f"hit_{c}").to_pylist() for c in ("n_words", "starts", "ends"))
        return ((n or 0, list(zip(a or [], b or [], strict=True))) for n, a, b in zip(n_words, starts, ends, strict=True))

    return cut_passages(docs.join(hits, same, "left"), docs, joined, text, most_coverage)


def cut_passages(
    rows: DataFrame,
    docs: DataFrame,
    found: Callable[[pa.RecordBatch], Iterable[tuple[int, list[tuple[int, int]]]]],
    text: str,
    most_coverage: float,
) -> DataFrame:
    """The columns of ``docs`` in ``rows``, without the word ranges that ``found`` gives for each row of a batch."""
    names = docs.columns
    at, width = names.index(text), len(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept = batch.column(at).to_pylist(), []
            for row, (n_words, ranges) in enumerate(found(batch)):
                if ranges:
                    texts[row] = without_words(texts[row], ranges)
                if sum(b - a for a, b in ranges) <= most_coverage * n_words:
                    kept.append(row)
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns[:width])]
            yield pa.RecordBatch.from_arrays(columns, names=names).take(pa.array(kept, pa.int64()))

    cut = rows.mapInArrow(run, docs.schema)
    return cut.withColumn("n_chars", F.length(text).cast(type_of(docs, "n_chars"))) if "n_chars" in names else cut


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    docs, benchmark = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark"))
    hits = benchmark_hits(docs, benchmark)
    n_hit = F.aggregate(F.zip_with("ends", "starts", lambda a, b: a - b), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )
