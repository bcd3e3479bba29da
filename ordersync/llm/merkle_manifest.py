"""A Merkle manifest of a table: one digest that pins every row, and a proof for each row.

Each row's digest is a leaf. The leaves of a group (a language, say) form a tree, and the
groups' roots form the top tree, whose root pins the whole table. A row's proof is the
digests beside its way up, so one row can be checked against the root without the others.

Every level joins its nodes with themselves: the first node of each run of siblings meets the
node one place on, two places on, and so forth, and the joined row gives the parent. A level
is an eighth of the one below, so nearly all the work is on the leaves, which hold digests
and no texts. Keys are places in a tree, so a large group spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersync.workspace import materialize, new_work_dir

STEP = "struct<before:string,after:string>"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the columns end to end, each as its UTF-8 byte count, a colon and its value; a null is ``-``."""
    values = [F.col(f"`{c}`").cast("string") for c in columns]
    sized = [F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values]
    return F.sha2(F.concat(*[F.coalesce(v, F.lit("-")) for v in sized]), 256)


def with_places(leaves: DataFrame, order: Sequence[str], work: str) -> DataFrame:
    """``leaves`` with their place ``at`` (from 0) in their tree's order and the tree's ``size``, written to ``work``.

    Rows are dealt by ranges of (tree, order), so no tree has to fit a task. A place is
    a row's distance from the tree's first row in its task plus the tree's rows in earlier tasks.
    """
    dealt = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = materialize(dealt.withColumn("row", F.monotonically_increasing_id()), f"{work}/dealt")
    task = F.shiftright("row", 33).alias("task")
    parts = dealt.groupBy("tree", task).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(
        "tree", "task", F.sum("rows").over(tree).alias("size"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift")
    )
    placed = dealt.withColumn("task", task).join(starts, ["tree", "task"])
    return materialize(placed.withColumn("at", F.col("row") + F.col("shift")).drop("row", "task", "shift"), f"{work}/placed")


def sibling_runs(nodes: DataFrame, fan_out: int) -> DataFrame:
    """One row per run of ``fan_out`` neighbours: tree, the parent's place and level size, and the run's ``digests``."""
    slot = F.col("at") % fan_out
    runs = nodes.where(slot == 0).select("tree", "at", "size", F.col("digest").alias("digest_0"))
    for k in range(1, fan_out):
        shifted = nodes.where(slot == k).select("tree", (F.col("at") - k).alias("at"), F.col("digest").alias(f"digest_{k}"))
        runs = runs.join(shifted, ["tree", "at"], "left")
    return runs.select(
        "tree",
        F.expr(f"at div {fan_out}").alias("at"),
        F.expr(f"(size + {fan_out - 1}) div {fan_out}").alias("size"),
        F.array_compact(F.array(*[f"digest_{k}" for k in range(fan_out)])).alias("digests"),
    )


def grow(leaves: DataFrame, fan_out: int, work: str) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, leaves first, and each tree's root with the level it is on."""
    nodes = leaves.select("tree", "at", "size", "digest")
    widest = nodes.agg(F.max("size")).first()[0] or 0
    levels: list[DataFrame] = []
    roots = []
    while True:
        roots.append(nodes.where("size = 1").select("tree", "digest", F.lit(len(levels)).alias("level")))
        if widest <= 1:
            return levels, reduce(DataFrame.unionByName, roots)
        levels.append(materialize(sibling_runs(nodes.where("size > 1"), fan_out), f"{work}/level-{len(levels)}"))
        parent = F.sha2(F.concat_ws("", "digests"), 256).alias("digest")
        nodes = levels[-1].select("tree", "at", "size", parent)
        widest = -(-widest // fan_out)


def step_beside(slot: Column) -> Column:
    """The siblings before and after the node in ``slot`` of a run, each end to end, as the first step of a way up."""
    before = F.concat_ws("", F.slice("digests", F.lit(1), slot))
    after = F.concat_ws("", F.slice("digests", slot + 2, F.size("digests")))
    return F.array(F.struct(before.alias("before"), after.alias("after")))


def runs_with_ways(levels: list[DataFrame], tops: DataFrame, fan_out: int) -> DataFrame:
    """The lowest runs, each with its parent's ``way`` to the root; a tree of one leaf gives a run without digests.

    ``tops`` has a row per tree: its root's ``level``, the ``way`` on from there, and columns that every row keeps.
    """
    kept = [c for c in tops.columns if c not in ("level", "way")]
    ways = None
    for level in range(len(levels), 0, -1):
        here = tops.where(F.col("level") == level).select(*kept, F.lit(0).cast("bigint").alias("at"), "way")
        ways = here if ways is None else ways.unionByName(here)
        ways = levels[level - 1].select("tree", "at", "digests").join(ways, ["tree", "at"])
        if level > 1:
            members = ways.select("*", F.posexplode("digests").alias("slot", "digest"))
            ways = members.select(
                *kept,
                (F.col("at") * fan_out + F.col("slot")).alias("at"),
                F.concat(step_beside(F.col("slot")), "way").alias("way"),
            )
    lone = tops.where("level = 0").select(
        *kept, F.lit(0).cast("bigint").alias("at"), "way", F.lit(None).cast("array<string>").alias("digests")
    )
    return lone if ways is None else ways.unionByName(lone)


def row_proofs(
    rows: DataFrame,
    columns: Sequence[str] = COLUMNS,
    *,
    doc_id: str = "doc_id",
    group: str = "lang",
    received: Mapping[str, str] | None = None,
    fan_out: int = 8,
) -> DataFrame:
    """Pin ``columns`` of every row in a Merkle tree and check each row, as received, against its root.

    ``received`` names, for columns that came back from a copy or a transfer, the column with
    the value that arrived; a row whose values changed doesn't lead to the root.

    Returns per row: doc_id, leaf, subroot (its group's root), root, proof_sha256 (of all
    siblings on its way up, end to end), folded_root (what the received row and those siblings
    lead to) and verified (whether that is the root).

    Leaves stand in order of their id, nulls first, then of their digest; rows that are equal
    throughout are leaves of their own. A null group comes first. A lone leaf is its group's root.
    An empty table gives no rows. Other columns, whatever their names, are not read. Texts of any length are hashed whole.
    """
    work = new_work_dir(rows.sparkSession, "merkle")
    arrived = [(received or {}).get(c, c) for c in columns]
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"),
        F.col(f"`{doc_id}`").alias("doc_id"),
        row_digest(columns).alias("digest"),
        row_digest(arrived).alias("arrived"),
        F.xxhash64(F.monotonically_increasing_id()).alias("spread"),  # parts rows that are repeated very often
    )
    leaves = materialize(leaves, f"{work}/leaves")
    leaves = with_places(leaves, ["doc_id", "digest", "spread"], f"{work}/rows")
    levels, subroots = grow(leaves, fan_out, f"{work}/rows")

    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest", F.col("level").alias("group_level"))
    groups = with_places(groups, ["group"], f"{work}/groups")
    top_levels, root = grow(groups, fan_out, f"{work}/groups")
    top = root.select("tree", "level", F.col("digest").alias("root"), F.array().cast(f"array<{STEP}>").alias("way"))

    def joined(nodes: DataFrame, runs: DataFrame) -> DataFrame:
        """Each node with its whole way to the root."""
        run = nodes.withColumn("place", F.col("at")).withColumn("at", F.expr(f"at div {fan_out}"))
        own = F.when(F.col("digests").isNull(), F.col("way")).otherwise(
            F.concat(step_beside((F.col("place") % fan_out).cast("int")), "way")
        )
        return run.join(runs, ["tree", "at"]).withColumn("way", own)

    tops = joined(groups, runs_with_ways(top_levels, top, fan_out)).select(
        F.col("group").alias("tree"), F.col("group_level").alias("level"), F.col("digest").alias("subroot"), "root", "way"
    )
    proven = joined(leaves, runs_with_ways(levels, tops, fan_out))
    siblings = F.concat_ws("", F.transform("way", lambda s: F.concat(s["before"], s["after"])))
    folded = F.aggregate("way", F.col("arrived"), lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))
    return proven.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of all documents, each checked as it is stored."""
    return row_proofs(spark.read.parquet(f"{tables}/documents.parquet"))
