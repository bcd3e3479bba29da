"""Date-partitioned Parquet tables that can be upserted in place.

Layout: ``<path>/<date_col>=<value>/part-*.parquet`` plus ``<path>/_table_schema``,
a one-line JSON copy of the full table schema.  Spark's file index skips
folders starting with ``_``, and the stored schema keeps what a partitioned
read alone would lose: the position of the date column and the columns that
older partitions were written without.

An upsert rewrites only the partitions it changes: the dates of the incoming
rows and the dates of the rows they replace.  The new content of those
partitions is staged under the caller's work folder first (the merge reads the
table it overwrites), then swapped in with dynamic partition overwrite, so
every other partition keeps its files.  A partition whose rows all moved to
another date is cleared with a static-partition ``INSERT OVERWRITE``.

This is a single-writer table: two jobs must not upsert the same path at the
same time, and a failure between two partition swaps can leave some swapped
and some not.  Users who need transactions should pass a table format with
``MERGE`` support instead.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersync.operators.merge import in_horizon, keys_present, merge_upsert, same_keys

SCHEMA_FOLDER = "_table_schema"


class TargetMissingError(FileNotFoundError):
    """The table to upsert into does not exist."""


def _schema_path(path: str) -> str:
    return f"{path.rstrip('/')}/{SCHEMA_FOLDER}"


def write_table_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Store the ordered schema of the table at ``path``."""
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.mode("overwrite").text(
        _schema_path(path)
    )


def read_table_schema(spark: SparkSession, path: str) -> StructType | None:
    """The stored schema of the table at ``path``, or None when it has none."""
    try:
        row = spark.read.text(_schema_path(path)).first()
    except AnalysisException:
        return None
    return None if row is None else StructType.fromJson(json.loads(row[0]))


def _gathered_by_date(df: DataFrame, date_col: str) -> DataFrame:
    """``df`` dealt so that each date is written in few, well-filled files.

    Adaptive execution splits dates with many rows over several tasks. Unlike a
    range partitioning this doesn't compute the rows twice to sample them.
    """
    return df.hint("rebalance", F.col(date_col))


def create_partitioned_table(df: DataFrame, path: str, date_col: str = "dt") -> None:
    """Write ``df`` as a new table partitioned by ``date_col``; fails if ``path`` exists."""
    _gathered_by_date(df, date_col).write.mode("errorifexists").partitionBy(date_col).parquet(path)
    write_table_schema(df.sparkSession, path, df.schema)


def read_partitioned_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by this module, columns in their stored order.

    Raises ``TargetMissingError`` when nothing exists at ``path``.
    """
    schema = read_table_schema(spark, path)
    try:
        if schema is None:
            return spark.read.parquet(path)
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            raise TargetMissingError(f"no table at {path}") from e
        raise


@dataclass(frozen=True)
class UpsertResult:
    """What an in-place upsert changed."""

    rewritten_partitions: tuple[date | None, ...]
    cleared_partitions: tuple[date | None, ...]
    source_rows: int


def _partition_values(files: Sequence[str], date_col: str) -> set[date | None]:
    """Partition dates named by the ``<date_col>=<value>`` folders of ``files`` (no data is read)."""
    marker = f"/{date_col}="
    values: set[date | None] = set()
    for f in files:
        if marker not in f:
            continue
        raw = f.split(marker, 1)[1].split("/", 1)[0]
        values.add(None if raw == "__HIVE_DEFAULT_PARTITION__" else date.fromisoformat(raw))
    return values


def partition_filter(date_col: str, dates: Sequence[date | None]) -> F.Column:
    """True for rows of the given date partitions; None stands for rows without a date."""
    values = [d for d in dates if d is not None]
    cond = F.col(date_col).isin(values) if values else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(date_col).isNull()
    return cond


def _clear_partitions(
    spark: SparkSession, path: str, schema: StructType, date_col: str, dates: Sequence[date | None]
) -> None:
    """Empty partitions whose rows all moved elsewhere, through a session-scoped table over ``path``."""
    name = f"ordersync_clear_{uuid.uuid4().hex}"
    data_fields = [f for f in schema.fields if f.name != date_col]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != date_col)
    ddl += f", `{date_col}` {schema[date_col].dataType.simpleString()}"
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{date_col}`) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in data_fields)
        for d in dates:
            value = "NULL" if d is None else f"DATE'{d.isoformat()}'"
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{date_col}` = {value}) SELECT {empty} FROM range(0)"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def upsert_into_table(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    work_dir: str,
    keys: Sequence[str] = ("id",),
    *,
    date_col: str = "dt",
    cutoff: date | None = None,
    evolve_schema: bool = True,
    broadcast_max_rows: int = 200_000,
    target: DataFrame | None = None,
    null_keys_match: bool = False,
    deleted: DataFrame | None = None,
) -> UpsertResult:
    """Upsert ``source`` into the table at ``path`` in place (see ``merge_upsert``).

    ``source`` should be materialised (it is read several times).  Sources of
    at most ``broadcast_max_rows`` rows are broadcast to the joins, so the
    target is never shuffled; larger ones use shuffled joins.
    ``work_dir`` must be a fresh folder on storage every executor can reach.
    ``target`` may pass the table as already opened with ``read_partitioned_table``, reduced to
    whole date partitions if no other can hold source dates or matching rows.
    ``deleted``, read several times too, holds the keys whose matchable rows are removed.
    """
    stored = read_table_schema(spark, path)
    if target is None:
        target = read_partitioned_table(spark, path)
    keys = tuple(keys)
    source_rows = source.count()
    joined_rows = source_rows + (0 if deleted is None else deleted.count())
    if joined_rows == 0:
        return UpsertResult((), (), 0)

    broadcast_source = joined_rows <= broadcast_max_rows
    merged = merge_upsert(
        target, source, keys, date_col=date_col, cutoff=cutoff, evolve_schema=evolve_schema,
        broadcast_source=broadcast_source, null_keys_match=null_keys_match, deleted=deleted,
    )

    # Partitions that change: where source rows land and where replaced and deleted rows lived.
    changed_keys = source.select(*keys) if deleted is None else source.select(*keys).union(deleted.select(*keys))
    src_keys = changed_keys.select([F.col(k).alias(f"__source_{k}") for k in keys])
    can_match = F.lit(True) if null_keys_match else keys_present(keys)
    replaced_from = (
        target.where(in_horizon(date_col, cutoff) & can_match)
        .join(src_keys, same_keys(keys, "__source_", null_keys_match), "left_semi")
        .select(date_col)
    )
    touched = [r[0] for r in source.select(date_col).union(replaced_from).distinct().collect()]

    staging = f"{work_dir.rstrip('/')}/staged-{uuid.uuid4().hex}"
    changed = merged.where(partition_filter(date_col, touched))
    _gathered_by_date(changed, date_col).write.partitionBy(date_col).parquet(staging)
    staged = spark.read.schema(merged.schema).parquet(staging).select(*merged.columns)
    written = _partition_values(staged.inputFiles(), date_col)

    if stored is None or stored.fieldNames() != merged.columns:
        write_table_schema(spark, path, merged.schema)
    emptied = [d for d in touched if d not in written]
    _swap_partitions(staged if written else None, spark, path, merged.schema, date_col, emptied)
    return UpsertResult(tuple(sorted(written, key=str)), tuple(emptied), source_rows)


def _swap_partitions(
    staged: DataFrame | None, spark: SparkSession, path: str, schema: StructType, date_col: str,
    emptied: Sequence[date | None],
) -> None:
    """Put staged partitions in place of those of the same dates, and clear the ``emptied`` ones."""
    if staged is not None:
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(date_col)
            .parquet(path)
        )
    if emptied:
        _clear_partitions(spark, path, schema, date_col, emptied)


def replace_table_rows(spark: SparkSession, path: str, rows: DataFrame, work_dir: str, date_col: str = "dt") -> UpsertResult:
    """Make ``rows`` the whole content of the table at ``path``, in place.

    ``rows`` has the table's columns and may read the table itself. It is staged first, and only
    partitions whose rows differ from the staged ones are written; those that end up without rows
    are cleared. Replacing a table by its own content writes nothing.
    """
    current = read_partitioned_table(spark, path)
    staging = f"{work_dir.rstrip('/')}/staged-{uuid.uuid4().hex}"
    _gathered_by_date(rows.select(*current.columns), date_col).write.partitionBy(date_col).parquet(staging)
    staged = spark.read.schema(current.schema).parquet(staging).select(*current.columns)

    # Sums of row hashes tell apart partitions with different rows, in one short row per date.
    def contents(table: DataFrame, name: str) -> DataFrame:
        columns = [F.col(f"`{c}`") for c in table.columns]
        sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2)]
        return table.groupBy(F.col(date_col).alias("date")).agg(F.struct(F.count("*").alias("rows"), *sums).alias(name))

    old, new = contents(current, "old"), contents(staged, "new").withColumnRenamed("date", "new_date")
    both = old.join(new, F.col("date").eqNullSafe(F.col("new_date")), "full")
    changed = both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.when(F.col("new").isNull(), F.col("date")).otherwise(F.col("new_date")), F.col("new").isNotNull(), F.col("new.rows")
    ).collect()  # a row per date
    written = [r[0] for r in changed if r[1]]
    emptied = [r[0] for r in changed if not r[1]]
    fresh = staged.where(partition_filter(date_col, written)) if written else None
    _swap_partitions(fresh, spark, path, current.schema, date_col, emptied)
    return UpsertResult(tuple(sorted(written, key=str)), tuple(emptied), sum(r[2] for r in changed if r[1]))
