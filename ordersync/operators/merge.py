"""Upsert by key with a recent-date match horizon and additive schema evolution.

The result equals ``MERGE INTO target t USING source s ON s.key = t.key AND
t.dt >= cutoff WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *``:

1. target rows outside the horizon (``dt`` NULL or before the cutoff) stay;
2. in-horizon target rows whose key is in no source row stay;
3. every in-horizon target row whose key equals a source key is replaced by
   that source row (duplicate target rows each give one), keeping its
   target-only columns;
4. every other source row is inserted, with target-only columns NULL.

NULL keys never match.  Versions are not compared: a source row always
overwrites, and a NULL in the source overwrites a value.  The source must hold
at most one row per non-NULL key (``latest_per_key`` guarantees it).

Rows with a NULL key and rows outside the horizon never reach a join, so a
flood of NULL keys or an old, huge target cannot skew or widen it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersync.functions.times import utc_run_date

_S = "__src_"
_HIT = "__src_present"


def horizon_cutoff(as_of: datetime | str, horizon_days: int | None) -> date | None:
    """First ``dt`` that may match: the UTC date of ``as_of`` minus ``horizon_days``."""
    if horizon_days is None:
        return None
    return utc_run_date(as_of) - timedelta(days=horizon_days)


@dataclass(frozen=True)
class MergeLayout:
    """Column bookkeeping shared by the merge and its change analysis."""

    keys: tuple[str, ...]
    out_cols: tuple[str, ...]
    shared: frozenset[str]
    target_only: frozenset[str]
    source_only: frozenset[str]
    schema: StructType

    @classmethod
    def of(cls, target: DataFrame, source: DataFrame, keys: Sequence[str], evolve_schema: bool) -> MergeLayout:
        t_fields = {f.name: f for f in target.schema.fields}
        s_names = source.columns
        missing = [k for k in keys if k not in t_fields or k not in s_names]
        if missing:
            raise ValueError(f"merge keys {missing} must exist in both target and source")
        extra = [n for n in s_names if n not in t_fields] if evolve_schema else []
        out = StructType(list(target.schema.fields) + [source.schema[n] for n in extra])
        return cls(
            keys=tuple(keys),
            out_cols=tuple(out.fieldNames()),
            shared=frozenset(n for n in s_names if n in t_fields),
            target_only=frozenset(n for n in t_fields if n not in s_names),
            source_only=frozenset(extra),
            schema=out,
        )

    def aligned_source(self, source: DataFrame) -> DataFrame:
        """Source columns cast to the output types; columns the output drops are left out."""
        types = {f.name: f.dataType for f in self.schema.fields}
        keep = [n for n in source.columns if n in self.shared or n in self.source_only]
        return source.select([F.col(n).cast(types[n]).alias(n) for n in keep])

    def target_as_output(self, target: DataFrame) -> DataFrame:
        types = {f.name: f.dataType for f in self.schema.fields}
        return target.select(
            [F.col(n) if n in target.columns else F.lit(None).cast(types[n]).alias(n) for n in self.out_cols]
        )

    def source_as_output(self, source: DataFrame) -> DataFrame:
        types = {f.name: f.dataType for f in self.schema.fields}
        return source.select(
            [F.col(n) if n in source.columns else F.lit(None).cast(types[n]).alias(n) for n in self.out_cols]
        )


def in_horizon(date_col: str, cutoff: date | None) -> Column:
    """True for rows that may match: ``date_col >= cutoff`` (NULL never), everything without a cutoff."""
    if cutoff is None:
        return F.lit(True)
    return F.coalesce(F.col(date_col) >= F.lit(cutoff), F.lit(False))


def keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def same_keys(keys: Sequence[str], prefix: str, nulls_match: bool) -> Column:
    """The join condition that ``keys`` equal the columns named with ``prefix`` before them."""
    cond = F.lit(True)
    for k in keys:
        other = F.col(prefix + k)
        cond = cond & (F.col(k).eqNullSafe(other) if nulls_match else F.col(k) == other)
    return cond


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("id",),
    *,
    date_col: str = "dt",
    cutoff: date | None = None,
    evolve_schema: bool = True,
    broadcast_source: bool = False,
    null_keys_match: bool = False,
    deleted: DataFrame | None = None,
) -> DataFrame:
    """The target after upserting ``source`` (see the module docstring).

    ``cutoff=None`` lets every target row match.  With ``evolve_schema`` the
    source-only columns are appended to the target's columns (NULL on target
    rows); without it they are dropped.

    NULL keys match nothing, so such source rows are always inserted. With
    ``null_keys_match`` they match each other like any other key.

    ``deleted`` holds the keys, none of them in ``source``, whose matchable target rows go.

    ``broadcast_source`` picks the plan for a source known to be small: the
    matchable target is streamed against the broadcast source and is never
    shuffled.  Otherwise both sides are hash-partitioned on the key; the joins
    keep the target on their left, where adaptive execution splits a skewed
    partition.  Callers decide from a measured size.
    """
    keys = tuple(keys)
    layout = MergeLayout.of(target, source, keys, evolve_schema)
    src = layout.aligned_source(source)
    can_match = F.lit(True) if null_keys_match else keys_present(keys)
    matchable = in_horizon(date_col, cutoff) & can_match

    untouched = layout.target_as_output(target.where(~matchable))
    inserted_null_keys = layout.source_as_output(src.where(~can_match))
    t_live = target.where(matchable)
    s_live = src.where(can_match)

    s_renamed = s_live.select([F.col(n).alias(_S + n) for n in s_live.columns] + [F.lit(True).alias(_HIT)])
    on = same_keys(keys, _S, null_keys_match)

    def project(joined: DataFrame) -> DataFrame:
        hit = F.col(_HIT).isNotNull()
        cols = []
        for n in layout.out_cols:
            if n in keys:
                cols.append(F.when(hit, F.col(_S + n)).otherwise(F.col(n)).alias(n))
            elif n in layout.shared:
                cols.append(F.when(hit, F.col(_S + n)).otherwise(F.col(n)).alias(n))
            elif n in layout.source_only:
                cols.append(F.col(_S + n).alias(n))
            else:
                cols.append(F.col(n))
        return joined.select(cols)

    # Each target row meets its source row in a left outer join (kept when none
    # matches); source rows whose key matched no target row are the inserts.
    # With a small source both joins broadcast it and the target streams past
    # once, unshuffled.  Otherwise both are shuffled joins whose target side
    # AQE can split when one key holds a large share of the target's rows.
    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if broadcast_source else df

    kept = t_live
    if deleted is not None:
        gone = deleted.select([F.col(k).alias(_S + k) for k in keys])
        kept = t_live.join(maybe_broadcast(gone), on, "left_anti")
    updated_or_kept = project(kept.join(maybe_broadcast(s_renamed), on, "left"))
    matched_keys = (
        t_live.select(*keys)
        .join(maybe_broadcast(s_renamed.select([_S + k for k in keys])), on, "left_semi")
        .select([F.col(k).alias(_S + k) for k in keys])
        .distinct()
    )
    inserted = s_live.join(matched_keys, on, "left_anti")
    parts = [untouched, updated_or_kept, layout.source_as_output(inserted), inserted_null_keys]

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def inserted_as(merged: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` shaped as inserts into ``merged``: its columns and types, missing ones NULL."""
    return rows.select(
        [
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in merged.schema.fields
        ]
    )


def merge_change_feed(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("id",),
    *,
    version_col: str,
    date_col: str = "dt",
    cutoff: date | None = None,
) -> DataFrame:
    """What ``merge_upsert`` does to each source row, without doing it.

    One row per source row: its keys, ``action`` (``'update'`` when it
    replaces at least one matchable target row, ``'insert_beside'`` when its
    key exists in the target only outside the horizon, else ``'insert'``),
    ``replaced_rows``, the source version as ``version_col`` and
    ``previous_<version_col>``, the greatest version among the replaced rows.

    The target is reduced to the source's keys and then to one row per key before
    the join, so the join is one-to-one whatever the duplicates in the target.
    """
    keys = tuple(keys)
    live = in_horizon(date_col, cutoff)
    per_key = (
        target.where(keys_present(keys))
        .join(source.select(*keys), list(keys), "left_semi")
        .groupBy(*keys)
        .agg(
            F.count_if(live).alias("__live_rows"),
            F.max(F.when(live, F.col(version_col))).alias("__live_version"),
            F.count(F.lit(1)).alias("__any_rows"),
        )
    )
    joined = source.select(*keys, version_col).join(per_key, list(keys), "left")
    live_rows = F.coalesce(F.col("__live_rows"), F.lit(0))
    action = (
        F.when(live_rows > 0, F.lit("update"))
        .when(F.coalesce(F.col("__any_rows"), F.lit(0)) > 0, F.lit("insert_beside"))
        .otherwise(F.lit("insert"))
    )
    return joined.select(
        *keys,
        action.alias("action"),
        live_rows.cast("bigint").alias("replaced_rows"),
        F.col(version_col),
        F.when(live_rows > 0, F.col("__live_version")).alias(f"previous_{version_col}"),
    )


def merge_change_counts(target: DataFrame, feed: DataFrame) -> DataFrame:
    """One row: ``target_before``, ``updated``, ``inserted_new``, ``inserted_beside``, ``target_after``.

    Both inputs are reduced with one global aggregate over their union, so
    no cross join is needed to put the two counts side by side.
    """
    zero = F.lit(0).cast("bigint")
    t = target.select(
        F.lit(1).cast("bigint").alias("tb"), zero.alias("up"), zero.alias("new"), zero.alias("beside")
    )
    f = feed.select(
        zero.alias("tb"),
        F.col("replaced_rows").cast("bigint").alias("up"),
        (F.col("action") == "insert").cast("bigint").alias("new"),
        (F.col("action") == "insert_beside").cast("bigint").alias("beside"),
    )
    sums = t.unionByName(f).agg(
        F.coalesce(F.sum("tb"), zero).alias("target_before"),
        F.coalesce(F.sum("up"), zero).alias("updated"),
        F.coalesce(F.sum("new"), zero).alias("inserted_new"),
        F.coalesce(F.sum("beside"), zero).alias("inserted_beside"),
    )
    return sums.withColumn(
        "target_after", F.col("target_before") + F.col("inserted_new") + F.col("inserted_beside")
    )
