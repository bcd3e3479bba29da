"""Row-level operators: the creation-time window, latest version per key, and column passes.

All of them are plain DataFrame transformations, so they compose with
``DataFrame.transform`` and can be called from a ``foreachBatch`` callback.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersync.functions.times import ntz_literal, window_bounds

_RANK_COL = "__latest_rank"


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def time_window_filter(df: DataFrame, time_col: str, lo: datetime, hi: datetime) -> DataFrame:
    """Rows with ``lo <= time_col < hi``; NULL times are dropped.

    Bounds are NTZ literals, so Catalyst pushes both comparisons into the
    Parquet scan (``PushedFilters``) or into a JDBC query.
    """
    c = F.col(time_col)
    return df.where((c >= ntz_literal(lo)) & (c < ntz_literal(hi)))


def lookback_window_filter(
    df: DataFrame,
    time_col: str,
    as_of: datetime | str,
    zone: str = "UTC",
    minutes: int = 60,
) -> DataFrame:
    """Rows created in the ``minutes`` before ``as_of``, on the wall clock of ``zone``.

    The window is half-open and its bounds are whole seconds.  Every matching
    row is kept, exact repeats and all versions of a key included.
    """
    lo, hi = window_bounds(as_of, minutes, zone)
    return time_window_filter(df, time_col, lo, hi)


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_col: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for every key.

    NULL versions rank below every value, and all rows with a NULL key form a
    single group.  ``tiebreak`` columns (compared the same way, greatest first)
    make the choice among equal versions deterministic.  The result has the
    input's columns and no helper column.

    Spark plans the ``row_number() == 1`` filter as a ``WindowGroupLimit`` on
    both sides of the shuffle, so each map task keeps only its best row per
    key before anything moves; a key with many versions does not pile up in
    one task.
    """
    if _RANK_COL in df.columns:
        raise ValueError(f"column name {_RANK_COL!r} is reserved")
    order: list[Column] = [F.col(order_col).desc_nulls_last()]
    order += [F.col(c).desc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*[F.col(k) for k in _cols(keys)]).orderBy(*order)
    return df.withColumn(_RANK_COL, F.row_number().over(w)).where(F.col(_RANK_COL) == 1).drop(_RANK_COL)


def full_row_tiebreak(df: DataFrame, keys: str | Sequence[str], order_col: str) -> list[str]:
    """All columns other than the keys and the version, in table order: a total tie-break."""
    skip = set(_cols(keys)) | {order_col}
    return [c for c in df.columns if c not in skip]


def dedup_by_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key (NULL is one key)."""
    return df.dropDuplicates(_cols(keys))


def passthrough_with_aliases(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Keep every column and append copies named ``{new: existing}``."""
    return df.withColumns({new: F.col(old) for new, old in aliases.items()})


def payload_null_out(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Set raw payload columns to a NULL of their own type, keeping name and position."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.lit(None).cast(types[c]) for c in _cols(cols)})
