"""Aligning group tables on time, ordering and de-duplicating series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_shadowed(left_columns: Sequence[str], right: DataFrame,
                  on: Sequence[str]) -> DataFrame:
    """Drop from ``right`` every non-key column that ``left`` already has.

    When two aligned tables share a column, the left table's copy wins and the
    right copy is dropped, not coalesced: on rows with no left match the
    column stays null.
    """
    shared = [c for c in right.columns if c in set(left_columns) and c not in set(on)]
    return right.drop(*shared)


def full_align(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full outer join on ``on`` where null keys match each other.

    Keys come from whichever side has them; repeated keys multiply; the right
    side's copies of shared columns are dropped first (left wins).
    """
    right = drop_shadowed(left.columns, right, on)
    lt, rt = left.alias("__l"), right.alias("__r")
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"__l.{k}").eqNullSafe(F.col(f"__r.{k}")) for k in on])
    joined = lt.join(rt, cond, "full")
    keys = [F.coalesce(F.col(f"__l.{k}"), F.col(f"__r.{k}")).alias(k) for k in on]
    rest_l = [F.col(f"__l.{c}") for c in left.columns if c not in set(on)]
    rest_r = [F.col(f"__r.{c}") for c in right.columns if c not in set(on)]
    return joined.select(*keys, *rest_l, *rest_r)


def align_groups(tables: Sequence[DataFrame], keys: Sequence[str] = ("request_id",),
                 time_col: str = "time", columns: Sequence[str] | None = None) -> DataFrame:
    """Full-outer-align group tables on (keys, time), left to right.

    A full outer equi-join with null-safe keys is associative, so the tables
    are joined smallest-last-shuffled: the later tables are joined first and
    the first (widest) table last, which keeps the intermediate result that
    must be re-shuffled narrow.  Column order is the keys and time, then
    the other columns in ``tables`` order, or ``columns`` when given.
    """
    on = [*keys, time_col]
    if len(tables) == 1:
        out = tables[0]
    else:
        # Shadowing is decided left to right, before re-associating.
        seen = list(tables[0].columns)
        trimmed = [tables[0]]
        for t in tables[1:]:
            t = drop_shadowed(seen, t, on)
            seen += [c for c in t.columns if c not in seen]
            trimmed.append(t)
        tail = reduce(lambda a, b: full_align(a, b, on), trimmed[1:])
        out = full_align(trimmed[0], tail, on)
        if columns is None:
            columns = [*on, *[c for c in seen if c not in on]]
    if columns is not None:
        out = out.select(*columns)
    return out


def sort_by_time(df: DataFrame, keys: Sequence[str] = ("request_id",),
                 time_col: str = "time") -> DataFrame:
    """Total order by keys, then time ascending with null times last."""
    return df.orderBy(*[F.col(k).asc() for k in keys], F.col(time_col).asc_nulls_last())


def sorted_within_series(df: DataFrame, keys: Sequence[str] = ("request_id",),
                         time_col: str = "time") -> DataFrame:
    """Range-partition by (keys, time) and sort each partition, for writing.

    Files come out in series and time order without a single global sort
    task, and a very long series is split over several partitions at time
    boundaries instead of landing in one task.
    """
    order = [*[F.col(k).asc() for k in keys], F.col(time_col).asc_nulls_last()]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Exactly repeated rows once; nulls equal nulls and NaN equals NaN."""
    return df.dropDuplicates()
