"""Membership filters: keep whole rows whose key is in a set of ids.

Every cut is a chain of these. They are left-semi equi-joins, so

* rows of the left table come out unchanged, columns in their own order,
  repeated rows stay repeated and no row is ever multiplied;
* null keys never match;
* the planner chooses the strategy: a broadcast hash join when the id set is
  known to be small (statically or, with adaptive execution, at run time),
  else a sort-merge join whose skewed partitions adaptive execution splits.

Id sets are DataFrames whose last column is the id; they stay on the
executors and nothing is collected to the driver. A feed collection (many
feeds in one set of tables) names its scope columns, e.g. ``feed_id``: then
every id set also carries them and membership is by (scope, id), so feeds
never mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "__member_key"


def ids(df: DataFrame | None, column: str, alias: str | None = None,
        scope: tuple[str, ...] = ()) -> DataFrame | None:
    """Distinct non-null values of ``column`` (within ``scope``) as an id set.

    ``None`` when the table is absent or lacks the column, so callers can tell
    "no such ids" from "an empty set".
    """
    if df is None or column not in df.columns:
        return None
    name = alias or column
    return df.select(*scope, F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()


def no_ids(df: DataFrame, column: str, scope: tuple[str, ...] = ()) -> DataFrame:
    """An empty id set in the form that :func:`ids` gives."""
    return df.select(*scope, F.lit(None).cast("string").alias(column)).where(F.lit(False))


def union_ids(*sets: DataFrame | None) -> DataFrame | None:
    """Distinct union of id sets of the same shape (column names of the first)."""
    present = [s for s in sets if s is not None]
    if not present:
        return None
    names = present[0].columns
    out = present[0]
    for s in present[1:]:
        out = out.union(s.toDF(*names))
    return out.distinct()


def keep_in(df: DataFrame, column: str, id_set: DataFrame | None, scope: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``df`` whose ``column`` (within ``scope``) is in ``id_set``.

    The id is the last column of ``id_set``, scope columns precede it. An
    absent id set keeps nothing; an absent key column keeps nothing.
    """
    if id_set is None or column not in df.columns:
        return df.where(F.lit(False))
    scoped = [F.col(c).alias(f"__scope{i}") for i, c in enumerate(id_set.columns[:-1])]
    key = id_set.select(*scoped, F.col(id_set.columns[-1]).alias(_KEY))
    condition = df[column] == key[_KEY]
    for i, c in enumerate(scope):
        condition = condition & (df[c] == key[f"__scope{i}"])
    return df.join(key, condition, "left_semi")


def keep_both_in(df: DataFrame, first: str, second: str, id_set: DataFrame | None,
                 scope: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``df`` whose ``first`` and ``second`` columns are both in ``id_set``."""
    return keep_in(keep_in(df, first, id_set, scope), second, id_set, scope)
