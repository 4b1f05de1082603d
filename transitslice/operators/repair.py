"""Marking dangling references: optional ones are emptied, the others condemn their row.

The ids that name no row are looked up first, from single columns. A feed has few
of them even where it has very many ids, so the rows of its large tables are
compared with a small set and need not be moved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..feed import Feed
from .cascade import Reuse, no_reuse, reuse_together
from .semijoin import ids, union_ids

FAILED, EMPTIED = "__failed", "__emptied"


@dataclass(frozen=True)
class Reference:
    """A column that names a row elsewhere; ``parent`` names the set of ids it may hold."""

    column: str
    parent: str
    required: bool = True


# References that a clean feed must resolve.
REFERENCES: dict[str, tuple[Reference, ...]] = {
    "routes": (Reference("agency_id", "agency", False),),
    "stops": (Reference("parent_station", "stops", False),),
    "trips": (Reference("route_id", "routes"), Reference("service_id", "services"), Reference("shape_id", "shapes", False)),
    "stop_times": (Reference("trip_id", "kept trips"), Reference("stop_id", "stops")),
    "frequencies": (Reference("trip_id", "kept trips"),),
    "transfers": (Reference("from_stop_id", "stops"), Reference("to_stop_id", "stops")),
}


def dangling_ids(table: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Distinct values of ``column`` that are not in the id set ``known``."""
    key = known.select(F.col(known.columns[0]).alias("__known"))
    return ids(table, column).join(key, F.col(column) == F.col("__known"), "left_anti")


def mark(table: DataFrame, references: tuple[Reference, ...], dangling: dict[str, DataFrame | None]) -> DataFrame:
    """``table`` with dangling optional references null and two more columns.

    ``dangling`` has the ids of each column that name no row; those of a column
    without an entry all do. :data:`FAILED` lists the required references that name no row,
    :data:`EMPTIED` tells whether an optional one was emptied.
    """
    failed: list[Column] = []
    emptied = F.lit(False)
    columns = table.columns
    for i, ref in enumerate(r for r in references if r.column in columns):
        lost = dangling.get(ref.column)
        found = F.lit(False)
        if lost is not None:
            key, hit = f"__key{i}", f"__hit{i}"
            lost = lost.select(F.col(lost.columns[0]).alias(key), F.lit(True).alias(hit))
            table = table.join(lost, F.col(ref.column) == F.col(key), "left")
            found = F.col(ref.column).isNotNull() & F.col(hit).isNull()
        if ref.required:
            failed.append(F.when(~found, F.lit(ref.column)))
        else:
            table = table.withColumn(f"__lost{i}", F.col(ref.column).isNotNull() & ~found)
            table = table.withColumn(ref.column, F.when(~F.col(f"__lost{i}"), F.col(ref.column)))
            emptied = emptied | F.col(f"__lost{i}")
    reasons = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
    return table.select(*[F.col(f"`{c}`") for c in columns], reasons.alias(FAILED), emptied.alias(EMPTIED))


def repair(feed: Feed, reuse: Reuse = no_reuse) -> dict[str, DataFrame]:
    """Every table of the feed, marked; rows without failed references make up the clean feed."""
    parents = {role: ids(feed.optional(role), column) for role, column in (
        ("agency", "agency_id"), ("stops", "stop_id"), ("routes", "route_id"), ("shapes", "shape_id"))}
    parents["services"] = union_ids(ids(feed.optional("calendar"), "service_id"), ids(feed.optional("calendar_dates"), "service_id"))
    parents = reuse_together(reuse, parents)

    def marked(roles: list[str]) -> dict[str, DataFrame]:
        checked = {(role, ref.column): dangling_ids(feed[role], ref.column, parents[ref.parent])
                   for role in roles for ref in REFERENCES.get(role, ())
                   if ref.column in feed[role].columns and parents.get(ref.parent) is not None}
        found = reuse_together(reuse, {f"{role} without {column}": df for (role, column), df in checked.items()})
        return {role: mark(feed[role], REFERENCES.get(role, ()), {c: found[f"{r} without {c}"] for r, c in checked if r == role})
                for role in roles}

    trips = marked(["trips"])
    parents["kept trips"] = reuse("kept trips", ids(trips["trips"].where(F.size(FAILED) == 0), "trip_id"))
    others = marked([role for role in feed.roles() if role != "trips"])
    return {role: (trips | others)[role] for role in feed.roles()}
