"""Filtering a large table by more ids than can be broadcast, without moving its rows.

Every id falls into one of many numbered places. A place tells what to do with
all its ids if they are alike: all kept, or none. 64 places fit in one number, so
their table is broadcast where the ids themselves are too many. Only rows whose
place holds ids of both kinds are compared with the ids, by a shuffle; the more
ids there are, the more rows these are, but never more than all.

With several owners (named regions), ids are alike if the same owners keep them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes that a row of the broadcast table takes, for 64 places and one kind of ids.
WORD_BYTES = 64
# With more owners there would be too many kinds of ids for one small table.
MAX_OWNERS = 3
WORD, KIND, BITS = "__word", "__kind", "__bits"
MIXED = -1


@dataclass(frozen=True)
class Places:
    """Places of the ids in ``keys``: rows (word, kind, bits), kind a sum of 2**owner or :data:`MIXED`."""

    table: DataFrame
    keys: tuple[str, ...]
    size: int

    def _found(self, df: DataFrame, which: Column) -> DataFrame:
        place = place_of(self.keys, self.size)
        same = (word_of(place) == F.col(WORD)) & (F.col(BITS).bitwiseAND(bit_of(place)) != 0)
        return df.join(F.broadcast(self.table.where(which)), same)

    def keep(self, df: DataFrame, compare: Callable[[DataFrame], DataFrame], owners: list[str] | None = None, owner: str = "") -> DataFrame:
        """Rows of ``df`` whose id is kept; ``compare`` filters those that the places leave open.

        With ``owners`` a row comes once for each that keeps it, named in the first column, ``owner``.
        """
        own = [F.col(f"`{c}`") for c in df.columns]
        sure, named = self._found(df, F.col(KIND) > 0), []
        if owners:
            keeping = F.array(*[F.when(F.col(KIND).bitwiseAND(F.lit(1 << i)) != 0, F.lit(name)) for i, name in enumerate(owners)])
            named = [F.explode(F.array_compact(keeping)).alias(owner)]
        return sure.select(*named, *own).union(compare(self._found(df, F.col(KIND) == MIXED).select(*own)))


def place_of(keys: tuple[str, ...], size: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(size).cast("long"))


def word_of(place: Column) -> Column:
    return F.shiftright(place, 6)


def bit_of(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))


def kind_of(owner: str, owners: list[str]) -> Column:
    """The number that stands for one owner of an id."""
    return reduce(lambda rest, i: rest.when(F.col(owner) == owners[i], F.lit(1 << i)), range(1, len(owners)),
                  F.when(F.col(owner) == owners[0], F.lit(1))).cast("long")


def find_places(tables: list[DataFrame], kept: DataFrame, keys: tuple[str, ...], limit: int, owners: int = 1) -> Places:
    """Places of all ids in ``tables``, those to be filtered, of which ``kept`` (keys, kind) are kept.

    The table of places takes ``limit`` bytes at most.
    """
    size = max(64, limit * 64 // WORD_BYTES >> owners)
    ids = reduce(DataFrame.union, [t.select(*keys, F.lit(0).cast("long").alias(KIND)) for t in tables], kept.select(*keys, KIND))
    kinds = ids.groupBy(*keys).agg(F.bit_or(KIND).alias(KIND))
    places = kinds.groupBy(place_of(keys, size).alias("place")).agg(F.min(KIND).alias("low"), F.max(KIND).alias("high")).where("high > 0")
    kind = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.lit(MIXED)).alias(KIND)
    table = places.groupBy(word_of(F.col("place")).alias(WORD), kind).agg(F.bit_or(bit_of(F.col("place"))).alias(BITS))
    return Places(table, keys, size)
