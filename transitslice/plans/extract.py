"""Running a cut as a job: measure shared id sets once, write every table, report.

A cut feed is a set of lazy plans that share their id sets (seed trips, kept
services, kept stop ids ...). Written one table at a time, each write would
recompute them; the job therefore persists each set when the cut defines it
and measures it right away (rows and bytes). Sets under the broadcast limit
are hinted for broadcast, so the big tables they filter are scanned without
any shuffle; larger sets are dealt out by id and hashed, so the tables they filter
are shuffled but never sorted. Of stop_times, the biggest table, few rows are
shuffled even then, see :mod:`transitslice.operators.places`. The broadcast is
always behind a measured size.

Tables are then written concurrently (independent Spark jobs), each with its
row count observed during the write, and the manifest is returned as a small
DataFrame of (table, rows).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feed import Feed
from ..operators.places import MAX_OWNERS, Places, find_places
from ..operators.reports import cut_counts
from ..schema import SCHEMAS, WRITE_ORDER
from ..session import broadcast_limit, coalesced_caches, keep
from ..sources import fs
from ..sources.csv import check_output, write_table_csv
from .cuts import Cut

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "table string, rows bigint"
# Per-row overhead of a broadcast hash table entry, added to the measured bytes of an id set.
ROW_OVERHEAD_BYTES = 48


def joined_by_size(ids: DataFrame, size: int, limit: int) -> DataFrame:
    """An id set with the hint for joining it: broadcast up to ``limit`` bytes, else by shuffle and hashing.

    Ids of a set are distinct, so each task hashes an even share of them; the
    big table on the other side streams past and needs no sort, which would
    write it to disk once more. With broadcasts switched off (limit 0), the
    planner chooses.
    """
    if size <= limit:
        return F.broadcast(ids)
    return ids.hint("shuffle_hash") if limit else ids


class Keeper:
    """The reuse policy of writing jobs: persist each shared id set, measure it, hint it.

    Each set is persisted and measured (rows and bytes, one small aggregate)
    as soon as the cut defines it, before any plan that uses it is built;
    sets that do not depend on each other come as one wave and are measured
    concurrently. A set whose measured size is under :func:`broadcast_limit`
    is returned with a broadcast hint, so the big table it filters is never
    shuffled; a larger set is joined by shuffle, see :func:`joined_by_size`.
    The broadcast is therefore always behind a measured size.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.limit = broadcast_limit(spark)
        self.kept: dict[str, DataFrame] = {}
        self.rows: dict[str, int] = {}
        self.bytes: dict[str, int] = {}
        self.large: list[DataFrame] = []

    def __call__(self, name: str, df: DataFrame) -> DataFrame:
        return self.many({name: df})[name]

    def places(self, tables: list[DataFrame], id_set: DataFrame, kept: DataFrame, keys: tuple[str, ...], owners: int = 1) -> Places | None:
        """Places of the ids by which ``tables`` are filtered; None if ``id_set`` is small enough to be broadcast itself.

        ``kept`` are the same ids with their kind, see :func:`find_places`.
        """
        types = {tuple(t.schema[k].dataType for k in keys) for t in (*tables, kept)}
        if not self.limit or owners > MAX_OWNERS or len(types) > 1 or not any(id_set is df for df in self.large):
            return None
        found = find_places(tables, kept, keys, self.limit, owners)
        table = self.kept[f"places#{len(self.kept)}"] = keep(found.table)
        return Places(table, found.keys, found.size)

    def many(self, named: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Persist and measure independent sets concurrently; hint the small ones."""
        kept = {name: keep(df) for name, df in named.items()}
        for name, df in kept.items():
            self.kept[f"{name}#{len(self.kept)}"] = df
        with ThreadPoolExecutor(max_workers=max(1, len(kept))) as pool:
            measured = dict(pool.map(lambda item: (item[0], self._measure(item[1])), kept.items()))
        out = {}
        for name, df in kept.items():
            rows, size = measured[name]
            self.rows[name], self.bytes[name] = rows, size
            log.info("%s: %d ids, ~%d bytes: %s", name, rows, size, "broadcast" if size <= self.limit else "shuffle join")
            out[name] = joined_by_size(df, size, self.limit)
            if size > self.limit:
                self.large.append(out[name])
        return out

    @staticmethod
    def _measure(df: DataFrame) -> tuple[int, int]:
        width = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
        stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum(sum(width[1:], width[0])).alias("b")).first()
        rows = int(stats["n"])
        return rows, int(stats["b"] or 0) + ROW_OVERHEAD_BYTES * rows

    def materialise(self) -> dict[str, int]:
        """Rows of every kept set (all were measured when defined)."""
        return dict(self.rows)

    def release(self) -> None:
        for df in self.kept.values():
            df.unpersist()
        self.kept.clear()


class Measured:
    """The reuse policy of single-table queries: measure the seed sets, cache nothing.

    The sets named in ``names`` (the few a cut starts from) are measured by one
    small aggregate each and hinted for broadcast under the limit, so the
    returned plan filters the big tables without shuffling them; the set is
    computed again inside that plan (no cache is left behind by a query that
    only returns a DataFrame). Other sets stay lazy.
    """

    def __init__(self, spark: SparkSession, names: tuple[str, ...]) -> None:
        self.limit = broadcast_limit(spark)
        self.names = set(names)

    def __call__(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self.names:
            return df
        rows, size = Keeper._measure(df)
        log.info("%s: %d ids, ~%d bytes", name, rows, size)
        return joined_by_size(df, size, self.limit)


def write_tables(tables: dict[str, DataFrame], output: str, parallel: int = 4,
                 partition_by: tuple[str, ...] = ()) -> dict[str, int]:
    """Write each table to ``<output>/<table>.txt`` concurrently; return rows per table."""
    names = [t for t in WRITE_ORDER if t in tables] + sorted(t for t in tables if t not in WRITE_ORDER)

    def one(name: str) -> tuple[str, int]:
        rows = write_table_csv(tables[name], fs.join(output, f"{name}.txt"), partition_by)["rows"]
        log.info("wrote %s: %d rows", name, rows)
        return name, rows

    # Tables of an earlier feed in this folder that the new one lacks keep only a header.
    spark = next(iter(tables.values())).sparkSession
    for name in fs.list_names(spark, output):
        if name[:-4] in SCHEMAS and name.endswith(".txt") and name[:-4] not in tables:
            write_table_csv(spark.createDataFrame([], SCHEMAS[name[:-4]]), fs.join(output, name))
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(pool.map(one, names))


def manifest(spark: SparkSession, rows: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(rows.items()), MANIFEST_SCHEMA)


def write_feed(spark: SparkSession, feed: Feed, output: str, inputs: tuple[str, ...] = (),
               parallel: int = 4) -> DataFrame:
    """Write every table of ``feed`` as CSV under ``output``; return the manifest."""
    check_output(spark, output, inputs)
    rows = write_tables({r: feed[r] for r in feed.roles()}, output, parallel, feed.scope)
    return manifest(spark, rows)


def run_cut(spark: SparkSession, make_cut: Callable[[Keeper], Cut], output: str,
            inputs: tuple[str, ...] = (), parallel: int = 4,
            count_kinds: list[tuple[str, str]] | None = None) -> DataFrame:
    """Build a cut with persisted shared sets, write it, log its counts, return the manifest.

    Shapes are not written when the cut keeps no shape id; every other table
    the input holds is written, also when empty. The logged counts (and the
    shape check) come from one small aggregate over the cached sets.
    """
    check_output(spark, output, inputs)
    keeper = Keeper(spark)
    with coalesced_caches(spark):
        try:
            cut = make_cut(keeper)
            kinds = list(count_kinds or [])
            if "shapes" in cut.sets:
                kinds.append(("shape ids", "shapes"))
            counts = {r["kind"]: r["ids"] for r in cut_counts(cut.sets, kinds).collect()} if kinds else {}
            for kind, _ in count_kinds or []:
                log.info("%s: %d", kind, counts[kind])
            tables = {r: cut.feed[r] for r in cut.written_roles()}
            if "shapes" in tables and counts.get("shape ids") == 0:
                del tables["shapes"]
            # A collection of feeds is written one sub-folder per feed: <table>.txt/feed_id=<id>/
            rows = write_tables(tables, output, parallel, cut.feed.scope)
        finally:
            keeper.release()
    return manifest(spark, rows)
