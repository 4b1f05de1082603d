"""Feeds stored as one Parquet table per role (``<role>.parquet``).

This is the form a large feed should live in: columnar, splittable, with
statistics that let range filters (boxes, date windows) skip row groups.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..feed import Feed
from ..schema import ROLES
from . import fs


def read_feed_parquet(spark: SparkSession, folder: str, roles: tuple[str, ...] = ROLES) -> Feed:
    """Open the tables of ``roles`` found in ``folder``; absent ones are left out.

    Tables are opened concurrently (each open reads a Parquet footer on the
    driver to learn the schema).
    """
    present = set(fs.list_names(spark, folder))
    wanted = [role for role in roles if f"{role}.parquet" in present]
    with ThreadPoolExecutor(max_workers=min(8, max(1, len(wanted)))) as pool:
        opened = pool.map(lambda role: (role, spark.read.parquet(fs.join(folder, f"{role}.parquet"))), wanted)
        tables: dict[str, DataFrame] = dict(opened)
    return Feed(tables)


def write_feed_parquet(feed: Feed, folder: str, mode: str = "errorifexists") -> None:
    """Stage a feed as Parquet, one table per role.

    stop_times and shapes are clustered by trip and shape id inside each file so
    that later id filters skip row groups; no global sort (and so no range
    shuffle of the largest tables) is done.
    """
    cluster = {"stop_times": "trip_id", "shapes": "shape_id"}
    for role in feed.roles():
        df = feed[role]
        key = cluster.get(role)
        if key and key in df.columns:
            df = df.sortWithinPartitions(key)
        df.write.mode(mode).parquet(fs.join(folder, f"{role}.parquet"))
