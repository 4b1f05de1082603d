"""Open a feed from whatever form it is stored in."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..errors import ParameterError
from ..feed import Feed
from ..schema import ROLES
from ..session import work_dir
from . import fs
from .archives import FEED_ID, read_staged_feeds, stage_archives, stage_collection
from .csv import read_feed_csv
from .parquet import read_feed_parquet


def open_feed(spark: SparkSession, path: str, staging: str | None = None,
              multi_line: bool | dict[str, bool] = True) -> Feed:
    """A folder of ``<role>.parquet`` tables, a folder of ``<role>.txt`` CSV files,
    or zipped feeds (a ``.zip`` path or glob, or a folder of them).

    CSV values stay the text they are. ``multi_line`` (for all tables or by
    role) allows line breaks inside quoted fields; turned off for a large file
    that has none, the file is read by many tasks. Archives are unpacked once
    to ``staging`` (by default a fresh folder below the shared checkpoint
    folder) and come back as a collection scoped by ``feed_id``; so does a folder
    to which a job wrote one feed each.
    """
    if "*" not in path and not fs.exists(spark, path):
        raise ParameterError(f"not found: {path!r}")
    if path.rstrip("/").lower().endswith(".zip") or "*" in path:
        return read_staged_feeds(spark, stage_archives(spark, path, staging or work_dir(spark, "staged-feeds")))
    names = set(fs.list_names(spark, path))
    if any(f"{r}.parquet" in names for r in ROLES):
        return read_feed_parquet(spark, path)
    if any(n in names for r in ROLES for n in (f"{r}.txt", f"file={r}.txt")):
        return read_feed_csv(spark, path, multi_line, typed=False)
    if any(n.lower().endswith(".zip") for n in names):
        return read_staged_feeds(spark, stage_archives(spark, path, staging or work_dir(spark, "staged-feeds")))
    if any(n.startswith(f"{FEED_ID}=") for n in names):
        return read_staged_feeds(spark, stage_collection(spark, path, staging or work_dir(spark, "staged-feeds")))
    return Feed({})
