"""Intake of zipped feeds as they arrive: complete ones pass, the others are set aside.

Every micro-batch writes its own folders below ``accepted``, ``quarantined``
and ``report``. A batch that runs again after a failure overwrites them, and
the checkpoint knows which files are done, so no archive is lost or repeated.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schema import ROLES
from ..session import keep
from ..sources import fs
from ..sources.archives import FEED_ID, missing_tables

ARRIVING_SCHEMA = "feed_id string, files array<struct<file_name: string, text: string>>"


def count_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records below the header of every member; a quoted field may span lines."""
    csv.field_size_limit(1 << 30)
    for part in batches:
        found = [max(0, sum(1 for r in csv.reader(io.StringIO(t or "", newline="")) if r) - 1) for t in part["text"]]
        yield pd.DataFrame({FEED_ID: part[FEED_ID], "rows": pd.Series(found, dtype="int64")})


def check_feeds(feeds: DataFrame) -> DataFrame:
    """One row per feed: feed_id, accepted, missing (required tables, joined by commas), rows."""
    members = feeds.select(FEED_ID, F.explode("files").alias("f")).select(FEED_ID, "f.file_name", "f.text")
    counted = (
        members.where(F.col("file_name").isin([f"{r}.txt" for r in ROLES])).select(FEED_ID, "text")
        .mapInPandas(count_records, f"{FEED_ID} string, rows long").groupBy(FEED_ID).agg(F.sum("rows").alias("rows"))
    )
    missing = missing_tables(F.col("files"))
    return feeds.select(FEED_ID, (missing == "").alias("accepted"), missing.alias("missing")).join(
        counted, FEED_ID, "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))


def take_in_feeds(arriving: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the intake of a stream of feeds (feed_id, files); it stops when all that is there is in.

    With ``available_now`` off it keeps waiting for more.
    """
    def one_batch(batch: DataFrame, batch_id: int) -> None:
        own, batch = f"batch={batch_id}", keep(batch)  # whole archives: read once, used three times
        complete = missing_tables(F.col("files")) == ""
        batch.where(complete).write.mode("overwrite").parquet(fs.join(output, f"accepted/{own}"))
        batch.where(~complete).write.mode("overwrite").parquet(fs.join(output, f"quarantined/{own}"))
        check_feeds(batch).write.mode("overwrite").parquet(fs.join(output, f"report/{own}"))
        batch.unpersist()

    writer = arriving.writeStream.foreachBatch(one_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
