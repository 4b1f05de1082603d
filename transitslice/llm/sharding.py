"""Shards of about equal bytes, through a fixed number of virtual slots.

A record's slot follows from its id alone and never changes. Which shard holds
a slot is said by a map with one entry per slot. The map is chosen from the
bytes in every slot, stored under a version number, and edited when data or
the number of shards changes: only the slots that must move get another shard,
so most records stay where they are.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources import fs
from .shared import stored, table

SLOTS = 8192
SHARDS = 8


def slot_of(*keys: Column) -> Column:
    """Virtual slot of a record, from the columns that tell records apart; nulls are a value like others."""
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")


def slot_bytes(records: DataFrame) -> np.ndarray:
    """Bytes in every slot of records (virtual_slot, size): at most one row per slot reaches the driver."""
    out = np.zeros(SLOTS, np.int64)
    for row in records.groupBy("virtual_slot").agg(F.sum("size").alias("size")).collect():
        out[row["virtual_slot"]] = row["size"]
    return out


def edited_map(load: np.ndarray, shards: int, before: np.ndarray | None = None) -> np.ndarray:
    """Shard of every slot so that shards hold about equal ``load``.

    Slots stay where the map ``before`` has them unless their shard is gone or
    holds more than its share; then as few bytes leave it as bring it down to
    its share. What has no place goes, largest first, to the emptiest shard.
    """
    place = np.full(len(load), -1) if before is None else np.where(before < shards, before, -1)
    held = np.bincount(place[place >= 0], load[place >= 0], shards).astype(np.int64)
    share = -(-int(load.sum()) // shards)
    by_load = np.argsort(-load, kind="stable")
    for slot in by_load:
        if place[slot] >= 0 and 0 < load[slot] <= held[place[slot]] - share:
            held[place[slot]] -= load[slot]
            place[slot] = -1
    slots = np.bincount(place[place >= 0], minlength=shards)
    free = [(int(held[s]), int(slots[s]), s) for s in range(shards)]
    heapq.heapify(free)
    for slot in by_load[place[by_load] < 0]:
        bytes_, count, shard = free[0]
        place[slot] = shard
        heapq.heapreplace(free, (bytes_ + int(load[slot]), count + 1, shard))
    return place


def save_map(spark: SparkSession, folder: str, place: np.ndarray) -> int:
    """Store a map as the next version in ``folder`` and return its number; earlier versions stay."""
    version = max(map_versions(spark, folder), default=0) + 1
    rows = spark.createDataFrame(list(enumerate(map(int, place))), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(fs.join(folder, f"version={version}"))
    return version


def map_versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the maps in ``folder`` that were written to their end."""
    names = [x for x in fs.list_names(spark, folder) if x.startswith("version=")]
    return sorted(int(x[8:]) for x in names if fs.exists(spark, fs.join(folder, f"{x}/_SUCCESS")))


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The map (virtual_slot, shard) of a version, by default the latest."""
    version = version or max(map_versions(spark, folder))
    return spark.read.schema("virtual_slot int, shard int").parquet(fs.join(folder, f"version={version}"))


def rebalance(records: DataFrame, folder: str, shards: int = SHARDS) -> int:
    """Edit the latest map in ``folder``, or make the first, for records (virtual_slot, size); return its version."""
    spark = records.sparkSession
    before = None
    if map_versions(spark, folder):
        before = np.full(SLOTS, shards)
        for row in load_map(spark, folder).collect():
            before[row["virtual_slot"]] = row["shard"]
    return save_map(spark, folder, edited_map(slot_bytes(records), shards, before))


def placed(records: DataFrame, slot_map: DataFrame, order: str) -> DataFrame:
    """Records with their ``shard`` and their ``slot``, a place in it counted from 0 without gaps.

    Records are numbered within their virtual slot, by ``order``, and the
    virtual slots of a shard follow each other, so no task sees a whole shard.
    """
    counts = slot_map.join(records.groupBy("virtual_slot").agg(F.count("*").alias("records")), "virtual_slot")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", "shard", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("_start"))
    number = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(order)) - 1
    # one row per virtual slot at most
    return (records.withColumn("_number", number).join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", F.col("_start") + F.col("_number")).drop("_start", "_number"))


def write_shards(docs: DataFrame, slot_map: DataFrame, output: str, id_col: str = "doc_id") -> None:
    """Write whole records as ``<output>/shard=<number>/``, each shard by many tasks; a rerun replaces all shards."""
    own = docs.withColumn("virtual_slot", slot_of(F.col(id_col))).drop("shard").join(F.broadcast(slot_map), "virtual_slot")
    own.hint("rebalance", "shard").write.mode("overwrite").partitionBy("shard").parquet(output)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard of every document, and its place there, for eight shards of near equal bytes."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = stored(table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        slot_of(F.col("doc_id")).alias("virtual_slot")), "document-sizes")
    maps = work_dir(spark, "slot-maps")
    version = rebalance(docs, maps)
    return placed(docs, load_map(spark, maps, version), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.lit(version).alias("map_version"))
