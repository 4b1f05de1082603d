"""Session-level helpers: shared work folder, materialisation of reused sets."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from .errors import ParameterError


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names.

    Read from the session; an unset folder stays unset.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        sc.setCheckpointDir(value)
        return sc._jsc.sc().getCheckpointDir().get()
    return None


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for this run's files.

    Jobs that need somewhere to put side outputs (quarantined rows, staged
    archive members, default outputs of the registered jobs) use it, so that
    every executor sees the same files. Fails when no shared folder is set.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise ParameterError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back: it survives
    lost executors and cuts the lineage."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Keep a set that several writes of one job reuse.

    Memory first, spilling to disk; blocks lost with an executor are rebuilt
    from the (short) lineage of scans and semi-joins they came from.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK_DESER)


CACHED_PARTITIONING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@contextmanager
def coalesced_caches(spark: SparkSession) -> Iterator[None]:
    """Let adaptive execution coalesce the partitions of plans cached in this block.

    The id sets a job caches are small aggregates; without this they keep one
    partition per shuffle partition (hundreds of near-empty blocks, each a
    task whenever the set is read). The previous setting is restored.
    """
    before = spark.conf.get(CACHED_PARTITIONING)
    spark.conf.set(CACHED_PARTITIONING, "true")
    try:
        yield
    finally:
        spark.conf.set(CACHED_PARTITIONING, before)


OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_writers(spark: SparkSession, files: int = 100) -> Iterator[None]:
    """Let each task of this block write up to so many folders at once.

    Otherwise rows are sorted by folder first, which takes as much disk again as
    they do. With more folders a task still sorts what is left. The previous
    setting is restored.
    """
    before = spark.conf.get(OPEN_WRITERS)
    spark.conf.set(OPEN_WRITERS, str(files))
    try:
        yield
    finally:
        spark.conf.set(OPEN_WRITERS, before)


# Largest measured id set a writing job broadcasts (unless the session allows more).
JOB_BROADCAST_BYTES = 128 << 20


def broadcast_limit(spark: SparkSession) -> int:
    """Bytes under which a writing job broadcasts a measured id set; 0 if broadcasting is off.

    The larger of :data:`JOB_BROADCAST_BYTES` and the session's
    ``spark.sql.autoBroadcastJoinThreshold``; a negative session threshold
    (broadcast joins switched off) is respected.
    """
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    units = {"kb": 1 << 10, "mb": 1 << 20, "gb": 1 << 30, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "b": 1}
    factor = 1
    for suffix, size in units.items():
        if raw.endswith(suffix):
            raw, factor = raw[: -len(suffix)], size
            break
    session = int(float(raw) * factor)
    if session < 0:
        return 0
    return max(session, JOB_BROADCAST_BYTES)
