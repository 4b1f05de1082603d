"""Helpers that the text operators share: tables, stored intermediates, tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir

# Largest measured side that a text operator broadcasts; larger ones are joined by shuffle.
BROADCAST_ROWS = 200_000


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared folder of the cluster and read it back.

    The stored copy survives lost executors, cuts the lineage and lets later
    steps read only the columns they need.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
