"""Columns of vectors: which rows can take part in a fit, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for vectors of finite numbers; false for null and empty ones and those with a null inside."""
    numbers = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(numbers & (F.size(vector) > 0), F.lit(False))


def alike(df: DataFrame, vector_col: str) -> tuple[DataFrame, int, int]:
    """The vectors, as column ``v``, that are finite and of the commonest length; that length; their number.

    Of lengths that are equally common the greater one counts. Without any vector both numbers are 0.
    """
    vectors = df.where(finite(F.col(vector_col))).select(F.col(vector_col).alias("v"))
    top = vectors.groupBy(F.size("v").alias("length")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), F.desc("length")).first()
    length, rows = (top["length"], top["rows"]) if top else (0, 0)
    return vectors.where(F.size("v") == length), length, rows


def total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "double") -> np.ndarray:
    """Sum of ``measure(block)``, an array of ``size`` numbers, over blocks of all rows of column ``v``.

    ``kind`` is ``double`` or ``long``; sums of longs are exact. Every task adds
    up its own blocks and Spark adds what the tasks found, number by number, so
    the driver gets ``size`` numbers whatever the count of rows and tasks.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = np.zeros(size, np.int64 if kind == "long" else np.float64)
        for part in batches:
            if len(part):
                own += measure(np.stack(part["v"])).ravel()
        at = np.flatnonzero(own)
        yield pd.DataFrame({"place": at, "value": own[at]})

    found = vectors.select("v").mapInPandas(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    out[found["place"]] = found["value"]
    return out
