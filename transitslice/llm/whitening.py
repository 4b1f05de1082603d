"""Whitening of vectors by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix. A pass over them gives its
Gram matrix, whose Cholesky factor R makes the columns orthogonal by a
triangular solve per row. A small shift lets the first factor exist even where
dimensions depend on each other; further passes over the solved rows remove
what the shift and rounding left. The product of all factors is the R of the
whole matrix. Its singular vectors are the principal components, without the
loss of digits that a decomposition of the covariance itself would bring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import table
from .vectors import alike, finite, total

COMPONENTS = 32
PASSES = 3
# Directions whose spread is below this part of the largest one count as constant.
LEAST_SPREAD = 1e-10


@dataclass(frozen=True)
class Centre:
    """Number and sums of the fitted vectors; sums of whole numbers are exact."""

    rows: int
    sums: np.ndarray

    def shift(self, block: np.ndarray) -> np.ndarray:
        """Distance from the mean: whole parts are subtracted first, so large offsets cost no digits."""
        near = np.rint(self.sums / max(self.rows, 1)).astype(self.sums.dtype)
        return (block - near).astype(np.float64) - (self.sums - self.rows * near) / max(self.rows, 1)


@dataclass(frozen=True)
class Whitening:
    """Unit components as columns, by falling variance, and what was found about the fitted vectors."""

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def whitened(self, block: np.ndarray) -> np.ndarray:
        return self.centre.shift(block) @ self.components / np.sqrt(self.variances)


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows @ inverse(factor)`` for an upper triangular factor, column by column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def cholesky(gram: np.ndarray, rows: int, shifted: bool) -> np.ndarray:
    """Upper triangular R with R'R = gram, or gram plus a shift above the rounding errors of its ``rows`` terms.

    The shift is also used where the matrix has no factor without it.
    """
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    size = len(gram)
    shift = 11 * (min(rows, 10_000) * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
    return np.linalg.cholesky(gram + max(shift, np.finfo(float).tiny) * np.eye(size)).T


def fit_whitening(df: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS, passes: int = PASSES) -> Whitening:
    """Principal components of all finite vectors of the commonest length.

    Reads the vectors once for their sums, once per pass, and once to measure
    ``identity_error``, the largest entry of the whitened vectors' covariance
    minus the identity. Constant directions give no component, so there may be
    fewer than asked for, and none for an empty table or equal vectors.
    """
    vectors, size, rows = alike(df, vector_col)
    kind = "long" if df.select(vector_col).schema[0].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint") else "double"
    centre = Centre(rows, total(vectors, lambda x: x.sum(0), size, kind) if rows else np.zeros(0))
    factors: tuple[np.ndarray, ...] = ()

    def gram(block: np.ndarray, factors: tuple[np.ndarray, ...]) -> np.ndarray:
        block = centre.shift(block)
        for factor in factors:
            block = solve_rows(block, factor)
        return block.T @ block

    for _ in range(passes if rows else 0):
        found = total(vectors, lambda x, factors=factors: gram(x, factors), size * size).reshape(size, size)
        if not found.any():  # all vectors are equal
            break
        factors += (cholesky(found, rows, shifted=not factors),)
    if len(factors) < passes:
        return Whitening(centre, np.zeros((size, 0)), np.zeros(0), 0.0)
    whole = np.eye(size)
    for factor in factors:
        whole = factor @ whole
    _, spread, axes = np.linalg.svd(whole)
    kept = int((spread[:components] > LEAST_SPREAD * spread[0]).sum())
    model = Whitening(centre, axes[:kept].T, spread[:kept] ** 2 / rows, float((spread ** 2).sum() / rows))
    covariance = total(vectors, lambda x: (w := model.whitened(x)).T @ w, kept * kept).reshape(kept, kept) / rows
    return Whitening(centre, model.components, model.variances, model.total_variance, float(np.abs(covariance - np.eye(kept)).max()))


def whitened_column(model: Whitening, vector: Column) -> Column:
    """Whitened form of a vector; null for vectors that are not finite or not of the fitted length."""
    @F.pandas_udf("array<double>")
    def whiten(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        good = vectors.notna().to_numpy()
        if good.any():
            out[good] = pd.Series(list(model.whitened(np.stack(vectors[good]))), dtype=object, index=out.index[good])
        return out

    return whiten(F.when(finite(vector) & (F.size(vector) == len(model.centre.sums)), vector))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The leading 32 whitened components of every embedding, in steps of 1/64 around a large offset."""
    vectors = table(spark, sf_dir, "embeddings").where(finite(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("x"))
    model = fit_whitening(vectors, "x")
    rows = F.lit(model.centre.rows).cast("long")
    sums = F.array(*[F.lit(int(s)).cast("long") for s in model.centre.sums]).cast("array<long>")
    squares = F.zip_with("x", sums, lambda x, s: (x * rows - s) * (x * rows - s))
    explained = F.array(*[F.lit(float(e / model.total_variance)) for e in model.variances]).cast("array<double>")
    return (
        vectors.select("vec_id", F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"),
                       F.posexplode(whitened_column(model, F.col("x"))).alias("at", "whitened"))
        .select("vec_id", (F.col("at") + 1).alias("component"), rows.alias("n"), "deviation", "whitened",
                F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
    )
