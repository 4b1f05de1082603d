"""Short codes for vectors of whole numbers: every part of a vector is named by its nearest codebook entry.

Distances are exact. They need dot products of whole numbers, which fast matrix
products only give for floats. So numbers are split into limbs small enough for
a sum of their products to stay below 2**53, where floats are still exact; the
products of the limbs are put together again as 64-bit integers. Equal data
therefore gives equal codes and codebooks on any cluster.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import BROADCAST_ROWS, stored, table
from .vectors import alike, finite, total

PARTS = 16
ENTRIES = 64
ROUNDS = 2


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Floats l0, l1, ... of at most ``2**(bits - 1)`` in size with x = l0 + l1 * 2**bits + ..."""
    half, out = 1 << (bits - 1), []
    while not out or x.any():
        low = ((x + half) & ((1 << bits) - 1)) - half
        out.append(low.astype(np.float64))
        x = (x - low) >> bits
    return out


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of whole numbers, exact wherever the result fits in 64 bits."""
    bits = (55 - max(a.shape[1] - 1, 0).bit_length()) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    right = limbs(b, bits)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(right):
            if bits * (i + j) < 64:
                out += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return out


def nearest_entries(block: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for every part of every row, the first of equals, and the squared distances.

    ``codebooks`` has the axes part, entry, position within the part.
    """
    parts, _, width = codebooks.shape
    largest = max(int(abs(x).max()) for x in (block, codebooks)) if len(block) else 0
    if 4 * largest ** 2 * width * parts >= 1 << 63:
        raise ValueError(f"components up to {largest} are too large for exact distances")
    codes, errors = np.empty((len(block), parts), np.int64), np.empty((len(block), parts), np.int64)
    for part, book in enumerate(codebooks):
        own = block[:, part * width:(part + 1) * width]
        away = (book ** 2).sum(1) - 2 * exact_products(own, book)
        codes[:, part] = away.argmin(1)
        errors[:, part] = away[np.arange(len(own)), codes[:, part]] + (own ** 2).sum(1)
    return codes, errors


def train_codebooks(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) from all vectors of whole numbers, by rounds of assigning and averaging.

    They start as the vectors with the smallest ids; fewer vectors give fewer
    entries. Means are rounded down, and entries that no part is nearest to
    stay as they are. Null vectors, those with nulls and those not of the
    commonest length take no part; without any vector the codebooks are empty.
    """
    vectors, size, rows = alike(df, vector_col)
    if not rows:
        return np.zeros((parts, 0, 0), np.int64)
    if size % parts:
        raise ValueError(f"vectors of length {size} cannot be cut into {parts} equal parts")
    first = df.where(finite(F.col(vector_col)) & (F.size(vector_col) == size)).orderBy(F.asc_nulls_last(id_col), vector_col).limit(entries)
    start = np.array([r[0] for r in first.select(vector_col).collect()], np.int64).reshape(-1, parts, size // parts)
    codebooks = start.transpose(1, 0, 2)
    for _ in range(rounds):
        def add(block: np.ndarray, codebooks: np.ndarray = codebooks) -> np.ndarray:
            codes, _ = nearest_entries(block, codebooks)
            out = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
            for part in range(parts):
                own = block[:, part * codebooks.shape[2]:(part + 1) * codebooks.shape[2]]
                np.add.at(out[part], codes[:, part], np.column_stack([own, np.ones(len(own), np.int64)]))
            return out

        shape = (*codebooks.shape[:2], codebooks.shape[2] + 1)
        found = total(vectors, add, int(np.prod(shape)), "long").reshape(shape)
        count = found[..., -1:]
        codebooks = np.where(count > 0, found[..., :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def code_column(codebooks: np.ndarray, vector: Column) -> Column:
    """Struct of ``code``, one byte per part, and ``error``, the squared distance to what the code stands for.

    Null for vectors that are null, hold a null or have another length.
    """
    length = codebooks.shape[0] * codebooks.shape[2]

    @F.pandas_udf("code binary, error long")
    def encode(vectors: pd.Series) -> pd.DataFrame:
        good = vectors.notna().to_numpy()
        out = pd.DataFrame({"code": pd.Series([None] * len(vectors), dtype=object), "error": pd.Series([None] * len(vectors), dtype="Int64")})
        if good.any():
            codes, errors = nearest_entries(np.stack(vectors[good]), codebooks)
            out.loc[good, "code"] = [x.tobytes() for x in codes.astype(np.uint8)]
            out.loc[good, "error"] = errors.sum(1)
        return out

    return encode(F.when(finite(vector) & (F.size(vector) == length), vector))


def decoded(codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The vectors that codes (row, part) stand for."""
    return codebooks[np.arange(codebooks.shape[0]), codes].reshape(len(codes), -1)


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code of every embedding in steps of 1/256, its error, and the errors summed over each label."""
    vectors = table(spark, sf_dir, "embeddings").where(finite(F.col("embedding"))).select(
        "vec_id", "label", F.transform("embedding", lambda c: F.floor(c.cast("double") * 256)).alias("x"))
    codebooks = train_codebooks(vectors, vector_col="x")
    coded = stored(vectors.select("vec_id", "label", code_column(codebooks, F.col("x")).alias("c")), "vector-codes").where("c.code is not null")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("c.error").alias("label_error"))
    if by_label.count() <= BROADCAST_ROWS:
        by_label = F.broadcast(by_label)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("c.code")).alias("code"), F.col("c.error").alias("error"), "label_error", F.lit(digest).alias("codebooks_sha256"))
