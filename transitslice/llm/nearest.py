"""Nearest neighbours by inner product, through low-dimensional stable projections.

Every task indexes the vectors it reads: they are lifted so that the largest
inner product is the smallest distance, projected to a few dimensions by a
Gaussian (2-stable) matrix and arranged in a kd-tree. The ratio of projected to
true squared distance follows a chi-square distribution. A query takes the
leaves in order of projected distance, computes exact products there, and stops
when a vector nearer than its present k-th would have shown up by now with the
wanted confidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import stored, table

PROJECTED = 6
CONFIDENCE = 0.97
LEAF_ROWS = 256
NEIGHBOURS = 20
# Bounds of what one task indexes at a time and of the queries broadcast at a time.
INDEX_ROWS = 1 << 16
QUERY_ROWS = 8192


def chi_square_cdf(x: np.ndarray, freedom: int = PROJECTED) -> np.ndarray:
    """Distribution function for an even number of degrees of freedom."""
    half = np.minimum(x, 1e3) / 2
    return 1 - np.exp(-half) * sum(half ** j / math.factorial(j) for j in range(freedom // 2))


def tree_leaves(points: np.ndarray, rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Leaves of a kd-tree: the widest dimension is halved at its median until few points are left."""
    open_, leaves = [np.arange(len(points))], []
    while open_:
        own = open_.pop()
        if len(own) <= rows:
            leaves.append(own)
            continue
        spread = points[own].max(0) - points[own].min(0)
        order = own[np.argpartition(points[own, int(spread.argmax())], len(own) // 2)]
        open_ += [order[: len(own) // 2], order[len(own) // 2:]]
    return leaves


class ProjectionIndex:
    """Different vectors of one task, each with the ids that share it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order]) + 0.0
        _, first, group = np.unique(vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel(),
                                    return_index=True, return_inverse=True)
        self.vectors = vectors[first]
        by_group = np.argsort(group, kind="stable")
        starts = np.searchsorted(group[by_group], np.arange(len(first)))
        # of equal vectors only the k + 1 smallest ids can be among k neighbours other than the query
        self.ids = [ids[by_group[a:b][: k + 1]] for a, b in zip(starts, [*starts[1:], len(ids)])]
        self.k = k
        square = (self.vectors ** 2).sum(1)
        self.top = float(square.max())
        lifted = np.column_stack([self.vectors, np.sqrt(np.maximum(self.top - square, 0))])
        self.axes = np.random.default_rng(7).standard_normal((lifted.shape[1], PROJECTED))
        projected = lifted @ self.axes
        self.leaves = tree_leaves(projected)
        self.low = np.stack([projected[x].min(0) for x in self.leaves])
        self.high = np.stack([projected[x].max(0) for x in self.leaves])

    def search(self, queries: np.ndarray, confidence: float) -> np.ndarray:
        """Positions of the best k + 1 different vectors of every query found; -1 where there are fewer."""
        want, n = self.k + 1, len(queries)
        at = queries @ self.axes[:-1]
        away = sum(np.maximum(np.maximum(self.low[:, j] - at[:, j, None], at[:, j, None] - self.high[:, j]), 0) ** 2
                   for j in range(PROJECTED))
        order = np.argsort(away, axis=1)
        square = (queries ** 2).sum(1) + self.top
        best, found = np.full((n, want), -np.inf), np.full((n, want), -1)
        active = np.arange(n)
        for step in range(len(self.leaves)):
            leaf = order[active, step]
            reach = np.maximum(square[active] - 2 * best[active, -1], 1e-12)
            go = chi_square_cdf(away[active, leaf] / reach) < confidence
            active, leaf = active[go], leaf[go]
            if not len(active):
                break
            by_leaf = np.argsort(leaf, kind="stable")
            cuts = np.flatnonzero(np.diff(leaf[by_leaf])) + 1
            for own in np.split(by_leaf, cuts):
                rows, inside = active[own], self.leaves[leaf[own[0]]]
                score = np.hstack([best[rows], queries[rows] @ self.vectors[inside].T])
                place = np.hstack([found[rows], np.broadcast_to(inside, (len(rows), len(inside)))])
                top = np.argpartition(-score, want - 1, axis=1)[:, :want]
                score, place = np.take_along_axis(score, top, 1), np.take_along_axis(place, top, 1)
                last = score.argmin(1)  # the worst one stands last
                for a in (score, place):
                    a[np.arange(len(a)), last], a[:, -1] = a[:, -1].copy(), a[np.arange(len(a)), last].copy()
                best[rows], found[rows] = score, place
        return found

    def neighbours(self, query_ids: np.ndarray, queries: np.ndarray, confidence: float) -> pd.DataFrame:
        found = self.search(queries, confidence)
        query, column = np.nonzero(found >= 0)
        groups = found[query, column]
        sizes = np.array([len(self.ids[g]) for g in groups], np.int64)
        score = np.repeat((queries[query] * self.vectors[groups]).sum(1), sizes)
        out = pd.DataFrame({
            "query_id": np.repeat(query_ids[query], sizes),
            "vec_id": np.concatenate([self.ids[g] for g in groups]) if len(groups) else np.empty(0, np.int64),
            "score": score,
        })
        out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return out.groupby("query_id", sort=False).head(self.k)


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, confidence: float = CONFIDENCE,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for every row of ``queries``.

    Columns query_id, rank, vec_id, score; ties go to the smaller id and a row
    is never its own neighbour. Ids are whole numbers. Null ids, unusable
    vectors and pairs of different lengths take no part. Queries are broadcast
    in blocks of about :data:`QUERY_ROWS`, each against all vectors.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).where(
            F.col("id").isNotNull() & usable(F.col("v")))

    spark = vectors.sparkSession
    rows, asked = clean(vectors), clean(queries)
    blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    results = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        shared = spark.sparkContext.broadcast([
            (part["id"].to_numpy(), np.stack(part["v"]).astype(np.float64)) for _, part in own.groupby(own["v"].map(len))])

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            def answer(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
                for length, same in part.groupby(part["v"].map(len)):
                    for ids, asked_for in shared.value:
                        if asked_for.shape[1] == length:
                            index = ProjectionIndex(same["id"].to_numpy(), np.stack(same["v"]).astype(np.float64), k)
                            yield index.neighbours(ids, asked_for, confidence)

            kept: list[pd.DataFrame] = []
            for part in batches:
                kept.append(part)
                if sum(map(len, kept)) >= INDEX_ROWS:
                    yield from answer(pd.concat(kept))
                    kept = []
            if kept:
                yield from answer(pd.concat(kept))

        near = rows.mapInPandas(search, "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        near = stored(near.select("query_id", "rank", "vec_id", "score"), "neighbours")
        results = near if results is None else results.union(near)
    return results


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Twenty nearest neighbours of every twentieth embedding among all embeddings."""
    vectors = table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
