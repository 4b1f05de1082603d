"""Quality classifier: similarity-weighted votes of labelled neighbours in a latent space.

A bounded sample of labelled documents is turned into hashed character-trigram
and repetition features, reduced by a truncated singular value decomposition
(latent semantic analysis) and broadcast. Every document is projected into the
same space; its cosine with every labelled vector is computed exactly, block by
block, and the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import table

TRIGRAM_BUCKETS = 2048
REPEAT_BINS = 8
N_FEATURES = TRIGRAM_BUCKETS + 2 * REPEAT_BINS

# Labelled documents of each class that are fitted and broadcast: the bound of the model's size.
SAMPLE_PER_CLASS = 2500
LATENT_DIMENSIONS = 64
NEIGHBOURS = 25
KEEP_SCORE = 0.3


def text_features(text: str | None) -> np.ndarray:
    """Damped counts of hashed byte trigrams, then how much the words and lines repeat.

    Null and wordless texts give the zero vector.
    """
    out = np.zeros(N_FEATURES, np.float32)
    words = (text or "").split()
    if not words:
        return out
    a = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(a) > 2:
        grams = a[:-2] * np.uint32(0x9E3779B1) + a[1:-1] * np.uint32(0x85EBCA77) + a[2:] * np.uint32(0xC2B2AE3D)
        counts = np.bincount(grams >> np.uint32(21), minlength=TRIGRAM_BUCKETS)
        out[:TRIGRAM_BUCKETS] = np.log1p(counts)
        out /= max(float(np.linalg.norm(out)), 1e-9)
    lines = [x for x in text.split("\n") if x.strip()]
    for at, seen in ((0, words), (REPEAT_BINS, lines)):
        repeated = 1 - len(set(seen)) / len(seen)
        # words of a long text repeat by themselves: compare with what a text of this length shows
        expected = np.log2(len(seen) + 1) / 20 if at == 0 else 0.0
        level = min(REPEAT_BINS - 1, int(max(0.0, repeated - expected) * REPEAT_BINS))
        out[TRIGRAM_BUCKETS + at + level] = 0.5
    return out


@dataclass(frozen=True)
class NeighbourModel:
    """Projection into the latent space, labelled unit vectors there, and their votes."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    class_weight: np.ndarray
    neighbours: int

    def latent(self, features: np.ndarray) -> np.ndarray:
        z = (features * self.weights) @ self.projection
        return z / np.maximum(np.linalg.norm(z, axis=1, keepdims=True), 1e-9)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Share of label 1 among the votes; 0 where a text has no features."""
        similar = self.latent(features) @ self.vectors.T
        k = min(self.neighbours, similar.shape[1])
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        votes = np.clip(np.take_along_axis(similar, near, 1), 0, 1).astype(np.float64) ** 8
        votes *= self.class_weight[near]
        share = (votes * self.labels[near]).sum(1) / np.maximum(votes.sum(1), 1e-12)
        return np.where(features.any(axis=1), np.clip(share, 0, 1), 0.0)


def fit_neighbours(features: np.ndarray, labels: np.ndarray, positive_share: float,
                   dimensions: int = LATENT_DIMENSIONS, neighbours: int = NEIGHBOURS) -> NeighbourModel:
    """Fit the latent space to labelled feature rows.

    ``positive_share`` is the share of label 1 among all labelled documents; it
    undoes the balance of the sample in the votes.
    """
    weights = np.log((1 + len(features)) / (1 + (features > 0).sum(0))).astype(np.float32) + 0.1
    x = features * weights
    values, basis = np.linalg.eigh((x.T @ x).astype(np.float64))
    projection = basis[:, np.argsort(-values)[:dimensions]].astype(np.float32)
    z = x @ projection
    z /= np.maximum(np.linalg.norm(z, axis=1, keepdims=True), 1e-9)
    in_sample = min(max(float(labels.mean()), 1e-6), 1 - 1e-6)
    share = min(max(positive_share, 1e-6), 1 - 1e-6)
    by_class = np.where(labels == 1, share / in_sample, (1 - share) / (1 - in_sample))
    return NeighbourModel(weights, projection, z, labels.astype(np.float64), by_class, neighbours)


def train_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS,
                        id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> NeighbourModel | None:
    """Fit the model to at most ``per_class`` labelled documents of each class.

    The sample is the labelled rows whose hashed id is smallest, so it does not
    depend on their order. Rows with a null id, label or text are left out.
    Returns None when no labelled document has a text.
    """
    marked = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    )
    share = marked.agg(F.avg("label")).first()[0]
    pick = [marked.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(per_class) for k in (0, 1)]

    def featurised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            rows = [text_features(t).astype(np.float16).tobytes() for t in part["text"]]
            yield pd.DataFrame({"label": part["label"], "features": rows})

    found = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
        .join(F.broadcast(pick[0].union(pick[1])), "id")
        .select("label", "text").mapInPandas(featurised, "label int, features binary").toPandas()
    )
    if found.empty:
        return None
    x = np.frombuffer(b"".join(found["features"]), np.float16).reshape(len(found), -1).astype(np.float32)
    return fit_neighbours(x, found["label"].to_numpy(), share)


def quality_score(spark: SparkSession, model: NeighbourModel | None, text: Column, block: int = 512) -> Column:
    """Column with the score of a text, from 0 to 1; null and empty texts score 0.

    Without a model (nothing was labelled) every text with words scores 1, so
    that nothing is rejected without evidence.
    """
    if model is None:
        return F.when(F.coalesce(F.trim(text), F.lit("")) == "", 0.0).otherwise(1.0)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = [
            shared.value.score(np.stack([text_features(t) for t in texts[i:i + block]]))
            for i in range(0, len(texts), block)
        ]
        return pd.Series(np.concatenate(blocks) if blocks else [], dtype="float64")

    return score(text)


def held_out(id_col: Column, folds: int = 5) -> Column:
    """True for the documents that no model learns from: checksum of the id divisible by ``folds``."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, sf_dir, "documents")
    model = train_quality_model(docs, table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))))
    return (
        docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                    quality_score(spark, model, F.col("text")).alias("score"))
        .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
    )
