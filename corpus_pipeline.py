"""Preparation of a document corpus for training: keep good documents once, and pack them.

Every stage takes the documents that the one before kept, as stored, and
``sf_dir``, the folder with the tables that stages learn from. All stages but
the last return rows of the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitslice.llm import packing, quality_knn, quality_rules, simhash
from transitslice.llm.shared import stored, table, tokenizer_path


def keep_well_scored(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below its threshold, null and empty texts among them."""
    model = quality_knn.train_quality_model(
        docs, table(spark, sf_dir, "labels").where(~quality_knn.held_out(F.col("doc_id"))))
    return docs.where(quality_knn.quality_score(spark, model, F.col("text")) >= quality_knn.KEEP_SCORE)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the certified quality rules reject; texts of few words, null and empty ones fail the base rule."""
    judged = quality_rules.apply_quality_rules(docs, table(spark, sf_dir, "labels"))
    return judged.where("quality_rules.kept").select(*docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.one_per_group(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of every remaining document in a training sequence."""
    return packing.digests(packing.pack_documents(docs, tokenizer_path(packing.VOCABULARY)))


STAGES = [
    ("quality classifier", keep_well_scored),
    ("quality rules", keep_by_rules),
    ("near-duplicates", keep_one_of_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every result is stored before the next stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
