"""Packing of tokenised documents into sequences of a fixed length with little padding.

Documents are cut into whole windows and one rest each. Only the histogram of
the lengths, bounded by the window, reaches the driver. There all combinations
of up to three lengths that fill a window exactly are enumerated; non-negative
least squares finds how often to use each so that the histogram is met. The
counts are rounded and what is left is packed greedily. Every piece finds its
place from its length and its running number among the pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .byte_bpe import byte_bpe
from .shared import BROADCAST_ROWS, stored, table, tokenizer_path

WINDOW = 1024
END_ID = 0
VOCABULARY = "byte_bpe_50k.json"
PIECES = "id {id}, start long, length long, doc_tokens long, ids binary, task int, number long"


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as token ids with an end id, cut into pieces of at most ``window`` tokens.

    ``ids`` holds little-endian 32-bit ids. ``number`` counts the pieces of one
    length within the task that cut them. A null text is an empty one.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task = byte_bpe(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(window + 1, np.int64).tolist()
        end = np.array([end_id], "<u4").tobytes()
        for part in batches:
            for at in range(0, len(part), 1000):
                rows = []
                for key, text in part.iloc[at:at + 1000].itertuples(index=False):
                    ids = encoder.encode(text or "") + end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        size = min(window, total - start)
                        rows.append((key, start, size, total, ids[4 * start:4 * (start + size)], task, seen[size]))
                        seen[size] += 1
                cut_ = pd.DataFrame(rows, columns=["id", "start", "length", "doc_tokens", "ids", "task", "number"])
                yield cut_.astype({"id": object})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(cut, PIECES.format(id=kind))


def filling_combinations(window: int) -> np.ndarray:
    """All ascending triples of lengths that add up to the window; 0 stands for no piece."""
    a, b = np.meshgrid(np.arange(window), np.arange(window), indexing="ij")
    c = window - a - b
    fits = (a <= b) & (b <= c)
    return np.stack([a[fits], b[fits], c[fits]], 1)


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: how often each combination is used to meet the histogram.

    Accelerated projected gradient steps; position 0 of the histogram (no piece) is free.
    """
    target = histogram.astype(float)
    target[0] = 0
    uses = np.bincount(combinations.ravel(), minlength=len(target))
    # start where every combination has its share of its scarcest length
    x = (target / np.maximum(uses, 1))[combinations]
    x = np.where(combinations > 0, x, np.inf).min(1)
    step = 1.0 / (3 * max(uses[1:].max(), 1))
    ahead, momentum = x, 1.0
    for _ in range(rounds):
        met = np.bincount(combinations.ravel(), weights=np.repeat(ahead, 3), minlength=len(target))
        over = met - target
        over[0] = 0
        new = np.maximum(ahead - step * over[combinations].sum(1), 0)
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead, x, momentum = new + (momentum - 1) / following * (new - x), new, following
    return x


def plan_sequences(histogram: np.ndarray, window: int = WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """Contents of the sequences as (lengths, repeats); every piece of the histogram is used once."""
    left = histogram.astype(np.int64).tolist()
    plan = []

    def use(lengths: tuple[int, ...], wanted: int) -> None:
        repeats = min([wanted, *(left[n] // lengths.count(n) for n in set(lengths))])
        if repeats > 0:
            plan.append((lengths, repeats))
            for n in lengths:
                left[n] -= repeats

    use((window,), left[window])
    combinations = filling_combinations(window)
    counts = repeat_counts(combinations, np.array(left[:window] + [0]))
    # rounding the running total keeps the sum even where each count is below one
    rounded = np.diff(np.floor(np.cumsum(counts) + 0.5), prepend=0).astype(np.int64)
    for i in np.flatnonzero(rounded):
        use(tuple(int(n) for n in combinations[i] if n), int(rounded[i]))
    open_lengths = [n for n in range(1, window) if left[n]]
    while open_lengths:
        lengths, spare = [], window
        taken: dict[int, int] = {}
        while (at := bisect_right(open_lengths, spare) - 1) >= 0:
            while at >= 0 and taken.get(open_lengths[at], 0) >= left[open_lengths[at]]:
                at -= 1
            if at < 0:
                break
            n = open_lengths[at]
            lengths.append(n)
            taken[n] = taken.get(n, 0) + 1
            spare -= n
        use(tuple(lengths), max(left))
        open_lengths = [n for n in open_lengths if left[n]]
    return plan


def places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first number, first sequence, offset), sorted: where the pieces of a length go."""
    rows, given, sequence = [], {}, 0
    for lengths, repeats in plan:
        offset = 0
        for n in lengths:
            rows.append((n, given.get(n, 0), sequence, offset))
            given[n] = given.get(n, 0) + repeats
            offset += n
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece with its ids and its place: columns of the id, start, length,
    doc_tokens, ids, sequence_id and offset. An empty table gives no pieces.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer, window, end_id, id_col, text_col), "token-pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = stored(by_task.select("task", "length", "pieces", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before")), "piece-counts")
    histogram = np.zeros(window + 1, np.int64)
    for length, count in by_task.groupBy("length").agg(F.sum("pieces")).collect():  # at most one row per length
        histogram[length] = count
    where = spark.sparkContext.broadcast(places(plan_sequences(histogram, window)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        table_ = where.value
        span = np.int64(1) << 50
        at = np.searchsorted(table_[:, 0] * span + table_[:, 1], length.to_numpy() * span + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": table_[at, 2] + number.to_numpy() - table_[at, 1], "offset": table_[at, 3]})

    starts = by_task.select("task", "length", "before")
    if starts.count() <= BROADCAST_ROWS:
        starts = F.broadcast(starts)
    return (
        pieces.join(starts, ["task", "length"])
        .withColumn("place", place("length", F.col("before") + F.col("number")))
        .select(F.col("id").alias(id_col), "start", "length", "doc_tokens", "ids", "place.sequence_id", "place.offset")
    )


def digests(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The packed pieces with a checksum in place of their ids."""
    return packed.select(id_col, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in the packed sequences."""
    return digests(pack_documents(table(spark, sf_dir, "documents"), tokenizer_path(VOCABULARY)))
