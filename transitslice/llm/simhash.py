"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Equal fingerprints are merged first. To find the others without comparing all
pairs, a fingerprint is sent to several buckets: with at most ``d`` differing
bits, one of ``d + 1`` blocks of bits is equal in both, and so is one of
``d + 1`` sub-blocks of the rest, so two linked fingerprints share at least one
of the ``(d + 1) ** 2`` keys made of a block and a sub-block. Within a task the
fingerprints are searched through a hierarchy built over their Gray order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .shared import stored, table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
FANOUT = 16
# Fingerprints of whole buckets that are indexed together in one task.
INDEX_ROWS = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of a text, repeats included.

    A-Z are lower-cased; words are separated by ASCII white space. A text of
    fewer words is one shingle; a null or wordless text has fingerprint 0.
    """
    data = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not data:
        return 0
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1)).tolist()
    ends = [*gaps.tolist(), len(data)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(data[a:b], SEED) for a, b in zip(starts, ends[words - 1:])] or [digest(data, SEED)]
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i:i + (1 << 16)], dtype="<u8")
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text as a signed long holding the 64 bits."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of every code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchy over distinct fingerprints in Gray order.

    Neighbours in Gray order share most bits. A node covers a run of
    :data:`FANOUT` nodes below it and holds the bits on which all of them agree
    and that no node above holds already. Going down, the differences between
    a query and these shared patterns add up; once they exceed the distance,
    the whole group below is left out.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        levels = [(self.codes, np.full(len(codes), full))]
        while len(levels[-1][0]) > 1:
            pattern, mask = levels[-1]
            at = np.arange(0, len(pattern), FANOUT)
            all_and, all_or = np.bitwise_and.reduceat(pattern, at), np.bitwise_or.reduceat(pattern, at)
            levels.append((all_and, np.bitwise_and.reduceat(mask, at) & ~(all_and ^ all_or)))
        self.levels = levels[::-1]
        self.own = [self.levels[0][1]]
        for (_, above), (_, mask) in zip(self.levels, self.levels[1:]):
            self.own.append(mask & ~np.repeat(above, FANOUT)[: len(mask)])

    def within(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query position, code position) at most ``distance`` bits apart."""
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        gone = np.bitwise_count((queries ^ self.levels[0][0][0]) & self.own[0][0]).astype(np.int64)
        for (pattern, _), own in zip(self.levels[1:], self.own[1:]):
            alive = gone <= distance
            query, gone = np.repeat(query[alive], FANOUT), np.repeat(gone[alive], FANOUT)
            node = (node[alive, None] * FANOUT + np.arange(FANOUT)).ravel()
            there = node < len(pattern)
            query, node, gone = query[there], node[there], gone[there]
            gone = gone + np.bitwise_count((queries[query] ^ pattern[node]) & own[node])
        found = gone <= distance
        return query[found], node[found]


def local_stars(codes: np.ndarray, distance: int, block: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``distance``: each code to the smallest of its group.

    Pairs are followed block by block and merged at once, so a dense group
    gives as many links as it has members, not one per pair.
    """
    if not len(codes):
        return codes, codes
    index = GrayIndex(np.unique(codes))
    root = np.arange(len(index.codes))
    for i in range(0, len(root), block):
        a, b = index.within(index.codes[i:i + block], distance)
        a, keep = a + i, a + i < b
        a, b = a[keep], b[keep]
        while len(a):
            ra, rb = root[a], root[b]
            low, high = np.minimum(ra, rb), np.maximum(ra, rb)
            np.minimum.at(root, high, low)
            while not np.array_equal(root, jumped := root[root]):
                root = jumped
            open_pairs = root[a] != root[b]
            a, b = a[open_pairs], b[open_pairs]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return index.codes[linked], index.codes[root[linked]]


def bucket_keys(code: Column, distance: int) -> Column:
    """Array of keys (block, sub-block and their bits); linked codes share at least one."""
    def cut(bits: list[int], parts: int) -> list[list[int]]:
        edges = [round(i * len(bits) / parts) for i in range(parts + 1)]
        return [bits[a:b] for a, b in zip(edges, edges[1:])]

    keys = []
    for block in cut(list(range(64)), distance + 1):
        for sub in cut([b for b in range(64) if b not in block], distance + 1):
            mask = sum(1 << b for b in (*block, *sub))
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.xxhash64(F.lit(len(keys)), code.bitwiseAND(F.lit(signed).cast("long"))))
    return F.array(*keys)


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within ``distance`` bits.

    ``prints`` has one column, ``code``. The links span the same components as
    all close pairs would, without listing every pair of a dense group.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            shared = rows["key"].duplicated(keep=False)  # a code alone in its bucket links to nothing there
            a, b = local_stars(rows.loc[shared, "code"].to_numpy().view(np.uint64), distance)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        for part in batches:
            if part.empty:
                continue
            kept.append(part)
            if sum(map(len, kept)) >= INDEX_ROWS:
                rows = pd.concat(kept)
                last = rows["key"] == rows["key"].iloc[-1]  # the last bucket may go on
                if not last.all():
                    yield links(rows[~last])
                    rows = rows[last]
                kept = [rows]
        if kept:
            yield links(pd.concat(kept))

    keyed = prints.distinct().select("code", F.explode(bucket_keys(F.col("code"), distance)).alias("key"))
    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits. A null id takes part but never names a
    component that has another id.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), words).alias("code")), "fingerprints")
    # one row per different fingerprint from here on: copies, however many, are folded before the shuffle
    codes = prints.groupBy("code").agg(F.min("id").alias("least"))
    grouped = connected_components(fingerprint_links(codes.select("code"), distance))
    roots = codes.join(grouped.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))
    names = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    named = roots.join(names, "root").select("code", "component_id")
    return prints.join(named, "code").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the smallest id of every group stays.

    Where rows repeat this id, one stays for each different fingerprint.
    """
    groups = near_duplicates(docs, words, distance, id_col, text_col)
    keepers = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).groupBy("component_id").agg(F.count("*").alias("rows"))
    keepers = stored(keepers, "kept-documents")
    # columns are taken from their table, as the documents may have any names
    same_id = docs[id_col].eqNullSafe(keepers["component_id"])
    # the kept ids grow with the documents, so they are never broadcast
    once = docs.join(keepers.where("rows = 1").drop("rows").hint("merge"), same_id, "left_semi")
    repeated = (
        docs.join(keepers.where("rows > 1").drop("rows").hint("merge"), same_id, "left_semi")
        .select(F.struct("*").alias("row"), F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), words).alias("code"))
        .dropDuplicates(["id", "code"]).select("row.*")
    )
    return once.unionByName(repeated)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, sf_dir, "documents"))
