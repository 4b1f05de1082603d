"""SentencePiece BPE encoding and decoding through a suffix array.

Pieces never join a character with a space mark after it, so texts fall into
units that encode independently. The new units of a batch are put in one
string, whose suffixes are sorted. Binary search gives every piece the range of
suffixes that begin with it: all its occurrences at once. These edges are
sorted by position and relaxed: each unit takes its best-ranked edge that joins
two neighbouring symbols, again and again, until none is left. This is exactly
the merge order of BPE, so the ids equal those of the sentencepiece library.

Long units, as in scripts without spaces, are cut wherever no piece holds both
neighbours. What is still long takes its edges from a queue, as one edge a round
would be slow.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .shared import table, tokenizer_path

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
UNIT = re.compile(" *[^ ]+| +")
# Longer units are cut, and relaxed by a queue if that leaves them long.
LONG_UNIT = 200
# Remembered units of each of two generations; units still in use move on to the younger one.
UNITS_KEPT = 600_000
CHUNK_CHARS = 400_000


def suffix_ranks(codes: np.ndarray, length: int) -> np.ndarray:
    """Suffix array of a string of character codes, ordered by its first ``length`` characters or more."""
    _, rank = np.unique(codes, return_inverse=True)
    rank, known = rank.astype(np.int64) + 1, 1
    while known < length:
        ahead = np.zeros_like(rank)
        ahead[:-known] = rank[known:]
        _, rank = np.unique(rank * (len(codes) + 2) + ahead, return_inverse=True)
        rank, known = rank.astype(np.int64) + 1, known * 2
    return np.sort(rank * len(codes) + np.arange(len(codes))) % len(codes)


class PieceCodec:
    """Encoder and decoder of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        lib = SentencePieceProcessor(model_file=path)
        pieces = [lib.id_to_piece(i) for i in range(lib.get_piece_size())]
        self.bytes_first = lib.piece_to_id("<0x00>")
        normal = [i for i in range(len(pieces)) if not (lib.is_control(i) or lib.is_byte(i) or lib.is_unknown(i))]
        self.single = {ord(pieces[i]): i for i in normal if len(pieces[i]) == 1}
        long = [i for i in normal if len(pieces[i]) > 1]
        long.sort(key=lambda i: (-lib.get_score(i), i))  # position in this list: rank of the merge
        self.piece_ids = np.array(long)
        self.lengths = np.array([len(pieces[i]) for i in long])
        self.longest = int(self.lengths.max())
        self.letters = np.zeros((len(long), self.longest), np.int64)
        for row, i in enumerate(long):
            self.letters[row, : self.lengths[row]] = [ord(c) for c in pieces[i]]
        inner = np.arange(1, self.longest) < self.lengths[:, None]
        self.joined = np.unique(self.pairs(self.letters.T).T[inner])
        self.units: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.as_bytes = [bytes([i - self.bytes_first]) if lib.is_byte(i) else b"" if lib.is_control(i)
                         else " ⁇ ".encode() if lib.is_unknown(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]

    @staticmethod
    def pairs(codes: np.ndarray) -> np.ndarray:
        """One number for each two neighbouring characters."""
        return (codes[:-1] << 21) + codes[1:]

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edges (position, rank of the piece) of all pieces in the string, sorted by position."""
        suffixes = suffix_ranks(codes, self.longest)
        padded = np.concatenate([codes, np.zeros(self.longest, np.int64)])

        def first(after: bool) -> np.ndarray:
            """First suffix that is not below the piece, or, if ``after``, above all that begin with it."""
            low, high = np.zeros(len(self.lengths), np.int64), np.full(len(self.lengths), len(suffixes))
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                at, sign = suffixes[middle], np.zeros(len(open_), np.int64)
                for k in range(self.longest):
                    undecided = np.flatnonzero((sign == 0) & (self.lengths[open_] > k))
                    if not undecided.size:
                        break
                    sign[undecided] = np.sign(padded[at[undecided] + k] - self.letters[open_[undecided], k])
                below = (sign < 0) | ((sign == 0) & after)
                low[open_[below]], high[open_[~below]] = middle[below] + 1, middle[~below]
            return low

        begin, end = first(False), first(True)
        sizes = end - begin
        rank = np.repeat(np.arange(len(sizes)), sizes)
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        position = suffixes[np.repeat(begin, sizes) + inside]
        # plain numbers sort much faster than their positions do
        edges = np.sort(position * len(sizes) + rank)
        return edges // len(sizes), edges % len(sizes)

    def relax(self, codes: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the final symbols and their merge ranks (-1: a single character)."""
        position, rank = self.occurrences(codes)
        end = position + self.lengths[rank]
        starts = np.ones(len(codes) + 1, bool)
        symbol = np.full(len(codes), -1)
        while len(position):
            before = np.cumsum(starts)
            # an edge lives while both its ends are borders, and can be taken when one border lies between
            alive = starts[position] & starts[end] & (before[end] - before[position] > 1)
            position, rank, end = position[alive], rank[alive], end[alive]
            ready = np.flatnonzero(before[end] - before[position] == 2)
            if not ready.size:
                break
            own = unit[position[ready]]
            heads = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            key = rank[ready] * np.int64(len(codes) + 1) + position[ready]
            best = np.minimum.reduceat(key, heads)
            at, merged = best % (len(codes) + 1), best // (len(codes) + 1)
            stop = at + self.lengths[merged]
            inner = np.repeat(at + 1, stop - at - 1) + (
                np.arange((stop - at - 1).sum()) - np.repeat(np.cumsum(stop - at - 1) - (stop - at - 1), stop - at - 1))
            starts[inner] = False
            symbol[at] = merged
        return np.flatnonzero(starts[:-1]), symbol

    def relax_long(self, codes: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same as :meth:`relax`, with the edges that can be taken in a queue, best first."""
        position, rank = self.occurrences(codes)
        edges = dict(zip(zip(position.tolist(), (position + self.lengths[rank]).tolist()), rank.tolist()))
        queue = [(r, at, end) for (at, end), r in edges.items() if end - at == 2]
        heapify(queue)
        # end of the symbol that starts at a place, and start of the one that ends there; -1: no border
        ends, starts = list(range(1, len(codes) + 1)) + [-1], list(range(-1, len(codes)))
        symbol = np.full(len(codes), -1)
        while queue:
            r, at, end = heappop(queue)
            middle = ends[at]
            if not at < middle < end or ends[middle] != end:
                continue
            ends[at], ends[middle], starts[end], symbol[at] = end, -1, at, r
            for edge in ((starts[at], end), (at, ends[end])):
                if (following := edges.get(edge)) is not None:
                    heappush(queue, (following, *edge))
        return np.flatnonzero(np.array(ends[:-1]) >= 0), symbol

    def add_units(self, units: list[str], relax: Callable | None = None) -> None:
        """Encode units and remember them."""
        codes = self.codes("\0".join(units) + "\0")
        breaks = np.zeros(len(codes), bool)
        breaks[np.cumsum([len(u) + 1 for u in units]) - 1] = True
        unit = np.cumsum(breaks) - breaks
        at, symbol = (relax or self.relax)(codes, unit)
        at = at[~breaks[at]]
        ids: list[list[int]] = [[] for _ in units]
        found = np.where(symbol[at] >= 0, self.piece_ids[symbol[at]], -1)
        for n, i, code in zip(unit[at].tolist(), found.tolist(), codes[at].tolist()):
            if i >= 0:
                ids[n].append(i)
            else:
                known = self.single.get(code)
                ids[n] += [known] if known is not None else [self.bytes_first + b for b in chr(code).encode()]
        self.units.update((u, np.array(x, "<u4").tobytes()) for u, x in zip(units, ids))

    @staticmethod
    def codes(text: str) -> np.ndarray:
        """Character codes of a text, with space marks for spaces."""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        codes[codes == ord(" ")] = ord(SPACE)
        return codes

    def split(self, text: str | None) -> list[str]:
        """Units of a text: they begin with a space, but for the parts of long ones."""
        units = UNIT.findall(" " + text.replace(SPACE, " ")) if text else []
        if not units or len(max(units, key=len)) <= LONG_UNIT:
            return units
        parts = []
        for u in units:
            cuts = [0, len(u)]
            if len(u) > LONG_UNIT:
                cuts[1:1] = (np.flatnonzero(~np.isin(self.pairs(self.codes(u)), self.joined)) + 1).tolist()
            parts += [u[a:b] for a, b in zip(cuts, cuts[1:])]
        return parts

    def encode(self, texts: Collection[str | None]) -> list[bytes]:
        """Ids of every text as little-endian 32-bit integers; none for a null or empty text."""
        if len(self.units) > UNITS_KEPT:
            self.older, self.units = self.units, {}
        # texts are split twice, as their units together take many times the room of the texts
        missing = set()
        for text in texts:
            missing.update(u for u in self.split(text) if u not in self.units)
        new, size = [], 0
        for u in missing:
            if (known := self.older.get(u)) is not None:
                self.units[u] = known
                continue
            if len(u) > LONG_UNIT:
                self.add_units([u], self.relax_long)
                continue
            new.append(u)
            size += len(u)
            if size > CHUNK_CHARS:
                self.add_units(new)
                new, size = [], 0
        if new:
            self.add_units(new)
        return [b"".join(map(self.units.__getitem__, self.split(t))) for t in texts]

    def decode(self, ids: bytes) -> str:
        """Text of encoded ids, without the space mark that encoding puts first."""
        text = b"".join(map(self.as_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """The codec of a model file, loaded once per worker."""
    return PieceCodec(path)


def piece_ids(text: Column, model: str) -> Column:
    """Binary column with the ids of a text, little-endian 32-bit each."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([x for i in range(0, len(texts), 2000) for x in codec(model).encode(texts.iloc[i:i + 2000])], dtype=object)

    return encode(text)


def piece_text(ids: Column, model: str) -> Column:
    """Text of a binary column of ids."""
    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else codec(model).decode(x) for x in rows], dtype=object)

    return decode(ids)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of every document: their number, a checksum, and whether decoding gives the text back."""
    model = tokenizer_path(MODEL)
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", piece_ids(F.col("text"), model).alias("ids"))
    # a space mark in a text reads as a space afterwards
    same = F.coalesce(F.replace("text", F.lit(SPACE), F.lit(" ")), F.lit("")) == piece_text(F.col("ids"), model)
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
                       F.crc32("ids").alias("ids_crc32"), same.alias("round_trip"))
