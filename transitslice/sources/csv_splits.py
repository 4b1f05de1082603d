"""Large CSV files with line breaks inside quoted fields, read by many tasks.

Spark cuts a file into splits at line ends, but a line end may lie inside a
quoted field, and a split cannot tell by itself whether it begins in one. So
the quotes are counted first. A line with an even number of them ends as it
began, outside or inside a field. The other lines and those with stray quotes,
usually few, say for each split how it ends if it begins outside and how if it
begins inside. Chained in
file order this gives the true beginning of every split, and then all splits
are put together into records at once. Only the record that runs over a split's
end is cut: its pieces, at most two per split, are joined by a small shuffle.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pieces of a record: a whole one, the continuation of the split before, the beginning of one that goes on.
WHOLE, CONTINUED, BEGUN = 0, 1, 2
PIECES = "file long, start long, part int, record string"

# For each file, where splits with decisive lines start, and whether the file is inside a field after them.
Turns = dict[int, tuple[list[int], list[bool]]]


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a line ends inside a quoted field, given whether it begins in one.

    Only a quote at the beginning of a field opens it; others are text.
    """
    at = 0
    if not inside and line.lstrip("﻿").startswith('"'):
        at, inside = line.index('"') + 1, True
    while True:
        if inside:
            while (at := line.find('"', at)) >= 0 and line.startswith('""', at):
                at += 2
            if at < 0:
                return True
            at += 1
        at = line.find(',"', at)
        if at < 0:
            return False
        at, inside = at + 2, True


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all files at ``path`` with a number for their file and the start of their split.

    ``turning`` marks lines that may end otherwise than they began, outside or inside a quoted field.
    """
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    stray = (quotes > 0) & F.col("value").rlike(r'[^,"]"[^,"\r]')
    return spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value",
        ((quotes % 2 == 1) | stray).alias("turning"))


def find_turns(lines: DataFrame) -> Turns:
    """One scan for the turning lines; empty if there are none, so that every line is a record.

    At most one row per split reaches the driver, which plans the splits anyway.
    """
    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, ends = None, (False, True)
        for part in batches:
            found = []
            for file, start, line in part.itertuples(index=False):
                if split not in (None, (file, start)):
                    found.append((*split, *ends))
                    ends = (False, True)
                split = file, start
                ends = tuple(ends_inside(line, x) for x in ends)
            yield pd.DataFrame(found, columns=["file", "start", "outside", "inside"])
        if split:
            yield pd.DataFrame([(*split, *ends)], columns=["file", "start", "outside", "inside"])

    rows = lines.where("turning").drop("turning").mapInPandas(follow, "file long, start long, outside boolean, inside boolean").collect()
    turns: Turns = defaultdict(lambda: ([], []))
    for row in sorted(rows):
        starts, states = turns[row["file"]]
        states.append(row["inside"] if states and states[-1] else row["outside"])
        starts.append(row["start"])
    return dict(turns)


def starts_inside(turns: Turns, file: int, start: int) -> bool:
    """Whether a split begins inside a quoted field."""
    starts, states = turns.get(file, ([], []))
    before = bisect_left(starts, start)
    return before > 0 and states[before - 1]


def join_lines(batches: Iterator[pa.RecordBatch], turns: Turns) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: lines (file, start, value, turning) put together into records; the first one of a file is left out."""
    split, inside, kept, first = None, False, [], False

    def out(file: int, start: int, parts: list[int], records: list[str] | pa.Array) -> pa.RecordBatch:
        n = len(records)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, file)), pa.array(np.full(n, start)), pa.array(parts, pa.int32()), pa.array(records, pa.string())
             if isinstance(records, list) else records.cast(pa.string())], names=["file", "start", "part", "record"])

    def rest() -> Iterator[pa.RecordBatch]:
        """What is left at the end of a split."""
        if split and kept and not (first and not inside):
            yield out(*split, [kept_as if not inside or kept_as == CONTINUED else BEGUN], ["\n".join(kept)])

    kept_as = WHOLE
    for batch in batches:
        file, start = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        edges = [0, *(np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1).tolist(), len(file)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            own = int(file[a]), int(start[a])
            if own != split:
                yield from rest()
                split, kept, first = own, [], own[1] == 0
                inside = starts_inside(turns, *own)
                kept_as = CONTINUED if inside else WHOLE
            lines = batch.column(2).slice(a, b - a)
            turning = batch.column(3).slice(a, b - a)
            if not (inside or kept or first or pc.any(turning).as_py()):
                yield out(*own, np.zeros(b - a, np.int32), lines)
                continue
            records, parts = [], []
            for line, turns_here in zip(lines.to_pylist(), turning.to_pylist()):
                kept.append(line)
                if turns_here:
                    inside = ends_inside(line, inside)
                if not inside:
                    if not first:
                        records.append(kept[0] if len(kept) == 1 else "\n".join(kept))
                        parts.append(kept_as)
                    kept, kept_as, first = [], WHOLE, False
            yield out(*own, parts, records)
    yield from rest()


def read_records(spark: SparkSession, path: str, names: list[str], options: dict[str, str]) -> DataFrame | None:
    """Records below the headers of the files at ``path`` as text columns; None if every line is a record.

    Lines end with a line feed, perhaps after a carriage return. In files with
    carriage returns, a line break inside a field becomes a line feed, as in
    Spark's own reading of such files.
    """
    lines = read_lines(spark, path)
    turns = find_turns(lines)
    if not turns:
        return None
    # Ship this code with the task, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    pieces = lines.mapInArrow(lambda batches: join_lines(batches, turns), PIECES)
    # each beginning opens a new record, which the continuations after it belong to
    number = F.count_if(F.col("part") == BEGUN).over(Window.partitionBy("file").orderBy("start", "part"))
    cut = pieces.where(F.col("part") != WHOLE).withColumn("number", number).groupBy("file", "number").agg(
        F.sort_array(F.collect_list(F.struct("start", "part", "record"))).alias("pieces"))
    records = pieces.where(F.col("part") == WHOLE).select("record").union(
        cut.select(F.array_join(F.transform("pieces", lambda p: p["record"]), "\n")))
    record, top = F.regexp_replace("record", r"\r$", ""), lines.first()
    if top and top["value"].endswith("\r"):
        record = F.replace(record, F.lit("\r\n"), F.lit("\n"))
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return records.select(record.alias("record")).where("record != ''").select(F.from_csv("record", F.lit(schema.toDDL()), options).alias("r")).select("r.*")
