"""Cuts whose trip ids are too many to be broadcast: same rows, of which few are shuffled."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from transitslice.operators.cascade import keep_in_large
from transitslice.operators.places import KIND, find_places
from transitslice.operators.semijoin import keep_in
from transitslice.plans.extract import Keeper


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_few_rows_are_compared_with_many_ids(spark):
    rows = spark.range(60_000).select(F.when(F.col("id") % 1000 != 0, (F.col("id") % 20_000).cast("string")).alias("trip_id"), F.col("id").alias("n"))
    kept = spark.range(0, 30_000, 3).select(F.col("id").cast("string").alias("trip_id"))
    places = find_places([rows], kept.withColumn(KIND, F.lit(1).cast("long")), ("trip_id",), 600_000)
    compared = []

    def compare(open_rows):
        compared.append(open_rows.count())
        return keep_in(open_rows, "trip_id", kept)

    assert _rows(places.keep(rows, compare)) == _rows(keep_in(rows, "trip_id", kept))
    assert 0 < compared[0] < 6_000


def test_rows_of_the_large_table_are_not_all_shuffled(spark, capsys):
    rows = spark.range(5_000).select(F.col("id").cast("string").alias("trip_id"), F.lit("s").alias("stop_id"))
    keeper = Keeper(spark)
    keeper.limit = 100_000  # less than the ids take
    try:
        ids = keeper("trips", rows.where("trip_id % 2 = 0").select("trip_id").distinct())
        capsys.readouterr()
        keep_in_large(rows, "trip_id", ids, (), keeper).explain()
        plan = capsys.readouterr().out.splitlines()
        joins = [re.search(r"(\w+Join) .*", line)[0] for line in plan if re.search(r"\w+Join ", line)]
        # the places are looked up first, deepest in the plan; only rows that they leave open reach the shuffle
        assert [j.split()[0] for j in joins[:3]] == ["BroadcastHashJoin", "ShuffledHashJoin", "BroadcastHashJoin"]
    finally:
        keeper.release()
