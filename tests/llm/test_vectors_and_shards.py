"""Whitening, vector codes and shards against brute force, on vectors and documents made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitslice.llm import sharding, vector_codes, whitening

ODD = [None, [], [None, 1.0, 2.0, 3.0], [float("nan")] * 4, [1.0, 2.0], [float("inf"), 0.0, 0.0, 0.0]]
SCHEMA = "vec_id long, embedding array<double>, v int, place string"


def _rows(vectors):
    rows = [(i, [float(x) for x in v], 1, "clash") for i, v in enumerate(vectors)]
    return rows + [(None, rows[0][1], None, None)] + [(1000 + i, v, None, None) for i, v in enumerate(ODD)]


def test_whitened_vectors_are_uncorrelated_with_unit_spread(spark):
    x = np.random.default_rng(5).standard_normal((300, 4)) * [1e-6, 1, 30, 1000] + 1e6
    table = spark.createDataFrame(_rows(x), SCHEMA).repartition(3)
    model = whitening.fit_whitening(table)
    got = table.withColumn("w", whitening.whitened_column(model, F.col("embedding"))).toPandas()
    assert got.w.notna().sum() == 301 == model.centre.rows
    w = np.stack(got.w[got.w.notna()])
    assert abs(w.T @ w / 301 - np.eye(4)).max() < 1e-4 and model.identity_error < 1e-4
    everything = np.vstack([x, x[:1]])
    exact = np.linalg.svd(everything - everything.mean(0), compute_uv=False)[:3] ** 2 / 301
    assert model.variances[:3] == pytest.approx(exact, rel=1e-9)


def test_dependent_and_constant_dimensions_give_no_component(spark):
    a = np.random.default_rng(6).integers(-50, 50, (200, 2))
    x = np.column_stack([a, a.sum(1), np.full(200, 7)]) + 1_000_000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<long>")
    model = whitening.fit_whitening(table)
    assert model.components.shape == (4, 2) and model.identity_error < 1e-9
    assert model.centre.sums.tolist() == x.sum(0).tolist()
    for few in (table.limit(0), table.limit(1), table.where("false").union(table.limit(1)).union(table.limit(1))):
        assert whitening.fit_whitening(few).components.shape[1] == 0


@pytest.mark.parametrize("size", [3, 1 << 20, 1 << 28])
def test_products_of_limbs_are_exact(size):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-size, size + 1, (40, 7)), rng.integers(-size, size + 1, (9, 7))
    assert (vector_codes.exact_products(a, b) == a @ b.T).all()


def test_codes_equal_plain_search(spark):
    x = np.random.default_rng(2).integers(-9, 9, (250, 4))
    x[60:90] = x[3]  # copies: ties go to the first entry
    rows = [(i, v.tolist(), "k") for i, v in enumerate(x)] + [(900, None, None), (901, [1, None, 2, 3], None), (902, [1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>, code string").repartition(3)
    books = vector_codes.train_codebooks(table, parts=2, entries=8, rounds=2)
    want = x[:8].reshape(8, 2, 2).transpose(1, 0, 2).tolist()
    parts = x.reshape(-1, 2, 2).tolist()

    def nearest(part, value):
        away = [sum((a - b) ** 2 for a, b in zip(value, entry)) for entry in want[part]]
        return away.index(min(away)), min(away)

    for _ in range(2):
        named = [[nearest(p, row[p])[0] for p in range(2)] for row in parts]
        for p in range(2):
            for k in range(8):
                own = [row[p] for row, code in zip(parts, named) if code[p] == k]
                want[p][k] = [sum(c) // len(own) for c in zip(*own)] if own else want[p][k]
    assert books.tolist() == want
    got = {r.vec_id: r.c for r in table.select("vec_id", vector_codes.code_column(books, F.col("embedding")).alias("c")).collect()}
    for i, row in enumerate(parts):
        found = [nearest(p, row[p]) for p in range(2)]
        assert (list(got[i].code), got[i].error) == ([k for k, _ in found], sum(e for _, e in found))
        assert ((vector_codes.decoded(np.array([list(got[i].code)]), books)[0] - x[i]) ** 2).sum() == got[i].error
    assert all(got[i] is None or got[i].code is None for i in (900, 901, 902))
    assert vector_codes.train_codebooks(table.limit(0), parts=2).size == 0
    with pytest.raises(ValueError):
        vector_codes.train_codebooks(table, parts=3)


def test_maps_move_only_what_must_move():
    load = np.random.default_rng(3).integers(1, 1000, sharding.SLOTS)
    load[5] = load.sum() // 20  # a large slot
    first = sharding.edited_map(load, 8)
    grown = sharding.edited_map(load, 9, first)
    shrunk = sharding.edited_map(load, 7, first)
    for place, shards in ((first, 8), (grown, 9), (shrunk, 7)):
        held = np.bincount(place, load, shards)
        assert held.max() - held.min() < 0.002 * load.sum()
    assert load[grown != first].sum() < 1.01 * load.sum() / 9 and (grown[grown != first] == 8).mean() > 0.95
    assert (shrunk != first)[first < 7].mean() < 0.01
    assert (sharding.edited_map(load, 8, first) == first).all()


def test_shards_hold_every_record_once(spark, scratch):
    rows = [(i, "x" * (i % 50), "a") for i in range(500)] + [(None, None, None)] * 3 + [(7, "again", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(4)
    records = docs.select("doc_id", (F.length(F.coalesce("text", F.lit(""))) + 1).alias("size"),
                          sharding.slot_of(F.col("doc_id")).alias("virtual_slot"))
    assert [sharding.rebalance(records, scratch, n) for n in (3, 4)] == [1, 2] == sharding.map_versions(spark, scratch)
    got = sharding.placed(records, sharding.load_map(spark, scratch), "doc_id").toPandas()
    assert len(got) == len(rows) and set(got.shard) == {0, 1, 2, 3}
    for _, own in got.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    out = f"{scratch}-written"
    sharding.write_shards(docs, sharding.load_map(spark, scratch, 1), out)
    back = spark.read.parquet(out)
    assert back.count() == len(rows) and {r.shard for r in back.select("shard").distinct().collect()} == {0, 1, 2}
    empty = records.limit(0)
    assert sharding.placed(empty, sharding.load_map(spark, scratch), "doc_id").count() == 0
    assert sharding.rebalance(empty, f"{scratch}-none") == 1
