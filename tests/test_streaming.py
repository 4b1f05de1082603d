"""Feeds landing as archives are cut by the stream like a batch cut of the same archives."""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import functions as F

from feeds import sample
from transitslice.plans.cuts import cut_by_bbox
from transitslice.plans.extract import write_feed
from transitslice.sources.csv import read_feed_csv
from transitslice.streaming import cut_landing_feeds

BOX = "0.5,0.5,2.5,1.5"


def _zip_feed(spark, feed, folder: str, name: str) -> None:
    """Zip a written feed as single files per table: the first part whole, the others without header."""
    out = os.path.join(folder, f"_{name}")
    write_feed(spark, feed, out)
    with zipfile.ZipFile(os.path.join(folder, f"{name}.zip"), "w") as zf:
        for table in os.listdir(out):
            parts = sorted(p for p in os.listdir(os.path.join(out, table)) if p.startswith("part-"))
            texts = [open(os.path.join(out, table, p), encoding="utf-8").read() for p in parts]
            texts = [t for t in texts if t]
            body = texts[0] + "".join(t.split("\n", 1)[1] for t in texts[1:])
            zf.writestr(table, body)


def test_landing_archives_are_cut(spark, scratch):
    tiny = sample(spark)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _zip_feed(spark, tiny, landing, "one")
    _zip_feed(spark, tiny, landing, "two")
    out = os.path.join(scratch, "out")
    q = cut_landing_feeds(spark, landing, out, os.path.join(scratch, "ckpt"),
                          lambda feed, keeper: cut_by_bbox(feed, BOX, keeper))
    q.awaitTermination(300)
    assert q.exception() is None
    batches = [d for d in os.listdir(out) if d.startswith("batch=")]
    assert batches
    got = read_feed_csv(spark, os.path.join(out, batches[0]))
    expected = cut_by_bbox(tiny, BOX)
    for role in ("trips", "stop_times", "stops", "transfers"):
        for feed_id in ("one", "two"):
            assert got[role].where(F.col("feed_id") == feed_id).count() == expected.table(role).count(), role
