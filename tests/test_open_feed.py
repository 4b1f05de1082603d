"""Opening a feed from Parquet tables, a CSV folder or zipped feeds."""

from __future__ import annotations

import os
import zipfile

from tables import data_dir
from transitslice.plans.extract import write_feed
from transitslice.sources.open import open_feed
from transitslice.sources.parquet import read_feed_parquet


def test_open_each_form(spark, scratch):
    src = data_dir("sf0.001")
    parquet = open_feed(spark, src)
    assert set(parquet.roles()) >= {"agency", "stops", "stop_times", "trips"}
    csv_dir = os.path.join(scratch, "csv")
    write_feed(spark, read_feed_parquet(spark, src), csv_dir)
    as_csv = open_feed(spark, csv_dir)
    assert as_csv["trips"].count() == parquet["trips"].count()
    zips = os.path.join(scratch, "zips")
    os.makedirs(zips)
    with zipfile.ZipFile(os.path.join(zips, "north.zip"), "w") as zf:
        for table in ("agency", "stops", "trips"):
            folder = os.path.join(csv_dir, f"{table}.txt")
            parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
            texts = [t for t in (open(os.path.join(folder, p), encoding="utf-8").read() for p in parts) if t]
            zf.writestr(f"{table}.txt", texts[0] + "".join(t.split("\n", 1)[1] for t in texts[1:]))
    zipped = open_feed(spark, zips, staging=os.path.join(scratch, "staged"))
    assert zipped.scope == ("feed_id",)
    assert zipped["trips"].count() == parquet["trips"].count()
    assert {r.feed_id for r in zipped["stops"].select("feed_id").distinct().collect()} == {"north"}
