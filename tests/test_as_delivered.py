"""Cuts of delivered CSV and zipped feeds: text and columns unchanged, folders reused, regions counted."""

from __future__ import annotations

import csv
import os
import zipfile

from feeds import sample
from transitslice.plans.cuts import cut_bbox_then_date, cut_by_agency, cut_by_bbox, cut_by_date
from transitslice.plans.extract import run_cut
from transitslice.sources.open import open_feed

WORLD = "-180,-90,180,90"
# A made-up feed of one agency: no routes.agency_id, odd numbers, an undeclared column, a short record.
FILES = {
    "agency.txt": "agency_name,agency_id\nOne,a1\n",
    "routes.txt": "route_id,route_type,colour\nr1,bus,red\n",
    "trips.txt": "trip_id,route_id,service_id\nt1,r1,s1\n",
    "stops.txt": "stop_lon,stop_lat,stop_id,shelter_code\n12345678.5,1,far,x\n1.50,0.0001,s,\n2,n/a,NA\n",
    "stop_times.txt": "trip_id,stop_id,stop_sequence\nt1,s,01\nt1,NA,2\n",
    "calendar.txt": "service_id,start_date,end_date,monday\ns1,20270101,20271231,1\n",
    "calendar_dates.txt": "service_id,date,exception_type\n",
    "feed_info.txt": "feed_publisher_name\nP\n",
}


def _folder(path: str) -> str:
    os.makedirs(path)
    for name, text in FILES.items():
        with open(os.path.join(path, name), "w", encoding="utf-8") as f:
            f.write(text)
    return path


def _written(folder: str, table: str, **where: str) -> tuple[list[str], list[list[str]]]:
    path = os.path.join(folder, f"{table}.txt", *[f"{k}={v}" for k, v in where.items()])
    header, rows = [], []
    for part in sorted(p for p in os.listdir(path) if p.startswith("part-")):
        with open(os.path.join(path, part), encoding="utf-8", newline="") as f:
            first, *rest = list(csv.reader(f)) or [[]]
        header, rows = first or header, rows + rest
    return header, sorted(rows)


def test_cut_keeps_text_header_and_the_only_agency(spark, scratch):
    feed = open_feed(spark, _folder(os.path.join(scratch, "in")))
    makers = {
        "box": lambda k: cut_by_bbox(feed, WORLD, k), "date": lambda k: cut_by_date(feed, "20270101", "20271231", k),
        "agency": lambda k: cut_by_agency(feed, "a1", k),
    }
    for name, make in makers.items():
        out = os.path.join(scratch, name)
        run_cut(spark, make, out)
        assert _written(out, "stops") == (
            ["stop_lon", "stop_lat", "stop_id", "shelter_code"], [["1.50", "0.0001", "s", ""], ["2", "n/a", "NA", ""]])
        assert _written(out, "routes") == (["route_id", "route_type", "colour"], [["r1", "bus", "red"]])
        assert _written(out, "stop_times")[1] == [["t1", "NA", "2"], ["t1", "s", "01"]]
        assert _written(out, "agency")[1] == [["One", "a1"]]


def test_archive_gives_the_same_cut_as_its_folder(spark, scratch):
    _folder(os.path.join(scratch, "in"))
    os.makedirs(os.path.join(scratch, "zips"))
    with zipfile.ZipFile(os.path.join(scratch, "zips", "001.ZIP"), "w") as z:
        for name, text in FILES.items():
            z.writestr(name, text)
    feed = open_feed(spark, os.path.join(scratch, "zips"), staging=os.path.join(scratch, "staged"))
    out = os.path.join(scratch, "out")
    run_cut(spark, lambda k: cut_by_bbox(feed, WORLD, k), out)
    assert _written(out, "routes", feed_id="001")[1] == [["r1", "bus", "red"]]
    assert _written(out, "agency", feed_id="001")[1] == [["a1", "One"]]
    header, rows = _written(out, "stops", feed_id="001")
    assert header == ["stop_id", "stop_lat", "stop_lon", "shelter_code"]
    assert rows == [["NA", "n/a", "2", ""], ["s", "0.0001", "1.50", ""]]


def test_reused_folder_holds_only_the_new_feed(spark, scratch):
    feed = sample(spark)
    run_cut(spark, lambda k: cut_by_bbox(feed, "0.5,0.5,2.5,1.5", k), scratch)
    assert _written(scratch, "shapes")[1]
    run_cut(spark, lambda k: cut_by_date(feed, "20270301", "20270309", k), scratch)  # keeps no trip with a shape
    assert _written(scratch, "shapes")[1] == []


def test_chained_cut_finds_its_seeds_once_per_seeding_table(spark):
    cut = cut_bbox_then_date(sample(spark), "0.5,0.5,2.5,1.5", "20270301", "20270331")
    for table, own in (("stop_times", 1), ("stops", 1), ("agency", 0)):
        plan = cut.feed[table]._jdf.queryExecution().optimizedPlan().toString()
        # trips, calendar and calendar_dates are each filtered by the trips of the box
        assert plan.count("stop_sequence#") <= 3 + own, table
    assert {r.stop_id for r in cut.feed["stops"].collect()} == {"A", "B", "D"}
