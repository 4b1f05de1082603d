"""Collections whose feeds differ in ordinary ways, and feeds without optional columns. All rows are made up."""

from __future__ import annotations

import csv
import os
import zipfile

import pytest

from feeds import sample
from transitslice.plans.cuts import cut_by_agency, cut_by_bbox, cut_by_date
from transitslice.plans.extract import run_cut

SCHEMA = "feed_id string, files array<struct<file_name: string, text: string>>"
WORLD = "-180,-90,180,90"
PLAIN = {
    "agency.txt": "agency_id,agency_name\na1,One\n", "routes.txt": "route_id,agency_id\nr1,a1\n",
    "trips.txt": "trip_id,route_id,service_id\nt1,r1,s1\n", "stops.txt": 'stop_id,stop_lat,stop_lon,shelter\ns,44.2,3,"a\nb"\n',
    "stop_times.txt": "trip_id,stop_id\nt1,s\n", "calendar.txt": "service_id,start_date,end_date\ns1,20270301,20270331\n",
    "calendar_dates.txt": "service_id,date,exception_type\n", "feed_info.txt": "feed_publisher_name,feed_id\nP,own\n",
    "shapes.txt": "shape_id,shape_pt_sequence\nx,1\n",
}
ODD = PLAIN | {"stops.txt": "stop_id,stop_lat,stop_lon,Shelter,Stop_ID\ns,44.2,3,x,other\n"}


def _table(spark, folder: str, feeds: dict[str, dict[str, str]], parts: int = 1) -> str:
    rows = [(name, list(files.items())) for name, files in feeds.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(parts).write.parquet(os.path.join(folder, "archives.parquet"))
    return folder


@pytest.mark.parametrize("cut", [
    lambda feed, k: cut_by_bbox(feed, WORLD, k), lambda feed, k: cut_by_date(feed, "20270101", "20271231", k),
    lambda feed, k: cut_by_agency(feed, "a1", k)])
def test_cuts_without_shape_ids(spark, scratch, cut):
    feed = sample(spark)
    feed = feed.replace(trips=feed["trips"].drop("shape_id"))
    rows = {r["table"]: r.rows for r in run_cut(spark, lambda k: cut(feed, k), scratch).collect()}
    assert "shapes" not in rows and rows["trips"] > 0
