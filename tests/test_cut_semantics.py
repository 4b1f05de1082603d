"""Cut semantics on a tiny hand-written feed."""

from __future__ import annotations

import pytest

from feeds import sample
from transitslice import BBox, ParameterError, cut_bbox_then_date, cut_by_agency, cut_by_bbox, cut_by_date
from transitslice.errors import FeedIncompleteError

BOX = "0.5,0.5,2.5,1.5"


def col(df, name):
    return sorted(r[name] for r in df.collect())


@pytest.fixture(scope="module")
def tiny(spark):
    return sample(spark)


def test_stops_in_box_edges_inclusive_nulls_and_nan_never(tiny):
    cut = cut_by_bbox(tiny, BOX)
    assert col(cut.sets["stops_in_box"], "stop_id") == ["001", "B", "C"]


def test_seed_trips_include_trips_missing_from_trips(tiny):
    cut = cut_by_bbox(tiny, BOX)
    assert col(cut.sets["seed_trips"], "trip_id") == ["t1", "t3"]
    # t3 has no trips row: no trips row for it, but its stop_times and frequencies stay.
    assert col(cut.table("trips"), "trip_id") == ["t1", "t1"]
    assert "t3" in col(cut.table("stop_times"), "trip_id")
    assert col(cut.table("frequencies"), "trip_id") == ["t3"]


def test_trip_kept_whole_with_stops_outside_box_and_duplicates(tiny):
    cut = cut_by_bbox(tiny, BOX)
    st = cut.table("stop_times").where("trip_id = 't1'")
    assert col(st, "stop_id") == ["A", "B", "D", "D"]
    assert col(cut.table("stops"), "stop_id") == ["A", "B", "C", "D"]


def test_parent_station_only_with_parents(tiny):
    assert "P" not in col(cut_by_bbox(tiny, BOX).table("stops"), "stop_id")
    assert "P" in col(cut_by_bbox(tiny, BOX, with_parents=True).table("stops"), "stop_id")


def test_transfers_need_both_ends(tiny):
    got = sorted((r.from_stop_id, r.to_stop_id) for r in cut_by_bbox(tiny, BOX).table("transfers").collect())
    assert got == [("B", "B"), ("B", "D")]


def test_upper_tables_and_null_agency(tiny):
    cut = cut_by_bbox(tiny, BOX)
    assert col(cut.table("routes"), "route_id") == ["r1"]
    assert col(cut.table("agency"), "agency_id") == ["a1"]
    assert col(cut.table("shapes"), "shape_id") == ["sh1"]
    assert col(cut.table("calendar"), "service_id") == ["s1"]
    assert col(cut.table("calendar_dates"), "date") == ["20260101", "20270310"]
    assert cut.table("feed_info").collect()[0].feed_publisher_name == " Pub "


def test_ids_are_exact_text(tiny):
    # stop "001" is in the box but no stop_times row calls it; "1" is a different id.
    cut = cut_by_bbox(tiny, "0.9,0.9,1.1,1.1")
    assert col(cut.sets["stops_in_box"], "stop_id") == ["001", "B"]
    assert col(cut.sets["seed_trips"], "trip_id") == ["t1"]


def test_empty_and_inverted_box(tiny):
    cut = cut_by_bbox(tiny, "5,5,4,4")
    assert cut.table("trips").count() == 0
    assert cut.table("stop_times").count() == 0


def test_bad_box_text_fails():
    for text in ["1,2,3", "a,b,c,d", "nan,0,1,1", "0,0,inf,1"]:
        with pytest.raises(ParameterError):
            BBox.parse(text)


def test_date_cut_containment_and_exceptions(tiny):
    cut = cut_by_date(tiny, "20270301", "20270331")
    # s2 lies inside; s1 only through a removal (type 2) in the window; s9 only in
    # calendar_dates; s3's malformed start date and impossible exception date never match.
    assert col(cut.sets["services"], "service_id") == ["s1", "s2", "s9"]
    assert col(cut.table("calendar"), "service_id") == ["s1", "s2"]
    # calendars of window services come out whole, dates outside the window included
    assert "20260101" in col(cut.table("calendar_dates"), "date")
    # stop_times follow kept trips: t3 (no trips row) is gone in a date cut
    assert sorted(set(col(cut.table("stop_times"), "trip_id"))) == ["t1", "t2"]
    assert col(cut.table("frequencies"), "trip_id") == ["t2"]


def test_date_window_parsing():
    with pytest.raises(ParameterError):
        cut_by_date(None, "2027-03-01", "20270331")
    with pytest.raises(ParameterError):
        cut_by_date(None, "20270230", "20270331")


def test_agency_cut(tiny):
    cut = cut_by_agency(tiny, ["a2", "zz"])
    assert col(cut.table("agency"), "agency_id") == ["a2"]
    assert col(cut.table("routes"), "route_id") == ["r2"]
    assert col(cut.table("trips"), "trip_id") == ["t2"]
    assert col(cut.table("stops"), "stop_id") == ["E", "F"]
    assert col(cut.table("shapes"), "shape_id") == []
    with pytest.raises(ParameterError):
        cut_by_agency(tiny, [])


def test_chained_cut_is_date_cut_of_box_cut(tiny):
    chained = cut_bbox_then_date(tiny, BOX, "20270301", "20270331")
    assert col(chained.sets["services"], "service_id") == ["s1"]
    assert col(chained.table("trips"), "trip_id") == ["t1", "t1"]
    assert sorted(set(col(chained.table("stop_times"), "trip_id"))) == ["t1"]


def test_missing_required_table_is_named(tiny):
    smaller = tiny.replace(calendar=None, agency=None)
    with pytest.raises(FeedIncompleteError) as err:
        cut_by_bbox(smaller, BOX)
    assert err.value.missing == ["agency", "calendar"]


def test_feed_collection_cuts_each_feed_alone(spark, tiny):
    from pyspark.sql import functions as F

    from transitslice.feed import Feed

    other = tiny.replace(stops=tiny["stops"].withColumn("stop_lon", F.col("stop_lon") + 10))
    both = Feed({r: tiny[r].select(F.lit("x").alias("feed_id"), "*").unionByName(
        other[r].select(F.lit("y").alias("feed_id"), "*")) for r in tiny.roles()}, ("feed_id",))
    cut = cut_by_bbox(both, BOX)
    for name, single in (("x", cut_by_bbox(tiny, BOX)), ("y", cut_by_bbox(other, BOX))):
        for role in single.feed.roles():
            mine = cut.table(role).where(F.col("feed_id") == name).drop("feed_id")
            assert sorted(map(str, mine.collect())) == sorted(map(str, single.table(role).collect())), (name, role)


def test_agency_cut_of_single_agency_feed_without_agency_column(spark, tiny):
    routes = tiny["routes"].drop("agency_id")
    agency = tiny["agency"].where("agency_id = 'a1'")
    single = tiny.replace(routes=routes, agency=agency)
    assert col(cut_by_agency(single, ["a1"]).table("routes"), "route_id") == ["r1", "r2", "r3"]
    assert cut_by_agency(single, ["a2"]).table("routes").count() == 0
    # the box cut keeps the agency whole when routes name none
    assert col(cut_by_bbox(single, BOX).table("agency"), "agency_id") == ["a1"]
