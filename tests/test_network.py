"""Islands, box sizes and service levels on small feeds. All rows are made up."""

from __future__ import annotations

from feeds import feed, sample
from transitslice.functions.dates import DateWindow
from transitslice.functions.geo import BBox
from transitslice.operators.network import islands, size_map
from transitslice.operators.service_days import stop_levels
from transitslice.plans.cuts import cut_by_bbox


def test_islands_follow_trips_transfers_and_stations(spark):
    calls = {"t1": "AB", "t2": ["B", "gone", "C"], "t3": ["gone", "F"]}
    tables = dict(
        stops=[{"stop_id": s} for s in "ABCDEFGHé"] + [{"stop_id": "I", "parent_station": "H"}, {"stop_id": "J", "parent_station": "gone"}],
        stop_times=[{"trip_id": t, "stop_id": s} for t, stops in calls.items() for s in stops] * 2,
        transfers=[{"from_stop_id": "é", "to_stop_id": "D", "transfer_type": 2}, {"from_stop_id": "E", "to_stop_id": "D", "transfer_type": 3},
                   {"from_stop_id": "G", "to_stop_id": "gone", "transfer_type": 0}, {"from_stop_id": "J", "to_stop_id": "gone", "transfer_type": 0}])
    got = {r.stop_id: (r.island, r.island_stops) for r in islands(feed(spark, **tables)).collect()}
    assert got == {**dict.fromkeys("ABC", ("A", 3)), **dict.fromkeys("Dé", ("D", 2)), **dict.fromkeys("HI", ("H", 2)),
                   **{s: (s, 1) for s in "EFGJ"}}


def test_long_chains_are_one_island(spark):
    stops = [f"{i:03}" for i in range(200)]
    pairs = [{"from_stop_id": b, "to_stop_id": a, "transfer_type": 0} for a, b in zip(stops, stops[1:])]
    found = islands(feed(spark, stops=[{"stop_id": s} for s in stops], transfers=pairs)).select("island", "island_stops").distinct().collect()
    assert [tuple(r) for r in found] == [("000", 200)]


def test_each_cell_equals_the_box_cut(spark):
    own = sample(spark)
    rows = size_map(own["stops"], own["stop_times"]).collect()
    assert sum(r.stops_in_cell for r in rows) == 6  # two stops have no position
    for r in rows:
        south, west = r.lat_cell / 8, r.lon_cell / 8
        cut = cut_by_bbox(own, BBox(west, south, west + 0.124, south + 0.124))
        assert (r.trips, r.stop_times, r.stops) == (
            cut.sets["seed_trips"].count(), cut.feed["stop_times"].count(), cut.feed["stops"].count()), r


def test_service_levels_of_a_window(spark):
    own = feed(
        spark, stops=[{"stop_id": "A"}, {"stop_id": "B"}],
        trips=[{"trip_id": "t", "service_id": "week"}, {"trip_id": "t", "service_id": "extra"}, {"trip_id": "u", "service_id": "extra"}],
        stop_times=[{"trip_id": "t", "stop_id": "A", "stop_sequence": n} for n in (1, 9, 9)] + [{"trip_id": "u", "stop_id": "A", "stop_sequence": 1}],
        calendar=[{"service_id": "week", "monday": 1, "start_date": "20260101", "end_date": "20271231"},
                  {"service_id": "week", "sunday": 1, "start_date": "20270229", "end_date": "20271231"}],
        calendar_dates=[{"service_id": "extra", "date": d, "exception_type": k} for d, k in
                        (("20270303", 1), ("20270304", 1), ("20270304", 2), ("20270401", 1), ("20270308", 1))])
    got = stop_levels(*(own[t] for t in ("stops", "stop_times", "trips", "calendar", "calendar_dates")), DateWindow.parse("20270301", "20270314"))
    # Mondays are the 1st and the 8th; the extra service runs on the 3rd and the 8th
    assert {r.stop_id: (r.service_days, r.calls, str(r.busiest_day)) for r in got.collect()} == {
        "A": (3, 2 + 3 + 3, "2027-03-03"), "B": (0, 0, "None")}
