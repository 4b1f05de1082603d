"""Tiny hand-written feeds for unit tests of the cut semantics.

All rows are made up for the tests. Columns a test does not care about are
filled with nulls, so each feed states only what matters.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from transitslice.feed import Feed
from transitslice.schema import SCHEMAS


def table(spark: SparkSession, role: str, rows: list[dict]):
    schema = SCHEMAS[role]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def feed(spark: SparkSession, **tables: list[dict]) -> Feed:
    """A feed of the given tables; required tables not given are empty."""
    out = {}
    for role in ("agency", "calendar", "calendar_dates", "feed_info", "routes", "stops", "stop_times", "trips"):
        out[role] = table(spark, role, tables.pop(role, []))
    for role, rows in tables.items():
        out[role] = table(spark, role, rows)
    return Feed(out)


def sample(spark: SparkSession) -> Feed:
    """Two agencies, three routes, four trips; stops A..F on a line of longitudes.

    Box "0.5,0.5,2.5,1.5" holds stops B (lon 1) and C (lon 2, on the edge).
    Trip t1 calls A,B,D; t2 calls E,F; t3 (no trips row) calls C; t4 calls F, D.
    """
    stops = [
        {"stop_id": "A", "stop_lat": 1.0, "stop_lon": 0.0},
        {"stop_id": "B", "stop_lat": 1.0, "stop_lon": 1.0, "parent_station": "P"},
        {"stop_id": "C", "stop_lat": 1.5, "stop_lon": 2.5},
        {"stop_id": "D", "stop_lat": 1.0, "stop_lon": 3.0},
        {"stop_id": "E", "stop_lat": None, "stop_lon": 1.0},
        {"stop_id": "F", "stop_lat": float("nan"), "stop_lon": 1.0},
        {"stop_id": "P", "stop_lat": 9.0, "stop_lon": 9.0, "location_type": 1},
        {"stop_id": "001", "stop_lat": 1.0, "stop_lon": 1.0},
    ]
    stop_times = [
        {"trip_id": "t1", "stop_id": "A", "stop_sequence": 1},
        {"trip_id": "t1", "stop_id": "B", "stop_sequence": 2},
        {"trip_id": "t1", "stop_id": "D", "stop_sequence": 3},
        {"trip_id": "t1", "stop_id": "D", "stop_sequence": 3},
        {"trip_id": "t2", "stop_id": "E", "stop_sequence": 1},
        {"trip_id": "t2", "stop_id": "F", "stop_sequence": 2},
        {"trip_id": "t3", "stop_id": "C", "stop_sequence": 1},
        {"trip_id": "t4", "stop_id": "F", "stop_sequence": 1},
        {"trip_id": "t4", "stop_id": "1", "stop_sequence": 2},
    ]
    trips = [
        {"route_id": "r1", "service_id": "s1", "trip_id": "t1", "shape_id": "sh1"},
        {"route_id": "r1", "service_id": "s1", "trip_id": "t1", "shape_id": "sh1"},
        {"route_id": "r2", "service_id": "s2", "trip_id": "t2", "shape_id": None},
        {"route_id": "r3", "service_id": "s3", "trip_id": "t4", "shape_id": "sh3"},
    ]
    routes = [
        {"route_id": "r1", "agency_id": "a1", "route_type": 3},
        {"route_id": "r2", "agency_id": "a2", "route_type": 3},
        {"route_id": "r3", "agency_id": None, "route_type": 3},
    ]
    agency = [{"agency_id": "a1", "agency_name": "One"}, {"agency_id": "a2", "agency_name": "Two"}]
    calendar = [
        {"service_id": "s1", "start_date": "20270101", "end_date": "20271231", "monday": 1},
        {"service_id": "s2", "start_date": "20270301", "end_date": "20270331", "monday": 1},
        {"service_id": "s3", "start_date": "2027-03-01", "end_date": "20270331", "monday": 1},
    ]
    calendar_dates = [
        {"service_id": "s1", "date": "20270310", "exception_type": 2},
        {"service_id": "s1", "date": "20260101", "exception_type": 1},
        {"service_id": "s9", "date": "20270311", "exception_type": 1},
        {"service_id": "s3", "date": "20270229", "exception_type": 1},
    ]
    shapes = [
        {"shape_id": "sh1", "shape_pt_sequence": 1, "shape_pt_lat": 50.0, "shape_pt_lon": 50.0},
        {"shape_id": "sh3", "shape_pt_sequence": 1, "shape_pt_lat": 1.0, "shape_pt_lon": 1.0},
    ]
    frequencies = [
        {"trip_id": "t3", "start_time": "06:00:00", "end_time": "26:00:00", "headway_secs": 600},
        {"trip_id": "t2", "start_time": "06:00:00", "end_time": "07:00:00", "headway_secs": 600},
    ]
    transfers = [
        {"from_stop_id": "B", "to_stop_id": "D", "transfer_type": 0},
        {"from_stop_id": "B", "to_stop_id": "B", "transfer_type": 0},
        {"from_stop_id": "B", "to_stop_id": "E", "transfer_type": 0},
    ]
    feed_info = [{"feed_publisher_name": " Pub ", "feed_publisher_url": "u", "feed_lang": "en"}]
    return feed(spark, stops=stops, stop_times=stop_times, trips=trips, routes=routes, agency=agency,
                calendar=calendar, calendar_dates=calendar_dates, shapes=shapes, frequencies=frequencies,
                transfers=transfers, feed_info=feed_info)
