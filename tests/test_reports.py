"""Reports: estimates, required tables, quarantine, laws of the cuts."""

from __future__ import annotations

import os
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feeds import sample
from tables import data_dir
from transitslice.functions.dates import DateWindow
from transitslice.jobs import bbox, reports
from transitslice.operators.service_days import stop_levels
from transitslice.plans.cuts import cut_by_bbox
from transitslice.sources.parquet import read_feed_parquet


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_approx_summary_within_five_percent(spark, folder):
    exact = {r.kind: r.ids for r in reports.feed_summary(spark, data_dir(folder)).collect()}
    approx = {r.kind: r.ids_estimate for r in reports.feed_summary_approx(spark, data_dir(folder)).collect()}
    assert set(exact) == set(approx)
    for kind, n in exact.items():
        assert abs(approx[kind] - n) <= 0.05 * n, kind


def test_typed_calendar_dates_quarantine(spark, scratch):
    q = os.path.join(scratch, "q")
    typed = reports.typed_calendar_dates(spark, data_dir("odd"), quarantine_dir=q)
    bad = spark.read.parquet(os.path.join(q, "calendar_dates"))
    total = read_feed_parquet(spark, data_dir("odd"))["calendar_dates"].count()
    assert typed.count() + bad.count() == total
    assert dict(typed.dtypes)["date"] == "date"
    assert {r.failing_column for r in bad.collect()} <= {"date"}


def test_service_date_range_format(spark):
    row = reports.service_date_range(spark, data_dir("sf0.001")).collect()[0]
    assert row.service_start.endswith(" 00:00:00") and len(row.service_start) == 19


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.floats(2.5, 3.0), st.floats(44.0, 44.4), st.floats(0.05, 0.5), st.floats(0.05, 0.3),
       st.floats(0.0, 0.3))
def test_enlarging_the_box_never_removes_trips(spark, lon, lat, w, h, grow):
    feed = read_feed_parquet(spark, data_dir("sf0.001"))
    small = f"{lon},{lat},{lon + w},{lat + h}"
    large = f"{lon - grow},{lat - grow},{lon + w + grow},{lat + h + grow}"
    a = cut_by_bbox(feed, small).sets["seed_trips"]
    b = cut_by_bbox(feed, large).sets["seed_trips"]
    assert a.subtract(b).count() == 0


def test_whole_world_box_keeps_every_trip_with_a_located_stop(spark):
    feed_dir = data_dir("sf0.001")
    feed = read_feed_parquet(spark, feed_dir)
    seeds = cut_by_bbox(feed, "-180,-90,180,90").sets["seed_trips"]
    located = (feed["stops"].where("stop_lat IS NOT NULL AND stop_lon IS NOT NULL AND NOT isnan(stop_lat) "
                                   "AND NOT isnan(stop_lon)").select("stop_id"))
    expected = feed["stop_times"].join(located, "stop_id", "left_semi").select("trip_id").distinct()
    assert seeds.count() == expected.count()
    assert bbox.stops_in_bbox(spark, feed_dir, "-180,-90,180,90").count() == located.distinct().count()


def test_counts_of_a_stop_meet_the_dates_in_one_task(spark):
    """Dealt out by stop and date, or by service, every task would hold nearly all stops on all dates."""
    feed = sample(spark)
    levels = stop_levels(*[feed[t] for t in ("stops", "stop_times", "trips", "calendar", "calendar_dates")], DateWindow.parse("20270101", "20271231"))
    plan = levels._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(stop_id" in plan and not re.search(r"hashpartitioning\(stop_id#\d+, service_date", plan)
