"""Id sets are broadcast only behind a measured size, with sort-merge beyond it."""

from __future__ import annotations

from tables import data_dir
from transitslice.feed import Feed
from transitslice.jobs import bbox
from transitslice.operators.repair import EMPTIED, FAILED, repair
from transitslice.plans.extract import Keeper

THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_measured_seed_set_is_broadcast_even_with_a_tiny_session_threshold(spark, capsys):
    before = spark.conf.get(THRESHOLD)
    try:
        spark.conf.set(THRESHOLD, "1024")
        plan = _plan(bbox.bbox_stop_times(spark, data_dir("sf0.001")), capsys)
        assert "BroadcastHashJoin" in plan
        spark.conf.set(THRESHOLD, "-1")
        plan = _plan(bbox.bbox_stop_times(spark, data_dir("sf0.001")), capsys)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    finally:
        spark.conf.set(THRESHOLD, before)


def test_repair_moves_no_rows_when_few_of_many_ids_are_dangling(spark, capsys):
    tables = {
        "agency": spark.createDataFrame([("a",)], "agency_id string"),
        "routes": spark.createDataFrame([("r", "a"), ("q", "none")], "route_id string, agency_id string"),
        "stops": spark.createDataFrame([("s", None)], "stop_id string, parent_station string"),
        "calendar": spark.createDataFrame([("w",)], "service_id string"),
        "trips": spark.range(500).selectExpr("concat('t', id) AS trip_id", "if(id = 7, 'none', 'r') AS route_id", "'w' AS service_id"),
        "stop_times": spark.range(503).selectExpr("if(id = 502, null, concat('t', id)) AS trip_id", "if(id = 9, 'none', 's') AS stop_id"),
    }
    keeper = Keeper(spark)
    keeper.limit = 2000  # less than the trip ids take
    try:
        marked = repair(Feed(tables), keeper)
        joins = [line for line in _plan(marked["stop_times"], capsys).splitlines() if "LeftOuter" in line]
        # the two joins of stop_times come first, then those by which the cached ids were found
        assert len(joins) >= 2 and all("BroadcastHashJoin" in line for line in joins[:2])
        lost = {(r.trip_id, r.stop_id): r[FAILED] for r in marked["stop_times"].collect() if r[FAILED]}
        assert lost == {("t7", "s"): ["trip_id"], ("t9", "none"): ["stop_id"], ("t500", "s"): ["trip_id"], ("t501", "s"): ["trip_id"],
                        (None, "s"): ["trip_id"]}
        assert {(r.route_id, r.agency_id, r[EMPTIED]) for r in marked["routes"].collect()} == {("r", "a", False), ("q", None, True)}
    finally:
        keeper.release()
