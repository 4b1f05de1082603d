"""Box cut, table by table: what a cut to a bounding box keeps of each table.

A stop is in the box when its own coordinates are (edges inclusive); seed
trips are the trips with at least one call at such a stop, found through
stop_times, trips missing from trips included. Each job builds the whole lazy
cut and returns one of its tables, so only the plan that table needs runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.geo import BBox
from ..operators import seeds
from ..operators.reports import cut_counts
from ..plans.cuts import Cut, cut_by_bbox
from ..plans.extract import Measured
from ..sources.parquet import read_feed_parquet
from . import defaults
from .sql import box_sql



def box_seed_sql(box: str) -> str:
    """Reference SQL (DuckDB) prefix: the shared seed of every table of a box cut."""
    b = BBox.parse(box)
    return f"""
WITH in_box AS (
  SELECT DISTINCT stop_id FROM stops WHERE stop_id IS NOT NULL AND {box_sql(b.lon_min, b.lat_min, b.lon_max, b.lat_max)}
), seed AS (
  SELECT DISTINCT trip_id FROM stop_times
  WHERE trip_id IS NOT NULL AND stop_id IN (SELECT stop_id FROM in_box)
), kept_trips AS (
  SELECT * FROM trips WHERE trip_id IN (SELECT trip_id FROM seed)
), kept_routes AS (
  SELECT * FROM routes WHERE route_id IN (SELECT route_id FROM kept_trips)
), kept_stop_ids AS (
  SELECT DISTINCT stop_id FROM stop_times WHERE trip_id IN (SELECT trip_id FROM seed)
)
"""


# Reference SQL (DuckDB) for the default box.
BOX_SEED_SQL = box_seed_sql(defaults.BOX)

STOPS_IN_BBOX_SQL = BOX_SEED_SQL + "SELECT stop_id FROM in_box"
BBOX_SEED_TRIPS_SQL = BOX_SEED_SQL + "SELECT trip_id FROM seed"
BBOX_TRIPS_SQL = BOX_SEED_SQL + "SELECT * FROM kept_trips"
BBOX_SERVICES_SQL = BOX_SEED_SQL + "SELECT DISTINCT service_id FROM kept_trips WHERE service_id IS NOT NULL"
BBOX_ROUTES_SQL = BOX_SEED_SQL + "SELECT * FROM kept_routes"
BBOX_AGENCY_SQL = BOX_SEED_SQL + "SELECT * FROM agency WHERE agency_id IN (SELECT agency_id FROM kept_routes)"
BBOX_SHAPES_SQL = BOX_SEED_SQL + "SELECT * FROM shapes WHERE shape_id IN (SELECT shape_id FROM kept_trips)"
BBOX_FEED_INFO_SQL = "SELECT * FROM feed_info"
BBOX_CALENDAR_SQL = BOX_SEED_SQL + "SELECT * FROM calendar WHERE service_id IN (SELECT service_id FROM kept_trips)"
BBOX_CALENDAR_DATES_SQL = (BOX_SEED_SQL
                           + "SELECT * FROM calendar_dates WHERE service_id IN (SELECT service_id FROM kept_trips)")
BBOX_FREQUENCIES_SQL = BOX_SEED_SQL + "SELECT * FROM frequencies WHERE trip_id IN (SELECT trip_id FROM seed)"
BBOX_STOP_TIMES_SQL = BOX_SEED_SQL + "SELECT * FROM stop_times WHERE trip_id IN (SELECT trip_id FROM seed)"
BBOX_STOPS_SQL = BOX_SEED_SQL + "SELECT * FROM stops WHERE stop_id IN (SELECT stop_id FROM kept_stop_ids)"
BBOX_TRANSFERS_SQL = BOX_SEED_SQL + """SELECT * FROM transfers
WHERE from_stop_id IN (SELECT stop_id FROM kept_stop_ids) AND to_stop_id IN (SELECT stop_id FROM kept_stop_ids)"""
BBOX_STOPS_WITH_PARENTS_SQL = BOX_SEED_SQL + """SELECT * FROM stops
WHERE stop_id IN (SELECT stop_id FROM kept_stop_ids)
   OR stop_id IN (SELECT parent_station FROM stops WHERE stop_id IN (SELECT stop_id FROM kept_stop_ids))"""
BBOX_CUT_COUNTS_SQL = BOX_SEED_SQL + """
SELECT 'stops_in_box' AS kind, (SELECT count(*) FROM in_box) AS ids
UNION ALL SELECT 'trips', (SELECT count(*) FROM seed)
UNION ALL SELECT 'routes', (SELECT count(DISTINCT route_id) FROM kept_trips)
UNION ALL SELECT 'agencies', (SELECT count(DISTINCT agency_id) FROM kept_routes)
UNION ALL SELECT 'services', (SELECT count(DISTINCT service_id) FROM kept_trips)
UNION ALL SELECT 'stops', (SELECT count(*) FROM kept_stop_ids)"""

# Kinds reported by the box cut and the id set each one counts.
BOX_COUNT_KINDS = [
    ("stops_in_box", "stops_in_box"), ("trips", "seed_trips"), ("routes", "routes"),
    ("agencies", "agencies"), ("services", "services"), ("stops", "stops"),
]


def box_cut(spark: SparkSession, feed_dir: str, box: str = defaults.BOX, with_parents: bool = False) -> Cut:
    """The lazy box cut; its seeds are measured so that small ones are broadcast."""
    measured = Measured(spark, ("stops_in_box", "seed_trips"))
    return cut_by_bbox(read_feed_parquet(spark, feed_dir), box, measured, with_parents=with_parents)


def stops_in_bbox(spark: SparkSession, feed_dir: str, box: str = defaults.BOX) -> DataFrame:
    """Distinct ids of stops inside the box: the seed of the box cut."""
    return seeds.stops_in_box(read_feed_parquet(spark, feed_dir, ("stops",))["stops"], BBox.parse(box))


def bbox_seed_trips(spark: SparkSession, feed_dir: str, box: str = defaults.BOX) -> DataFrame:
    """Distinct ids of trips calling at a stop inside the box."""
    return box_cut(spark, feed_dir, box).sets["seed_trips"]


def bbox_trips(spark: SparkSession, feed_dir: str, box: str = defaults.BOX) -> DataFrame:
    return box_cut(spark, feed_dir, box).table("trips")


def bbox_services(spark: SparkSession, feed_dir: str, box: str = defaults.BOX) -> DataFrame:
    return box_cut(spark, feed_dir, box).sets["services"]


def bbox_routes(spark: SparkSession, feed_dir: str, box: str = defaults.BOX) -> DataFrame:
    return box_cut(spark, feed_dir, box).table("routes")


def bbox_agency(spark: SparkSession, feed_dir: str, box: str = defaults.BOX) -> DataFrame:
    return box_cut(spark, feed_dir, box).table("agency")


def bbox_shapes(spark: SparkSession, feed_dir: str, box: str = defaults.BOX) -> DataFrame:
    return box_cut(spark, feed_dir, box).table("shapes")


def bbox_feed_info(spark: SparkSession, feed_dir: str, box: str = defaults.BOX) -> DataFrame:
    """The feed description, which a box cut carries over unchanged."""
    BBox.parse(box)
    return read_feed_parquet(spark, feed_dir, ("feed_info",))["feed_info"]


def bbox_calendar(spark: SparkSession, feed_dir: str, box: str = defaults.BOX) -> DataFrame:
    return box_cut(spark, feed_dir, box).table("calendar")


def bbox_calendar_dates(spark: SparkSession, feed_dir: str, box: str = defaults.BOX) -> DataFrame:
    return box_cut(spark, feed_dir, box).table("calendar_dates")


def bbox_frequencies(spark: SparkSession, feed_dir: str, box: str = defaults.BOX) -> DataFrame:
    return box_cut(spark, feed_dir, box).table("frequencies")


def bbox_stop_times(spark: SparkSession, feed_dir: str, box: str = defaults.BOX) -> DataFrame:
    return box_cut(spark, feed_dir, box).table("stop_times")


def bbox_stops(spark: SparkSession, feed_dir: str, box: str = defaults.BOX) -> DataFrame:
    return box_cut(spark, feed_dir, box).table("stops")


def bbox_transfers(spark: SparkSession, feed_dir: str, box: str = defaults.BOX) -> DataFrame:
    return box_cut(spark, feed_dir, box).table("transfers")


def bbox_stops_with_parents(spark: SparkSession, feed_dir: str, box: str = defaults.BOX) -> DataFrame:
    """Stops of the box cut plus the parent stations they name."""
    return box_cut(spark, feed_dir, box, with_parents=True).table("stops")


def bbox_cut_counts(spark: SparkSession, feed_dir: str, box: str = defaults.BOX) -> DataFrame:
    """Distinct counts the box cut reports (kind, ids)."""
    return cut_counts(box_cut(spark, feed_dir, box).sets, BOX_COUNT_KINDS)
