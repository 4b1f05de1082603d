"""Agency cut, table by table: the routes of chosen agencies and all their trips need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.seeds import agency_set, routes_of_agencies
from ..plans.cuts import Cut, cut_by_agency
from ..plans.extract import Measured
from ..sources.parquet import read_feed_parquet
from . import defaults

_IDS = ", ".join(f"'{a}'" for a in defaults.AGENCIES)

# Reference SQL (DuckDB) for the default agencies.
AGENCY_SEED_SQL = f"""
WITH kept_routes AS (
  SELECT * FROM routes WHERE agency_id IN ({_IDS})
), kept_trips AS (
  SELECT * FROM trips WHERE route_id IN (SELECT route_id FROM kept_routes)
), kept_stop_ids AS (
  SELECT DISTINCT stop_id FROM stop_times WHERE trip_id IN (SELECT trip_id FROM kept_trips)
)
"""
AGENCY_AGENCY_SQL = f"SELECT * FROM agency WHERE agency_id IN ({_IDS})"
AGENCY_ROUTES_SQL = AGENCY_SEED_SQL + "SELECT * FROM kept_routes"
AGENCY_TRIPS_SQL = AGENCY_SEED_SQL + "SELECT * FROM kept_trips"
AGENCY_SERVICES_SQL = AGENCY_SEED_SQL + "SELECT DISTINCT service_id FROM kept_trips WHERE service_id IS NOT NULL"
AGENCY_SHAPES_SQL = AGENCY_SEED_SQL + "SELECT * FROM shapes WHERE shape_id IN (SELECT shape_id FROM kept_trips)"
AGENCY_CALENDAR_SQL = AGENCY_SEED_SQL + "SELECT * FROM calendar WHERE service_id IN (SELECT service_id FROM kept_trips)"
AGENCY_CALENDAR_DATES_SQL = (AGENCY_SEED_SQL
                             + "SELECT * FROM calendar_dates WHERE service_id IN (SELECT service_id FROM kept_trips)")
AGENCY_FREQUENCIES_SQL = AGENCY_SEED_SQL + "SELECT * FROM frequencies WHERE trip_id IN (SELECT trip_id FROM kept_trips)"
AGENCY_STOP_TIMES_SQL = AGENCY_SEED_SQL + "SELECT * FROM stop_times WHERE trip_id IN (SELECT trip_id FROM kept_trips)"
AGENCY_STOPS_SQL = AGENCY_SEED_SQL + "SELECT * FROM stops WHERE stop_id IN (SELECT stop_id FROM kept_stop_ids)"
AGENCY_TRANSFERS_SQL = AGENCY_SEED_SQL + """SELECT * FROM transfers
WHERE from_stop_id IN (SELECT stop_id FROM kept_stop_ids) AND to_stop_id IN (SELECT stop_id FROM kept_stop_ids)"""


def agency_cut(spark: SparkSession, feed_dir: str, agencies=defaults.AGENCIES) -> Cut:
    """The lazy agency cut; kept route and trip ids are measured so that small ones are broadcast."""
    return cut_by_agency(read_feed_parquet(spark, feed_dir), agencies, Measured(spark, ("routes", "trips")))


def agency_agency(spark: SparkSession, feed_dir: str, agencies=defaults.AGENCIES) -> DataFrame:
    agency = read_feed_parquet(spark, feed_dir, ("agency",))["agency"]
    return agency.where(agency["agency_id"].isin(agency_set(agencies)))


def agency_routes(spark: SparkSession, feed_dir: str, agencies=defaults.AGENCIES) -> DataFrame:
    feed = read_feed_parquet(spark, feed_dir, ("agency", "routes"))
    return routes_of_agencies(feed["routes"], agency_set(agencies), feed["agency"])


def agency_trips(spark: SparkSession, feed_dir: str, agencies=defaults.AGENCIES) -> DataFrame:
    return agency_cut(spark, feed_dir, agencies).table("trips")


def agency_services(spark: SparkSession, feed_dir: str, agencies=defaults.AGENCIES) -> DataFrame:
    return agency_cut(spark, feed_dir, agencies).sets["services"]


def agency_shapes(spark: SparkSession, feed_dir: str, agencies=defaults.AGENCIES) -> DataFrame:
    return agency_cut(spark, feed_dir, agencies).table("shapes")


def agency_calendar(spark: SparkSession, feed_dir: str, agencies=defaults.AGENCIES) -> DataFrame:
    return agency_cut(spark, feed_dir, agencies).table("calendar")


def agency_calendar_dates(spark: SparkSession, feed_dir: str, agencies=defaults.AGENCIES) -> DataFrame:
    return agency_cut(spark, feed_dir, agencies).table("calendar_dates")


def agency_frequencies(spark: SparkSession, feed_dir: str, agencies=defaults.AGENCIES) -> DataFrame:
    return agency_cut(spark, feed_dir, agencies).table("frequencies")


def agency_stop_times(spark: SparkSession, feed_dir: str, agencies=defaults.AGENCIES) -> DataFrame:
    return agency_cut(spark, feed_dir, agencies).table("stop_times")


def agency_stops(spark: SparkSession, feed_dir: str, agencies=defaults.AGENCIES) -> DataFrame:
    return agency_cut(spark, feed_dir, agencies).table("stops")


def agency_transfers(spark: SparkSession, feed_dir: str, agencies=defaults.AGENCIES) -> DataFrame:
    return agency_cut(spark, feed_dir, agencies).table("transfers")
