"""Chained cut: a date cut applied to the output of a box cut, tables by job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.cuts import Cut, cut_bbox_then_date
from ..plans.extract import Measured
from ..sources.parquet import read_feed_parquet
from . import defaults
from .bbox import BOX_SEED_SQL
from .sql import strict_date_sql

_S = "2027-03-01"
_E = "2027-06-30"

# Reference SQL (DuckDB) for the default box and window.
CHAIN_SEED_SQL = BOX_SEED_SQL + f""", box_services AS (
  SELECT DISTINCT service_id FROM kept_trips WHERE service_id IS NOT NULL
), chained_services AS (
  SELECT service_id FROM box_services WHERE service_id IN (
    SELECT service_id FROM calendar
    WHERE {strict_date_sql('start_date')} >= DATE '{_S}' AND {strict_date_sql('end_date')} <= DATE '{_E}'
    UNION SELECT service_id FROM calendar_dates
    WHERE {strict_date_sql('date')} BETWEEN DATE '{_S}' AND DATE '{_E}')
), chained_trips AS (
  SELECT * FROM kept_trips WHERE service_id IN (SELECT service_id FROM chained_services)
)
"""
BBOX_THEN_DATE_SERVICES_SQL = CHAIN_SEED_SQL + "SELECT service_id FROM chained_services"
BBOX_THEN_DATE_TRIPS_SQL = CHAIN_SEED_SQL + "SELECT * FROM chained_trips"
BBOX_THEN_DATE_STOP_TIMES_SQL = (CHAIN_SEED_SQL
                                 + "SELECT * FROM stop_times WHERE trip_id IN (SELECT trip_id FROM chained_trips)")
BBOX_THEN_DATE_STOPS_SQL = CHAIN_SEED_SQL + """SELECT * FROM stops WHERE stop_id IN (
  SELECT stop_id FROM stop_times WHERE trip_id IN (SELECT trip_id FROM chained_trips))"""


def chained_cut(spark: SparkSession, feed_dir: str, box: str = defaults.BOX, start: str = defaults.START,
                end: str = defaults.END) -> Cut:
    """The lazy chained cut; box seeds, chained services and trip ids are measured."""
    measured = Measured(spark, ("stops_in_box", "seed_trips", "services", "trips"))
    return cut_bbox_then_date(read_feed_parquet(spark, feed_dir), box, start, end, measured)


def bbox_then_date_services(spark: SparkSession, feed_dir: str, box: str = defaults.BOX,
                            start: str = defaults.START, end: str = defaults.END) -> DataFrame:
    return chained_cut(spark, feed_dir, box, start, end).sets["services"]


def bbox_then_date_trips(spark: SparkSession, feed_dir: str, box: str = defaults.BOX,
                         start: str = defaults.START, end: str = defaults.END) -> DataFrame:
    return chained_cut(spark, feed_dir, box, start, end).table("trips")


def bbox_then_date_stop_times(spark: SparkSession, feed_dir: str, box: str = defaults.BOX,
                              start: str = defaults.START, end: str = defaults.END) -> DataFrame:
    return chained_cut(spark, feed_dir, box, start, end).table("stop_times")


def bbox_then_date_stops(spark: SparkSession, feed_dir: str, box: str = defaults.BOX,
                         start: str = defaults.START, end: str = defaults.END) -> DataFrame:
    return chained_cut(spark, feed_dir, box, start, end).table("stops")
