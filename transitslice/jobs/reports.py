"""Whole-feed reports: date range, id counts, dangling links, unreadable values,
required tables, and typed calendars with their quarantine."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports, typed
from ..operators.service_days import trips_per_date
from ..session import work_dir
from ..sources import fs
from ..sources.parquet import read_feed_parquet
from .sql import strict_date_sql

log = logging.getLogger(__name__)

# Reference SQL (DuckDB).
SERVICE_DATE_RANGE_SQL = f"""SELECT
  strftime(min({strict_date_sql('start_date')}), '%Y-%m-%d 00:00:00') AS service_start,
  strftime(max({strict_date_sql('end_date')}), '%Y-%m-%d 00:00:00') AS service_end
FROM calendar"""
FEED_SUMMARY_SQL = """
SELECT 'agencies' AS kind, count(DISTINCT agency_id) AS ids FROM agency
UNION ALL SELECT 'stops', count(DISTINCT stop_id) FROM stops
UNION ALL SELECT 'routes', count(DISTINCT route_id) FROM routes
UNION ALL SELECT 'trips', count(DISTINCT trip_id) FROM trips
UNION ALL SELECT 'services', count(DISTINCT service_id) FROM (
  SELECT service_id FROM calendar UNION ALL SELECT service_id FROM calendar_dates)
UNION ALL SELECT 'shapes', count(DISTINCT shape_id) FROM shapes"""
TYPED_CALENDAR_SQL = f"""SELECT monday, tuesday, wednesday, thursday, friday, saturday, sunday,
  {strict_date_sql('start_date')} AS start_date, {strict_date_sql('end_date')} AS end_date, service_id
FROM calendar WHERE {strict_date_sql('start_date')} IS NOT NULL AND {strict_date_sql('end_date')} IS NOT NULL"""
TYPED_CALENDAR_DATES_SQL = f"""SELECT service_id, {strict_date_sql('date')} AS date, exception_type
FROM calendar_dates WHERE {strict_date_sql('date')} IS NOT NULL"""


def _orphan_sql(child: str, column: str, parent_query: str, name: str) -> str:
    return (f"SELECT '{name}' AS link, count(*) AS rows, count(DISTINCT {column}) AS ids FROM {child} "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN ({parent_query})")


FEED_ORPHAN_REFERENCES_SQL = "\nUNION ALL ".join([
    _orphan_sql("routes", "agency_id", "SELECT agency_id FROM agency WHERE agency_id IS NOT NULL",
                "routes.agency_id->agency.agency_id"),
    _orphan_sql("trips", "route_id", "SELECT route_id FROM routes WHERE route_id IS NOT NULL",
                "trips.route_id->routes.route_id"),
    _orphan_sql("trips", "service_id", "SELECT service_id FROM calendar WHERE service_id IS NOT NULL "
                "UNION SELECT service_id FROM calendar_dates WHERE service_id IS NOT NULL",
                "trips.service_id->services"),
    _orphan_sql("trips", "shape_id", "SELECT shape_id FROM shapes WHERE shape_id IS NOT NULL",
                "trips.shape_id->shapes.shape_id"),
    _orphan_sql("stop_times", "trip_id", "SELECT trip_id FROM trips WHERE trip_id IS NOT NULL",
                "stop_times.trip_id->trips.trip_id"),
    _orphan_sql("stop_times", "stop_id", "SELECT stop_id FROM stops WHERE stop_id IS NOT NULL",
                "stop_times.stop_id->stops.stop_id"),
    _orphan_sql("frequencies", "trip_id", "SELECT trip_id FROM trips WHERE trip_id IS NOT NULL",
                "frequencies.trip_id->trips.trip_id"),
    _orphan_sql("transfers", "from_stop_id", "SELECT stop_id FROM stops WHERE stop_id IS NOT NULL",
                "transfers.from_stop_id->stops.stop_id"),
    _orphan_sql("transfers", "to_stop_id", "SELECT stop_id FROM stops WHERE stop_id IS NOT NULL",
                "transfers.to_stop_id->stops.stop_id"),
    _orphan_sql("stops", "parent_station", "SELECT stop_id FROM stops WHERE stop_id IS NOT NULL",
                "stops.parent_station->stops.stop_id"),
])


def _bad_sql(table: str, column: str, ok: str) -> str:
    return (f"SELECT '{table}' AS \"table\", '{column}' AS \"column\", "
            f"count(*) FILTER (WHERE {column} IS NOT NULL AND NOT coalesce({ok}, false)) AS bad FROM {table}")


_TIME = "regexp_full_match({c}, '[0-9]{{1,2}}:[0-5][0-9]:[0-5][0-9]')"
_LAT = "(NOT isnan({c}) AND {c} BETWEEN -90 AND 90)"
_LON = "(NOT isnan({c}) AND {c} BETWEEN -180 AND 180)"

FEED_TYPE_CHECK_SQL = "\nUNION ALL ".join(
    [_bad_sql(t, c, f"{strict_date_sql(c)} IS NOT NULL") for t, c in (
        ("calendar", "start_date"), ("calendar", "end_date"), ("calendar_dates", "date"),
        ("feed_info", "feed_start_date"), ("feed_info", "feed_end_date"))]
    + [_bad_sql(t, c, _TIME.format(c=c)) for t, c in (
        ("stop_times", "arrival_time"), ("stop_times", "departure_time"),
        ("frequencies", "start_time"), ("frequencies", "end_time"))]
    + [_bad_sql(t, c, _LAT.format(c=c)) for t, c in (("stops", "stop_lat"), ("shapes", "shape_pt_lat"))]
    + [_bad_sql(t, c, _LON.format(c=c)) for t, c in (("stops", "stop_lon"), ("shapes", "shape_pt_lon"))]
)


TRIPS_PER_SERVICE_DATE_SQL = f"""WITH weekly AS (
  SELECT service_id, unnest(generate_series({strict_date_sql('start_date')}, {strict_date_sql('end_date')}, INTERVAL 1 DAY))::DATE AS d,
    [sunday, monday, tuesday, wednesday, thursday, friday, saturday] AS days
  FROM calendar
), running AS (
  SELECT service_id, d FROM weekly WHERE days[dayofweek(d) + 1] = 1
  UNION SELECT service_id, {strict_date_sql('date')} FROM calendar_dates WHERE exception_type = 1 AND {strict_date_sql('date')} IS NOT NULL
  EXCEPT SELECT service_id, {strict_date_sql('date')} FROM calendar_dates WHERE exception_type = 2
)
SELECT d AS service_date, count(DISTINCT r.service_id) AS services, count(DISTINCT trip_id) AS trips
FROM running r LEFT JOIN trips t ON t.service_id = r.service_id GROUP BY d"""


def service_date_range(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Earliest valid calendar start and latest valid end, as ``YYYY-MM-DD 00:00:00``; printed and returned."""
    feed = read_feed_parquet(spark, feed_dir, ("calendar",))
    bounds = reports.service_date_range(feed["calendar"])
    row = bounds.first()
    print(f"Service start date: {row['service_start']}")
    print(f"Service end date: {row['service_end']}")
    return bounds


def trips_per_service_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Services and trips running on each date: (service_date, services, trips)."""
    feed = read_feed_parquet(spark, feed_dir, ("calendar", "calendar_dates", "trips"))
    return trips_per_date(feed["calendar"], feed["calendar_dates"], feed["trips"])


def feed_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.feed_summary(read_feed_parquet(spark, feed_dir))


def feed_summary_approx(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.feed_summary_approx(read_feed_parquet(spark, feed_dir))


def feed_orphan_references(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.orphan_references(read_feed_parquet(spark, feed_dir))


def feed_type_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.type_check(read_feed_parquet(spark, feed_dir))


def check_required_tables(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per role (table, required, present); then fail naming missing required tables."""
    feed = read_feed_parquet(spark, feed_dir)
    rows = reports.required_tables(spark, feed)
    if feed.missing_required():
        rows.show(truncate=False)
        feed.require()
    return rows


def _typed_job(spark: SparkSession, feed_dir: str, role: str, make, quarantine_dir: str | None) -> DataFrame:
    feed = read_feed_parquet(spark, feed_dir, (role,))
    result = make(feed[role])
    target = quarantine_dir or work_dir(spark, f"quarantine-{role}")
    result.quarantine.write.mode("overwrite").parquet(fs.join(target, role))
    log.info("quarantined %s rows written to %s", role, target)
    return result.rows


def typed_calendar(spark: SparkSession, feed_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Calendar with date columns; unreadable rows written to ``quarantine_dir``."""
    return _typed_job(spark, feed_dir, "calendar", typed.typed_calendar, quarantine_dir)


def typed_calendar_dates(spark: SparkSession, feed_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Calendar exceptions with a date column; unreadable rows written to ``quarantine_dir``."""
    return _typed_job(spark, feed_dir, "calendar_dates", typed.typed_calendar_dates, quarantine_dir)
