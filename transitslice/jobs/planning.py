"""Reports that help to choose a cut: service at stops, sizes of possible boxes, islands of the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.dates import DateWindow
from ..operators import network
from ..operators.service_days import stop_levels
from ..sources.parquet import read_feed_parquet
from . import defaults
from .sql import strict_date_sql


def stop_service_levels(spark: SparkSession, feed_dir: str, start: str = defaults.START, end: str = defaults.END) -> DataFrame:
    """Days with service, scheduled calls and busiest day of every stop in a date window."""
    feed = read_feed_parquet(spark, feed_dir, ("stops", "stop_times", "trips", "calendar", "calendar_dates"))
    return stop_levels(feed["stops"], feed["stop_times"], feed["trips"], feed["calendar"], feed["calendar_dates"], DateWindow.parse(start, end))


def box_cut_size_map(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What a box cut of every grid cell, an eighth of a degree wide and high, would keep."""
    feed = read_feed_parquet(spark, feed_dir, ("stops", "stop_times"))
    return network.size_map(feed["stops"], feed["stop_times"])


def network_islands(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Parts of the network that no trip, transfer or station connects."""
    return network.islands(read_feed_parquet(spark, feed_dir, ("stops", "stop_times", "transfers")))


# Reference SQL (DuckDB), for the default parameters.
_DAYS = "[sunday, monday, tuesday, wednesday, thursday, friday, saturday]"
_WINDOW = " AND ".join(f"'{d[:4]}-{d[4:6]}-{d[6:]}'::DATE {sign} d" for d, sign in ((defaults.START, "<="), (defaults.END, ">=")))
STOP_SERVICE_LEVELS_SQL = f"""WITH weekly AS (
  SELECT service_id, unnest(generate_series({strict_date_sql('start_date')}, {strict_date_sql('end_date')}, INTERVAL 1 DAY))::DATE AS d, {_DAYS} AS days
  FROM calendar
), running AS (
  SELECT service_id, d FROM weekly WHERE days[dayofweek(d) + 1] = 1
  UNION SELECT service_id, {strict_date_sql('date')} FROM calendar_dates WHERE exception_type = 1
  EXCEPT SELECT service_id, {strict_date_sql('date')} FROM calendar_dates WHERE exception_type = 2
), calls AS (
  SELECT DISTINCT stop_id, d, trip_id, stop_sequence
  FROM stop_times JOIN trips USING (trip_id) JOIN running USING (service_id) WHERE {_WINDOW}
), daily AS (SELECT stop_id, d, count(*) AS n FROM calls GROUP BY ALL)
SELECT s.stop_id, count(d) AS service_days, coalesce(sum(n), 0)::BIGINT AS calls, first(d ORDER BY n DESC, d) AS busiest_day
FROM stops s LEFT JOIN daily USING (stop_id) GROUP BY s.stop_id"""
BOX_CUT_SIZE_MAP_SQL = """WITH cells AS (
  SELECT stop_id, floor(8 * stop_lat)::BIGINT AS lat_cell, floor(8 * stop_lon)::BIGINT AS lon_cell
  FROM stops WHERE isfinite(stop_lat) AND isfinite(stop_lon)
), cut AS (SELECT DISTINCT lat_cell, lon_cell, trip_id FROM cells JOIN stop_times USING (stop_id)
), kept AS (
  SELECT lat_cell, lon_cell, count(DISTINCT trip_id) AS trips, count(*) AS stop_times,
    count(DISTINCT stop_id) FILTER (WHERE stop_id IN (SELECT stop_id FROM stops)) AS stops
  FROM cut JOIN stop_times USING (trip_id) GROUP BY ALL
), held AS (SELECT lat_cell, lon_cell, count(*) AS stops_in_cell FROM cells GROUP BY ALL)
SELECT lat_cell, lon_cell, stops_in_cell, coalesce(trips, 0) AS trips, coalesce(stop_times, 0) AS stop_times, coalesce(stops, 0) AS stops
FROM held LEFT JOIN kept USING (lat_cell, lon_cell)"""
NETWORK_ISLANDS_SQL = """WITH RECURSIVE calls AS (
  SELECT DISTINCT trip_id, stop_id FROM stop_times WHERE stop_id IN (SELECT stop_id FROM stops)
), named AS (
  SELECT stop_id AS a, min(stop_id) OVER (PARTITION BY trip_id) AS b FROM calls
  UNION SELECT from_stop_id, to_stop_id FROM transfers WHERE transfer_type != 3
  UNION SELECT stop_id, parent_station FROM stops
), links AS (
  SELECT a, b FROM named WHERE a IN (SELECT stop_id FROM stops) AND b IN (SELECT stop_id FROM stops)
  UNION SELECT b, a FROM named WHERE a IN (SELECT stop_id FROM stops) AND b IN (SELECT stop_id FROM stops)
), reach AS (
  SELECT stop_id, stop_id AS other FROM stops UNION SELECT stop_id, b FROM reach JOIN links ON a = other
), island AS (SELECT stop_id, min(other) AS island FROM reach GROUP BY stop_id)
SELECT stop_id, island, count(*) OVER (PARTITION BY island) AS island_stops FROM island"""
