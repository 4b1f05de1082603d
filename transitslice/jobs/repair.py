"""Delivering a feed without dangling references."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.repair import EMPTIED, FAILED, repair
from ..plans.extract import Keeper
from ..session import coalesced_caches, work_dir
from ..sources import fs
from ..sources.csv import check_output, write_table_csv
from ..sources.parquet import read_feed_parquet

# Reference SQL (DuckDB): what is written, dropped and emptied per table.
REPAIR_FEED_SQL = """WITH services AS (SELECT service_id FROM calendar UNION SELECT service_id FROM calendar_dates),
marked_trips AS (
  SELECT *, route_id IN (SELECT route_id FROM routes) AND service_id IN (SELECT service_id FROM services) AS ok FROM trips
), good_trips AS (SELECT DISTINCT trip_id FROM marked_trips WHERE ok),
marked AS (
  SELECT 'trips' AS "table", ok, shape_id IS NOT NULL AND shape_id NOT IN (SELECT shape_id FROM shapes) AS lost FROM marked_trips
  UNION ALL SELECT 'routes', true, agency_id IS NOT NULL AND agency_id NOT IN (SELECT agency_id FROM agency) FROM routes
  UNION ALL SELECT 'stops', true, parent_station IS NOT NULL AND parent_station NOT IN (SELECT stop_id FROM stops) FROM stops
  UNION ALL SELECT 'stop_times', trip_id IN (SELECT trip_id FROM good_trips) AND stop_id IN (SELECT stop_id FROM stops), false FROM stop_times
  UNION ALL SELECT 'frequencies', trip_id IN (SELECT trip_id FROM good_trips), false FROM frequencies
  UNION ALL SELECT 'transfers', from_stop_id IN (SELECT stop_id FROM stops) AND to_stop_id IN (SELECT stop_id FROM stops), false FROM transfers
  UNION ALL SELECT 'agency', true, false FROM agency
  UNION ALL SELECT 'feed_info', true, false FROM feed_info
  UNION ALL SELECT 'calendar', true, false FROM calendar
  UNION ALL SELECT 'calendar_dates', true, false FROM calendar_dates
  UNION ALL SELECT 'shapes', true, false FROM shapes
)
SELECT "table", count(*) FILTER (WHERE ok) AS kept, count(*) FILTER (WHERE NOT ok) AS dropped,
  count(*) FILTER (WHERE ok AND lost) AS emptied
FROM marked GROUP BY "table" """


def repair_feed(spark: SparkSession, feed_dir: str, output: str | None = None, dropped: str | None = None) -> DataFrame:
    """Write the clean feed to ``output`` and the rows it lost to ``dropped``: (table, kept, dropped, emptied).

    Lost rows carry ``failed_reference``, the columns that name no row. Without
    a folder for them they go beside the feed.
    """
    feed = read_feed_parquet(spark, feed_dir).require()
    output = output or work_dir(spark, "repaired-feed")
    dropped = dropped or f"{output.rstrip('/')}-dropped"
    check_output(spark, output, (feed_dir,))
    keeper = Keeper(spark)
    rows = []
    with coalesced_caches(spark):
        try:
            for role, table in repair(feed, keeper).items():
                seen = Observation()
                clean = table.where(F.size(FAILED) == 0).observe(seen, F.count_if(EMPTIED).alias("emptied")).drop(FAILED, EMPTIED)
                kept = write_table_csv(clean, fs.join(output, f"{role}.txt"))["rows"]
                lost = table.where(F.size(FAILED) > 0).withColumn("failed_reference", F.array_join(FAILED, ",")).drop(FAILED, EMPTIED)
                rows.append((role, kept, write_table_csv(lost, fs.join(dropped, f"{role}.txt"))["rows"], int(seen.get["emptied"])))
        finally:
            keeper.release()
    return spark.createDataFrame(rows, "table string, kept long, dropped long, emptied long")
