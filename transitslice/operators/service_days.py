"""Which services, and how many trips, run on each date, and how well stops are served."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import DateWindow, strict_date

# Day columns of calendar in the order of Spark's weekday numbers (Monday is 0).
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

# Rows of stop_times that one task holds, roughly.
TASK_ROWS = 1_000_000


def running_services(calendar: DataFrame, calendar_dates: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Distinct (service_id, service_date) on which a service runs, within ``window`` if there is one.

    Weekly patterns and added dates count unless an exception removes the date,
    even when another adds it. Rows with an unreadable date are skipped.
    """
    first, last, within = strict_date("start_date"), strict_date("end_date"), F.lit(True)
    if window:
        first, last = F.when(first.isNotNull(), F.greatest(first, F.lit(window.start))), F.when(last.isNotNull(), F.least(last, F.lit(window.end)))
        within = F.col("service_date").between(window.start, window.end)
    runs = F.get(F.array(*[F.col(d).try_cast("int") for d in WEEKDAYS]), F.weekday("service_date")) == 1
    weekly = (
        calendar.withColumn("first", first).withColumn("last", last)
        .where("service_id is not null and first <= last")
        .withColumn("service_date", F.explode(F.sequence("first", "last"))).where(runs).select("service_id", "service_date")
    )
    dated = calendar_dates.select("service_id", strict_date("date").alias("service_date"), F.col("exception_type").try_cast("int").alias("kind"))
    dated = dated.where("service_id is not null and service_date is not null").where(within)
    added = dated.where("kind = 1").drop("kind")
    removed = dated.where("kind = 2").drop("kind").distinct()
    return weekly.union(added).distinct().join(removed, ["service_id", "service_date"], "left_anti")


def services_of_trips(trips: DataFrame) -> DataFrame:
    """The services that each trip runs under, nearly always one: (trip_id, under)."""
    return (
        trips.where("trip_id is not null and service_id is not null")
        .groupBy("trip_id").agg(F.sort_array(F.collect_set("service_id")).alias("under"))
    )


def trips_per_date(calendar: DataFrame, calendar_dates: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct services and trips of every date on which any service runs.

    Trips are first counted per set of services they run under (nearly always
    one), so dates are matched with these few counts and never with trips.
    """
    running = running_services(calendar, calendar_dates)
    under = services_of_trips(trips).groupBy("under").agg(F.count("*").alias("n"))
    counted = (
        under.withColumn("service_id", F.explode("under")).join(running, "service_id")
        .groupBy("service_date", "under").agg(F.first("n").alias("n"))
        .groupBy("service_date").agg(F.sum("n").alias("trips"))
    )
    services = running.groupBy("service_date").agg(F.count("*").alias("services"))
    return services.join(counted, "service_date", "left").select("service_date", "services", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"))


def stop_levels(stops: DataFrame, stop_times: DataFrame, trips: DataFrame, calendar: DataFrame, calendar_dates: DataFrame,
                window: DateWindow) -> DataFrame:
    """How well each stop is served in a window: (stop_id, service_days, calls, busiest_day).

    A call is a place in a running trip's sequence, counted once a date; calls
    after midnight belong to their trip's date. Calls are first counted per stop
    and set of services, and only these counts meet the dates. stop_times are
    dealt out by trip once, to more tasks the more rows there are.
    """
    under = services_of_trips(trips)
    running = running_services(calendar, calendar_dates, window)
    dates = (
        under.select("under").distinct().withColumn("service_id", F.explode("under"))
        .join(running, "service_id").groupBy("under").agg(F.collect_set("service_date").alias("dates"))
    )
    tasks = max(int(stop_times.sparkSession.conf.get("spark.sql.shuffle.partitions")), stop_times.count() // TASK_ROWS)
    places = stop_times.select("stop_id", "trip_id", "stop_sequence").repartition(tasks, "trip_id").distinct()
    calls = places.join(under.hint("shuffle_hash"), "trip_id")
    # all counts of a stop in one task, so that it holds the dates of its own stops only
    by_date = (
        calls.groupBy("stop_id", "under").agg(F.count("*").alias("n")).join(dates, "under")
        .repartition(tasks, "stop_id").select("stop_id", "n", F.explode("dates").alias("service_date"))
        .groupBy("stop_id", "service_date").agg(F.sum("n").alias("n"))
    )
    levels = by_date.groupBy("stop_id").agg(
        F.count("*").alias("days"), F.sum("n").alias("n"), F.min(F.struct(-F.col("n"), "service_date")).alias("busiest"))
    return stops.select("stop_id").join(levels, "stop_id", "left").select(
        "stop_id", F.coalesce("days", F.lit(0)).cast("long").alias("service_days"),
        F.coalesce("n", F.lit(0)).cast("long").alias("calls"), F.col("busiest.service_date").alias("busiest_day"))
