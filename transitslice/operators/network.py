"""The network that trips and transfers weave between stops: its islands, and what boxes would cut out of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feed import Feed
from .components import connected_components

# Value of transfer_type where passengers cannot change.
NO_TRANSFER = 3


def stop_links(feed: Feed) -> DataFrame:
    """Pairs of known stops (a, b) that a trip, a transfer or a station joins.

    The stops of a trip are each linked to the least of them, which joins them
    all with one link a stop. Trips with the same stops give the same links.
    """
    known = feed["stops"].select("stop_id").where("stop_id is not null")
    calls = feed["stop_times"].select("trip_id", "stop_id").where("trip_id is not null").join(known, "stop_id", "left_semi")
    hubs = calls.groupBy("trip_id").agg(F.min("stop_id").alias("b"))
    links = [calls.join(hubs, "trip_id").select(F.col("stop_id").alias("a"), "b")]
    named = []
    if feed.optional("transfers") is not None:
        possible = F.coalesce(F.col("transfer_type").try_cast("int"), F.lit(0)) != NO_TRANSFER
        named.append(feed["transfers"].where(possible).select(F.col("from_stop_id").alias("a"), F.col("to_stop_id").alias("b")))
    if "parent_station" in feed["stops"].columns:
        named.append(feed["stops"].select(F.col("stop_id").alias("a"), F.col("parent_station").alias("b")))
    for pairs in named:
        for end in ("a", "b"):
            pairs = pairs.join(known.withColumnRenamed("stop_id", end), end, "left_semi")
        links.append(pairs.select("a", "b"))
    return reduce(DataFrame.union, links).where("a != b").distinct()


def islands(feed: Feed) -> DataFrame:
    """The island of every stop, named by its least stop, and its size: (stop_id, island, island_stops)."""
    reached = connected_components(stop_links(feed))
    placed = feed["stops"].select("stop_id").join(reached, F.col("stop_id") == F.col("node"), "left").select(
        "stop_id", F.coalesce("root", "stop_id").alias("island"))
    return placed.join(placed.groupBy("island").agg(F.count("*").alias("island_stops")), "island").select(
        "stop_id", "island", "island_stops")


def size_map(stops: DataFrame, stop_times: DataFrame, cells_per_degree: int = 8) -> DataFrame:
    """What a box cut of each grid cell would keep: (lat_cell, lon_cell, stops_in_cell, trips, stop_times, stops).

    Trips that call at the same stops are cut alike, so they are first folded
    into one pattern, known by two 64-bit hashes of its set of stops. Cells
    then meet patterns, of which there are far fewer than trips.
    """
    lat, lon = (F.col(c).try_cast("double") for c in ("stop_lat", "stop_lon"))
    finite = [c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")) for c in (lat, lon)]
    cell = ["lat_cell", "lon_cell"]
    located = stops.where("stop_id is not null").where(finite[0] & finite[1]).select(
        "stop_id", F.floor(lat * cells_per_degree).alias("lat_cell"), F.floor(lon * cells_per_degree).alias("lon_cell"))
    calls = stop_times.where("trip_id is not null").groupBy("trip_id", "stop_id").agg(F.count("*").alias("n"))
    patterns = (
        calls.groupBy("trip_id").agg(
            F.sum("n").alias("n"), F.bit_xor(F.xxhash64("stop_id")).alias("h"), F.bit_xor(F.xxhash64(F.lit("again"), "stop_id")).alias("g"))
        .groupBy("h", "g").agg(F.min("trip_id").alias("trip_id"), F.count("*").alias("trips"), F.sum("n").alias("stop_times"))
    )
    # the stops of a pattern are those of the trip it is named after
    served = calls.select("trip_id", "stop_id").join(patterns, "trip_id")
    cut = served.join(located, "stop_id").select(*cell, "trip_id", "trips", "stop_times").distinct()
    kept = cut.groupBy(*cell).agg(F.sum("trips").alias("trips"), F.sum("stop_times").alias("stop_times"))
    named = served.select("trip_id", "stop_id").join(stops.select("stop_id"), "stop_id", "left_semi")
    reached = (
        cut.select(*cell, "trip_id").join(named, "trip_id").select(*cell, "stop_id").distinct()
        .groupBy(*cell).agg(F.count("*").alias("stops"))
    )
    sizes = located.groupBy(*cell).agg(F.count("*").alias("stops_in_cell")).join(kept, cell, "left").join(reached, cell, "left")
    return sizes.select(*cell, "stops_in_cell", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("trips", "stop_times", "stops")])
