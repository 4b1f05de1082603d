"""Table roles of a transit timetable feed and their declared column types.

A feed is a bag of named tables (one CSV file each in the published format).
Every id is text, dates are ``YYYYMMDD`` text and times of day are text that
may pass 24:00:00; only counts, flags, sequences and coordinates are numbers.
The declared order of each table below is the order used when a table is read
from CSV, so typed tables come out in one fixed layout whatever the column
order of the file was.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Declared columns of each table role, in the published column order.
SCHEMAS: dict[str, T.StructType] = {
    "agency": _struct(
        ("agency_id", S), ("agency_name", S), ("agency_url", S), ("agency_timezone", S),
        ("agency_lang", S), ("agency_phone", S), ("agency_fare_url", S), ("agency_email", S),
    ),
    "calendar_dates": _struct(("service_id", S), ("date", S), ("exception_type", L)),
    "calendar": _struct(
        ("monday", L), ("tuesday", L), ("wednesday", L), ("thursday", L), ("friday", L),
        ("saturday", L), ("sunday", L), ("start_date", S), ("end_date", S), ("service_id", S),
    ),
    "feed_info": _struct(
        ("feed_publisher_name", S), ("feed_publisher_url", S), ("feed_lang", S),
        ("default_lang", S), ("feed_start_date", S), ("feed_end_date", S),
        ("feed_version", S), ("feed_contact_email", S), ("feed_contact_url", S),
    ),
    "routes": _struct(
        ("route_id", S), ("agency_id", S), ("route_short_name", S), ("route_long_name", S),
        ("route_desc", S), ("route_type", L), ("route_url", S), ("route_color", S),
        ("route_text_color", S), ("route_sort_order", L), ("continuous_pickup", L),
        ("continuous_drop_off", L),
    ),
    "stops": _struct(
        ("stop_id", S), ("stop_code", S), ("stop_name", S), ("stop_desc", S),
        ("stop_lat", D), ("stop_lon", D), ("zone_id", S), ("stop_url", S),
        ("location_type", L), ("parent_station", S), ("stop_timezone", S),
        ("wheelchair_boarding", L), ("level_id", S), ("platform_code", S),
    ),
    "trips": _struct(
        ("route_id", S), ("service_id", S), ("trip_id", S), ("trip_headsign", S),
        ("trip_short_name", S), ("direction_id", L), ("block_id", S), ("shape_id", S),
        ("wheelchair_accessible", L), ("bikes_allowed", L),
    ),
    "stop_times": _struct(
        ("trip_id", S), ("arrival_time", S), ("departure_time", S), ("stop_id", S),
        ("stop_sequence", L), ("stop_headsign", S), ("pickup_type", L), ("drop_off_type", L),
        ("continuous_pickup", L), ("continuous_drop_off", L), ("shape_dist_traveled", D),
    ),
    "shapes": _struct(
        ("shape_id", S), ("shape_pt_sequence", L), ("shape_pt_lat", D), ("shape_pt_lon", D),
        ("shape_dist_traveled", D),
    ),
    "frequencies": _struct(
        ("trip_id", S), ("start_time", S), ("end_time", S), ("headway_secs", L), ("exact_times", L),
    ),
    "transfers": _struct(
        ("from_stop_id", S), ("to_stop_id", S), ("transfer_type", L), ("min_transfer_time", L),
    ),
}

# Tables a feed must hold, and those it may hold.
REQUIRED: tuple[str, ...] = (
    "agency", "calendar", "calendar_dates", "feed_info", "routes", "stops", "stop_times", "trips",
)
OPTIONAL: tuple[str, ...] = ("shapes", "frequencies", "transfers")
ROLES: tuple[str, ...] = REQUIRED + OPTIONAL

# The order in which cut feeds are written and reported.
WRITE_ORDER: tuple[str, ...] = (
    "agency", "routes", "trips", "stop_times", "stops", "calendar", "calendar_dates",
    "shapes", "frequencies", "transfers", "feed_info",
)

# Date columns (YYYYMMDD text) and time-of-day columns (H:MM:SS text) per table.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "calendar": ("start_date", "end_date"),
    "calendar_dates": ("date",),
    "feed_info": ("feed_start_date", "feed_end_date"),
}
TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "stop_times": ("arrival_time", "departure_time"),
    "frequencies": ("start_time", "end_time"),
}
LATITUDE_COLUMNS: dict[str, tuple[str, ...]] = {"stops": ("stop_lat",), "shapes": ("shape_pt_lat",)}
LONGITUDE_COLUMNS: dict[str, tuple[str, ...]] = {"stops": ("stop_lon",), "shapes": ("shape_pt_lon",)}

# Links of the key graph: (child table, child column, parent table, parent column).
# "services" stands for the service ids of calendar and calendar_dates together.
LINKS: tuple[tuple[str, str, str, str], ...] = (
    ("routes", "agency_id", "agency", "agency_id"),
    ("trips", "route_id", "routes", "route_id"),
    ("trips", "service_id", "services", ""),
    ("trips", "shape_id", "shapes", "shape_id"),
    ("stop_times", "trip_id", "trips", "trip_id"),
    ("stop_times", "stop_id", "stops", "stop_id"),
    ("frequencies", "trip_id", "trips", "trip_id"),
    ("transfers", "from_stop_id", "stops", "stop_id"),
    ("transfers", "to_stop_id", "stops", "stop_id"),
    ("stops", "parent_station", "stops", "stop_id"),
)


def link_name(child: str, column: str, parent: str, parent_column: str) -> str:
    """Readable name of a key-graph link, e.g. ``trips.route_id->routes.route_id``."""
    target = parent if not parent_column else f"{parent}.{parent_column}"
    return f"{child}.{column}->{target}"
