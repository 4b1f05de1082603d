"""Seeds of the cuts: the first id sets from which a cut follows the key graph."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..errors import ParameterError
from ..functions.dates import DateWindow
from ..functions.geo import BBox
from .semijoin import ids, keep_in, union_ids


def stops_in_box(stops: DataFrame, box: BBox, scope: tuple[str, ...] = ()) -> DataFrame:
    """Distinct ``stop_id`` of stops whose own coordinates lie in the box.

    The range test reaches a Parquet scan as pushed filters, so row groups
    whose coordinate statistics miss the box are never read.
    """
    inside = stops.where(box.contains("stop_lat", "stop_lon"))
    return ids(inside, "stop_id", scope=scope)


def seed_trips(stop_times: DataFrame, stop_ids: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Distinct non-null ``trip_id`` of stop_times calling at one of ``stop_ids``.

    Trips missing from trips are included. Only two columns of stop_times are
    read. The set of stops is usually small and is then broadcast, so the
    largest table of the feed is scanned once without a shuffle; the distinct
    is combined map-side before its (trip-keyed, unskewed) shuffle.
    """
    calls = keep_in(stop_times.select(*scope, "trip_id", "stop_id"), "stop_id", stop_ids, scope)
    return ids(calls, "trip_id", scope=scope)


def calendar_in_window(calendar: DataFrame, window: DateWindow) -> DataFrame:
    """Calendar rows whose whole validity lies in the window (containment)."""
    return calendar.where(window.on_or_after_start("start_date") & window.on_or_before_end("end_date"))


def calendar_dates_in_window(calendar_dates: DataFrame, window: DateWindow) -> DataFrame:
    """Exception rows dated inside the window, additions and removals alike."""
    return calendar_dates.where(window.holds("date"))


def services_in_window(
    calendar: DataFrame | None, calendar_dates: DataFrame | None, window: DateWindow,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """Services active by calendar containment or by an exception in the window."""
    from_calendar = (ids(calendar_in_window(calendar, window), "service_id", scope=scope)
                     if calendar is not None else None)
    from_dates = (
        ids(calendar_dates_in_window(calendar_dates, window), "service_id", scope=scope)
        if calendar_dates is not None
        else None
    )
    out = union_ids(from_calendar, from_dates)
    if out is None:
        raise ParameterError("a date cut needs calendar or calendar_dates")
    return out


def agency_set(agencies: Iterable[str] | str) -> list[str]:
    """Agency ids of an agency cut: a list or a comma-separated text; fail when empty.

    Ids are exact text; in the comma form, blanks around commas are removed.
    """
    if isinstance(agencies, str):
        values = [a.strip() for a in agencies.split(",")]
        values = [a for a in values if a]
    else:
        values = [str(a) for a in agencies]
    unique = list(dict.fromkeys(values))
    if not unique:
        raise ParameterError("an agency cut needs at least one agency id")
    return unique


def routes_of_agencies(routes: DataFrame, agencies: list[str], agency: DataFrame | None = None,
                       scope: tuple[str, ...] = ()) -> DataFrame:
    """Routes whose ``agency_id`` is one of the given ids (a literal set).

    A feed of a single agency may leave ``agency_id`` out of routes; then all
    its routes belong to that agency and are kept when the feed's agency is
    chosen (a semi-join on the feed scope, or on a constant without one).
    """
    if "agency_id" in routes.columns:
        return routes.where(F.col("agency_id").isin(agencies))
    if agency is None:
        return routes.where(F.lit(False))
    chosen = agency.where(F.col("agency_id").isin(agencies)).select(*scope, F.lit(1).alias("__one")).distinct()
    return (routes.withColumn("__one", F.lit(1))
            .join(chosen, [*scope, "__one"], "left_semi")
            .select(*routes.columns))
