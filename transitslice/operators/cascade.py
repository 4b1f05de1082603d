"""Following the key graph from kept trips to everything they need.

Given the trips a cut keeps, ``follow`` keeps their routes, the agencies of
those routes, their shapes, the calendars of their services, and the
stop_times, frequencies, stops and transfers of the kept trip ids. All steps
are membership filters, so the cut feed is a set of lazy plans that share
their id sets.

``reuse`` is applied to id sets only (one id column, distinct), never to
kept rows: a wide cut keeps a large share of the biggest tables, and scanning
the few columns an id set needs is cheaper than caching those rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feed import Feed
from .places import KIND
from .semijoin import ids, keep_both_in, keep_in, no_ids, union_ids

Reuse = Callable[[str, DataFrame], DataFrame]


def no_reuse(name: str, df: DataFrame) -> DataFrame:
    """Leave a set lazy; a single query plans it once and reuses its exchange."""
    return df


def trip_keys(trips: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (route_id, service_id, shape_id) of kept trips: one scan of trips
    from which the route, service and shape id sets are all derived."""
    cols = [c for c in ("route_id", "service_id", "shape_id") if c in trips.columns]
    return trips.select(*scope, *cols).distinct()


def reuse_together(reuse: Reuse, named: dict[str, DataFrame | None]) -> dict[str, DataFrame | None]:
    """Apply ``reuse`` to independent sets at once (concurrently when the policy can)."""
    present = {k: v for k, v in named.items() if v is not None}
    many = getattr(reuse, "many", None)
    done = many(present) if many is not None else {k: reuse(k, v) for k, v in present.items()}
    return {k: done.get(k) for k in named}


def keep_in_large(df: DataFrame, column: str, id_set: DataFrame, scope: tuple[str, ...], reuse: Reuse) -> DataFrame:
    """:func:`keep_in` for a very large table: if the ids are too many to be broadcast, few of its rows are shuffled."""
    places = getattr(reuse, "places", None)
    found = places([df], id_set, id_set.withColumn(KIND, F.lit(1).cast("long")), (*scope, column)) if places else None
    if found is None:
        return keep_in(df, column, id_set, scope)
    # Ids are distinct, so an inner join keeps the same rows; the planner would move a semi-join to before the places.
    return found.keep(df, lambda rows: rows.join(id_set, [*scope, column]).select(*[F.col(f"`{c}`") for c in rows.columns]))


def follow(feed: Feed, trips: DataFrame, trip_ids: DataFrame, tables: dict[str, DataFrame],
           sets: dict[str, DataFrame], reuse: Reuse = no_reuse, with_parents: bool = False,
           services: DataFrame | None = None, route_ids: DataFrame | None = None) -> None:
    """Everything the kept ``trips`` need; stop_times and frequencies follow ``trip_ids``.

    Services and route ids come from the kept trips unless the cut fixed them
    already (a date cut keeps the services of its window, an agency cut the
    routes of its agencies). Sets that do not depend on each other are handed
    to ``reuse`` together, in two waves.
    """
    sc = feed.scope
    stop_times = keep_in_large(feed["stop_times"], "trip_id", trip_ids, sc, reuse)
    tables["stop_times"] = stop_times
    # Only (trip_id, stop_id) of stop_times are read for the stop id set.
    first = reuse_together(reuse, {"trip_keys": trip_keys(trips, sc),
                                   "stops": ids(stop_times, "stop_id", scope=sc)})
    keys, stop_ids = first["trip_keys"], first["stops"]
    shapes = feed.optional("shapes")
    second = reuse_together(reuse, {
        "services": ids(keys, "service_id", scope=sc) if services is None else None,
        "routes": ids(keys, "route_id", scope=sc) if route_ids is None else None,
        "shapes": ids(keys, "shape_id", scope=sc) if shapes is not None else None,
    })
    services = services if services is not None else second["services"]
    sets["services"] = services
    if route_ids is None:
        route_ids = second["routes"]
        sets["routes"] = route_ids
        routes = keep_in(feed["routes"], "route_id", route_ids, sc)
        tables["routes"] = routes
        if "agency_id" in routes.columns:
            agency_ids = ids(routes, "agency_id", scope=sc)
            sets["agencies"] = agency_ids
            tables["agency"] = keep_in(feed["agency"], "agency_id", agency_ids, sc)
            if feed.unnamed_agency is not None:
                # A feed of one agency may leave agency_id out of routes: keep the agency.
                whole = feed["agency"].join(feed.unnamed_agency, list(sc), "left_semi")
                sets["agencies"] = union_ids(agency_ids, ids(whole, "agency_id", scope=sc))
                tables["agency"] = tables["agency"].unionByName(whole)
        else:
            tables["agency"] = feed["agency"]
            sets["agencies"] = ids(feed["agency"], "agency_id", scope=sc)
    if shapes is not None:
        sets["shapes"] = no_ids(trips, "shape_id", sc) if second["shapes"] is None else second["shapes"]
        tables["shapes"] = keep_in(shapes, "shape_id", sets["shapes"], sc)
    tables["calendar"] = keep_in(feed["calendar"], "service_id", services, sc)
    tables["calendar_dates"] = keep_in(feed["calendar_dates"], "service_id", services, sc)
    frequencies = feed.optional("frequencies")
    if frequencies is not None:
        tables["frequencies"] = keep_in(frequencies, "trip_id", trip_ids, sc)
    sets["stops"] = stop_ids
    if with_parents:
        tables["stops"] = stops_with_parents(feed["stops"], stop_ids, sc)
    else:
        tables["stops"] = keep_in(feed["stops"], "stop_id", stop_ids, sc)
    transfers = feed.optional("transfers")
    if transfers is not None:
        tables["transfers"] = keep_both_in(transfers, "from_stop_id", "to_stop_id", stop_ids, sc)
    tables["feed_info"] = feed["feed_info"]


def stops_with_parents(stops: DataFrame, stop_ids: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Stops of ``stop_ids`` plus the parent stations they name (one level).

    Parent ids naming no stop add nothing; a stop that is both kept and a
    parent comes out once per input row, as any semi-join result.
    """
    parents = ids(keep_in(stops, "stop_id", stop_ids, scope), "parent_station", alias="stop_id", scope=scope)
    return keep_in(stops, "stop_id", union_ids(stop_ids, parents), scope)
