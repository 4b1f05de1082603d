"""The three cuts of a feed and their composition.

Each cut returns a :class:`Cut`: the smaller feed as lazy tables plus the id
sets the cut went through (for reports such as the distinct counts). Nothing
runs until a table is written, counted or collected.

Box cut
    stops in the box -> seed trips (through stop_times) -> trips of the seeds ->
    their routes, agencies, shapes and services; stop_times and frequencies
    follow the *seed* trips, so rows of trips missing from trips stay.
Date cut
    services by calendar containment or exceptions in the window -> their
    trips -> routes, agencies, shapes; stop_times and frequencies follow the
    kept trips; calendars of all window services come out whole.
Agency cut
    routes of the chosen agencies -> their trips -> services, shapes;
    stop_times and frequencies follow the kept trips.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from ..feed import Feed
from ..functions.dates import DateWindow
from ..functions.geo import BBox
from ..operators.cascade import Reuse, follow, no_reuse
from ..operators.seeds import (
    agency_set,
    routes_of_agencies,
    seed_trips,
    services_in_window,
    stops_in_box,
)
from ..operators.semijoin import ids, keep_in
from ..schema import REQUIRED, WRITE_ORDER


@dataclass(frozen=True)
class Cut:
    """A cut feed with the id sets it was derived through."""

    feed: Feed
    sets: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, role: str) -> DataFrame:
        return self.feed[role]

    def written_roles(self) -> list[str]:
        return [r for r in WRITE_ORDER if r in self.feed]


def _check(feed: Feed) -> None:
    feed.require(REQUIRED)


def cut_by_bbox(feed: Feed, box: BBox | str, reuse: Reuse = no_reuse, with_parents: bool = False) -> Cut:
    """Keep trips calling at a stop inside ``box``, whole, and all they need."""
    box = BBox.parse(box) if isinstance(box, str) else box
    _check(feed)
    sets: dict[str, DataFrame] = {}
    tables: dict[str, DataFrame] = {}
    sc = feed.scope
    in_box = reuse("stops_in_box", stops_in_box(feed["stops"], box, sc))
    sets["stops_in_box"] = in_box
    seeds = reuse("seed_trips", seed_trips(feed["stop_times"], in_box, sc))
    sets["seed_trips"] = seeds
    trips = keep_in(feed["trips"], "trip_id", seeds, sc)
    tables["trips"] = trips
    follow(feed, trips, seeds, tables, sets, reuse, with_parents)
    sets["trips"] = seeds
    return Cut(Feed(tables, feed.scope), sets)


def cut_by_date(feed: Feed, start: str, end: str, reuse: Reuse = no_reuse, with_parents: bool = False) -> Cut:
    """Keep the services of the window ``start..end`` (YYYYMMDD, inclusive) and all they need."""
    window = DateWindow.parse(start, end)
    _check(feed)
    sets: dict[str, DataFrame] = {}
    tables: dict[str, DataFrame] = {}
    sc = feed.scope
    services = reuse("services", services_in_window(feed["calendar"], feed["calendar_dates"], window, sc))
    sets["services"] = services
    trips = keep_in(feed["trips"], "service_id", services, sc)
    tables["trips"] = trips
    trip_ids = reuse("trips", ids(trips, "trip_id", scope=sc))
    sets["trips"] = trip_ids
    follow(feed, trips, trip_ids, tables, sets, reuse, with_parents, services=services)
    return Cut(Feed(tables, feed.scope), sets)


def cut_by_agency(feed: Feed, agencies, reuse: Reuse = no_reuse, with_parents: bool = False) -> Cut:
    """Keep the routes of the chosen agencies, their trips and all those need."""
    chosen = agency_set(agencies)
    _check(feed)
    sets: dict[str, DataFrame] = {}
    tables: dict[str, DataFrame] = {}
    sc = feed.scope
    routes = routes_of_agencies(feed["routes"], chosen, feed["agency"], sc)
    route_ids = reuse("routes", ids(routes, "route_id", scope=sc))
    sets["routes"] = route_ids
    tables["routes"] = routes
    tables["agency"] = feed["agency"].where(feed["agency"]["agency_id"].isin(chosen))
    sets["agencies"] = ids(tables["agency"], "agency_id", scope=sc)
    trips = keep_in(feed["trips"], "route_id", route_ids, sc)
    tables["trips"] = trips
    trip_ids = reuse("trips", ids(trips, "trip_id", scope=sc))
    sets["trips"] = trip_ids
    follow(feed, trips, trip_ids, tables, sets, reuse, with_parents, route_ids=route_ids)
    return Cut(Feed(tables, feed.scope), sets)


def cut_bbox_then_date(feed: Feed, box: BBox | str, start: str, end: str, reuse: Reuse = no_reuse,
                       with_parents: bool = False) -> Cut:
    """A date cut applied to the feed a box cut gives; the middle feed is never written.

    Of the box cut only its seeds are kept for reuse; its other id sets are
    needed only through the date cut's own sets, which are kept in turn.
    """

    def seeds_only(name: str, df: DataFrame) -> DataFrame:
        return reuse(name, df) if name in ("stops_in_box", "seed_trips") else df

    first = cut_by_bbox(feed, box, seeds_only)
    # What the date cut keeps lies within the box cut, so only its seeds need the box.
    seeds = {role: first.feed[role] for role in ("trips", "calendar", "calendar_dates")}
    second = cut_by_date(feed.replace(**seeds), start, end, reuse, with_parents)
    sets = dict(second.sets)
    sets["box_trips"] = first.sets["seed_trips"]
    sets["box_services"] = first.sets["services"]
    return Cut(second.feed, sets)
