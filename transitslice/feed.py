"""The feed: an immutable bag of lazily evaluated tables, one per role."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from .errors import FeedIncompleteError, TableNotFoundError
from .schema import REQUIRED, ROLES


@dataclass(frozen=True)
class Feed(Mapping[str, DataFrame]):
    """A transit feed as a mapping from table role to DataFrame.

    Tables keep the columns they were read with; a cut never re-types or
    re-formats a value, it only selects whole rows. Absent optional tables are
    simply not in the mapping.
    """

    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    # Columns that tell feeds of a collection apart (e.g. ``feed_id``); ids
    # are matched within them.
    scope: tuple[str, ...] = ()
    # Of a collection: scope of the feeds whose routes have no agency_id column.
    unnamed_agency: DataFrame | None = None

    def __getitem__(self, role: str) -> DataFrame:
        try:
            return self.tables[role]
        except KeyError:
            raise TableNotFoundError(role) from None

    def __contains__(self, role: object) -> bool:
        return role in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def optional(self, role: str) -> DataFrame | None:
        """The table of ``role`` or ``None`` when the feed does not hold it."""
        return self.tables.get(role)

    def missing_required(self) -> list[str]:
        return [role for role in REQUIRED if role not in self.tables]

    def require(self, roles: tuple[str, ...] = REQUIRED) -> "Feed":
        """Fail naming every required table the feed lacks; else return the feed."""
        missing = [role for role in roles if role not in self.tables]
        if missing:
            raise FeedIncompleteError(missing)
        return self

    def replace(self, **tables: DataFrame | None) -> "Feed":
        """A new feed with some tables replaced (``None`` drops a table)."""
        merged = dict(self.tables)
        for role, df in tables.items():
            if df is None:
                merged.pop(role, None)
            else:
                merged[role] = df
        return Feed(merged, self.scope, self.unnamed_agency)

    def roles(self) -> list[str]:
        """Roles held, in the canonical role order, unknown roles last."""
        known = [r for r in ROLES if r in self.tables]
        return known + sorted(r for r in self.tables if r not in ROLES)
