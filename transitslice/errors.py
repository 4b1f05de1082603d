"""Errors raised when a feed or a cut request cannot be served."""

from __future__ import annotations


class FeedError(Exception):
    """Base class of all feed errors."""


class FeedIncompleteError(FeedError):
    """The feed lacks one or more required tables."""

    def __init__(self, missing: list[str]):
        self.missing = sorted(missing)
        super().__init__("feed lacks required tables: " + ", ".join(self.missing))


class TableNotFoundError(FeedError):
    """A cut needs a table that the feed does not hold."""

    def __init__(self, table: str):
        self.table = table
        super().__init__(f"feed has no table {table!r}")


class ParameterError(FeedError, ValueError):
    """A cut parameter (box, date, agency list, output folder) is not usable."""
