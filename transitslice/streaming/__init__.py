"""Streaming entry: cut zipped feeds as they arrive in a landing folder."""

from .landing import cut_landing_feeds

__all__ = ["cut_landing_feeds"]
