"""Column expressions of the feed domain: boxes, strict dates, times of day."""

from .dates import DateWindow, midnight_text, parse_day, strict_date
from .geo import BBox, valid_latitude, valid_longitude
from .times import valid_time_of_day

__all__ = [
    "BBox", "DateWindow", "midnight_text", "parse_day", "strict_date",
    "valid_latitude", "valid_longitude", "valid_time_of_day",
]
