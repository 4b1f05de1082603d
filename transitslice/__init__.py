"""Cut public-transit timetable feeds on Spark.

Read a feed (Parquet tables, a folder of CSV files, or many zipped feeds at
once), cut it to a bounding box, a date window or a set of agencies while
keeping every reference consistent, report its service dates and health, and
write the smaller feed back as CSV.
"""

from .errors import FeedError, FeedIncompleteError, ParameterError, TableNotFoundError
from .feed import Feed
from .functions import BBox, DateWindow
from .plans.cuts import Cut, cut_bbox_then_date, cut_by_agency, cut_by_bbox, cut_by_date

__all__ = [
    "BBox", "Cut", "DateWindow", "Feed", "FeedError", "FeedIncompleteError", "ParameterError",
    "TableNotFoundError", "cut_bbox_then_date", "cut_by_agency", "cut_by_bbox", "cut_by_date",
]
