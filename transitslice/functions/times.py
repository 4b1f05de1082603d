"""Times of day as the feed writes them: ``H:MM:SS`` or ``HH:MM:SS``, hours may pass 23."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_OF_DAY_PATTERN = "^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\\z"


def valid_time_of_day(c: Column | str) -> Column:
    """True where the text is one or two hour digits, minutes and seconds 00-59."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(TIME_OF_DAY_PATTERN)

