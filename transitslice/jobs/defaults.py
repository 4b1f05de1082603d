"""Default parameters of the ready-made jobs."""

from __future__ import annotations

# Box of the box cut: lon_min, lat_min, lon_max, lat_max.
BOX = "2.75,44.0,3.5,44.5"
# Inclusive date window of the date cut, YYYYMMDD.
START = "20270301"
END = "20270630"
# Agencies of the agency cut.
AGENCIES = ("000", "003")
# Named periods of the cut by many windows: name, first and last date.
PERIODS = (("q1", "20270101", "20270331"), ("march", "20270301", "20270331"), ("q2", "20270401", "20270630"),
           ("q3", "20270701", "20270930"), ("q4", "20271001", "20271231"))
# Named boxes of the many-regions cut.
REGIONS = (("a", "2.6,44.45,2.8,44.6"), ("b", "2.75,44.0,3.5,44.5"))
# Named sets of feeds whose ids are estimated: conditions on feed_id.
FEED_SETS = {"all": "true", "padded": "startswith(feed_id, '0')", "plain": "NOT startswith(feed_id, '0')"}
