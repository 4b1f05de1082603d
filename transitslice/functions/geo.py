"""Bounding boxes and coordinate checks as native column expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..errors import ParameterError


@dataclass(frozen=True)
class BBox:
    """A rectangle in WGS84 degrees, edges inclusive, no antimeridian wrap.

    The text form is ``lon_min,lat_min,lon_max,lat_max``. A box whose minimum
    exceeds its maximum contains nothing.
    """

    lon_min: float
    lat_min: float
    lon_max: float
    lat_max: float

    def __post_init__(self) -> None:
        for name in ("lon_min", "lat_min", "lon_max", "lat_max"):
            value = getattr(self, name)
            if isinstance(value, bool) or not isinstance(value, (int, float)) or not math.isfinite(value):
                raise ParameterError(f"box {name} must be a finite number, got {value!r}")

    @classmethod
    def parse(cls, text: str) -> "BBox":
        """Parse ``lon_min,lat_min,lon_max,lat_max``; four finite numbers or fail."""
        parts = [p.strip() for p in str(text).split(",")]
        if len(parts) != 4:
            raise ParameterError(f"box needs four numbers 'lon_min,lat_min,lon_max,lat_max', got {text!r}")
        try:
            numbers = [float(p) for p in parts]
        except ValueError:
            raise ParameterError(f"box has a value that is not a number: {text!r}") from None
        return cls(*numbers)

    def contains(self, lat: Column | str, lon: Column | str) -> Column:
        """True where the point lies in the box; null, NaN and unreadable coordinates never match."""
        lat = (F.col(lat) if isinstance(lat, str) else lat).try_cast("double")
        lon = (F.col(lon) if isinstance(lon, str) else lon).try_cast("double")
        return (
            lat.between(F.lit(self.lat_min), F.lit(self.lat_max))
            & lon.between(F.lit(self.lon_min), F.lit(self.lon_max))
            & ~F.isnan(lat)
            & ~F.isnan(lon)
        )

    def __str__(self) -> str:
        return f"{self.lon_min},{self.lat_min},{self.lon_max},{self.lat_max}"


def valid_latitude(c: Column | str) -> Column:
    """A finite number, perhaps as text, within [-90, 90]."""
    c = (F.col(c) if isinstance(c, str) else c).try_cast("double")
    return ~F.isnan(c) & c.between(-90.0, 90.0)


def valid_longitude(c: Column | str) -> Column:
    """A finite number, perhaps as text, within [-180, 180]."""
    c = (F.col(c) if isinstance(c, str) else c).try_cast("double")
    return ~F.isnan(c) & c.between(-180.0, 180.0)
