"""Distances in raw degrees, as the zone models use them (not great-circle)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_position(lat="lat", lon="lon") -> Column:
    """True when both coordinates are present and not NaN."""
    lat, lon = _col(lat), _col(lon)
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
