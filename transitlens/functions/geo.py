"""Geographic column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens.config import EARTH_RADIUS_KM
from transitlens.functions.text import col_of


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dp = p2 - p1
    dl = F.radians(col_of(lon2)) - F.radians(col_of(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius_km * F.asin(F.sqrt(a))
