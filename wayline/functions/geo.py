"""Coordinate expressions: weather cells, exact rounding, location pairs, distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius (IUGG), metres.
EARTH_RADIUS_M = 6_371_008.8

CELLS_PER_DEGREE = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell_index(degrees: Column | str, cells_per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Index of the weather cell along one axis: floor(degrees * cells_per_degree)."""
    return F.floor(_col(degrees) * F.lit(cells_per_degree)).cast("int")


def round_decimal_text(text: Column | str, places: int = 6) -> Column:
    """Round a decimal text half-up to ``places`` as an exact decimal, then to double.

    Rounding the text as a decimal avoids the tie errors of rounding a double.
    """
    as_dec = _col(text).try_cast("decimal(38,18)")
    return F.round(as_dec, places).cast("double")


def location_pair(text: Column | str) -> tuple[Column, Column]:
    """Unpack location JSON text ``[lat, lon]``; both null unless it holds two numbers."""
    arr = F.from_json(_col(text), "array<double>", {"allowNonNumericNumbers": "false"})
    ok = (F.size(arr) == 2) & F.get(arr, 0).isNotNull() & F.get(arr, 1).isNotNull()
    return F.when(ok, F.get(arr, 0)), F.when(ok, F.get(arr, 1))


def pack_location(lat: Column | str, lon: Column | str) -> Column:
    """Latitude first, as the feeds send it."""
    return F.array(_col(lat), _col(lon))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius ``EARTH_RADIUS_M``, in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def not_nan(c: Column | str) -> Column:
    """True when the double is neither null nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)
