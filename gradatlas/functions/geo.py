"""Geospatial helpers for coordinate validation, distances and web map tiles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    atan2,
    cos,
    floor,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sin,
    struct,
    tan,
    when,
)

EARTH_RADIUS_KM = 6371.0
MERCATOR_LIMIT_DEGREES = 85.0511

_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def point_status(lat: Column, lon: Column) -> Column:
    """Classify string coordinates as ``missing``, ``malformed``, ``out_of_range`` or ``ok``."""
    is_missing = lat.isNull() | lon.isNull() | (lat == "") | (lon == "")
    return (
        when(is_missing, "missing")
        .when(~(lat.rlike(_DECIMAL_PATTERN) & lon.rlike(_DECIMAL_PATTERN)), "malformed")
        .when(
            (F.abs(lat.cast("double")) > 90) | (F.abs(lon.cast("double")) > 180),
            "out_of_range",
        )
        .otherwise("ok")
    )


def unit_vector(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert a point to an ``x, y, z`` unit vector struct, avoiding antimeridian wraparound."""
    phi = radians(latitude)
    lam = radians(longitude)
    x = cos(phi) * cos(lam)
    y = cos(phi) * sin(lam)
    z = sin(phi)
    return struct(x.alias("x"), y.alias("y"), z.alias("z"))


def km_to_chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(distance_km / EARTH_RADIUS_KM / 2)


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two ``x, y, z`` structs, accurate at any range."""
    difference_norm = hypot(hypot(a.x - b.x, a.y - b.y), a.z - b.z)
    sum_norm = hypot(hypot(a.x + b.x, a.y + b.y), a.z + b.z)
    return 2 * EARTH_RADIUS_KM * atan2(difference_norm, sum_norm)


def mercator_tile(latitude: Column, longitude: Column, zoom: int) -> dict[str, Column]:
    """Return ``tile_x`` and ``tile_y`` for the Web Mercator tile containing a point."""
    tiles_per_axis = 2**zoom
    phi = radians(_clamp(latitude, -MERCATOR_LIMIT_DEGREES, MERCATOR_LIMIT_DEGREES))
    tile_x = tiles_per_axis * (longitude + 180) / 360
    tile_y = tiles_per_axis * (1 - asinh(tan(phi)) / math.pi) / 2
    return {
        "tile_x": _clamp(floor(tile_x), 0, tiles_per_axis - 1).cast("int"),
        "tile_y": _clamp(floor(tile_y), 0, tiles_per_axis - 1).cast("int"),
    }


def _clamp(value: Column, low: float, high: float) -> Column:
    return greatest(lit(low), least(lit(high), value))
