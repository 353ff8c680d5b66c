"""Spherical geometry helpers for geographic coordinates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are in range and are not the (0, 0) placeholder."""
    return expr(
        "abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)"
    )


def cartesian_coordinates() -> dict[str, Column]:
    """Convert latitude and longitude to Cartesian ``x``, ``y`` and ``z`` in kilometres.

    These coordinates need no special handling at the poles or the antimeridian.
    """
    axis_distance = f"{EARTH_RADIUS_KM}D * cos(radians(latitude))"
    return {
        "x": expr(f"{axis_distance} * cos(radians(longitude))"),
        "y": expr(f"{axis_distance} * sin(radians(longitude))"),
        "z": expr(f"{EARTH_RADIUS_KM}D * sin(radians(latitude))"),
    }


def chord_km(arc_km: float) -> float:
    """Convert the great-circle distance ``arc_km`` to a straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def great_circle_km(other_latitude: str, other_longitude: str) -> Column:
    """Compute the haversine distance in kilometres from a row's coordinates to another point."""
    return expr(f"""
        2 * {EARTH_RADIUS_KM}D * asin(sqrt(
            pow(sin(radians({other_latitude} - latitude) / 2), 2)
            + cos(radians(latitude)) * cos(radians({other_latitude}))
              * pow(sin(radians({other_longitude} - longitude) / 2), 2)))
        """)
