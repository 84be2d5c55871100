"""Coordinate and distance expressions for a spherical Earth. Inputs are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Earth's mean radius.
EARTH_RADIUS_KM = 6371


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check that latitude and longitude are in range. Never true for null or NaN."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance truncated to whole km, or null if any coordinate is null."""
    hav = _haversine(lat2 - lat1) + _cos_degrees(lat1) * _cos_degrees(
        lat2
    ) * _haversine(lon2 - lon1)
    # Floating-point error can push the haversine slightly above 1 for antipodal points.
    central_angle = 2 * F.atan2(F.sqrt(hav), F.sqrt(F.greatest(1 - hav, F.lit(0.0))))
    return (central_angle * EARTH_RADIUS_KM).try_cast("int")


def cartesian_km(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates in kilometres.

    These coordinates have no discontinuity at the poles or the antimeridian.
    """
    axis_distance = _cos_degrees(lat) * EARTH_RADIUS_KM
    return {
        "x": axis_distance * _cos_degrees(lon),
        "y": axis_distance * F.sin(F.radians(lon)),
        "z": F.sin(F.radians(lat)) * EARTH_RADIUS_KM,
    }


def _cos_degrees(degrees: Column) -> Column:
    return F.cos(F.radians(degrees))


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)
