"""Geospatial distance helpers. Points are structs of ``lat`` and ``long`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance: exactly 0 for identical points, null if either is null."""
    lat_term = F.sin(F.radians(destination["lat"] - origin["lat"]) / 2)
    long_term = F.sin(F.radians(destination["long"] - origin["long"]) / 2)
    cos_lat_product = F.cos(F.radians(origin["lat"])) * F.cos(
        F.radians(destination["lat"])
    )
    half_chord = F.sqrt(lat_term * lat_term + cos_lat_product * long_term * long_term)
    # Clamp to 1: rounding error for antipodal points can push the value outside asin's domain.
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def earth_centred_km(point: Column) -> list[Column]:
    """Convert to Earth-centred x, y and z, avoiding discontinuities at the poles and date line."""
    lat = F.radians(point["lat"])
    long = F.radians(point["long"])
    unit_vector = (F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat))
    return [EARTH_RADIUS_KM * component for component in unit_vector]
