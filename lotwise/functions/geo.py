"""Distances between points given in degrees of latitude and longitude."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

# The mean radius of the WGS84 ellipsoid.
EARTH_RADIUS_KM = 6371.0088


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite: false for NaN or infinity, null for null."""
    return F.abs(value) < float("inf")


def has_finite_coordinates() -> Column:
    """Check whether a row's ``latitude`` and ``longitude`` are both finite."""
    return is_finite(col("latitude")) & is_finite(col("longitude"))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the haversine distance in kilometres, using the Earth's mean radius."""
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    return _chord_to_arc_km(
        2 * sqrt(lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term)
    )


def flat_degrees(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the Euclidean distance in degrees, treating the coordinates as planar."""
    return sqrt(F.pow(lat2 - lat1, 2) + F.pow(lon2 - lon1, 2))


def _chord_to_arc_km(unit_chord: Column) -> Column:
    return (
        2 * EARTH_RADIUS_KM * asin(when(unit_chord > 2, 1.0).otherwise(unit_chord / 2))
    )


def _unit_vector(latitude: Column, longitude: Column) -> list[Column]:
    lat = radians(latitude)
    lon = radians(longitude)
    return [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]


@dataclass(frozen=True)
class DistanceMetric:
    """A distance function with a Euclidean embedding for bounding-box pruning.

    ``axes`` maps a point to Cartesian coordinates, and ``from_straight`` converts a Euclidean
    distance in that space back to this metric.
    """

    distance: Callable[[Column, Column, Column, Column], Column]
    axes: Callable[[Column, Column], list[Column]]
    from_straight: Callable[[Column], Column]


GREAT_CIRCLE = DistanceMetric(great_circle_km, _unit_vector, _chord_to_arc_km)
EUCLIDEAN = DistanceMetric(
    flat_degrees, lambda lat, lon: [lat, lon], lambda length: length
)
