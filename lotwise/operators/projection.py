"""Conversion between WGS84 degrees and SVY21, Singapore's projected grid in metres (EPSG:3414).

The Transverse Mercator projection is evaluated with Krüger's series to fourth order, as given in
Karney, "Transverse Mercator with an accuracy of a few nanometers", Journal of Geodesy 85 (2011).
It is accurate to a micrometre within thousands of kilometres of the central meridian.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    atan2,
    atanh,
    coalesce,
    col,
    cos,
    cosh,
    degrees,
    expr,
    hypot,
    radians,
    sin,
    sinh,
    when,
)

from lotwise.functions.geo import is_finite

# WGS84 ellipsoid parameters and the SVY21 origin. The scale factor on the central meridian is 1.
SEMI_MAJOR_AXIS = 6378137.0
INVERSE_FLATTENING = 298.257223563
ORIGIN_LATITUDE = 1 + 22 / 60
ORIGIN_LONGITUDE = 103 + 50 / 60
FALSE_EASTING = 28001.642
FALSE_NORTHING = 38744.572

_N = 1 / (2 * INVERSE_FLATTENING - 1)
_ECCENTRICITY = 2 * math.sqrt(_N) / (1 + _N)
_RADIUS = SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)

_SPHERE_TO_GRID = (
    _N / 2 - 2 / 3 * _N**2 + 5 / 16 * _N**3 + 41 / 180 * _N**4,
    13 / 48 * _N**2 - 3 / 5 * _N**3 + 557 / 1440 * _N**4,
    61 / 240 * _N**3 - 103 / 140 * _N**4,
    49561 / 161280 * _N**4,
)
_GRID_TO_SPHERE = (
    _N / 2 - 2 / 3 * _N**2 + 37 / 96 * _N**3 - 1 / 360 * _N**4,
    1 / 48 * _N**2 + 1 / 15 * _N**3 - 437 / 1440 * _N**4,
    17 / 480 * _N**3 - 37 / 840 * _N**4,
    4397 / 161280 * _N**4,
)
_CONFORMAL_TO_LATITUDE = (
    2 * _N - 2 / 3 * _N**2 - 2 * _N**3 + 116 / 45 * _N**4,
    7 / 3 * _N**2 - 8 / 5 * _N**3 - 227 / 45 * _N**4,
    56 / 15 * _N**3 - 136 / 35 * _N**4,
    4279 / 630 * _N**4,
)

_NORTH_TERM = "sin({k} * _north) * cosh({k} * _east)"
_EAST_TERM = "cos({k} * _north) * sinh({k} * _east)"


def _series(coefficients: Sequence[float], term_template: str) -> Column:
    terms = (
        f"{c!r}D * {term_template.format(k=2 * j)}"
        for j, c in enumerate(coefficients, start=1)
    )
    return expr(" + ".join(terms))


def _northing_of_equator() -> float:
    sin_lat = math.sin(math.radians(ORIGIN_LATITUDE))
    isometric_lat = math.atanh(sin_lat) - _ECCENTRICITY * math.atanh(
        _ECCENTRICITY * sin_lat
    )
    conformal_lat = math.atan(math.sinh(isometric_lat))
    correction = sum(
        c * math.sin(2 * j * conformal_lat)
        for j, c in enumerate(_SPHERE_TO_GRID, start=1)
    )
    return FALSE_NORTHING - _RADIUS * (conformal_lat + correction)


def wgs84_to_svy21(
    points: DataFrame, x_col: str = "x_coordinate", y_col: str = "y_coordinate"
) -> DataFrame:
    """Add easting ``x_col`` and northing ``y_col``. Both are null for invalid WGS84 coordinates."""
    is_valid_point = (F.abs("latitude") <= 90) & is_finite(col("longitude"))
    sin_lat = sin(radians("latitude"))
    conformal_tangent = sinh(
        atanh(sin_lat) - _ECCENTRICITY * atanh(_ECCENTRICITY * sin_lat)
    )
    delta_lon = radians(col("longitude") - ORIGIN_LONGITUDE)
    east = col("_east") + _series(_SPHERE_TO_GRID, _EAST_TERM)
    north = col("_north") + _series(_SPHERE_TO_GRID, _NORTH_TERM)
    return (
        points.withColumn("_tangent", when(is_valid_point, conformal_tangent))
        .withColumns(
            {
                "_north": atan2("_tangent", cos(delta_lon)),
                "_east": asinh(sin(delta_lon) / hypot("_tangent", cos(delta_lon))),
            }
        )
        .withColumn(x_col, FALSE_EASTING + _RADIUS * east)
        .withColumn(y_col, _northing_of_equator() + _RADIUS * north)
        .drop("_tangent", "_north", "_east")
    )


def svy21_to_wgs84(
    points: DataFrame, lat_col: str = "latitude", lon_col: str = "longitude"
) -> DataFrame:
    """Add WGS84 coordinates from ``x_coordinate`` and ``y_coordinate``; null if either is null."""
    conformal_lat = asin(sin("_north") / cosh("_east"))
    correction = _series(_CONFORMAL_TO_LATITUDE, "sin({k} * _conformal)")
    return (
        points.withColumns(
            {
                "_north": (col("y_coordinate") - _northing_of_equator()) / _RADIUS,
                "_east": (col("x_coordinate") - FALSE_EASTING) / _RADIUS,
            }
        )
        .select(
            *points.columns,
            (col("_north") - _series(_GRID_TO_SPHERE, _NORTH_TERM)).alias("_north"),
            (col("_east") - _series(_GRID_TO_SPHERE, _EAST_TERM)).alias("_east"),
        )
        .withColumn("_conformal", conformal_lat)
        .withColumns(
            {
                lat_col: degrees(col("_conformal") + correction),
                lon_col: ORIGIN_LONGITUDE
                + degrees(atan2(sinh("_east"), cos("_north"))),
            }
        )
        .drop("_north", "_east", "_conformal")
    )


def fill_coordinates(sites: DataFrame) -> DataFrame:
    """Fill missing SVY21 coordinates from WGS84, then missing WGS84 coordinates from SVY21."""
    with_svy21 = wgs84_to_svy21(sites, "_x", "_y").withColumns(
        {
            "x_coordinate": coalesce("x_coordinate", "_x"),
            "y_coordinate": coalesce("y_coordinate", "_y"),
        }
    )
    with_wgs84 = svy21_to_wgs84(with_svy21, "_latitude", "_longitude").withColumns(
        {
            "latitude": coalesce("latitude", "_latitude"),
            "longitude": coalesce("longitude", "_longitude"),
        }
    )
    return with_wgs84.select(*sites.columns)
