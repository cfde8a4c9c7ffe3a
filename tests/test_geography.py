"""Tests for coordinate projection, distances and area assignment against known points."""

import json
import math
import random

import pytest
from pyspark.sql.functions import col, lit

from lotwise.functions.geo import great_circle_km
from lotwise.operators.areas import assign_area, parse_area_polygons
from lotwise.operators.projection import (
    fill_coordinates,
    svy21_to_wgs84,
    wgs84_to_svy21,
)
from lotwise.sources.tables import create_literal_df
from tests.building import make_site, table, values

POINTS_SCHEMA = "id string, latitude double, longitude double"
LAT_LON_AND_GRID_SCHEMA = (
    "latitude double, longitude double, x_coordinate double, y_coordinate double"
)

# Published WGS84 and SVY21 coordinates of three car parks, and their distance in km to DESTINATION.
DESTINATION = (1.29214851229716, 103.776550885502)
KNOWN_POINTS = {
    (1.304738893, 103.7816745, 22252.486, 31896.9749): 1.5114173927,
    (1.289622809, 103.7714261, 21111.8896, 30225.541): 0.6351689794,
    (1.291597869, 103.768125, 20744.5188, 30443.9423): 0.938677936,
}


def test_projections_and_distances_match_known_points(spark):
    known_df = create_literal_df(spark, KNOWN_POINTS, LAT_LON_AND_GRID_SCHEMA)
    distance_km = great_circle_km(
        col("latitude"), col("longitude"), *map(lit, DESTINATION)
    )
    converted_df = svy21_to_wgs84(
        wgs84_to_svy21(known_df, "x", "y"), "lat", "lon"
    ).withColumn("km", distance_km)
    for row in converted_df.collect():
        assert (row.x, row.y) == pytest.approx(row[2:4], abs=0.01)
        assert (row.lat, row.lon) == pytest.approx(row[:2], abs=1e-7)
        assert row.km == pytest.approx(KNOWN_POINTS[row[:4]], abs=1e-9)


def test_projection_round_trips_and_returns_null_for_invalid_coordinates(spark):
    valid_rows = [
        ("good", lat, lon)
        for lat in (-60.0, 0.0, 1.37, 45.0)
        for lon in (100.9, 103.8, 106.8)
    ]
    invalid_coords = [(90.5, 103.0), (None, 103.0), (math.nan, 1.0), (1.0, math.inf)]
    invalid_rows = [("bad", *point) for point in invalid_coords]
    projected_df = wgs84_to_svy21(
        create_literal_df(spark, valid_rows + invalid_rows, POINTS_SCHEMA)
    )
    for row in svy21_to_wgs84(projected_df, "lat", "lon").collect():
        if row.id == "bad":
            assert row[3:] == (None,) * 4
        else:
            assert (row.lat, row.lon) == pytest.approx(row[1:3], abs=1e-10)


def test_fill_coordinates_preserves_non_null_values(spark):
    partial_rows = [(9.0, None, 28001.642, 38744.572), (None, 103.0, 5.0, None)]
    assert values(
        fill_coordinates(
            create_literal_df(spark, partial_rows, LAT_LON_AND_GRID_SCHEMA)
        )
    ) == [
        (9.0, pytest.approx(103 + 50 / 60), 28001.642, 38744.572),
        (None, 103.0, 5.0, None),
    ]


def _square_ring(low, high):
    return [[low, low], [high, low], [high, high], [low, high], [low, low]]


def test_assigns_first_area_that_strictly_contains_point(spark):
    diamond = [[20, 2], [22, 4], [24, 2], [22, 0], [20, 2]]
    geometries = {
        "line": json.dumps(
            {"type": "MultiLineString", "coordinates": [_square_ring(-1, 30)]}
        ),
        # Intentionally truncated to produce malformed JSON.
        "broken": json.dumps(
            {"type": "Polygon", "coordinates": [_square_ring(-1, 30)]}
        )[:-1],
        "ring": json.dumps(
            {"type": "Polygon", "coordinates": [_square_ring(0, 8), _square_ring(2, 4)]}
        ),
        "pair": json.dumps(
            {
                "coordinates": [[], [_square_ring(6, 12)], [diamond]],
                "type": "MultiPolygon",
            }
        ),
        "none": None,
    }
    areas = [
        {"area_order": order, "pln_area_n": name, "geojson": geometry}
        for order, (name, geometry) in enumerate(geometries.items())
    ]
    expected = {
        ("inside", 1.0, 1.0): "ring",
        ("level with the hole's edge", 2.0, 1.0): "ring",
        ("in the hole", 3.0, 3.0): None,
        ("on the hole's edge", 4.0, 3.0): None,
        ("on an edge", 5.0, 0.0): None,
        ("in both", 7.0, 7.0): "ring",
        ("on the first's corner", 8.0, 8.0): "pair",
        ("level with two corners", 2.0, 22.0): "pair",
        ("on a slanted edge", 3.0, 21.0): None,
        ("in the box only", 3.5, 20.5): None,
        ("without latitude", None, 1.0): None,
    }
    polygons_df = parse_area_polygons(table(spark, "planning_areas", areas))
    assert values(polygons_df, "pln_area_n", "polygon_index", "holes", "points") == [
        ("pair", 1, 0, 5),
        ("pair", 2, 0, 5),
        ("ring", 0, 1, 10),
    ]
    assigned_df = assign_area(
        create_literal_df(spark, expected, POINTS_SCHEMA), polygons_df, cell_degrees=3
    )
    assert {row[:3]: row.area for row in assigned_df.collect()} == expected


def test_polygon_with_outlier_vertex_is_indexed_on_coarse_grid(spark):
    small_ring = [[103.80, 1.30], [103.81, 1.30], [103.80, 1.31], [103.80, 1.30]]
    outlier_ring = [[103.7, 1.2], [104.0, 1.2], [9e9, 9e9], [103.7, 1.5], [103.7, 1.2]]
    geometries = [
        json.dumps({"type": "Polygon", "coordinates": [ring]})
        for ring in (small_ring, outlier_ring)
    ]
    areas = [
        {"area_order": i, "pln_area_n": str(i), "geojson": g}
        for i, g in enumerate(geometries)
    ]
    points_df = create_literal_df(
        spark,
        [("a", 1.301, 103.801), ("b", 1.4, 103.9), ("c", 0.0, 0.0)],
        POINTS_SCHEMA,
    )
    assigned_df = assign_area(
        points_df, parse_area_polygons(table(spark, "planning_areas", areas))
    )
    assert values(assigned_df, "id", "area") == [("a", "0"), ("b", "1"), ("c", None)]


def _haversine(a, b):
    (lat1, lon1), (lat2, lon2) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371.0088
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


def _random_points(rng, count):
    """Yield points in dense and sparse clusters, near the antimeridian and a pole, and worldwide."""
    regions = [
        (1.3, 103.8, 0.001),
        (1.4, 103.9, 0.2),
        (-17, 180, 1),
        (89, 0, 1),
        (0, 0, 85),
    ]
    for lat, lon, spread_deg in regions * (count // len(regions)):
        longitude = (lon + rng.uniform(-2, 2) * spread_deg + 180) % 360 - 180
        yield lat + rng.uniform(-spread_deg, spread_deg), longitude


@pytest.fixture(scope="module")
def scattered():
    rng = random.Random(7)
    site_coords = [*_random_points(rng, 400), *[(1.3, 103.8)] * 200]
    sites = {f"s{i}": coords for i, coords in enumerate(site_coords)}
    query_points = {
        f"p{i}": coords for i, coords in enumerate(_random_points(rng, 150))
    }
    return sites, query_points | {
        "on the pile": (1.3, 103.8),
        "opposite": (-1.3, -76.2),
    }
