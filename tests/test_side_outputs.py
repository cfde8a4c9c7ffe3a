"""Tests for job side outputs. The malformed documents and geometries here are synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from lotwise.plans import (
    features,
    monitoring,
    sites,
)
from tests.building import (
    parse_ts,
    make_data_dir,
    make_gazetteer_row,
    make_reading,
    make_site,
    read_parquet_values,
    values,
)

POLL_TIMESTAMP = "2025-04-20_10-00-00"
HDB_REJECTS = [(1, "malformed", '{"items": ['), (2, "empty", '{"items": []}')]
LTA_REJECTS = [
    (3, "failed_poll", '{"Error": "timeout"}'),
    (4, "no_time", '{"value": [{}]}'),
]


@pytest.fixture
def three_requests(tmp_path):
    return make_data_dir(
        tmp_path / "data",
        carparks=[make_site("A", 1.31, 103.81)],
        gazetteer=[
            make_gazetteer_row("111111", 1, 1.3, 103.8),
            make_gazetteer_row("222222", 1, None, None),
        ],
        walk_routes=[
            {"postal_code": "111111", "carpark_id": "A", "total_distance": 1570}
        ],
        requests=[
            {"request_id": request_id, "postal_code": str(request_id) * 6}
            for request_id in (1, 2, 3)
        ],
    )


def test_reports_areas_without_polygon(spark, tmp_path):
    triangle = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 1], [0, 0]]]}
    geometries = [
        json.dumps(triangle),
        '{"type": "Point", "coordinates": [0, 0]}',
        '{"type"',
        None,
    ]
    areas = [
        {"area_order": i, "pln_area_n": "X", "geojson": g}
        for i, g in enumerate(geometries)
    ]
    data_dir = make_data_dir(tmp_path / "data", planning_areas=areas)
    sites.parse_area_polygons(spark, data_dir, output=str(tmp_path))
    assert read_parquet_values(
        spark, tmp_path / "reports/unusable_areas", "area_order"
    ) == [1, 2, 3]


def test_writes_combined_registries_as_csv(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path / "data",
        hdb_registry=[{"car_park_no": "0708", "address": "1, Test Road"}],
        lta_registry=[
            {"carpark_id": "7", "name": "Mall", "latitude": 1.5, "longitude": 103.5}
        ],
    )
    sites.union_registries(spark, data_dir, output=str(tmp_path))
    csv_df = spark.read.csv(str(tmp_path / "registries_csv"), header=True)
    assert values(csv_df, "carpark_id", "name", "latitude", "longitude") == [
        ("0708", "1, Test Road", None, None),
        ("7", "Mall", "1.5", "103.5"),
    ]


def test_merges_late_readings_into_stored_daily_sketch(spark, tmp_path):
    def run_batch(*readings):
        data_dir = make_data_dir(tmp_path / "data", availability=readings)
        return values(
            monitoring.approx_distinct_sites(spark, data_dir, output=str(tmp_path))
        )

    run_batch(
        *(make_reading(carpark_id, "04-01 10:00", 1) for carpark_id in "ABC"),
        make_reading("A", "04-02 10:00", 1)
    )
    late_readings = [
        make_reading("D", "04-01 10:00", 1),
        make_reading("A", "04-01 11:00", 1),
    ]
    expected = [
        ("hdb", date(2025, 4, 1), 5, 4, 5, 4),
        ("hdb", date(2025, 4, 2), 1, 1, 1, 4),
    ]
    assert run_batch(*late_readings) == run_batch(*late_readings) == expected


def test_flags_and_reports_years_missing_from_holiday_calendar(spark, tmp_path):
    timestamps = [
        parse_ts("05-01 10:15"),
        parse_ts("05-02 10:15"),
        parse_ts("05-01 10:15").replace(year=2031),
    ]
    holiday_names = ["Labour Day", None, "Also May Day"]
    data_dir = make_data_dir(
        tmp_path / "data",
        availability=[make_reading("A", ts, i) for i, ts in enumerate(timestamps)],
        carparks=[make_site("A")],
        public_holidays=[
            {"holiday_date": date(2025, 5, 1), "holiday_name": name}
            for name in holiday_names
        ],
    )
    features_df = features.build_calendar_features(
        spark, data_dir, output=str(tmp_path)
    )
    assert values(
        features_df, "available_lots", "is_holiday", "holiday_name", "year_covered"
    ) == [
        (0, 1, "Also May Day", True),
        (1, 0, None, True),
        (2, 0, None, False),
    ]
    assert read_parquet_values(spark, tmp_path / "reports/uncovered_years") == [
        (2031, 1)
    ]
