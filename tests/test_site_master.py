"""Tests for site master source precedence and rebuild outputs."""

from datetime import date, datetime

import pytest

from lotwise.operators.sites import upsert_registry
from lotwise.plans.sites import build_site_master, build_site_attribute_history
from tests.building import (
    make_data_dir,
    make_gazetteer_row,
    make_reading,
    table,
    values,
)


def _carpark_entry(carpark_id, address, x=28001.642, y=38744.572):
    return {"car_park_no": carpark_id, "address": address, "x_coord": x, "y_coord": y}


def _lta_reading(carpark_id, available_lots, development, location, agency="LTA"):
    site_attributes = {
        "development": development,
        "location": location,
        "agency": agency,
    }
    return make_reading(
        carpark_id, "04-01 10:00", available_lots, source="lta", **site_attributes
    )


def test_site_master_prefers_owning_agency_fills_nulls_and_reports_findings(
    spark, tmp_path
):
    data_dir = make_data_dir(
        tmp_path / "data",
        availability=[
            make_reading("own", "04-01 10:00", 5, total_lots=50),
            _lta_reading("own", 900, "Mirror", "1.2 103.7", agency="HDB"),
            *(
                _lta_reading("guessed", lots, "Mall", "1.3 103.8")
                for lots in (3, 69, None)
            ),
            make_reading("fixed", "04-01 10:00", 5, total_lots=9000),
            _lta_reading("garbled", 0, "Deck", "1.3,103.8"),
        ],
        hdb_registry=[
            _carpark_entry("own", None),
            _carpark_entry("own", "1 Own Road"),
            _carpark_entry("fixed", None),
        ],
        site_overrides=[
            {"carpark_id": "fixed", "total_lots": 150, "address": "2 Fixed Road"},
            {"carpark_id": "unheard of", "total_lots": 1},
        ],
        gazetteer=[
            make_gazetteer_row("Mall", rank, 1.0, 1.0, postal_code)
            for rank, postal_code in enumerate([" nil ", "", None, "018956", "999999"])
        ],
    )
    master_df = build_site_master(
        spark, data_dir, output=str(tmp_path), run_time=datetime(2025, 5, 2, 3)
    )
    assert values(
        master_df, "carpark_id", "address", "postal_code", "total_lots", "latitude"
    ) == [
        ("fixed", "2 Fixed Road", None, 150, pytest.approx(1 + 22 / 60)),
        ("guessed", "Mall", "018956", 69, 1.3),
        ("own", "1 Own Road", None, 50, pytest.approx(1 + 22 / 60)),
    ]
    csv_df = spark.read.csv(str(tmp_path / "site_master_csv"), header=True)
    assert values(csv_df, "update_datetime") == ["02/05/2025 03:00:00"] * 3

    def read_report(name, *columns):
        return values(spark.read.parquet(str(tmp_path / "reports" / name)), *columns)

    assert read_report("zero_capacities") == [1]
    assert read_report("capacity_findings", "carpark_id", "finding") == [
        ("fixed", "over_limit"),
        ("garbled", "zero"),
    ]
    assert read_report("repeated_registry_ids") == [("own", 2, 2)]


def test_upsert_registry_applies_only_complete_records(spark):
    existing_df = table(
        spark, "hdb_registry", [_carpark_entry("A", "old"), _carpark_entry("B", "old")]
    )
    updates = [
        _carpark_entry("A", "new"),
        _carpark_entry("B", "new", x=None),
        _carpark_entry("C", "new"),
    ]
    merged_df = upsert_registry(existing_df, table(spark, "hdb_registry", updates))
    assert values(merged_df, "car_park_no", "address") == [
        ("A", "new"),
        ("B", "old"),
        ("C", "new"),
    ]


def test_capacity_change_starts_validity_period_but_single_outlier_does_not(
    spark, tmp_path
):
    capacities_by_day = {1: [50, 50, 0], 2: [50], 3: [50, 80], 5: [50]}
    readings = [
        make_reading("A", f"04-0{day} 1{hour}:00", 1, total_lots=capacity)
        for day, capacities in capacities_by_day.items()
        for hour, capacity in enumerate(capacities)
    ]
    history_df = build_site_attribute_history(
        spark, make_data_dir(tmp_path, availability=readings)
    )
    assert values(history_df, "valid_from", "valid_until", "total_lots") == [
        (date(2025, 4, 1), date(2025, 4, 3), 50),
        (date(2025, 4, 3), date(2025, 4, 5), 80),
        (date(2025, 4, 5), None, 50),
    ]
