"""Tests for updating the tariff table from synthetic rate feed documents."""

import json
from decimal import Decimal

from lotwise.plans.pricing import update_tariff_sheet
from tests.building import make_data_dir, read_parquet_values, values

TARIFF_COLUMNS = ("carpark_code", "source_sys", "rate_day", "rate_first")


def _rate_entry(code, **rates):
    entry = {
        "ppCode": code,
        "vehCat": "Car",
        "startTime": "8.30 am",
        "endTime": "05.00 PM",
    }
    for day, rate in rates.items():
        entry |= {f"{day}Rate": rate, f"{day}Min": "30 mins"}
    return entry


def _delivery_row(delivery_id, day, *entries, status="Success"):
    payload = json.dumps({"Status": status, "Result": entries})
    file_name = f"ura_carpark_2025-04-{day}_06-00-00_{delivery_id}.json"
    return {"delivery_id": delivery_id, "file_name": file_name, "payload": payload}


def _tariff_row(tariff_id, *column_values):
    times = {"time_start_standardized": "08.30 AM", "time_end_standardized": "05.00 PM"}
    defaults = {
        "tariff_id": tariff_id,
        "vehicle_category": "Car",
        "duration_minutes_first": 30,
    }
    return defaults | times | dict(zip(TARIFF_COLUMNS, column_values, strict=True))


def test_latest_valid_poll_per_site_replaces_its_ura_rows(spark, tmp_path):
    documents = [
        _delivery_row(
            1,
            17,
            _rate_entry("A", weekday="$9.00", sunPH="$9.00"),
            _rate_entry("B", weekday="$0.50"),
        ),
        _delivery_row(
            2, 18, _rate_entry("A", weekday="1.2"), _rate_entry("B", weekday="ask")
        ),
        _delivery_row(
            3, 18, _rate_entry("A", satday="$0.70"), _rate_entry("A", satday="$0.80")
        ),
        _delivery_row(4, 19, _rate_entry("A", weekday="$5.00"), status="Failed"),
    ]
    existing_tariffs = [
        _tariff_row(1, "A", "ura", "Weekday", "$1.20"),
        _tariff_row(2, "A", "ura", "Saturday", "$0.60"),
        _tariff_row(3, "A", "ura", "Sunday", "$0.60"),
        _tariff_row(4, "A", "lta", "saturday", "$2.00"),
        _tariff_row(5, "C", "ura", "Sunday", "$3.00"),
    ]

    def run_update(rows, run_name):
        input_dir = make_data_dir(
            tmp_path / f"{run_name}-data", tariffs=rows, rate_documents=documents
        )
        changes_df = update_tariff_sheet(
            spark, input_dir, output=str(tmp_path / run_name)
        )
        return values(changes_df, "carpark_code", "rate_day", "new_rate", "change")

    assert run_update(existing_tariffs, "first") == [
        ("A", "Saturday", Decimal("0.80"), "repriced"),
        ("A", "Sunday", None, "withdrawn"),
        ("A", "Weekday", Decimal("1.20"), "unchanged"),
        ("B", "Weekday", Decimal("0.50"), "added"),
    ]
    first_path = tmp_path / "first/tariffs"
    second_path = tmp_path / "second/tariffs"
    expected = [(4, "$2.00"), (5, "$3.00"), (6, "$0.80"), (7, "1.2"), (8, "$0.50")]
    assert read_parquet_values(spark, first_path, "tariff_id", "rate_first") == expected
    assert read_parquet_values(
        spark, tmp_path / "first/reports/unusable_rates", "reason"
    ) == ["unreadable_rate"]

    rerun_changes = run_update(
        spark.read.parquet(str(first_path)).toArrow().to_pylist(), "second"
    )
    assert {change for *_, change in rerun_changes} == {"unchanged"}
    assert read_parquet_values(
        spark, second_path, *TARIFF_COLUMNS
    ) == read_parquet_values(spark, first_path, *TARIFF_COLUMNS)
