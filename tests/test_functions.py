"""Table-driven tests for the string parsing and date/time column functions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lotwise.functions import clock, parsing
from lotwise.sources.tables import create_literal_df
from tests.building import parse_ts

TEXT_CASES = {
    parsing.whole_number: {
        "12": 12,
        "+7": 7,
        "-038": -38,
        "2147483647": 2147483647,
        **dict.fromkeys(
            ["2147483648", "1.0", " 1", "1\n", "1e2", "", "N/A", "١٢", None]
        ),
    },
    parsing.decimal_number: {
        "1.25": 1.25,
        "-.5": -0.5,
        "103": 103.0,
        **dict.fromkeys(["NaN", "Infinity", "1.2d", "1,2", " 1.2", "", None]),
    },
    parsing.money: {
        "$1.20": Decimal("1.20"),
        "3": Decimal(3),
        "0.6": Decimal("0.60"),
        **dict.fromkeys(["$1.205", "1234567", "-1", "Free", "$", "$ 1", None]),
    },
    parsing.sensor_time: {
        "2025-03-30T02:30:00": parse_ts("03-30 02:30"),
        **dict.fromkeys(
            ["2025-02-30T01:00:00", "2025-03-30 02:30:00", "2025-03-30T24:00:00"]
        ),
    },
    parsing.to_local_time: {
        "2025-03-01T18:29:27+00:00": parse_ts("03-02 02:29:27"),
        "2025-03-29T18:30:00.25Z": parse_ts("03-30 02:30:00.25"),
        "2025-03-30T02:30:00+08:00": parse_ts("03-30 02:30"),
        "2025-03-30T02:30-0100": parse_ts("03-30 11:30"),
        **dict.fromkeys(
            ["2025-03-30T02:30:00", "2025-02-30T02:30:00Z", "pending", None]
        ),
    },
    parsing.timestamp_from_filename: {
        "lta_avail_2025-03-30_02-08-50_x.json": parse_ts("03-30 02:08:50"),
        "lta_avail_2025-02-30_22-08-50_x.json": None,
        "lta_avail_2025-03-03_22-08-60_x.json": None,
        "lta_avail_2025-03-03_22-08-50.json": None,
        "old_lta_avail_2025-03-03_22-08-50_x.json": None,
        "lta_avail_latest_x.json": None,
    },
}
TIME_CASES = {
    clock.round_to_half_hour: {
        parse_ts("04-14 10:14:59.999"): parse_ts("04-14 10:00"),
        parse_ts("04-14 10:15"): parse_ts("04-14 10:30"),
        parse_ts("04-14 10:44:59"): parse_ts("04-14 10:30"),
        parse_ts("04-13 23:45"): parse_ts("04-14 00:00"),
        parse_ts("03-30 02:20"): parse_ts("03-30 02:30"),
        None: None,
    },
    clock.half_hour_of_week: {
        parse_ts("04-14 00:15"): 1,
        parse_ts("04-13 23:44"): 335,
        parse_ts("04-13 23:45"): 0,
        None: None,
    },
    clock.hour_start: {
        parse_ts("03-30 02:59:59.9"): parse_ts("03-30 02:00"),
        None: None,
    },
    clock.file_stamp: {parse_ts("03-30 02:05:09.7"): "2025-03-30_02-05-09"},
}


def _apply_column_function(spark, function, inputs, data_type):
    df = create_literal_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_parser(spark, function):
    assert (
        _apply_column_function(spark, function, TEXT_CASES[function], "string")
        == TEXT_CASES[function]
    )


@pytest.mark.parametrize("function", TIME_CASES, ids=lambda function: function.__name__)
def test_timestamp_function(spark, function):
    assert (
        _apply_column_function(spark, function, TIME_CASES[function], "timestamp_ntz")
        == TIME_CASES[function]
    )


def test_twelve_hour_time_parsing_requires_matching_separator(spark):
    cases = {
        "12:00 AM": 0,
        "12:30 pm": 45000,
        "7:05 Am": 25500,
        "11:59 PM": 86340,
        **dict.fromkeys(
            ["07.00 AM", "13:00 PM", "00:30 AM", "7:60 AM", "7:00AM", "9am", "", None]
        ),
    }
    parsed = _apply_column_function(
        spark, lambda col: parsing.parse_second_of_day(col, lit(":")), cases, "string"
    )
    assert parsed == cases
