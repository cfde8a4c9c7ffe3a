"""Tests for legacy and exact pricing, using synthetic tariffs and hand-computed prices."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from lotwise.operators import pricing, tariffs
from lotwise.operators.pricing_rules import FREE_PERIOD_LABEL
from lotwise.plans import pricing_sql
from lotwise.plans.pricing import (
    build_tariffs_from_rate_documents,
    price_stays,
    price_stays_exact,
    audit_tariff_coverage,
)
from tests.building import (
    parse_ts,
    make_data_dir,
    make_snapshot,
    make_stay,
    table,
    values,
)
from tests.comparing import assert_same_rows, connect_duckdb

FRI_HOLIDAY = "04-18"
SAT = "04-12"
SUN = "04-13"
MON = "04-14"


def _tariff_slot(code, day, start, end, rate, unit_minutes, **overrides):
    return {
        "carpark_code": code,
        "source_sys": code[:3],
        "vehicle_category": "Car",
        "rate_day": day,
        "time_start_standardized": start,
        "time_end_standardized": end,
        "rate_first": rate,
        "duration_minutes_first": unit_minutes,
    } | overrides


def _create_tariffs_df(spark, slots):
    return table(
        spark, "tariffs", [slot | {"tariff_id": i} for i, slot in enumerate(slots)]
    )


TARIFF_SLOTS = [
    _tariff_slot("lta_a", "weekdays_1", "07:00 AM", "06:00 PM", "$1.20", 30),
    _tariff_slot("lta_a", "weekdays_2", "06:00 PM", "07:00 AM", "$3.00", 9999),
    _tariff_slot("lta_b", "weekdays_1", "06:00 PM", "07:00 AM", "$1.00", 60),
    *[_tariff_slot("lta_c", "saturday", "07:00 AM", "06:00 PM", "$1.00", 60)] * 2,
    _tariff_slot("ura_a", "Weekday", "08.30 AM", "05.00 PM", "$1.20", 30),
    _tariff_slot("ura_a", "Weekday", "05.00 PM", "10.00 PM", "$0.60", 30),
    _tariff_slot("ura_a", "Weekday", "10.00 PM", "07.00 AM", "$5.00", 510),
    _tariff_slot("ura_b", "Weekday", "08.00 AM", "06.00 PM", "$1.00", 45),
    *[_tariff_slot("ura_c", "Sunday", "08.00 AM", "06.00 PM", "$0.01", 360)] * 3,
    _tariff_slot("ura_d", "Sunday", "07.00 AM", "10.30 AM", "$0.50", 30),
    _tariff_slot("ura_d", "Sunday", "08.00 AM", "06.00 PM", "$0.75", 120),
    _tariff_slot("ura_d", "Sunday", "09.00 AM", "06.00 PM", "$4.00", 60),
    _tariff_slot("hdb_a", "All Days", "07:00 AM", "05:00 PM", "$1.20", 30),
    _tariff_slot("hdb_a", "All Days", "05:00 PM", "07:00 AM", "$0.60", 30),
    _tariff_slot(
        "hdb_b", "All Days", "07:00 AM", "10:30 PM", "$0.60", 30, night_parking="NO"
    ),
    _tariff_slot(
        "hdb_c",
        "All Days",
        "07:00 AM",
        "10:30 PM",
        "$0.60",
        30,
        free_parking=FREE_PERIOD_LABEL,
    ),
    _tariff_slot("hdb_c", "All Days", "10:30 PM", "07:00 AM", "$0.60", 30),
    _tariff_slot("hdb_d", "All Days", "07:00 AM", "10:30 PM", "$0.60", 30),
    _tariff_slot(
        "hdb_d", "Saturday", "07:00 AM", "10:30 PM", "$0.60", 30, open_ind=False
    ),
    _tariff_slot("hdb_e", "Sunday", "07:00 AM", "10:30 PM", "$0.50", 30),
    _tariff_slot("own_a", "All Days", "07:00 AM", "10:30 PM", "$0.60", 30),
]

# (car park, start time, legacy price, exact price or rate_status when the exact price is null)
PRICING_CASES = [
    ("lta_a", f"{MON} 10:00", "2.40", "2.40"),
    ("lta_a", f"{MON} 17:30", "1.20", "4.20"),
    ("lta_a", f"{MON} 23:30", "3.00", "3.00"),
    ("lta_a", f"{SAT} 10:00", "9999.00", "unknown"),
    ("lta_a", f"{SUN} 23:45", "3.00", "3.00"),
    ("lta_b", f"{MON} 19:00", "5.00", "1.00"),
    ("lta_b", f"{MON} 03:00", "4.00", "1.00"),
    ("lta_b", f"{MON} 23:00", "25.00", "1.00"),
    ("lta_b", f"{MON} 12:00", "9999.00", "uncovered"),
    ("lta_c", f"{SAT} 12:00", "2.00", "2.00"),
    ("ura_a", f"{MON} 10:00", "2.40", "2.40"),
    ("ura_a", f"{MON} 16:30", "1.80", "1.80"),
    ("ura_a", f"{MON} 03:00", "0.00", "0.00"),
    ("ura_a", f"{MON} 23:00", "2.40", "0.00"),
    ("ura_a", None, "9999.00", "unknown"),
    ("ura_b", f"{MON} 10:00", "1.33", "1.33"),
    ("ura_c", f"{SUN} 10:00", "0.00", "0.01"),
    ("ura_d", f"{SUN} 10:00", "0.88", "4.88"),
    ("hdb_a", f"{MON} 16:30", "1.80", "1.80"),
    ("hdb_a", f"{MON} 01:00", "1.20", "1.20"),
    ("hdb_a", f"{MON} 23:00", "9999.00", "1.20"),
    ("hdb_b", f"{MON} 22:00", "9999.00", "uncovered"),
    ("hdb_c", f"{SUN} 14:00", "0.00", "0.00"),
    ("hdb_c", f"{MON} 14:00", "0.00", "1.20"),
    ("hdb_c", f"{FRI_HOLIDAY} 14:00", "0.00", "0.00"),
    ("hdb_c", f"{SUN} 12:30", "0.60", "0.60"),
    ("hdb_c", f"{SUN} 22:00", "1.20", "0.60"),
    ("hdb_d", f"{MON} 10:00", "9999.00", "closed"),
    ("hdb_e", f"{SAT} 10:00", "1.00", "1.00"),
    ("own_a", f"{MON} 10:00", "9999.00", "unknown"),
    ("LTA_A", f"{MON} 10:00", "9999.00", "unknown"),
    (None, f"{MON} 10:00", "9999.00", "unknown"),
]


@pytest.fixture(scope="module")
def slots(spark):
    return tariffs.normalize_tariffs(_create_tariffs_df(spark, TARIFF_SLOTS))


def _create_stays_df(spark, cases):
    return table(
        spark, "stays", [make_stay(i, *case[:2]) for i, case in enumerate(cases)]
    )


def test_legacy_prices(spark, slots):
    prices = values(
        pricing.price_stays(_create_stays_df(spark, PRICING_CASES), slots),
        "stay_id",
        "rate",
    )
    assert [(*PRICING_CASES[i][:2], str(rate)) for i, rate in prices] == [
        case[:3] for case in PRICING_CASES
    ]


def test_exact_prices(spark, slots):
    priced_df = pricing.price_stays_exact(_create_stays_df(spark, PRICING_CASES), slots)
    actual = [
        (*PRICING_CASES[i][:3], status if rate is None else str(rate))
        for i, rate, status in values(priced_df, "stay_id", "rate", "rate_status")
    ]
    assert actual == PRICING_CASES


def test_reports_first_matching_hdb_rule(spark, slots):
    cases = [
        ("hdb_d", None, "closed"),
        ("hdb_a", None, "unknown"),
        ("hdb_e", f"{MON} 10:00", "unknown"),
        ("hdb_b", f"{MON} 06:30", "night"),
        ("hdb_c", f"{MON} 23:00", "free"),
        ("hdb_b", f"{MON} 23:00", "uncovered"),
        ("hdb_b", f"{MON} 21:30", "blocks"),
    ]
    rules = values(
        pricing.price_stays(_create_stays_df(spark, cases), slots), "stay_id", "rule"
    )
    assert [(*cases[i][:2], rule) for i, rule in rules] == cases


def _random_slots(rng, code):
    """Yield random tariff slots that may overlap, repeat, leave gaps, span midnight or be zero-length."""
    source_system = code[:3]

    def generate_time():
        minute = rng.choice([0, 30, 420, 780, 1350, 1439, rng.randrange(1440)])
        ts = parse_ts("04-14 00:00") + timedelta(minutes=minute)
        return ts.strftime("%I.%M %p" if source_system == "ura" else "%I:%M %p")

    for _ in range(rng.randint(1, 9)):
        slot = _tariff_slot(
            code,
            rng.choice(list(tariffs.DAYS_OF_WEEK_BY_RATE_DAY[source_system])),
            generate_time(),
            generate_time(),
            f"${rng.randrange(500) / 100:.2f}",
            rng.choice([0, 1, 7, 30, 45, 120, 510, 9999]),
            open_ind=rng.random() > 0.02,
            night_parking=rng.choice(["YES", "NO", None]),
            free_parking=rng.choice([FREE_PERIOD_LABEL, "NO", None]),
        )
        yield from [slot] * rng.choice([1, 1, 3])


def test_random_tariffs_match_reference_sql_for_every_half_hour_of_week(
    spark, tmp_path
):
    rng = random.Random(11)
    codes = [
        f"{source_system}_{i}"
        for source_system in tariffs.DAYS_OF_WEEK_BY_RATE_DAY
        for i in range(25)
    ]
    tariff_rows = [slot for code in codes for slot in _random_slots(rng, code)]
    rng.shuffle(tariff_rows)
    start_times = [
        parse_ts("04-14 00:00") + timedelta(minutes=30 * step) for step in range(336)
    ]
    stays = [
        {"carpark_id": code, "start_ts": start}
        for code in codes
        for start in start_times
    ]
    input_dir = make_data_dir(
        tmp_path,
        tariffs=[slot | {"tariff_id": i} for i, slot in enumerate(tariff_rows)],
        stays=[row | {"stay_id": i} for i, row in enumerate(stays)],
    )
    conn = connect_duckdb(input_dir)
    assert_same_rows(price_stays(spark, input_dir), conn.sql(pricing_sql.LEGACY_PRICES))
    assert_same_rows(
        price_stays_exact(spark, input_dir), conn.sql(pricing_sql.EXACT_PRICES)
    )
    assert_same_rows(
        audit_tariff_coverage(spark, input_dir), conn.sql(pricing_sql.TARIFF_COVERAGE)
    )


def test_first_car_row_sets_source_system_and_invalid_rows_report_reason(spark):
    tariffs_df = _create_tariffs_df(
        spark,
        [
            _tariff_slot(
                "ura_x",
                "Weekday",
                "7:00 AM",
                "8:00 AM",
                "1",
                30,
                vehicle_category="Motorcycle",
            ),
            _tariff_slot(
                "ura_x", "Weekday", "7:00 AM", "8:00 AM", "Free", 30, source_sys=None
            ),
            _tariff_slot("ura_x", "Weekday", "7.00 AM", "8.00 AM", "1", 30),
            _tariff_slot("ura_x", "Weekday", "7:00 AM", "8:00 AM", "1", -1),
            _tariff_slot("ura_x", "Weekday", "7:00 AM", "8:00 AM", "1", 510),
        ],
    )
    assert values(tariffs.normalize_tariffs(tariffs_df), "tariff_id", "source_sys") == [
        (4, None)
    ]
    assert values(tariffs.find_invalid_tariffs(tariffs_df), "tariff_id", "reason") == [
        (1, "unreadable_rate"),
        (2, "unreadable_time"),
        (3, "unreadable_unit"),
    ]


def test_latest_valid_charge_becomes_tariff_covering_all_hours(spark, tmp_path):
    def make_rate_snapshot(day, charge):
        document = {"Result": [{"code": "V1", "charge": charge}]}
        return make_snapshot(-day, "ura", f"2025-04-{day}_10-00-00_x", document)

    snapshots = [
        make_rate_snapshot(17, "$9.00"),
        make_rate_snapshot(18, "$0.70"),
        make_rate_snapshot(19, "ask"),
    ]
    input_dir = make_data_dir(tmp_path, feed_snapshots=snapshots)
    slots_df = tariffs.normalize_tariffs(
        build_tariffs_from_rate_documents(spark, input_dir)
    )
    stays_df = _create_stays_df(
        spark, [("V1", f"{MON} 00:00"), ("V1", f"{SAT} 12:00"), ("V1", f"{SUN} 23:30")]
    )
    for price_fn in (pricing.price_stays, pricing.price_stays_exact):
        assert values(price_fn(stays_df, slots_df), "rate") == [Decimal("1.40")] * 3
