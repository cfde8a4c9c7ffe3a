"""Tests for backfill planning, gap detection and the accuracy of approximate reports."""

from bisect import bisect_left, bisect_right

import pytest
from lotwise.plans import features, monitoring
from lotwise.plans.features_sql import CLEAN_READINGS
from tests.building import parse_ts, make_data_dir, make_reading, values


def test_outage_appears_in_backfill_plan_and_gap_report(spark, tmp_path):
    rows = [
        make_reading("A", "04-01 00:10", 1),
        make_reading("B", "04-01 00:10", 1),
        make_reading(None, "04-01 01:10", 1),
        make_reading("A", "04-01 03:05", None),
    ]
    input_dir = make_data_dir(tmp_path, availability=rows)
    backfill_df = monitoring.plan_backfill(spark, input_dir)
    assert values(backfill_df, "tick", "refetch", "sites_seen", "sites_due") == [
        (parse_ts("04-01 01:10"), False, 0, 1),
        (parse_ts("04-01 02:10"), True, 0, 1),
        (parse_ts("04-01 03:10"), False, 1, 1),
    ]
    gaps_df = monitoring.reading_gaps(spark, input_dir)
    assert values(gaps_df) == [
        ("hdb", "A", parse_ts("04-01 01:00"), parse_ts("04-01 03:00"), 2, 1)
    ]


def test_stuck_count_run_spans_gaps_and_ends_on_value_change(spark, tmp_path):
    lots_by_hour = {0: 7, 1: 7, 4: 7, 5: 8, 6: 7, 7: 7}
    rows = [
        make_reading("A", f"04-01 0{hour}:10", lots)
        for hour, lots in lots_by_hour.items()
    ]
    input_dir = make_data_dir(tmp_path, availability=rows * 2)
    assert values(monitoring.stuck_counts(spark, input_dir, min_hours=2)) == [
        ("A", 7, parse_ts("04-01 00:00"), parse_ts("04-01 04:00"), 3, False),
        ("A", 7, parse_ts("04-01 06:00"), parse_ts("04-01 07:00"), 2, True),
    ]


def _assert_near_rank(value, sorted_values, quantile, tolerance):
    assert value in sorted_values
    assert (
        bisect_left(sorted_values, value)
        <= (quantile + tolerance) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, value)
        >= (quantile - tolerance) * len(sorted_values) - 1
    )


def test_approx_lot_quantiles_are_within_rank_tolerance(spark, data_dir, duck):
    groups = duck.sql(
        "SELECT (source, lot_type), list(available_lots ORDER BY available_lots) FROM availability "
        "WHERE lot_type IS NOT NULL AND available_lots IS NOT NULL GROUP BY ALL"
    )
    lots_by_group = dict(groups.fetchall())
    rows = monitoring.approx_lot_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(lots_by_group)
    for row in rows:
        sorted_lots = lots_by_group[row.source, row.lot_type]
        assert row.readings == len(sorted_lots)
        _assert_near_rank(row.available_lots, sorted_lots, row.permille / 1000, 0.0005)


def test_approx_split_cutoffs_are_within_rank_tolerance(spark, data_dir, duck):
    timestamps = sorted(
        ts for (ts,) in duck.sql(CLEAN_READINGS).select("timestamp").fetchall()
    )
    rows = features.approx_split_cutoffs(spark, data_dir).collect()
    assert [(row.percent, row.readings) for row in rows] == [
        (64, len(timestamps)),
        (80, len(timestamps)),
    ]
    for row in rows:
        assert row.rows_through == bisect_right(timestamps, row.cutoff)
        _assert_near_rank(row.cutoff, timestamps, row.percent / 100, 0.001)


def test_approx_distinct_sites_are_close_to_exact_counts(spark, data_dir, duck):
    exact_counts = duck.sql("""
        SELECT *, (SELECT count(DISTINCT carpark_id) FROM availability
                   WHERE source = days.source AND timestamp::DATE <= day)
        FROM (SELECT source, timestamp::DATE AS day, count(*), count(DISTINCT carpark_id),
                     count(DISTINCT (carpark_id, hour(timestamp)))
              FROM availability WHERE carpark_id IS NOT NULL GROUP BY ALL) days
        ORDER BY ALL
        """).fetchall()
    estimates = values(monitoring.approx_distinct_sites(spark, data_dir))
    for estimate, expected in zip(estimates, exact_counts, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_incremental_run_merges_new_day_with_stored_sketches(spark, tmp_path):
    for day, carpark_ids in (("01", ["A", "B", ""]), ("02", ["B", "C"])):
        rows = [
            make_reading(carpark_id, f"04-{day} 10:00", 1) for carpark_id in carpark_ids
        ]
        input_dir = make_data_dir(tmp_path / day, availability=rows)
        estimates_df = monitoring.approx_distinct_sites(
            spark, input_dir, output=str(tmp_path / "out")
        )
    assert values(estimates_df, "sites_to_date", "sites") == [(3, 3), (4, 2)]
