"""Tests that task size stays bounded as tables grow and large tables are shuffled at most once."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from lotwise.operators import joins
from lotwise.operators.pricing import build_price_list
from lotwise.plans import features, monitoring, streams
from lotwise.plans.inputs import load_tariff_slots
from lotwise.sources import tables
from lotwise.streaming.running import StreamTarget
from tests.building import (
    parse_ts,
    list_data_files,
    make_data_dir,
    make_gazetteer_row,
    make_reading,
    make_site,
    values,
)
from tests.comparing import get_physical_plan

SITES, HOURS, HELD_ROWS = 20, 48, 80


@pytest.fixture
def data(tmp_path, monkeypatch, configure):
    """Write two days of readings (12x the per-task row limit) and disable auto-broadcast joins."""
    monkeypatch.setattr(joins, "HELD_ROWS_PER_TASK", HELD_ROWS, raising=False)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    timestamps = [
        parse_ts("04-01 00:10") + timedelta(hours=hour) for hour in range(HOURS)
    ]
    request = {
        "request_id": 1,
        "postal_code": "111111",
        "prediction_timestamp": timestamps[30],
    }
    return make_data_dir(
        tmp_path / "data",
        availability=[
            make_reading(f"S{n}", ts, ts.day) for n in range(SITES) for ts in timestamps
        ],
        carparks=[make_site("S0")],
        gazetteer=[make_gazetteer_row("111111", 1, 1.3, 103.8)],
        requests=[request],
    )


def _get_shuffle_columns(plan):
    """Return the set of input columns for each shuffle exchange in a physical plan."""
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def _capture_plans(monkeypatch, target, func_name, arg_index):
    """Patch a function to record the physical plan of its DataFrame argument at ``arg_index``."""
    plans, original = [], getattr(target, func_name)

    def spy(*args, **kwargs):
        plans.append(get_physical_plan(args[arg_index]))
        return original(*args, **kwargs)

    monkeypatch.setattr(target, func_name, spy)
    return plans


def test_request_batch_uses_bucketed_scans_for_prices_and_counts(
    spark, data, monkeypatch
):
    plans = _capture_plans(monkeypatch, StreamTarget, "write_batch", 2)
    assert values(
        streams.stream_recommendations(spark, data), "predicted_availability"
    ) == [1]
    assert max(plan.count("Bucketed: true") for plan in plans) == 2


@pytest.fixture
def writes(monkeypatch):
    """Record the path and physical plan of each Parquet write."""
    captured_writes = []
    original_parquet = DataFrameWriter.parquet

    def spy(writer, path, *args, **kwargs):
        captured_writes.append((path, get_physical_plan(writer._df)))
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    return captured_writes


def test_price_list_does_not_shuffle_half_hour_rows(spark, data):
    prices_df = build_price_list(
        tables.read_table(spark, data, "carparks"), load_tariff_slots(spark, data)
    )
    assert not [
        columns
        for columns in _get_shuffle_columns(get_physical_plan(prices_df))
        if "arrival" in columns
    ]
    assert prices_df.count() == 3 * 48 + 1


def _max_csv_row_count(directory):
    return max(
        len(file.read_text().splitlines()) - 1 for file in list_data_files(directory)
    )


def test_stuck_counts_partitions_scale_with_history_size(spark, data):
    runs_df = monitoring.stuck_counts(spark, data)
    assert values(runs_df, "hours") == [24] * 2 * SITES
    assert runs_df.rdd.getNumPartitions() >= SITES * HOURS / HELD_ROWS


def test_hour_lag_join_does_not_shuffle_lag_column(spark, data, writes):
    training_df = features.build_hour_lag_training_set(spark, data)
    assert values(training_df, "lag_24", "available_lots") == [(1, 2)] * 24
    (plan,) = (plan for path, plan in writes if "/readings-" in path)
    assert not [
        columns for columns in _get_shuffle_columns(plan) if "lag_24" in columns
    ]
