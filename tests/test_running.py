"""Tests for the CLI, the daily refresh job and the shared scratch and checkpoint directories."""

import re
from datetime import date
from types import SimpleNamespace

import pytest

from lotwise import cli, workspace
from lotwise.operators.readings import get_lookback_hourly_counts
from lotwise.plans import refresh
from lotwise.sources import files
from tests.building import (
    parse_ts,
    make_data_dir,
    make_lta_document,
    make_reading,
    make_site,
    make_snapshot,
    read_parquet_values,
    values,
)

RUN_TIME = parse_ts("04-21 06:00")


def test_daily_refresh_with_output_requires_run_time(spark, data_dir, tmp_path):
    with pytest.raises(ValueError, match="run_time"):
        refresh.refresh_and_recommend(spark, data_dir, output=str(tmp_path))


def test_ingests_new_snapshots_when_run_time_is_reused(spark, tmp_path, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(refresh, "publish_site_master", interrupt)
    snapshots = [make_snapshot(0, "lta", "2025-04-20_09-00-00_x", {"Error": "made up"})]
    for day in (20, 21):
        snapshots.append(
            make_snapshot(
                day, "lta", f"2025-04-{day}_10-00-00_x", make_lta_document(A=day)
            )
        )
        input_dir = make_data_dir(tmp_path / str(day), feed_snapshots=snapshots)
        with pytest.raises(InterruptedError):
            refresh.refresh_and_recommend(
                spark, input_dir, output=str(tmp_path), run_time=RUN_TIME
            )
    assert read_parquet_values(spark, tmp_path / "history", "available_lots") == [
        20,
        21,
    ]
    assert read_parquet_values(
        spark, tmp_path / "rejects", "delivery_id", "status"
    ) == [(0, "failed_poll")]


def test_cli_loads_holidays_from_calendar_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    input_dir = make_data_dir(
        tmp_path / "data",
        availability=[
            make_reading("A", f"05-{day:02} 10:00", 1) for day in range(1, 28)
        ],
        carparks=[make_site("A")],
        public_holidays=[
            {"holiday_id": 1, "holiday_date": date(2025, 5, 26)},
            {"holiday_id": 2},
        ],
    )
    options = [
        "--calendar",
        f"{input_dir}/public_holidays.parquet",
        "--result",
        f"{tmp_path}/rows",
    ]
    cli.main(["build_training_set", input_dir, *options])
    assert read_parquet_values(spark, tmp_path / "rows", "seq", "is_holiday") == [
        (25, 0),
        (26, 1),
        (27, 0),
    ]


def test_brief_scratch_only_deletes_files_created_in_its_scope(spark):
    outer_df = workspace.materialize(spark.range(3), "lasting")
    entries_before = files.list_dir(spark, workspace.get_scratch_root(spark))
    with workspace.brief_scratch(spark):
        assert workspace.materialize(outer_df, "brief").count() == 3
    assert files.list_dir(spark, workspace.get_scratch_root(spark)) == entries_before
    assert outer_df.count() == 3


def _fake_spark_session(master, conf):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context), checkpoint_dirs


def test_checkpoint_dir_is_read_from_spark_conf():
    session, checkpoint_dirs = _fake_spark_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert (
        [workspace.get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
    )


def test_checkpoint_dir_falls_back_to_local_path_only_in_local_mode():
    session, checkpoint_dirs = _fake_spark_session("local[2]", {})
    assert [workspace.get_checkpoint_dir(session)] == checkpoint_dirs
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(_fake_spark_session("yarn", {})[0])
