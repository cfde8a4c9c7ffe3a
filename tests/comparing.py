"""Helpers for comparing DataFrames with DuckDB results and inspecting Spark execution."""

import io
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotwise.schemas import TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per input table."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{pattern}'")
    return connection


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all non-nested columns, with floats last so rounding cannot reorder rows."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual_table = _sort_rows(actual.toArrow())
    expected_table = _sort_rows(expected.to_arrow_table())
    assert (
        actual_table.column_names == expected_table.column_names
    ), f"{actual_table.schema} against {expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows against {expected_table.num_rows}"
    for name, actual_col, expected_col in zip(
        actual_table.column_names, actual_table.columns, expected_table.columns
    ):
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name}: {actual_col.type} against {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null() == expected_col.is_null()
            ), f"{name}: nulls differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-10, atol=1e-10, err_msg=name
            )
        elif actual_col != expected_col:
            for actual_value, expected_value in zip(
                actual_col.to_pylist(), expected_col.to_pylist()
            ):
                assert (
                    actual_value == expected_value
                ), f"{name}: {actual_value!r} against {expected_value!r}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After a collect, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_spark_jobs(spark: SparkSession, func: Callable, *args) -> int:
    """Return the number of Spark jobs triggered by ``func(*args)``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        func(*args)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
