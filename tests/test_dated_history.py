"""Tests that the library's date-partitioned history can be read back as an input table."""

import re
from pathlib import Path

import pytest

from lotwise.operators.readings import with_reading_date
from lotwise.plans import features
from lotwise.schemas import FACT_COLUMNS, TABLES
from lotwise.sources.tables import read_table, table_path, write_table


@pytest.fixture(scope="module")
def dated_dir(spark, data_dir, tmp_path_factory) -> str:
    base_dir = str(tmp_path_factory.mktemp("dated"))
    for name in TABLES.keys() - {"availability"}:
        Path(table_path(base_dir, name)).symlink_to(table_path(data_dir, name))
    readings_df = with_reading_date(read_table(spark, data_dir, "availability"))
    write_table(readings_df, table_path(base_dir, "availability"), ["reading_date"])
    return base_dir


def test_partitioned_table_has_only_declared_columns(spark, dated_dir):
    assert tuple(read_table(spark, dated_dir, "availability").columns) == FACT_COLUMNS
