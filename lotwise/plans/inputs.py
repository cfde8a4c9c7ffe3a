"""Input loaders shared across job modules."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators.tariffs import normalize_tariffs
from lotwise.sources.tables import read_history, read_table, table_path
from lotwise.workspace import materialize


def load_dated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings for jobs that only need a date range. See ``filter_by_period``."""
    return read_history(spark, table_path(data_dir, "availability"))


def load_history_and_sites(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the readings and site list used to build all training data."""
    return load_dated_history(spark, data_dir), read_table(spark, data_dir, "carparks")


def load_tariff_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rate sheet into typed slots and materialize them for reuse across pricing joins."""
    return materialize(
        normalize_tariffs(read_table(spark, data_dir, "tariffs")), "slots"
    )
