"""Readers and writers for Parquet tables."""

from collections.abc import Iterable, Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwise.schemas import AVAILABILITY, TABLES
from lotwise.sources import files

# Full table overwrite, dynamic partition overwrite, or append.
WriteMode = Literal["replace", "replace_partitions", "append"]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, a Parquet file or directory named ``NAME.parquet``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with exactly its declared columns, regardless of partition layout."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    return df.select(*TABLES[name].names)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read historical readings, keeping ``reading_date``, if present, for partition pruning."""
    df = spark.read.schema(AVAILABILITY).parquet(path)
    return df.select(*AVAILABILITY.names, *{"reading_date"}.intersection(df.columns))


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of public holidays."""
    return spark.read.schema(TABLES["public_holidays"]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the columns in ``schema``, or return an empty DataFrame if the table does not exist."""
    empty_df = create_literal_df(spark, [], schema)
    if not files.exists(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)


def create_writer(
    df: DataFrame,
    partition_by: Sequence[str],
    mode: WriteMode,
    sort_by: Sequence[str] = (),
    pre_partitioned: bool = False,
) -> DataFrameWriter:
    """Create a format-agnostic writer for ``df``.

    Partitioned output is rebalanced first: small partitions become one file each, and large ones
    are split across tasks. ``sort_by`` sorts each file to enable data skipping on read.
    ``pre_partitioned`` input, such as from ``repartition_by_range``, is not shuffled again.
    """
    output_df = (
        df.hint("rebalance", *partition_by)
        if partition_by and not pre_partitioned
        else df
    )
    if sort_by:
        output_df = output_df.sortWithinPartitions(*partition_by, *sort_by)
    return (
        output_df.write.mode("append" if mode == "append" else "overwrite")
        .option(
            "partitionOverwriteMode",
            "dynamic" if mode == "replace_partitions" else "static",
        )
        .partitionBy(*partition_by)
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    pre_partitioned: bool = False,
    *,
    mode: WriteMode = "replace",
) -> DataFrame:
    """Write ``df`` to the table at ``path``, then read back and return the full table."""
    create_writer(df, partition_by, mode, sort_by, pre_partitioned).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_new_rows(
    df: DataFrame,
    path: str,
    key_columns: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append rows whose key is not yet in the table at ``path``, and return the full table."""
    existing_keys_df = read_table_or_empty(df.sparkSession, path, df.schema).select(
        *key_columns
    )
    new_df = df.join(existing_keys_df, list(key_columns), "left_anti").select(
        *df.columns
    )
    return write_table(new_df, path, partition_by, mode="append")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples as a local relation, so no Python worker is started."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
