"""Join and repartitioning helpers for data skewed by hot keys, such as a busy car park."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from lotwise.workspace import materialize, materialize_bucketed

MAX_BROADCAST_ROWS = 200_000
ROWS_PER_TASK = 200_000
# Number of rows that one task can sort or aggregate without spilling.
HELD_ROWS_PER_TASK = 500_000
_BYTES_PER_ROW = 8
_STORED_BYTES_PER_CORE = 16 << 20


def spread(
    rows: DataFrame,
    *keys: str,
    row_count: int | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Repartition by unique or near-unique keys ahead of a step with a high per-row cost.

    Adaptive query execution (AQE) sizes partitions by bytes, which gives such a step too little
    parallelism. Here the partition count scales with the row count, with at least one partition per
    core. The input is materialized and counted first, unless ``row_count`` is given or the input is
    too small for the count to matter.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if (
        row_count is None
        and _estimate_input_bytes(rows) > cores * rows_per_task * _BYTES_PER_ROW
    ):
        rows = materialize(rows, "spread")
        row_count = rows.count()
    return rows.repartition(_task_count(spark, row_count or 0, rows_per_task), *keys)


def _task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    num_tasks = max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )
    # Spark only honors an explicit partition count if it differs from the configured default.
    if num_tasks == int(spark.conf.get("spark.sql.shuffle.partitions")):
        num_tasks *= 2
    return num_tasks


def repartition_by_keys(
    rows: DataFrame, *keys: str, sized_as: DataFrame | None = None
) -> DataFrame:
    """Repartition a large input by ``keys`` to bound task memory when grouping or sorting by them.

    By default, Spark aggregates a whole input split in one task and then uses a fixed number of
    shuffle partitions; both stages spill as the input grows. The partition count is derived from a
    count of ``rows``, or of ``sized_as`` if given, which should have at least as many rows and be
    cheaper to count. Small inputs are returned unchanged.
    """
    if _estimate_input_bytes(rows) <= HELD_ROWS_PER_TASK * _BYTES_PER_ROW:
        return rows
    return rows.repartition(_required_partition_count(sized_as or rows), *keys)


def _required_partition_count(rows: DataFrame) -> int:
    return _task_count(rows.sparkSession, rows.count(), HELD_ROWS_PER_TASK)


def repartition_by_range(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys`` into task-sized partitions. The input should be cheap to scan.

    If the first key is a table's partition column, a single shuffle serves both to group the rows
    and to keep the number of output files low.
    """
    return rows.repartitionByRange(
        max(1, math.ceil(rows.count() / HELD_ROWS_PER_TASK)), *keys
    )


def write_bucketed_table(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    sized_as: DataFrame | None = None,
) -> DataFrame:
    """Write a bucketed table so that joins on exactly ``keys`` shuffle only the other side.

    Input that ``repartition_by_keys`` has partitioned with the same keys and size is written
    without another shuffle.
    """
    return materialize_bucketed(
        rows, name, keys, _required_partition_count(sized_as or rows), partition_by
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores ahead of a step with a high per-byte cost.

    A few compressed files yield only a few tasks, regardless of their uncompressed size. Large
    inputs already have enough splits and are not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if _estimate_input_bytes(rows) < cores * _STORED_BYTES_PER_CORE
        else rows
    )


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate input size from plan statistics without running a job; very large if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` without concentrating a hot key in a single task.

    The table is broadcast only if it is known to be small, either from the caller's ``table_rows``
    or from Spark's own size estimate. Otherwise both sides are shuffled and AQE splits the skewed
    partitions. AQE only does so when neither the table's aggregation nor a downstream step shares
    the join's partitioning, so a hash of the join keys is added to the join condition.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if table_rows is not None and table_rows <= MAX_BROADCAST_ROWS:
        joined = rows.join(broadcast(table), keys, how)
    else:
        key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
        left, right = (side.withColumn("_key_hash", key_hash) for side in (rows, table))
        joined = left.join(right, ["_key_hash", *keys], how).drop("_key_hash")
    return joined.select(
        *rows.columns, *(c for c in joined.columns if c not in rows.columns)
    )
