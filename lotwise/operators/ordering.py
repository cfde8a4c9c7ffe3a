"""Row numbers and lags that avoid moving a whole table or hot key into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lag,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from lotwise.operators.joins import lookup_join
from lotwise.workspace import materialize

SortOrder = Sequence[Column | str]

BLOCK_ROWS = 50_000


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key. Spark pushes the limit down before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )


def add_row_numbers(
    rows: DataFrame,
    order_by: SortOrder,
    output_col: str = "position",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers in the given order, using a distributed sort.

    Rows are range-partitioned, sorted and materialized with their position in their partition,
    which is then offset by the sizes of the preceding partitions. Ties are distributed across
    ranges by input partition ID. Numbering restarts for each value of ``within``, which must not be
    null.
    """
    sort_keys = [*within, *order_by]
    sorted_rows = materialize(
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "_origin")
        .sortWithinPartitions(*sort_keys)
        .select(
            *rows.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_id"),
        ),
        "ranges",
    )
    partition_stats = sorted_rows.groupBy(*within, "_range").agg(
        F.min("_id").alias("_first_id"), count("*").alias("_size")
    )
    # Groups are contiguous, so the stats have one row per partition plus at most one per group.
    running_total = F.sum("_size").over(Window.partitionBy(*within).orderBy("_range"))
    offset = running_total - col("_size") + 1 - col("_first_id")
    offsets = materialize(
        partition_stats.select(*within, "_range", offset.alias("_shift")), "shifts"
    )
    with_offsets = lookup_join(sorted_rows, offsets, [*within, "_range"], "inner")
    return with_offsets.select(
        *rows.columns, (col("_id") + col("_shift")).alias(output_col)
    )


def add_row_lags(
    rows: DataFrame,
    key: str,
    order_by: SortOrder,
    lags: Mapping[str, tuple[str, int]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add lag columns and ``seq``, the row number within each key. Keys must not be null.

    ``lags`` maps each output column to its source column and row offset.
    Keys with up to ``block_rows`` rows use a single window. Larger (hot) keys are numbered by
    ``add_row_numbers`` and split into overlapping blocks: each also receives the last rows of the
    previous block, so that lags are correct across block boundaries.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lag(column, offset).over(window)
            for name, (column, offset) in lags.items()
        }

    key_window = Window.partitionBy(key).orderBy(*order_by)
    window_cols = {
        "seq": F.row_number().over(key_window).cast("long"),
        **build_lag_columns(key_window),
    }
    key_counts = rows.groupBy(key).count()
    hot_keys = materialize(
        key_counts.filter(col("count") > block_rows).select(key), "busy-keys"
    )
    hot_key_count = hot_keys.count()
    if not hot_key_count:
        return rows.withColumns(window_cols)

    regular_lagged = lookup_join(
        rows, hot_keys, key, "left_anti", hot_key_count
    ).withColumns(window_cols)
    max_lag = max((offset for _, offset in lags.values()), default=0)
    block_size = max(block_rows, max_lag)
    primary_block = expr(f"seq div {block_size}")
    last_block = expr(f"(seq + {max_lag}) div {block_size}")
    hot_rows = lookup_join(rows, hot_keys, key, "left_semi", hot_key_count)
    hot_lagged = (
        add_row_numbers(hot_rows, order_by, "seq", within=[key])
        .withColumn("_block", explode(sequence(primary_block, last_block)))
        .withColumns(
            build_lag_columns(Window.partitionBy(key, "_block").orderBy("seq"))
        )
        .filter(col("_block") == primary_block)
        .drop("_block")
    )
    return regular_lagged.unionByName(hot_lagged)
