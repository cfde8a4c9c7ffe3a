"""Scalability tests for partition pruning, broadcast size checks and skew handling."""

import re
from datetime import date

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    input_file_name,
    spark_partition_id,
)
from lotwise.operators.joins import (
    MAX_BROADCAST_ROWS,
    repartition_small_input,
    lookup_join,
    spread,
)
from lotwise.operators.ordering import add_row_lags, add_row_numbers
from lotwise.plans import features
from lotwise.sources.partitioned import PartitionedTable
from lotwise.sources.tables import read_table
from tests.building import values
from tests.comparing import get_physical_plan

DISABLE_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
DISABLE_PARTITION_COALESCING = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


def _largest_share(df, group_col):
    sizes = values(
        df.select(group_col.alias("group")).groupBy("group").count(), "count"
    )
    return max(sizes) / sum(sizes)


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure):
    configure(
        DISABLE_AUTO_BROADCAST
        | {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 999) AS key"
    )
    lookup_df = (
        spark.range(5000).groupBy(expr("id % 999 AS key")).agg(F.max("id").alias("top"))
    )
    totals_df = (
        lookup_join(skewed_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.sum(col("id") + col("top")))
    )
    totals_df.collect()
    assert "skew=true" in get_physical_plan(totals_df)


def test_lookup_join_broadcasts_only_when_row_count_is_known_and_small(
    spark, configure
):
    configure(DISABLE_AUTO_BROADCAST)
    df = spark.range(10)
    lookup_df = spark.range(5).selectExpr("CAST(id AS INT)", "1 AS found")
    for row_count, expect_broadcast in (
        (5, True),
        (MAX_BROADCAST_ROWS + 1, False),
        (None, False),
    ):
        joined_df = lookup_join(df, lookup_df, "id", "inner", table_rows=row_count)
        assert values(joined_df, "id") == [0, 1, 2, 3, 4]
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == expect_broadcast


def test_row_numbering_distributes_duplicates_across_partitions(spark, configure):
    configure(DISABLE_PARTITION_COALESCING)
    duplicates_df = spark.range(8000, numPartitions=16).selectExpr("id * 0 AS same")
    numbered_df = add_row_numbers(duplicates_df, ["same"])
    assert values(numbered_df, "position") == list(range(1, 8001))
    ranges_df = spark.read.parquet(
        *(file for file in numbered_df.inputFiles() if "/ranges-" in file)
    )
    assert _largest_share(ranges_df, input_file_name()) <= 0.25


def test_row_lags_distribute_hot_key_across_partitions(spark, configure):
    configure(DISABLE_PARTITION_COALESCING)
    skewed_df = spark.range(20_000, numPartitions=8).selectExpr(
        "id", "IF(id < 19000, 0, id) AS key"
    )
    lagged_df = add_row_lags(
        skewed_df, "key", ["id"], {"last": ("id", 1)}, block_rows=200
    )
    assert (
        _largest_share(lagged_df.filter("last = id - 1"), spark_partition_id()) <= 0.25
    )


def test_row_lags_split_all_hot_keys_when_they_outnumber_cores(spark, configure):
    configure(DISABLE_PARTITION_COALESCING)
    num_keys = 3 * spark.sparkContext.defaultParallelism
    df = spark.range(400 * num_keys).selectExpr("id", f"id % {num_keys} AS key")
    lagged_df = add_row_lags(df, "key", ["id"], {"last": ("id", 1)}, block_rows=20)
    correct_df = lagged_df.filter(f"last = id - {num_keys}").select(
        "key", spark_partition_id().alias("task")
    )
    key_stats = values(
        correct_df.groupBy("key").agg(count("*"), count_distinct("task") > 1)
    )
    assert key_stats == [(key, 399, True) for key in range(num_keys)]


def test_spread_scales_partition_count_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    small_df, large_df = (
        spread(spark.range(n), "id", rows_per_task=10) for n in (cores, 70 * cores)
    )
    assert (
        cores
        <= small_df.rdd.getNumPartitions()
        < large_df.rdd.getNumPartitions()
        == 7 * cores
    )


def test_small_input_is_repartitioned_and_large_input_is_not_shuffled(spark):
    small_df, large_df = (
        repartition_small_input(spark.range(n, numPartitions=1)) for n in (1000, 10**12)
    )
    assert small_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(large_df)


def test_partitioned_table_read_prunes_partitions(spark, tmp_path):
    df = spark.range(3).selectExpr(
        "id", "date_add(DATE '2025-04-01', CAST(id AS INT)) AS day"
    )
    table = PartitionedTable(spark, str(tmp_path), df.schema, ["day"])
    table.append(df)
    partition_df = table.read([Row(day=date(2025, 4, 2))])
    assert values(partition_df, "id") == [1]
    assert re.search(r"PartitionFilters: \[.*day", get_physical_plan(partition_df))
