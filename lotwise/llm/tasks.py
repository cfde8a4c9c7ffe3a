"""Helpers for running NumPy code on bounded-size batches in Spark and materializing the results."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwise.llm.arrays import run_offsets
from lotwise.workspace import brief_scratch, new_scratch_path, ship_library

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | Sequence]

# Small enough that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Fixed per-row overhead, so that slices of empty texts are also bounded.
_ROW_BYTES = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_rows(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as a compressed scratch table and clean up its shuffle files."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, name))


def materialize_with_cleanup(
    spark: SparkSession, name: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, name)
    with brief_scratch(spark):
        return _write_and_reload(build_df(), path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A single row can be several megabytes, so start checking page sizes at the first row.
        parquet_options = {
            "parquet.block.size": 16 << 20,
            "parquet.page.size.row.check.min": 1,
        }
        df.write.options(compression="zstd", **parquet_options).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def shard_count(spark: SparkSession, total_load: float, load_per_shard: int) -> int:
    """Return a shard count that caps expected load at ``load_per_shard`` and uses every core."""
    return max(
        int(total_load // load_per_shard) + 1, 2 * spark.sparkContext.defaultParallelism
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a column at row boundaries into balanced slices of up to about ``target_bytes``."""
    row_bytes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    total_bytes = max(int(row_bytes.sum()), 1)
    slice_ids = (
        (np.cumsum(row_bytes) - row_bytes)
        * -(-total_bytes // target_bytes)
        // total_bytes
    )
    return (slice(start, end) for start, end in pairwise(run_offsets(slice_ids)))


def _to_spark_and_arrow_schemas(
    schema: StructType | str,
) -> tuple[StructType, pa.Schema]:
    """Return ``schema`` as both a Spark ``StructType`` and an Arrow schema."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df``, producing zero or more output batches."""
    ship_library(df.sparkSession)
    spark_schema, arrow_schema = _to_spark_and_arrow_schemas(schema)

    def process_batches(batches):
        for batch in batches:
            for columns in func(batch):
                yield from pa.table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_batches, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    ship_library(df.sparkSession)
    spark_schema, arrow_schema = _to_spark_and_arrow_schemas(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(func(group), arrow_schema), spark_schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``keys``."""
    ship_library(left_df.sparkSession)
    spark_schema, arrow_schema = _to_spark_and_arrow_schemas(schema)
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(func(left, right), arrow_schema), spark_schema
    )


def score_text(spark: SparkSession, scorer: Callable[[pa.Array], np.ndarray]) -> Column:
    """Return a column that scores ``text`` in slices, broadcasting ``scorer`` and its model."""
    ship_library(spark)
    broadcast_scorer = spark.sparkContext.broadcast(scorer)

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for text_slice in iter_text_slices(texts):
            scores[text_slice] = broadcast_scorer.value(texts[text_slice])
        return pa.array(scores)

    # Mark the UDF nondeterministic so that filtering on the score does not evaluate it twice.
    return score_udf.asNondeterministic()("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` (cast to long) and ``text``, the document columns that operators read."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    )


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unnest_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse ``nest_row`` and append ``result_cols``, replacing input columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )
