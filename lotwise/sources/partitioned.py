"""Incremental writes to a partitioned Parquet table that let an interrupted job rerun safely."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from lotwise.sources import files
from lotwise.sources.tables import write_table

_APPEND_MARKER = "APPEND"
_REPLACE_MARKER = "REPLACE"
_DONE_MARKER = "DONE"
_ARRANGED_MARKER = "ARRANGED"


class PartitionedTable:
    """A single-writer partitioned Parquet table. Readers should access it as plain Parquet.

    Spark commits a write file by file, so an interruption can leave a partial write. Each change is
    therefore first staged in full under ``_staged``, which readers skip, and given a commit marker.
    The next writer to open the table recovers any change that was committed but not fully applied.

    Set ``arranged`` if the input is already range-partitioned by the partition columns, to avoid
    another shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self._staging = f"{path}/_staged"
        files.make_dirs(spark, path)
        for change_name in files.list_dir(spark, self._staging):
            self._complete(f"{self._staging}/{change_name}")

    def read(self, partitions: Sequence[Row] | None = None) -> DataFrame:
        """Read the table, pruning the scan to ``partitions`` if given."""
        df = (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )
        if partitions is None:
            return df
        partition_keys = [
            struct(*(lit(partition[name]).alias(name) for name in self.partition_by))
            for partition in partitions
        ]
        return df.filter(struct(*self.partition_by).isin(partition_keys))

    def partitions_of(self, df: DataFrame) -> list[Row]:
        """Collect the distinct partition values in ``df``, one small row per partition."""
        return df.select(*self.partition_by).distinct().collect()

    def start_with(self, df: DataFrame, arranged: bool = False) -> None:
        """Run the initial load if the table is empty. As the largest write, it bypasses staging.

        A marker file exists while the load is in progress. If the next run finds it, the load was
        interrupted and is retried, overwriting the partial output.
        """
        marker_path = f"{self.path}/_LOADING"
        was_interrupted = files.exists(self.spark, marker_path)
        if was_interrupted or self.read().isEmpty():
            files.write_text(self.spark, marker_path)
            mode = "replace_partitions" if was_interrupted else "append"
            df = df.select(*self.schema.names)
            write_table(df, self.path, self.partition_by, (), arranged, mode=mode)
            files.move_file(self.spark, marker_path, f"{self.path}/_LOADED")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as an all-or-nothing write. Existing files are not modified."""
        change_dir = files.ManagedFolder(self.spark, self._staging, "change")
        write_table(
            df.select(*self.schema.names), f"{change_dir.path}/rows", self.partition_by
        )
        self._commit(change_dir, _APPEND_MARKER)

    def upsert(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        idempotency_key: str = "",
        arranged: bool = False,
    ) -> list[Row]:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        Returns the affected partitions. Other partitions are neither read nor written, and a
        partition for which ``merge_fn`` returns no rows is left unchanged. ``updates_df`` is
        evaluated twice, so it should be materialized or cheap to compute. A change with an
        ``idempotency_key`` is skipped if that key has already been applied.
        """
        if idempotency_key and files.exists(self.spark, self._receipt(idempotency_key)):
            return []
        affected_partitions = self.partitions_of(updates_df)
        if affected_partitions:
            change_dir = files.ManagedFolder(self.spark, self._staging, "change")
            merged_df = merge_fn(self.read(affected_partitions), updates_df)
            write_table(merged_df.select(*self.schema.names), f"{change_dir.path}/rows")
            files.write_text(self.spark, f"{change_dir.path}/name", idempotency_key)
            if arranged:
                files.write_text(self.spark, f"{change_dir.path}/{_ARRANGED_MARKER}")
            self._commit(change_dir, _REPLACE_MARKER)
        return affected_partitions

    def _receipt(self, idempotency_key: str) -> str:
        return f"{self.path}/_applied/{idempotency_key}"

    def _commit(self, change_dir: files.ManagedFolder, action: str) -> None:
        files.write_text(self.spark, f"{change_dir.path}/{action}")
        self._complete(change_dir.path)
        change_dir.remove()

    def _complete(self, change_path: str) -> None:
        """Apply a staged change if it has a commit marker. This operation is idempotent."""
        staged_path = f"{change_path}/rows"
        done_path = f"{change_path}/{_DONE_MARKER}"
        for action in {_APPEND_MARKER, _REPLACE_MARKER}.intersection(
            files.list_dir(self.spark, change_path)
        ):
            if action == _APPEND_MARKER:
                self._move_data_files(staged_path, self.path, len(self.partition_by))
            else:
                staged_df = self.spark.read.schema(self.schema).parquet(staged_path)
                arranged = files.exists(self.spark, f"{change_path}/{_ARRANGED_MARKER}")
                write_table(
                    staged_df,
                    self.path,
                    self.partition_by,
                    (),
                    arranged,
                    mode="replace_partitions",
                )
                if idempotency_key := files.read_text(
                    self.spark, f"{change_path}/name"
                ):
                    done_path = self._receipt(idempotency_key)
            files.move_file(self.spark, f"{change_path}/{action}", done_path)

    def _move_data_files(self, source: str, target: str, depth: int) -> None:
        for name in files.list_dir(self.spark, source):
            if name.startswith(("_", ".")):
                continue
            if depth:
                self._move_data_files(f"{source}/{name}", f"{target}/{name}", depth - 1)
            else:
                files.move_file(self.spark, f"{source}/{name}", f"{target}/{name}")
