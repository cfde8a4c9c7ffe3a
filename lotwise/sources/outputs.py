"""The output directory for a job's tables and reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotwise.sources.tables import write_table
from lotwise.workspace import new_scratch_path

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 10


class Output:
    """Builds paths under a job's output directory, which defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None) -> None:
        self.folder = output_dir or new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table ``name`` and return a DataFrame that reads from it."""
        return write_table(df, self.path(name), partition_by)

    def report(self, name: str, df: DataFrame) -> None:
        """Write the full report under ``reports/``, and log its row count and first few rows."""
        report_df = self.table(f"reports/{name}", df)
        if log.isEnabledFor(logging.INFO):
            preview = "".join(
                f"\n  {row.asDict()}" for row in report_df.take(_MAX_LOGGED_ROWS)
            )
            log.info("%s: %d rows%s", name, report_df.count(), preview)
