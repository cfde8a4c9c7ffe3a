"""CSV input and output: exports, typed reads, legacy encodings and external tables.

Files follow RFC 4180, with a header. Commas, quotes, line breaks and leading or trailing spaces
round-trip unchanged. Empty strings and nulls are indistinguishable, and both are read as null.
"""

import codecs
import hashlib
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import translate
from pyspark.sql.types import StringType, StructType

from lotwise.schemas import AVAILABILITY
from lotwise.sources import files
from lotwise.sources.tables import WriteMode, create_writer

# With enforceSchema disabled, a header that does not match the schema raises an error.
_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
}
_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Spark does not support Windows-1252. It differs from Latin-1 only in bytes 0x80-0x9F (punctuation
# instead of control codes), so such files are read as Latin-1 and those characters are translated.
_CHARSETS = {"utf-8": "UTF-8", "iso8859-1": "ISO-8859-1", "cp1252": "ISO-8859-1"}
CP1252_PUNCTUATION = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
LATIN_1_CONTROLS = CP1252_PUNCTUATION.encode("cp1252").decode("latin-1")


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    mode: WriteMode = "replace",
    encoding: str = "UTF-8",
    rows_per_file: int = 0,
) -> None:
    """Write CSV files under ``path``: one per task, split further if over ``rows_per_file``."""
    options = {
        **_WRITE_OPTIONS,
        "encoding": encoding,
        "maxRecordsPerFile": rows_per_file,
    }
    create_writer(df, partition_by, mode).options(**options).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8"
) -> DataFrame:
    """Read a CSV file or directory with an explicit schema, in UTF-8, Windows-1252 or Latin-1."""
    codec = codecs.lookup(encoding).name
    if codec not in _CHARSETS:
        raise ValueError(
            f"Unsupported encoding {encoding!r}: use UTF-8, Windows-1252 or Latin-1."
        )
    df = (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS, encoding=_CHARSETS[codec])
        .csv(path)
    )
    if codec != "cp1252":
        return df
    string_columns = [field.name for field in schema if field.dataType == StringType()]
    return df.withColumns(
        {
            name: translate(name, LATIN_1_CONTROLS, CP1252_PUNCTUATION)
            for name in string_columns
        }
    )


def read_availability_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export of the availability history."""
    return read_csv(spark, path, AVAILABILITY)


def export_single_csv(df: DataFrame, file_path: str) -> None:
    """Export a site list as a single CSV file, overwriting any existing file.

    The rows are computed in parallel but written by a single task; use ``write_csv`` to export
    readings instead.
    """
    spark = df.sparkSession
    staging = files.ManagedFolder(spark, posixpath.dirname(file_path) or ".", "_export")
    try:
        parts_dir = f"{staging.path}/parts"
        write_csv(df.repartition(1), parts_dir)
        (part_file,) = (
            name
            for name in files.list_dir(spark, parts_dir)
            if name.startswith("part-")
        )
        files.move_file(spark, f"{parts_dir}/{part_file}", file_path)
    finally:
        staging.remove()


def register_csv_table(spark: SparkSession, path: str, name: str | None = None) -> str:
    """Register an external table over all availability CSVs under ``path`` and return its name.

    The table is created if it does not exist, with a default name derived from ``path``. No data
    files are modified. Spark caches file listings, so the table is also refreshed.
    """
    name = name or f"availability_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    if not spark.catalog.tableExists(name):
        options = {**_READ_OPTIONS, "recursiveFileLookup": "true"}
        spark.catalog.createTable(
            name, path=path, source="csv", schema=AVAILABILITY, **options
        )
    spark.catalog.refreshTable(name)
    return name
