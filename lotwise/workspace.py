"""Scratch space on storage shared by all executors.

Intermediate results are materialized as tables under ``spark.checkpoint.dir``, so they survive
executor loss and give the optimizer accurate size statistics for join planning.
"""

import atexit
import io
import logging
import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from importlib import resources
from threading import Lock

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lotwise.sources import files
from lotwise.sources.files import ManagedFolder

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_by_application: dict[str, ManagedFolder] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("brief_folder", default=None)
_ship_library_lock = Lock()


@cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="lotwise-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = _create_local_temp_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def get_scratch_root(spark: SparkSession) -> str:
    """Return this Spark application's scratch directory, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_by_application:
        scratch_dir = ManagedFolder(spark, get_checkpoint_dir(spark), "lotwise")
        _scratch_by_application[app_id] = scratch_dir
        atexit.register(_remove_scratch_dir, scratch_dir)
    return _scratch_by_application[app_id].path


def _remove_scratch_dir(folder: ManagedFolder) -> None:
    try:
        folder.remove()
    except (Py4JError, OSError):
        log.warning("Spark is no longer reachable, so %s is left behind.", folder.path)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in scratch space."""
    return f"{_scoped_scratch_dir.get() or get_scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def brief_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running streams do not accumulate it."""
    scratch_dir = ManagedFolder(spark, get_scratch_root(spark), "brief")
    token = _scoped_scratch_dir.set(scratch_dir.path)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        scratch_dir.remove()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors once, so they do not need it installed."""
    scratch_root = get_scratch_root(spark)
    zip_path = f"{scratch_root}/{scratch_root.rpartition('/')[2]}.zip"
    with _ship_library_lock:
        if not files.exists(spark, zip_path):
            files.write_bytes(spark, zip_path, _zip_library())
            spark.sparkContext.addPyFile(zip_path)


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        with resources.as_file(resources.files("lotwise")) as package_dir:
            for module_path in package_dir.rglob("*.py"):
                entry_name = (
                    f"lotwise/{module_path.relative_to(package_dir).as_posix()}"
                )
                archive.writestr(entry_name, module_path.read_bytes())
    return buffer.getvalue()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    buckets: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Materialize ``df`` as a table bucketed by ``keys``, dropped from the catalog on exit."""
    spark = df.sparkSession
    table = f"lotwise_scratch_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    writer.partitionBy(*partition_by).saveAsTable(
        table, "parquet", path=new_scratch_path(spark, name)
    )
    atexit.register(_drop_table, spark, table)
    return spark.table(table)


def _drop_table(spark: SparkSession, table: str) -> None:
    with suppress(Py4JError, PySparkException, OSError):
        if SparkSession.getActiveSession():
            spark.sql(f"DROP TABLE IF EXISTS {table}")
