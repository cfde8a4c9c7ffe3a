"""File utilities that DataFrame writers do not provide, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the size in bytes and the modification time, used to detect changes to a table."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return size, fs.getFileStatus(hadoop_path).getModificationTime()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker or a manifest."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file written by ``write_text``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, overwriting ``target`` if it exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.getScheme() == "file":
        # Hadoop would also move the hidden checksum file, so reads would fail after a later edit.
        fs = fs.getRawFileSystem()
    fs.mkdirs(target_path.getParent())
    if fs.rename(source_path, target_path):
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(source_path, target_path, options)


class ManagedFolder:
    """A new, uniquely named directory. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str) -> None:
        self.path = f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._located = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._located)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._located, True)
