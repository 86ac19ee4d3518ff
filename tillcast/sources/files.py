"""File utilities for any Hadoop-compatible file system available to the Spark session.

Pre-existing data is never overwritten or deleted. Writes are committed by a rename, which must be
atomic on the underlying file system, as Spark's own streaming checkpoints also require.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def unique_name() -> str:
    """Generate a file or directory name that is unique across runs."""
    return uuid.uuid4().hex


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which is safe to store for later use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, excluding those Spark treats as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a file at ``path`` containing ``content``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    staging_path = spark._jvm.org.apache.hadoop.fs.Path(
        hadoop_path.getParent(), f"_{unique_name()}"
    )
    stream = fs.create(staging_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, staging_path.toString(), path)


def read_or_create(spark: SparkSession, path: str, text: str) -> str:
    """Return the contents of ``path``, creating the file with ``text`` if it doesn't exist."""
    if exists(spark, path):
        return read_bytes(spark, path).decode()
    create_file(spark, path, text.encode())
    return text


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} exists already")
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file or directory, failing if ``target`` already exists."""
    if exists(spark, target):
        raise FileExistsError(f"{target} exists already")
    copy_args = (
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def set_modified(spark: SparkSession, path: str, epoch_millis: int) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


class FolderWriter:
    """Writes directories atomically, and can delete only those written by this instance."""

    def __init__(self) -> None:
        self._written: set[str] = set()

    def write(
        self, spark: SparkSession, fill: Callable[[str], None], drafts: str, folder: str
    ) -> None:
        """Call ``fill`` on a new staging path under ``drafts``, then rename it to ``folder``."""
        staging_path = f"{drafts}/{unique_name()}"
        fill(staging_path)
        make_folder(spark, folder.rpartition("/")[0])
        rename(spark, staging_path, folder)
        self._written.add(folder)

    def remove_if_own(self, spark: SparkSession, folder: str) -> None:
        if folder in self._written:
            fs, hadoop_path = _resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)
            self._written.remove(folder)


class TempFolder:
    """A uniquely named temporary directory, owned by this run and therefore safe to delete.

    It is deleted on application exit unless removed earlier.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/{label}-{unique_name()}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
