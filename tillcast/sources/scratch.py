"""Scratch space on storage shared by all cluster nodes."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import is_local
from tillcast.sources.files import TempFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str) -> TempFolder:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`scratch_scope` ends, or else as long as the application.
    """
    temp_dir = TempFolder(spark, _get_checkpoint_dir(spark), label)
    if scope := _scope.get():
        scope.callback(temp_dir.remove)
    return temp_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in a block or call. Its result must not depend on them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame that reads them back.

    Unlike a cache, the copy survives executor loss, so downstream steps always see the same rows.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'rows').path}/data"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows``, which must be deterministic, for reuse in a block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-"))
    return sc.getCheckpointDir()
