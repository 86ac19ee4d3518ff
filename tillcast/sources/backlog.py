"""Stage an exported topic as small files so a stream can consume it in bounded micro-batches."""

import re
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import get_parallelism
from tillcast.sources import files
from tillcast.sources.topics import POSITION_COLUMNS, FolderTopic


def stage_backlog(messages: DataFrame, path: str, batch_size: int) -> FolderTopic:
    """Write ``messages`` to a new :class:`FolderTopic`, readable in batches of ``batch_size``.

    As with Kafka, consumers read each partition in offset order, and all partitions advance
    together. Each batch has roughly one file per task.
    """
    spark = messages.sparkSession
    offset = F.col("msg_offset")
    num_tasks = get_parallelism(spark)
    # One row per topic partition.
    offset_ranges = messages.groupBy("msg_partition").agg(
        F.min(offset).alias("first"), F.max(offset).alias("last")
    )
    relative_offset = (offset - F.col("first")) / (F.col("last") - F.col("first") + 1)
    sorted_messages = (
        messages.join(F.broadcast(offset_ranges), "msg_partition")
        .repartitionByRange(num_tasks, relative_offset, *POSITION_COLUMNS)
        .sortWithinPartitions(relative_offset, *POSITION_COLUMNS)
        .select(*messages.columns)
    )

    def write_files(staging_path: str) -> None:
        sorted_messages.write.option(
            "maxRecordsPerFile", max(1, batch_size // num_tasks)
        ).parquet(staging_path)
        # File streams read in mtime order, and some file systems only store whole seconds.
        names = sorted(
            files.list_children(spark, staging_path), key=_part_file_sort_key
        )
        now = int(time.time())
        for mtime_seconds, name in enumerate(names, now - len(names)):
            files.set_modified(spark, f"{staging_path}/{name}", 1000 * mtime_seconds)

    files.FolderWriter().write(spark, write_files, f"{path}/_drafts", f"{path}/backlog")
    return FolderTopic(path)


def _part_file_sort_key(name: str) -> tuple[int, ...]:
    """Parse the task index and per-task file index from a part file name."""
    return tuple(map(int, re.match(r"part-(\d+)-.*[-.]c(\d+)\.", name).groups()))
