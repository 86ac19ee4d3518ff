"""An append-only Parquet table with exactly-once writes keyed by batch number."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources import files
from tillcast.sources.clustering import write_clustered


@dataclass(frozen=True)
class BatchId:
    """Identifies a micro-batch by its job and its batch number within that job."""

    job: str
    number: int


def check_owner(spark: SparkSession, path: str, batch: BatchId) -> None:
    """Register the first job to write to ``path`` as the table's owner, and reject other jobs.

    A job with a new checkpoint directory restarts its batch numbers at 0. Without this check its
    batches would be mistaken for replays and silently skipped.
    """
    if files.read_or_create(spark, f"{path}/_job", batch.job) != batch.job:
        raise ValueError(f"{path} is written by a job with another progress folder")


def discard_batch(df: DataFrame) -> None:
    """Write a replayed batch to the noop sink so that streaming state still advances."""
    df.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class BatchLog:
    """A table with one atomically committed ``batch_id=N`` directory per batch.

    Any Parquet reader can read it until the first compaction. After that, older batches are in
    ``_merged/<first>-<last>`` segments, and only :meth:`read` returns every row exactly once.
    """

    spark: SparkSession
    path: str
    _writer: files.FolderWriter = field(
        default_factory=files.FolderWriter, compare=False
    )

    def append(self, df: DataFrame, batch: BatchId) -> DataFrame:
        """Append a batch unless it is already committed, and return its rows."""
        batch_dir = self._folder(batch.number)
        is_compacted = batch.number < self._first_unmerged()
        if is_compacted or files.exists(self.spark, batch_dir):
            check_owner(self.spark, self.path, batch)
            discard_batch(df)
        else:
            self.append_new(df, batch)
        return (
            df
            if is_compacted
            else df.sparkSession.read.schema(df.schema).parquet(batch_dir)
        )

    def append_new(self, df: DataFrame, batch: BatchId) -> None:
        """Append a batch, failing if another writer has committed the same batch number."""
        check_owner(self.spark, self.path, batch)
        self._write(df.write.parquet, self._folder(batch.number))

    def next_one_off(self) -> BatchId:
        """Return the next unused batch id for a log with no streaming writer."""
        last_number = max(self.batch_numbers(), default=self._first_unmerged() - 1)
        return BatchId("one-off writes", last_number + 1)

    def batch_numbers(self) -> list[int]:
        """Return the uncompacted batch numbers, which always include the latest batch."""
        first_uncompacted = self._first_unmerged()
        return [
            number for number in self._folder_numbers() if number >= first_uncompacted
        ]

    def read(self) -> DataFrame:
        """Read all appended rows, adding a ``batch_id`` column unless they already have one."""
        # List batches before segments so that a concurrent compaction can't hide a batch.
        numbers = self._folder_numbers()
        segments = self._parts()
        if not numbers:
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        return self._read(
            segments, [n for n in numbers if not segments or n >= segments[-1].stop]
        )

    def read_batch(self, number: int) -> DataFrame:
        return self.spark.read.parquet(self._folder(number))

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row per key of a changelog whose keys are unique within each batch."""
        df = self.read()
        value_columns = [name for name in df.columns if name not in (*keys, "batch_id")]
        if len(self.batch_numbers()) == 1 and not self._parts():
            return df.select(*keys, *value_columns)
        return df.groupBy(*keys).agg(
            *(F.max_by(name, "batch_id").alias(name) for name in value_columns)
        )

    def merge(self, cluster_by: Sequence[str]) -> None:
        """Compact all batches except the latest into one segment, clustered on ``cluster_by``.

        Earlier segments are included unless they exceed twice the accumulated size, so the segment
        count and write amplification grow logarithmically with table size. Compaction commits with
        a single rename and deletes nothing, so readers and the writer can run concurrently.
        """
        numbers = self.batch_numbers()[:-1]
        segments = self._parts()
        if not numbers:
            return
        to_compact = []
        total_bytes = sum(
            files.size(self.spark, self._folder(number)) for number in numbers
        )
        for segment in reversed(segments):
            segment_bytes = files.size(self.spark, self._part_folder(segment))
            if segment_bytes > 2 * total_bytes:
                break
            to_compact = [segment, *to_compact]
            total_bytes = total_bytes + segment_bytes
        df = self._read(to_compact, numbers)
        new_segment = range(
            to_compact[0].start if to_compact else numbers[0], numbers[-1] + 1
        )
        self._write(
            partial(write_clustered, df, cluster_by, total_bytes),
            self._part_folder(new_segment),
        )

    def merge_every(self, max_batches: int | None, cluster_by: Sequence[str]) -> None:
        """Compact a running job's log once it has more than ``max_batches`` uncompacted batches.

        Directories superseded by the previous compaction are cleaned up first, which gives readers
        one compaction interval to finish with them.
        """
        if max_batches and len(self.batch_numbers()) > max_batches:
            self.remove_own_unused()
            self.merge(cluster_by)

    def unused_folders(self) -> list[str]:
        """List the directories superseded by compaction, for a retention job to delete."""
        first_uncompacted = self._first_unmerged()
        active_segments = self._parts()
        batch_dirs = [
            self._folder(number)
            for number in self._folder_numbers()
            if number < first_uncompacted
        ]
        return batch_dirs + [
            self._part_folder(segment)
            for segment in self._all_parts()
            if segment not in active_segments
        ]

    def remove_own_unused(self) -> None:
        """Delete the :meth:`unused_folders` that were written by this instance."""
        for directory in self.unused_folders():
            self._writer.remove_if_own(self.spark, directory)

    def _read(self, segments: Sequence[range], numbers: Sequence[int]) -> DataFrame:
        schema = self.read_batch(numbers[-1]).schema
        reader = self.spark.read
        if "batch_id" not in schema.names:
            schema = schema.add("batch_id", "long")
            reader = reader.option("basePath", self.path)
        df = reader.schema(schema).parquet(*map(self._folder, numbers))
        if not segments:
            return df
        return df.union(
            self.spark.read.schema(schema).parquet(*map(self._part_folder, segments))
        )

    def _write(self, write_fn: Callable[[str], None], target_dir: str) -> None:
        self._writer.write(self.spark, write_fn, f"{self.path}/_drafts", target_dir)

    def _folder_numbers(self) -> list[int]:
        partition_specs = (
            name.partition("=") for name in files.list_children(self.spark, self.path)
        )
        return sorted(
            int(number) for column, _, number in partition_specs if column == "batch_id"
        )

    def _all_parts(self) -> list[range]:
        bounds = (
            name.split("-")
            for name in files.list_children(self.spark, f"{self.path}/_merged")
        )
        return [range(int(first), int(last) + 1) for first, last in bounds]

    def _parts(self) -> list[range]:
        """Return the active segments, oldest first. Newer segments supersede those they overlap."""
        active_segments: list[range] = []
        for segment in sorted(
            self._all_parts(), key=lambda segment: (-segment.stop, segment.start)
        ):
            if not active_segments or segment.stop <= active_segments[0].start:
                active_segments.insert(0, segment)
        return active_segments

    def _first_unmerged(self) -> int:
        return max((segment.stop for segment in self._all_parts()), default=0)

    def _folder(self, number: int) -> str:
        return f"{self.path}/batch_id={number}"

    def _part_folder(self, segment: range) -> str:
        return f"{self.path}/_merged/{segment[0]}-{segment[-1]}"
