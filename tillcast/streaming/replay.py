"""Replay a stored table as a stream, in its original arrival order."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.times import (
    day_start,
    from_epoch_micros,
    timestamp_literal,
    utc_day,
)
from tillcast.sources import files
from tillcast.sources.scratch import scratch_folder
from tillcast.sources.topics import FolderTopic, read_parquet_stream


def equal_time_boundaries(
    rows: DataFrame, time: str, num_chunks: int
) -> list[datetime]:
    """Return the timestamps that split the time range of ``rows`` into equal intervals."""
    min_ts, max_ts = rows.agg(
        F.unix_micros(F.min(time)), F.unix_micros(F.max(time))
    ).first()
    if min_ts is None:
        return []
    indices = range(1, num_chunks)
    return [
        from_epoch_micros(min_ts + (max_ts - min_ts + 1) * i // num_chunks)
        for i in indices
    ]


def period_starts(rows: DataFrame, time: str, period: str) -> list[datetime]:
    """Return the sorted start timestamps of every UTC ``week`` or ``month`` that has rows."""
    starts = rows.select(
        F.unix_micros(day_start(F.trunc(utc_day(time), period)))
    ).distinct()
    return sorted(from_epoch_micros(start) for (start,) in starts.collect())


class Replay:
    """A table split by time into chunks (``instalments``), published one by one to a file source.

    Chunk ``n`` contains the rows before ``boundaries[n]`` that are in no earlier chunk. The table
    is rewritten once, in parallel. Publishing a chunk is a directory rename, so a job sees all its
    files at once and reads them as one micro-batch.
    """

    def __init__(
        self, rows: DataFrame, time: str, boundaries: Sequence[datetime]
    ) -> None:
        self.cuts = list(boundaries)
        self._spark = rows.sparkSession
        self._schema = rows.schema.toDDL()
        self._folder = scratch_folder(self._spark, "replay")
        self._waiting, self._live = (
            f"{self._folder.path}/waiting",
            f"{self._folder.path}/live",
        )

        chunk_exprs = (
            F.when(F.col(time) < timestamp_literal(end), i)
            for i, end in enumerate(boundaries)
        )
        chunked_df = rows.withColumn(
            "instalment", F.coalesce(*chunk_exprs, F.lit(len(boundaries)))
        )
        chunked_df.write.partitionBy("instalment").parquet(self._waiting)
        if not files.list_children(self._spark, self._waiting):
            # Emit one batch even for an empty table, so that the job creates its output tables.
            rows.write.parquet(f"{self._waiting}/instalment=0")
        partition_dirs = files.list_children(self._spark, self._waiting)
        self.instalments = sorted(
            int(name.removeprefix("instalment=")) for name in partition_dirs
        )

    @property
    def topic(self) -> FolderTopic:
        """The published rows as a topic. Requires a table of messages."""
        return FolderTopic(self._live, split_backlog=False)

    def stream(self) -> DataFrame:
        """Return the published rows as a stream with the source table's schema."""
        return read_parquet_stream(
            self._spark, self._live, self._schema, split_backlog=False
        )

    def release(self, chunk_id: int) -> None:
        """Publish a chunk to the stream. Does nothing if the chunk has no partition."""
        if chunk_id in self.instalments:
            name = f"instalment={chunk_id}"
            files.make_folder(self._spark, self._live)
            files.rename(self._spark, f"{self._waiting}/{name}", f"{self._live}/{name}")

    def remove_if_played(self) -> None:
        """Delete the temporary copy of the table if every chunk has been published."""
        if not files.list_children(self._spark, self._waiting):
            self._folder.remove()


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield ``query``, then wait for it to process all available input and stop it."""
    try:
        yield query
        query.processAllAvailable()
    finally:
        query.stop()


def run_replays(
    query: StreamingQuery, *replays: Replay, order: Sequence[int] | None = None
) -> None:
    """Publish chunks one batch at a time (by default all, oldest first), then stop ``query``."""
    if order is None:
        order = sorted(
            {chunk_id for replay in replays for chunk_id in replay.instalments}
        )
    with running(query):
        for chunk_id in order:
            for replay in replays:
                replay.release(chunk_id)
            query.processAllAvailable()
    for replay in replays:
        replay.remove_if_played()
