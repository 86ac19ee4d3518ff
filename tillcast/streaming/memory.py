"""Stateful streaming helpers that avoid shuffling all rows of a hot key to a single task."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.ledger import ledger_entries, not_in_ledger, pool_entries
from tillcast.sources.batch_log import BatchId
from tillcast.sources.scratch import cached
from tillcast.sources.versioned_table import VersionedTable
from tillcast.streaming.runner import BatchHandler, RunConfig, start_job

StatefulBatchHandler = Callable[[DataFrame, VersionedTable, BatchId], None]


def get_state_table(spark: SparkSession, run: RunConfig) -> VersionedTable:
    """Return the state table of a job started by :func:`start_stateful_job`."""
    return VersionedTable(spark, f"{run.progress}/memory")


def start_stateful_job(
    rows: DataFrame, handle: StatefulBatchHandler, run: RunConfig
) -> StreamingQuery:
    """Pass each micro-batch to ``handle`` along with the job's state table.

    ``handle`` must first write its output idempotently, and commit the state last, with the
    batch ID. A retried batch then either sees the same state or is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        state_table = get_state_table(batch_df.sparkSession, run)
        if not state_table.has_batch(batch_id):
            handle(batch_df, state_table, batch_id)

    return start_job(rows, process_batch, run)


def start_job_once_per_record(
    records: DataFrame, handle: BatchHandler, run: RunConfig
) -> StreamingQuery:
    """Like ``start_job``, but deduplicate redelivered records by topic partition and offset."""

    def process_new_records(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Partition the ledger into ranges of about four million offsets so reads prune old ones.
        ledger = VersionedTable(
            batch_df.sparkSession, f"{run.progress}/ledger", F.shiftright("word", 16)
        )
        if ledger.has_batch(batch_id):
            return
        with cached(batch_df.distinct()) as new_records:
            entries = ledger_entries(new_records)
            if ledger.exists():
                new_records = not_in_ledger(
                    new_records, ledger.read(ledger.partitions_of(entries))
                )
            handle(new_records, batch_id)
            ledger.merge_batch(entries, pool_entries, batch_id)

    return start_job(records, process_new_records, run)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first appears.

    ``dropDuplicates`` would shuffle every duplicate to one task, whereas an aggregation combines
    them map-side first. A row is new if all its occurrences have the same batch timestamp.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )
