"""Shared streaming job setup: checkpoints, triggers, state store settings and side outputs."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.session import (
    TIMESTAMP_PUSHDOWN_SETTINGS,
    SHUFFLE_PARTITIONS,
    get_parallelism,
    with_settings,
)
from tillcast.sources import files
from tillcast.sources.batch_log import BatchId, BatchLog
from tillcast.sources.scratch import cached, scratch_scope
from tillcast.sources.topics import StartingOffsets, Topic

BatchHandler = Callable[[DataFrame, BatchId], None]

COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# Defaults that the session can override. Aggregation state can outgrow the heap, so use RocksDB
# with changelog checkpointing. Batches are cached too briefly to benefit from compression.
_DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    COUNT_STATE_ROWS: "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    **TIMESTAMP_PUSHDOWN_SETTINGS,
}


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint and state location, trigger and batch size of a streaming job.

    A job restarted with the same ``progress`` directory resumes from its checkpoint. By default it
    runs until stopped, triggering a batch every ``interval`` or as soon as the previous one ends.
    With ``catch_up`` it stops after processing the data available at startup. Batch size is capped
    to suit the cluster, or at ``batch_messages`` messages per topic if that is set.
    """

    progress: str
    catch_up: bool = False
    interval: str | None = None
    batch_messages: int | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.progress}/checkpoint"

    @property
    def start_file(self) -> str:
        return f"{self.progress}/start.json"


# The signature of most jobs: read one topic and maintain one table at the given path.
TableJob = Callable[[SparkSession, Topic, str, RunConfig], StreamingQuery]


def start_job(
    rows: DataFrame,
    handle: BatchHandler,
    run: RunConfig,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated ``rows`` to ``handle``.

    If ``handle`` fails, the job stops and retries that batch on restart.
    """
    spark = rows.sparkSession
    job_id = files.read_or_create(spark, f"{run.progress}/job", files.unique_name())

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Spark disables adaptive query execution for stateful streams, but handlers run
        # ordinary batch queries, which need it to handle skewed joins.
        with with_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            handle(batch_df, BatchId(job_id, batch_number))

    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(process_batch)
    )
    if run.catch_up:
        writer = writer.trigger(availableNow=True)
    elif run.interval:
        writer = writer.trigger(processingTime=run.interval)

    # A query captures its settings at startup; its state partition count is fixed permanently.
    defaults = {**_DEFAULT_SETTINGS, SHUFFLE_PARTITIONS: str(get_parallelism(spark))}
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with with_settings(spark, {**unset, **(settings or {})}):
        return writer.start()


def start_job_with_branch(
    rows: DataFrame,
    branch: DataFrame,
    handle: Callable[[DataFrame, DataFrame, BatchId], None],
    run: RunConfig,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Like :func:`start_job`, but also pass ``handle`` the same micro-batch of ``branch``.

    Both streams run in one query and share a checkpoint, so their offsets stay in sync.
    """
    branch_col = F.col("branch")

    def split_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            main_df = batch_df.where(branch_col.isNull()).drop("branch")
            handle(
                main_df,
                batch_df.where(branch_col.isNotNull()).select("branch.*"),
                batch_id,
            )

    nested_df = branch.select(F.struct("*").alias("branch"))
    return start_job(
        rows.unionByName(nested_df, allowMissingColumns=True),
        split_batch,
        run,
        settings,
    )


def start_job_with_side_output(
    rows: DataFrame,
    handle: BatchHandler,
    side_output: DataFrame,
    table: str,
    run: RunConfig,
) -> StreamingQuery:
    """Like :func:`start_job`, but also append ``side_output`` to the table at ``table``."""
    side_output_log = BatchLog(rows.sparkSession, table)

    def process_batch(
        main_df: DataFrame, side_df: DataFrame, batch_id: BatchId
    ) -> None:
        side_output_log.append(side_df, batch_id)
        handle(main_df, batch_id)

    return start_job_with_branch(rows, side_output, process_batch, run)


def start_changelog(rows: DataFrame, table: str, run: RunConfig) -> StreamingQuery:
    """Append the new or updated ``rows`` of each batch to the :class:`BatchLog` at ``table``."""
    return start_job(rows, BatchLog(rows.sparkSession, table).append, run)


def follow(
    spark: SparkSession,
    source: Topic,
    run: RunConfig,
    starting_offsets: StartingOffsets = "earliest",
) -> DataFrame:
    """Read ``source`` as a stream. Restarts reuse the first run's ``starting_offsets``."""
    if not files.exists(spark, run.start_file):
        offsets_json = json.dumps(source.fix_start(spark, starting_offsets))
        files.create_file(spark, run.start_file, offsets_json.encode())
    if run.batch_messages:
        source = source.in_batches_of(spark, run.batch_messages)
    return source.follow(spark, read_starting_offsets(spark, run))


def read_starting_offsets(spark: SparkSession, run: RunConfig) -> StartingOffsets:
    """Return the starting offsets saved on the job's first run."""
    offsets = json.loads(files.read_bytes(spark, run.start_file))
    if isinstance(offsets, dict):
        return {int(partition): offset for partition, offset in offsets.items()}
    return offsets
