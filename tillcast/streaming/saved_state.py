"""Inspect a stopped job's checkpoint and migrate it to a different number of state partitions.

State is read with Spark's ``statestore`` source and written by an ordinary streaming query. Spark
has no API for checkpointed offsets, so they are parsed from the JSON lines of its metadata logs.
"""

import json
import logging
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.session import SHUFFLE_PARTITIONS
from tillcast.sources import files
from tillcast.sources.batch_log import discard_batch
from tillcast.sources.topics import (
    MESSAGE_SCHEMA,
    KafkaTopic,
    Topic,
    read_parquet_stream,
    filter_from_offsets,
)
from tillcast.streaming.runner import RunConfig, read_starting_offsets, start_job

log = logging.getLogger(__name__)

# Executors keep a stopped query's state stores loaded for a while, with a full local copy of its
# state. A query that ends after a batch or two won't reuse them, so unload them on commit.
SHORT_LIVED_STATE_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


@dataclass(frozen=True)
class SavedState:
    """The checkpointed state and offsets of ``run``, up to its last committed batch."""

    spark: SparkSession
    run: RunConfig

    def batches(self) -> list[int]:
        """Return the numbers of the committed batches that Spark still retains."""
        names = files.list_children(self.spark, f"{self.run.checkpoint}/commits")
        return sorted(int(name) for name in names if name.isdigit())

    def rows(self, batch_number: int | None = None) -> DataFrame:
        """Read the state (``key``, ``value``, ``partition_id``) as of a batch (default: latest)."""
        reader = self.spark.read.format("statestore")
        target_batch = self._last_batch() if batch_number is None else batch_number
        return reader.option("batchId", target_batch).load(self.run.checkpoint)

    def sums(self) -> DataFrame:
        """Return the forecast job's ``sale_count`` and ``total`` per salon and ``create_date``."""
        sums = self._flat_sums()
        # Jobs that evict old days by watermark store each day as a window struct.
        is_window = isinstance(sums.schema["create_date"].dataType, StructType)
        return (
            sums.withColumn("create_date", F.col("create_date.start"))
            if is_window
            else sums
        )

    def consumed(self, source: Topic) -> DataFrame:
        """Return the messages consumed by committed batches, if ``source`` still retains them."""
        end_offsets = self._log(f"offsets/{self._last_batch()}")[2]
        if isinstance(source, KafkaTopic):
            start_offsets = self._log("sources/0/0")[1]
            return source.read_between(
                self.spark, start_offsets[source.name], end_offsets[source.name]
            )
        file_log = f"{self.run.checkpoint}/sources/0"
        entries = self.spark.read.json(file_log, "path STRING, batchId LONG")
        consumed_files = (
            entries.where(F.col("batchId") <= end_offsets["logOffset"])
            .select("path")
            .distinct()
        )
        paths = (unquote(path) for (path,) in consumed_files.collect())
        messages = self.spark.read.schema(MESSAGE_SCHEMA).parquet(*paths)
        return filter_from_offsets(
            messages, read_starting_offsets(self.spark, self.run)
        )

    def resize(self, target: RunConfig, partitions: int) -> None:
        """Copy the forecast job's state and offsets to a new checkpoint at ``target``.

        The job can then resume from it as on any restart, with ``partitions`` state partitions.
        It gets a new job ID, so it needs its own history and output directory. The original
        checkpoint is not modified, and an interrupted call is safe to retry.
        """
        if files.exists(self.spark, target.checkpoint):
            raise FileExistsError(f"{target.progress} holds a job's progress already")
        last_batch = self._last_batch()
        offsets = self._log(f"offsets/{last_batch}")
        commit = self._log(f"commits/{last_batch}")
        offsets[1]["conf"][SHUFFLE_PARTITIONS] = str(partitions)

        temp_dir = files.TempFolder(self.spark, target.progress, "resizing")
        new_state = self._load_sums(temp_dir.path, offsets[1]["conf"])
        actual_partitions = new_state._log("offsets/0")[1]["conf"][SHUFFLE_PARTITIONS]
        if actual_partitions != str(partitions):
            log.warning(
                "the session imposes %s state partitions, not %d",
                actual_partitions,
                partitions,
            )
            offsets[1]["conf"][SHUFFLE_PARTITIONS] = actual_partitions
        new_commit = new_state._log("commits/0")
        new_commit[1]["nextBatchWatermarkMs"] = commit[1]["nextBatchWatermarkMs"]

        staging_dir = f"{temp_dir.path}/draft"
        self._write_log(f"{staging_dir}/offsets/0", offsets)
        self._write_log(f"{staging_dir}/commits/0", new_commit)
        files.copy(
            self.spark, f"{self.run.checkpoint}/sources", f"{staging_dir}/sources"
        )
        for name in ("metadata", "state"):
            files.rename(
                self.spark,
                f"{new_state.run.checkpoint}/{name}",
                f"{staging_dir}/{name}",
            )
        starting_offsets_json = json.dumps(read_starting_offsets(self.spark, self.run))
        files.read_or_create(self.spark, target.start_file, starting_offsets_json)
        files.rename(self.spark, staging_dir, target.checkpoint)
        temp_dir.remove()

    def _load_sums(self, temp_dir: str, settings: dict[str, str]) -> "SavedState":
        """Bootstrap a new state store from the sums, using a one-batch query with ``settings``."""
        sums = self._flat_sums()
        sums.write.parquet(f"{temp_dir}/sums")
        stream = read_parquet_stream(
            self.spark, f"{temp_dir}/sums", sums.schema, split_backlog=False
        )
        # With one row per key, max and sum preserve its values in the state schema of count and sum.
        aggregated_df = stream.groupBy("id_salon", "create_date").agg(
            F.max("sale_count"), F.sum("total")
        )
        bootstrap_run = RunConfig(f"{temp_dir}/loading", catch_up=True)
        settings = settings | SHORT_LIVED_STATE_SETTINGS
        start_job(
            aggregated_df, lambda df, _: discard_batch(df), bootstrap_run, settings
        ).awaitTermination()
        return SavedState(self.spark, bootstrap_run)

    def _flat_sums(self) -> DataFrame:
        state_df = self.rows().select("key.*", "value.*")
        if [dtype for _, dtype in state_df.dtypes][2:] != ["bigint", "double"]:
            raise ValueError(
                f"{self.run.progress} doesn't hold the forecast job's running sums"
            )
        return state_df.toDF("id_salon", "create_date", "sale_count", "total")

    def _last_batch(self) -> int:
        if not (batches := self.batches()):
            raise FileNotFoundError(f"{self.run.progress} holds no finished batch")
        return batches[-1]

    def _log(self, relative_path: str) -> list:
        """Read a checkpoint log entry as its version line followed by its parsed JSON lines."""
        content = files.read_bytes(self.spark, f"{self.run.checkpoint}/{relative_path}")
        version, *lines = content.decode().splitlines()
        return [version, *map(json.loads, lines)]

    def _write_log(self, path: str, entry: list) -> None:
        # Spark compares offsets as strings, so match its compact JSON format (no spaces).
        lines = (json.dumps(line, separators=(",", ":")) for line in entry[1:])
        files.create_file(self.spark, path, "\n".join([entry[0], *lines]).encode())
