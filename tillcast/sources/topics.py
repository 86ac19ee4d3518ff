"""Message topics backed by Kafka or by a shared folder of Parquet files.

Both are read as ``msg_partition``, ``msg_offset``, ``broker_time``, ``message_key`` and
``payload``, and both accept rows with a ``payload`` and an optional ``message_key``.
"""

import json
import zlib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Literal, Protocol
from urllib.parse import parse_qsl, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillcast.functions.numbers import zero_if_null
from tillcast.session import get_parallelism
from tillcast.sources import files
from tillcast.sources.batch_log import BatchId, BatchLog

MESSAGE_SCHEMA = (
    "msg_partition BIGINT, msg_offset BIGINT, broker_time TIMESTAMP, "
    "message_key BINARY, payload BINARY"
)
POSITION_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("broker_time", *POSITION_COLUMNS)

# Where a new consumer starts: at either end of the topic, or at a given offset per partition.
StartingOffsets = Literal["earliest", "latest"] | Mapping[int, int]

# Folder topic offsets store a task's row index in the low 33 bits and the batch number above them.
_ROWS_PER_TASK = 1 << 33
# Spark partition IDs are below this, so writers' partition ranges spaced this far never overlap.
_PARTITIONS_PER_WRITER = 1 << 31

BATCH_BYTES_SETTING = "spark.tillcast.batchBytes"
_BATCH_BYTES_PER_TASK = 128 << 20
BATCH_MESSAGES_PER_TASK = 250_000

# The Kafka producer's default maximum request size, and the part reserved for record overhead.
_KAFKA_REQUEST_BYTES = 1 << 20
_KAFKA_HEADER_BYTES = 128


class Topic(Protocol):
    def read(self, spark: SparkSession, missing_ok: bool = False) -> DataFrame:
        """Read all current messages. With ``missing_ok``, a missing folder reads as empty."""

    def follow(
        self, spark: SparkSession, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Read the topic as a stream. Jobs use ``runner.follow``, which persists ``start``."""

    def fix_start(self, spark: SparkSession, start: StartingOffsets) -> StartingOffsets:
        """Resolve ``start`` so that it refers to the same messages after a restart."""

    def in_batches_of(self, spark: SparkSession, batch_size: int) -> "Topic":
        """Return a copy that streams at most ``batch_size`` messages per micro-batch."""

    def refusal(self, messages: DataFrame) -> Column | None:
        """Return each row's rejection reason (null if accepted), or None if there are no limits."""

    def write(self, messages: DataFrame, batch: BatchId | None = None) -> None:
        """Append messages, raising an error if the write fails."""

    def side_entrance(self, writer: str = "") -> "Topic":
        """Return a topic for ad hoc writes by ``writer``, safe to use alongside a running job."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options``, such as ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``, are passed to
    the connector unchanged. Delivery is at least once: a replayed batch is sent again.
    A backlog is read in batches sized to the cluster. Messages over 1 MiB are rejected;
    set ``kafka.max.request.size`` if the broker has a different limit.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def __str__(self) -> str:
        return f"kafka://{self.servers}/{self.name}"

    def read(self, spark: SparkSession, missing_ok: bool = False) -> DataFrame:
        return self._load(spark.read, "earliest")

    def follow(
        self, spark: SparkSession, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        max_offsets = BATCH_MESSAGES_PER_TASK * get_parallelism(spark)
        return self._load(
            spark.readStream.option("maxOffsetsPerTrigger", max_offsets), start
        )

    def read_between(
        self, spark: SparkSession, start: Mapping[int, int], end: Mapping[int, int]
    ) -> DataFrame:
        """Read each partition from its ``start`` offset (inclusive) to its ``end`` (exclusive)."""
        return self._load(
            spark.read.option("endingOffsets", json.dumps({self.name: end})), start
        )

    def in_batches_of(self, spark: SparkSession, batch_size: int) -> Topic:
        return replace(
            self, options={**self.options, "maxOffsetsPerTrigger": str(batch_size)}
        )

    def refusal(self, messages: DataFrame) -> Column:
        limit = int(self.options.get("kafka.max.request.size", _KAFKA_REQUEST_BYTES))
        size = F.octet_length("payload") + zero_if_null(
            F.octet_length(_message_key(messages))
        )
        return F.when(size > limit - _KAFKA_HEADER_BYTES, "too_large")

    def fix_start(self, spark: SparkSession, start: StartingOffsets) -> StartingOffsets:
        """Return ``start`` unchanged, since the connector checkpoints its own initial offsets."""
        return start

    def write(self, messages: DataFrame, batch: BatchId | None = None) -> None:
        records = messages.select(
            _message_key(messages).alias("key"),
            F.col("payload").cast("binary").alias("value"),
        )
        records.write.save(
            format=self.connector, mode="append", **self._options(topic=self.name)
        )

    def side_entrance(self, writer: str = "") -> Topic:
        return self

    def read_options(self, start: StartingOffsets) -> dict[str, str]:
        """Build the connector's read options. Explicit offsets must cover every partition."""
        offsets = (
            start if isinstance(start, str) else json.dumps({self.name: dict(start)})
        )
        return self._options(subscribe=self.name, startingOffsets=offsets)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, start: StartingOffsets
    ) -> DataFrame:
        return reader.load(format=self.connector, **self.read_options(start)).select(
            F.col("partition").cast("long").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("broker_time"),
            F.col("key").alias("message_key"),
            F.col("value").alias("payload"),
        )

    def _options(self, **overrides: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options, **overrides}


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. A table exported from Kafka can be streamed in place.

    Batch writes are idempotent, and offsets increase from one batch to the next.
    A backlog is read in batches sized to the cluster. With ``split_backlog`` disabled it is read
    all at once, which keeps files that were added together in one batch. No broker assigns
    timestamps, so a message with ``later_than`` set is timestamped after that value, regardless
    of the system clock. Message size is unlimited unless ``max_payload_bytes`` is set.
    """

    path: str
    split_backlog: bool = True
    first_partition: int = 0
    max_payload_bytes: int | None = None
    batch_files: int | None = None

    def __str__(self) -> str:
        return self.path

    def read(self, spark: SparkSession, missing_ok: bool = False) -> DataFrame:
        if missing_ok and not files.exists(spark, self.path):
            files.make_folder(spark, self.path)
        reader = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
        return reader.parquet(self.path)

    def follow(
        self, spark: SparkSession, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        batch_limits = (self.split_backlog, self.batch_files)
        messages = read_parquet_stream(spark, self.path, MESSAGE_SCHEMA, *batch_limits)
        return filter_from_offsets(messages, self.fix_start(spark, start))

    def in_batches_of(self, spark: SparkSession, batch_size: int) -> Topic:
        """Convert ``batch_size`` to a file limit, based on the file with the most messages.

        Files can't be split across batches, and only existing files can be measured.
        """
        row_counts = (
            self.read(spark, missing_ok=True).groupBy("_metadata.file_path").count()
        )
        max_rows = row_counts.agg(F.max("count")).first()[0] or batch_size
        if max_rows > batch_size:
            raise ValueError(
                f"a file of {self} holds {max_rows} messages; stage the backlog first"
            )
        return replace(self, batch_files=batch_size // max_rows)

    def refusal(self, messages: DataFrame) -> Column | None:
        if self.max_payload_bytes is None:
            return None
        return F.when(F.octet_length("payload") > self.max_payload_bytes, "too_large")

    def fix_start(self, spark: SparkSession, start: StartingOffsets) -> StartingOffsets:
        if start != "latest":
            return start
        return next_offsets(self.read(spark)) if files.exists(spark, self.path) else {}

    def write(self, messages: DataFrame, batch: BatchId | None = None) -> None:
        log = BatchLog(messages.sparkSession, self.path)
        # Only streaming batches are replayed. Concurrent one-off writes must not be deduplicated.
        append = log.append if batch else log.append_new
        batch = batch or log.next_one_off()
        row_in_task = F.monotonically_increasing_id() % _ROWS_PER_TASK
        broker_time = F.current_timestamp()
        if "later_than" in messages.columns:
            broker_time = F.greatest(
                broker_time, F.timestamp_add("MICROSECOND", F.lit(1), "later_than")
            )
        records = messages.select(
            (F.spark_partition_id().cast("long") + self.first_partition).alias(
                "msg_partition"
            ),
            (row_in_task + batch.number * _ROWS_PER_TASK).alias("msg_offset"),
            broker_time.alias("broker_time"),
            _message_key(messages).alias("message_key"),
            F.col("payload").cast("binary").alias("payload"),
        )
        append(records, batch)

    def side_entrance(self, writer: str = "") -> Topic:
        """Return a subfolder topic with its own batch numbers and partition range."""
        first_partition = (
            1 + zlib.crc32(writer.encode()) // 2
        ) * _PARTITIONS_PER_WRITER
        return replace(
            self, path=f"{self.path}/side{writer}", first_partition=first_partition
        )


def open_topic(address: str) -> Topic:
    """Open a Kafka topic (``kafka://host:9092,host:9093/name?option=value``) or else a folder."""
    parts = urlsplit(address)
    if parts.scheme != "kafka":
        return FolderTopic(address)
    if not parts.netloc or not parts.path.strip("/"):
        raise ValueError(f"expected kafka://<servers>/<topic>, got {address}")
    return KafkaTopic(parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query)))


def get_batch_bytes(spark: SparkSession) -> int:
    """Return a folder's byte limit per micro-batch, by default enough for one wave of tasks."""
    default = _BATCH_BYTES_PER_TASK * get_parallelism(spark)
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    split_backlog: bool = True,
    batch_files: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or a growing folder, regardless of file age."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so turn the file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    elif not files.exists(spark, path):
        files.make_folder(spark, path)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if batch_files:
        reader = reader.option("maxFilesPerTrigger", batch_files)
    elif split_backlog:
        reader = reader.option("maxBytesPerTrigger", get_batch_bytes(spark))
    return reader.parquet(path)


def filter_from_offsets(messages: DataFrame, start: StartingOffsets) -> DataFrame:
    """Keep the ``messages`` at or after the resolved ``start`` offsets."""
    if start == "earliest" or not start:
        return messages
    # One row per topic partition, so the table is small enough to broadcast.
    table = pa.table({"part": [*start], "first": [*start.values()]})
    start_offsets = F.broadcast(messages.sparkSession.createDataFrame(table))
    return (
        messages.join(start_offsets, F.col("msg_partition") == F.col("part"), "left")
        .where(F.col("first").isNull() | (F.col("msg_offset") >= F.col("first")))
        .select(*messages.columns)
    )


def next_offsets(messages: DataFrame) -> dict[int, int]:
    """Return the highest offset plus one for each topic partition in ``messages``."""
    end_offsets = messages.groupBy("msg_partition").agg(F.max("msg_offset") + 1)
    return dict(end_offsets.collect())


def _message_key(messages: DataFrame) -> Column:
    key = F.col("message_key") if "message_key" in messages.columns else F.lit(None)
    return key.cast("binary")
