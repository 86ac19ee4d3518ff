"""Publish messages to a topic, with delivery counts and a dead-letter queue."""

import logging
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcast.sources import files
from tillcast.sources.batch_log import BatchId, BatchLog
from tillcast.sources.scratch import cached
from tillcast.sources.topics import Topic

log = logging.getLogger(__name__)


def publish(
    messages: DataFrame,
    topic: Topic,
    batch: BatchId | None = None,
    refusals: str | None = None,
) -> int:
    """Publish ``messages`` from the executors, then log and return the number sent.

    Rows that the topic rejects go to the :class:`DeadLetterQueue` at ``refusals`` so they don't
    block the rest. Without that path, rejected rows raise an error and nothing is sent. Any other
    failure also propagates, causing a stream to retry the batch.
    """
    reason = topic.refusal(messages)
    if reason is None:
        observation = Observation()
        topic.write(messages.observe(observation, F.count("*").alias("sent")), batch)
        sent_count = observation.get.get("sent", 0)
        rejected_count = 0
    else:
        # Counting needs a separate pass. A table can be re-read, but a micro-batch must be cached.
        with cached(messages) if batch else nullcontext():
            sent_count, rejected_count = messages.agg(
                F.count_if(reason.isNull()), F.count(reason)
            ).first()
            if rejected_count and not refusals:
                raise ValueError(
                    f"{topic} refuses {rejected_count} messages; name a table for them"
                )
            if rejected_count:
                DeadLetterQueue(messages.sparkSession, refusals).keep(
                    messages, reason, batch
                )
            topic.write(messages.where(reason.isNull()), batch)

    label = f"batch {batch.number}" if batch else "one-off write"
    log.info(
        "%s: published %d messages to %s, which refused %d",
        label,
        sent_count,
        topic,
        rejected_count,
    )
    if rejected_count:
        log.error(
            "%s: %d messages were not published; see %s",
            label,
            rejected_count,
            refusals,
        )
    return sent_count


def publish_once(
    messages: DataFrame,
    topic: Topic,
    commit_dir: str,
    batch_number: int,
    refusals: str | None = None,
) -> int:
    """Publish a stored batch of messages unless it has a commit marker in ``commit_dir``.

    After an interruption, delivery is exactly-once for a folder topic and at-least-once for Kafka.
    """
    spark = messages.sparkSession
    marker_path = f"{commit_dir}/{batch_number}"
    if files.exists(spark, marker_path):
        return 0
    writer_id = files.read_or_create(spark, f"{commit_dir}/writer", files.unique_name())
    sent_count = publish(
        messages,
        topic.side_entrance(writer_id),
        BatchId(writer_id, batch_number),
        refusals,
    )
    files.create_file(spark, marker_path, b"")
    return sent_count


class DeadLetterQueue:
    """Stores one producer's rejected messages and tracks attempts to resend them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._kept = BatchLog(spark, f"{path}/kept")
        self._resent = BatchLog(spark, f"{path}/resent")
        self._ledger = f"{path}/published"

    def keep(
        self, messages: DataFrame, reason: Column, batch: BatchId | None = None
    ) -> None:
        """Enqueue the ``messages`` with a non-null ``reason``. Batch replays are idempotent."""
        message_columns = [
            name for name in ("message_key", "payload") if name in messages.columns
        ]
        source_columns = [
            name for name in messages.columns if name not in message_columns
        ] or message_columns
        rejected_df = messages.where(reason.isNotNull()).select(
            F.expr("uuid()").alias("refusal_id"),
            reason.alias("reason"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.struct(*source_columns).alias("row"),
            *message_columns,
        )
        append_fn = self._kept.append if batch else self._kept.append_new
        append_fn(rejected_df, batch or self._kept.next_one_off())

    def exist(self) -> bool:
        return bool(self._kept.batch_numbers())

    def read(self) -> DataFrame:
        """Read all rejected messages with ``reason``, ``payload_bytes`` and the source ``row``."""
        return self._kept.read()

    def pending(self) -> DataFrame:
        """Return the rejected messages not yet claimed by :meth:`resend`."""
        if not self._resent.batch_numbers():
            return self.read()
        return self.read().join(self._resent.read(), "refusal_id", "anti")

    def resend(self, topic: Topic) -> int:
        """Resend the pending messages that ``topic`` now accepts, once each, and return the count.

        Messages are logged as resent before publishing, so the next call resumes after a failure.
        """
        if not self.exist():
            return 0
        retry_df = self.pending().drop("row")
        if (reason := topic.refusal(retry_df)) is not None:
            retry_df = retry_df.where(reason.isNull())
        if not retry_df.isEmpty():
            log_entries = retry_df.withColumnRenamed("batch_id", "refused_in")
            self._resent.append_new(log_entries, self._resent.next_one_off())
        return sum(
            publish_once(
                _sort_oldest_first(self._resent.read_batch(n)), topic, self._ledger, n
            )
            for n in self._resent.batch_numbers()
        )


def _sort_oldest_first(messages: DataFrame) -> DataFrame:
    """Preserve per-key ordering so that consumers receive the latest revision last."""
    if "message_key" not in messages.columns:
        return messages
    return messages.repartition("message_key").sortWithinPartitions("refused_in")
