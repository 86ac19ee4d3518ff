"""Queries that write, read and audit the input and output topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.batch.catching_up import republish_missed
from tillcast.batch.sending import publish_history, publish_sales
from tillcast.functions import wire
from tillcast.functions.numbers import zero_if_null
from tillcast.models.basic import MID_RANGE_MODEL
from tillcast.operators import lateness, messages, repairs, topic_audits
from tillcast.operators.history import REVENUE_COLUMNS, null_safe_join
from tillcast.operators.messages import FORECAST_FIELDS, SALE_FIELDS
from tillcast.plans.inputs import Workspace, read_topic_sales, open_stored_topic
from tillcast.sources.publishing import DeadLetterQueue
from tillcast.sources.tables import read_table
from tillcast.sources.topics import POSITION_COLUMNS, FolderTopic


def encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row of the events table (salon number, timestamp, amount) as a sale message."""
    events = read_table(spark, data_dir, "events")
    return messages.encode_numbered_sales(
        events, number="user_id", time="ts", amount="value"
    )


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every sale message into typed columns, with nulls for unparseable values."""
    decoded = messages.decode_sales(read_table(spark, data_dir, "sale_messages"))
    return decoded.select(*POSITION_COLUMNS, *SALE_FIELDS)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid sale messages with their payloads and return each rejection reason."""
    quarantine_path = Workspace(spark, "rejects").path("quarantine")
    rejected = messages.select_rejected_messages(
        messages.decode_sales(read_table(spark, data_dir, "sale_messages"))
    )
    rejected.write.parquet(quarantine_path)
    quarantined = spark.read.schema(rejected.schema).parquet(quarantine_path)
    payload_bytes = F.octet_length("payload").cast("long").alias("payload_bytes")
    return quarantined.select(*POSITION_COLUMNS, "reason", payload_bytes)


def repaired_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected messages that parse unambiguously, returning sales ready to republish."""
    rejected = messages.select_rejected_messages(
        messages.decode_sales(read_table(spark, data_dir, "sale_messages"))
    )
    return repairs.repair_sales(rejected).drop("broker_time")


def publish_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive into an input topic, and read the messages back."""
    workspace = Workspace(spark, "sender")
    topic = workspace.topic("input")
    publish_sales(
        read_table(spark, data_dir, "salon_receipts"),
        topic,
        workspace.path("set_aside"),
    )
    payload_schema = "Id_salon STRING, create_date STRING, total DOUBLE"
    return _with_json_fields(
        topic.read(spark).select("payload"), payload_schema, SALE_FIELDS
    )


def publish_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the forecast history to an output topic as keyed messages, and read them back."""
    topic = Workspace(spark, "publisher").topic("output")
    publish_history(read_table(spark, data_dir, "forecast_log"), topic)
    published = topic.read(spark).select(F.col("message_key").cast("string"), "payload")
    return _with_json_fields(published, wire.FORECAST_SCHEMA, FORECAST_FIELDS)


def refused_forecasts(
    spark: SparkSession, data_dir: str, max_bytes: int = 400
) -> DataFrame:
    """Publish the history with a payload size limit, then retry the dead-letter queue without it.

    Returns each dead-lettered forecast.
    """
    workspace = Workspace(spark, "refusals")
    history = read_table(spark, data_dir, "forecast_log")
    topic = workspace.topic("output")
    size_limited_topic = FolderTopic(topic.path, max_payload_bytes=max_bytes)
    publish_history(history, size_limited_topic, workspace.path("refusals"))
    dlq = DeadLetterQueue(spark, workspace.path("refusals"))
    # The second call is a no-op because the first leaves nothing to resend.
    dlq.resend(topic)
    dlq.resend(topic)

    if dlq.exist():
        dead_letters = dlq.read().select("row.*", "reason", "payload_bytes")
    else:
        default_columns = {"reason": F.lit(""), "payload_bytes": F.lit(0).cast("long")}
        dead_letters = history.limit(0).withColumns(default_columns)
    join_key = ("id_salon", "date_predict")
    delivery_counts = (
        messages.read_forecasts(topic.read(spark)).groupBy(*join_key).count()
    )
    return null_safe_join(dead_letters, delivery_counts, key=join_key).select(
        "batch_id",
        "id_salon",
        "create_date",
        "date_predict",
        *REVENUE_COLUMNS,
        "reason",
        "payload_bytes",
        zero_if_null("count").alias("delivered_count"),
    )


def republish_missed_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a forecast for every salon and day that is missing or stale in the output topic."""
    target_topic = Workspace(spark, "catch-up").topic("output")
    source_topics = (
        open_stored_topic(data_dir, name)
        for name in ("sale_messages", "forecast_messages")
    )
    missed = republish_missed(spark, *source_topics, target_topic, MID_RANGE_MODEL)
    join_key = ["id_salon", "date_predict"]
    published = messages.read_forecasts(target_topic.read(spark))
    return published.join(missed.select(*join_key, "reason", "total"), join_key).select(
        *join_key, "reason", "total", "revenue_month", "revenue_week"
    )


def replay_forecast_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and deduplicate the output topic, marking each record ok, incomplete or malformed."""
    decoded = messages.decode_forecasts(
        read_table(spark, data_dir, "forecast_messages")
    )
    return decoded.select(*POSITION_COLUMNS, *FORECAST_FIELDS, "status").distinct()


def running_totals_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly changelog of running totals that the forecast job would have emitted."""
    return lateness.totals_changelog(read_topic_sales(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much late data each candidate lateness threshold would drop."""
    return lateness.delay_profile(read_topic_sales(spark, data_dir))


def state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the forecast job's state rows per day, with and without a lateness threshold."""
    return lateness.state_growth(read_topic_sales(spark, data_dir))


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales resent within ten minutes, which the running totals double count."""
    return topic_audits.resent_messages(read_table(spark, data_dir, "sale_messages"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offset gaps, duplicates and out-of-order broker times per partition of both topics."""

    def audit_topic(topic_name: str, table_name: str) -> DataFrame:
        partition_stats = topic_audits.audit_offsets(
            read_table(spark, data_dir, table_name)
        )
        return partition_stats.select(F.lit(topic_name).alias("topic"), "*")

    return audit_topic("input", "sale_messages").unionByName(
        audit_topic("output", "forecast_messages")
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in sale payloads to detect schema drift."""
    return topic_audits.profile_fields(read_table(spark, data_dir, "sale_messages"))


def forecast_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale-to-forecast latency per day."""
    forecasts = messages.read_forecasts(
        read_table(spark, data_dir, "forecast_messages")
    )
    return topic_audits.forecast_latency(read_topic_sales(spark, data_dir), forecasts)


def _with_json_fields(
    published: DataFrame, schema: str, names: tuple[str, ...]
) -> DataFrame:
    """Cast each payload to a string and append the fields parsed from it by plain ``from_json``."""
    payload_text = F.col("payload").cast("string")
    parsed = published.withColumns(
        {"payload": payload_text, "fields": F.from_json(payload_text, schema)}
    )
    return parsed.select(*published.columns, "fields.*").toDF(
        *published.columns, *names
    )
