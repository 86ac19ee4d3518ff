"""Queries that run a streaming consumer on the stored output topic and return its final table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.times import timestamp_literal
from tillcast.operators.messages import FORECAST_FIELDS
from tillcast.plans.inputs import build_arrival_replay, run_to_table, open_stored_topic
from tillcast.sources.batch_log import BatchLog
from tillcast.sources.topics import POSITION_COLUMNS, next_offsets
from tillcast.streaming import alerts, dashboard

SUBSCRIBED_AT = datetime(2025, 8, 1, tzinfo=UTC)
_TOPIC = "forecast_messages"


def stream_forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered forecast with its partition, offset and broker time."""
    output_path = run_to_table(
        spark, dashboard.start_history, open_stored_topic(data_dir, _TOPIC)
    )
    return (
        BatchLog(spark, output_path)
        .read()
        .select(*POSITION_COLUMNS, "broker_time", *FORECAST_FIELDS)
    )


def stream_forecast_tail(
    spark: SparkSession, data_dir: str, subscribed_at: datetime = SUBSCRIBED_AT
) -> DataFrame:
    """Consume from the latest offsets as of ``subscribed_at`` and return deduplicated records."""
    source = open_stored_topic(data_dir, _TOPIC)
    offsets = next_offsets(
        source.read(spark).where(
            F.col("broker_time") < timestamp_literal(subscribed_at)
        )
    )
    output_path = run_to_table(
        spark, dashboard.start_history, source, start=offsets, once_per_record=True
    )
    return (
        BatchLog(spark, output_path).read().select(*POSITION_COLUMNS, *FORECAST_FIELDS)
    )


def stream_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table with the latest forecast per salon and day."""
    output_path = run_to_table(
        spark, dashboard.start_current_forecasts, open_stored_topic(data_dir, _TOPIC)
    )
    return dashboard.current_forecasts_table(spark, output_path).read()


def stream_forecast_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly chart points for the weekly and monthly forecasts."""
    output_path = run_to_table(
        spark, dashboard.start_chart, open_stored_topic(data_dir, _TOPIC)
    )
    return dashboard.chart_points_table(spark, output_path).read()


def stream_forecast_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly forecasts that more than doubled or halved since the salon's previous one."""
    output_path = run_to_table(
        spark, alerts.start_jump_alerts, build_arrival_replay(spark, data_dir, _TOPIC)
    )
    return BatchLog(spark, output_path).read().drop("batch_id")
