"""Queries that run a streaming job over the stored input topic and return its final table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillcast.batch.daily_totals import daily_table
from tillcast.functions.times import DAY
from tillcast.operators.history import FORECAST_KEY
from tillcast.operators.lateness import USUAL_DELAY_DAYS
from tillcast.operators.messages import SALE_FIELDS
from tillcast.operators.sketches import hot_salons
from tillcast.plans.inputs import (
    NUM_REPLAY_BATCHES,
    Workspace,
    build_arrival_replay,
    run_to_table,
    open_stored_topic,
)
from tillcast.sources.batch_log import BatchLog
from tillcast.sources.tables import read_table
from tillcast.sources.topics import POSITION_COLUMNS
from tillcast.streaming import alerts, totals
from tillcast.streaming.ingest import start_ingest
from tillcast.streaming.replay import Replay, equal_time_boundaries, run_replays

_TOPIC = "sale_messages"


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a typed sales table, quarantining invalid messages."""
    workspace = Workspace(spark, "ingest")
    source = open_stored_topic(data_dir, _TOPIC)
    run_replays(
        start_ingest(
            spark,
            source,
            workspace.path("sales"),
            workspace.path("quarantine"),
            workspace.run(),
        )
    )
    sales = BatchLog(spark, workspace.path("sales")).read()
    return sales.select(*POSITION_COLUMNS, "broker_time", *SALE_FIELDS, "sale_date")


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals of the keys updated in each of three equal-duration batches."""
    messages = read_table(spark, data_dir, _TOPIC)
    replay = Replay(
        messages,
        "broker_time",
        equal_time_boundaries(messages, "broker_time", NUM_REPLAY_BATCHES),
    )
    changelog = BatchLog(
        spark, run_to_table(spark, totals.start_running_totals, replay)
    )
    return changelog.read().select("batch_id", *FORECAST_KEY, "sale_count", "total")


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final totals after a reverse-order replay; with no watermark, late data is kept."""
    workspace = Workspace(spark, "late-data")
    replay = build_arrival_replay(spark, data_dir, _TOPIC)
    job = totals.start_running_totals(
        spark, replay.topic, workspace.path("totals"), workspace.run()
    )
    run_replays(job, replay, order=replay.instalments[::-1])
    return BatchLog(spark, workspace.path("totals")).latest(FORECAST_KEY)


def stream_closed_days(
    spark: SparkSession, data_dir: str, limit: timedelta = USUAL_DELAY_DAYS * DAY
) -> DataFrame:
    """Return daily totals and whether each day has closed, allowing lateness up to ``limit``."""
    workspace = Workspace(spark, "closed-days")
    table_path = workspace.path("totals")
    late_data_path = workspace.path("set_aside")
    policy = totals.LatenessPolicy(limit)
    replay = build_arrival_replay(spark, data_dir, _TOPIC)
    job = totals.start_closed_days(
        spark, replay.topic, table_path, late_data_path, workspace.run(), policy
    )
    run_replays(job, replay)
    return totals.read_closed_days(spark, table_path, late_data_path, policy)


def stream_deduplicated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals after deduplicating resent sales."""
    table_path = run_to_table(
        spark, totals.start_deduplicated_totals, open_stored_topic(data_dir, _TOPIC)
    )
    return daily_table(spark, table_path).read().withColumnRenamed("revenue", "total")


def stream_sliding_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each salon's revenue over seven-day sliding windows."""
    table_path = run_to_table(
        spark, totals.start_sliding_weeks, open_stored_topic(data_dir, _TOPIC)
    )
    return BatchLog(spark, table_path).latest(["id_salon", "span_start", "span_end"])


def stream_month_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each salon's calendar-month revenue from its month-to-date sales."""
    table_path = run_to_table(
        spark, totals.start_run_rates, open_stored_topic(data_dir, _TOPIC)
    )
    return BatchLog(spark, table_path).latest(["id_salon", "month_start"])


def approx_hot_salons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's heavy-hitter salons by message volume, using bounded memory."""
    table_path = run_to_table(
        spark, totals.start_hot_salons, open_stored_topic(data_dir, _TOPIC)
    )
    return hot_salons(BatchLog(spark, table_path).latest(["week_start"]))


def stream_silent_salons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each period of salon inactivity longer than two days."""
    workspace = Workspace(spark, "silences")
    replay = build_arrival_replay(spark, data_dir, _TOPIC)
    run_replays(
        alerts.start_silence_alerts(
            spark, replay.topic, workspace.path("alerts"), workspace.run()
        ),
        replay,
    )
    return alerts.read_inactivity_alerts(
        spark, workspace.path("alerts"), workspace.run()
    )


def stream_unanswered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with no matching forecast published within ten minutes."""
    workspace = Workspace(spark, "unanswered")
    table_path = workspace.path("alerts")
    sales = build_arrival_replay(spark, data_dir, _TOPIC)
    forecasts = Replay(
        read_table(spark, data_dir, "forecast_messages"), "broker_time", sales.cuts
    )
    job = alerts.start_unanswered_alerts(
        spark, sales.topic, forecasts.topic, table_path, workspace.run()
    )
    run_replays(job, sales, forecasts)
    return alerts.read_unmatched_sales(
        spark, table_path, workspace.run(), topics_ended=True
    )
