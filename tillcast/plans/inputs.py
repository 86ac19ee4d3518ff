"""Shared query inputs and date constants for the receipt archive."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.times import DAY
from tillcast.models.releases import Release, read_releases
from tillcast.operators.messages import read_sales
from tillcast.operators.sales import HORIZONS, filter_valid_sales
from tillcast.sources import files
from tillcast.sources.scratch import scratch_folder
from tillcast.sources.tables import read_table, table_path
from tillcast.sources.topics import FolderTopic, Topic, get_batch_bytes
from tillcast.streaming.forecasting import ForecastSink
from tillcast.streaming.replay import Replay, equal_time_boundaries, run_replays
from tillcast.streaming.runner import RunConfig, TableJob

# The last date in the receipt archive, and the last date with complete labels for each horizon.
RUN_DATE = date(2025, 6, 30)
LAST_MONTH_LABEL_DATE = RUN_DATE - HORIZONS["month"] * DAY
LAST_WEEK_LABEL_DATE = RUN_DATE - HORIZONS["week"] * DAY

# Minimum number of micro-batches per replay. Large tables are split into more.
NUM_REPLAY_BATCHES = 3


def read_archived_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid sales from the receipt archive."""
    return filter_valid_sales(read_table(spark, data_dir, "salon_receipts"))


def read_topic_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid sales from the stored input topic."""
    return read_sales(read_table(spark, data_dir, "sale_messages"))


def read_valid_releases(spark: SparkSession, data_dir: str) -> list[Release]:
    return read_releases(read_table(spark, data_dir, "model_releases"))


def open_stored_topic(data_dir: str, table_name: str) -> FolderTopic:
    """Open a stored topic to stream in place, for jobs that don't depend on message order."""
    return FolderTopic(table_path(data_dir, table_name))


def build_arrival_replay(spark: SparkSession, data_dir: str, table_name: str) -> Replay:
    """Build a replay of a table for jobs that must process its rows in arrival order."""
    df = read_table(spark, data_dir, table_name)
    time_col = "received_at" if "received_at" in df.columns else "broker_time"
    required_batches = math.ceil(
        files.size(spark, table_path(data_dir, table_name)) / get_batch_bytes(spark)
    )
    return Replay(
        df,
        time_col,
        equal_time_boundaries(df, time_col, max(NUM_REPLAY_BATCHES, required_batches)),
    )


class Workspace:
    """Scratch directory for all the output of a single query."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = scratch_folder(spark, label).path

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.path(name))

    def run(self, name: str = "progress") -> RunConfig:
        return RunConfig(self.path(name))

    def outlet(self) -> ForecastSink:
        return ForecastSink(self.topic("output"), self.path("history"))


def run_to_table(
    spark: SparkSession, job: TableJob, source: Topic | Replay, **options
) -> str:
    """Run a single-table job until ``source`` is exhausted and return the output table's path."""
    workspace = Workspace(spark, "job")
    replays = [source] if isinstance(source, Replay) else []
    topic = source.topic if replays else source
    run_replays(
        job(spark, topic, workspace.path("table"), workspace.run(), **options), *replays
    )
    return workspace.path("table")
