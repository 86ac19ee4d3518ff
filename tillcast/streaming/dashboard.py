"""Consumers of the output topic that maintain the dashboard's serving tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.times import HOUR, bucket_start, utc_month
from tillcast.operators.history import REVENUE_COLUMNS
from tillcast.operators.messages import read_forecasts
from tillcast.operators.sales import HORIZONS
from tillcast.sources.batch_log import BatchId
from tillcast.sources.history import ForecastHistory
from tillcast.sources.topics import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    StartingOffsets,
    Topic,
)
from tillcast.sources.versioned_table import VersionedTable
from tillcast.streaming.memory import start_job_once_per_record
from tillcast.streaming.runner import RunConfig, follow, start_job

_DAY_KEY = ("id_salon", "date_predict")
_CHART_STATS = ("min", "mean", "max")


def start_history(
    spark: SparkSession,
    source: Topic,
    history: str,
    run: RunConfig,
    *,
    start: StartingOffsets = "earliest",
    once_per_record: bool = False,
    merge_every: int | None = None,
) -> StreamingQuery:
    """Append every forecast to the table at ``history``, skipping payloads that aren't JSON objects.

    Superseded forecasts are retained, as are duplicate deliveries unless ``once_per_record``
    is set. If ``merge_every`` is set, batches are compacted in groups of that size.
    """
    forecasts = read_forecasts(follow(spark, source, run, start))
    start_query = start_job_once_per_record if once_per_record else start_job
    return start_query(
        forecasts, ForecastHistory(spark, history, merge_every).append, run
    )


def get_latest_daily_forecasts(history: DataFrame) -> DataFrame:
    """Return the latest forecast per salon and day by offset. Requires keyed messages."""
    latest_values = (
        F.max_by(name, "msg_offset").alias(name) for name in REVENUE_COLUMNS
    )
    return history.groupBy(*_DAY_KEY).agg(*latest_values)


def current_forecasts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the serving table, partitioned by month. Invalid dates share one partition."""
    return VersionedTable(
        spark, path, F.trunc(F.col("date_predict").try_cast("date"), "month")
    )


def start_current_forecasts(
    spark: SparkSession, source: Topic, table: str, run: RunConfig
) -> StreamingQuery:
    """Upsert complete forecasts into a table that holds the latest one per salon and day.

    Forecasts are ranked by broker time, partition and offset, so read order doesn't matter.
    """

    def upsert(forecasts: DataFrame, batch: BatchId) -> None:
        serving_table = current_forecasts_table(forecasts.sparkSession, table)
        serving_table.merge_batch(forecasts, _deduplicate_by_day, batch)

    return start_job(
        read_forecasts(follow(spark, source, run), complete_only=True), upsert, run
    )


def chart_points_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of hourly chart points, partitioned by month."""
    return VersionedTable(spark, path, utc_month("hour_start"))


def start_chart(
    spark: SparkSession, source: Topic, table: str, run: RunConfig
) -> StreamingQuery:
    """Maintain the count, min, mean and max of both forecast horizons per hour of broker time."""
    records = read_forecasts(follow(spark, source, run), complete_only=True).select(
        *POSITION_COLUMNS,
        bucket_start("broker_time", HOUR).alias("hour_start"),
        *REVENUE_COLUMNS,
    )

    def upsert(new_records: DataFrame, batch: BatchId) -> None:
        new_points = new_records.select(
            "hour_start",
            F.lit(1).cast("long").alias("forecast_count"),
            *(
                F.col(f"revenue_{h}").alias(f"{h}_{stat}")
                for h in HORIZONS
                for stat in _CHART_STATS
            ),
        )
        points_table = chart_points_table(new_records.sparkSession, table)
        points_table.merge_batch(new_points, _merge_chart_points, batch)

    return start_job_once_per_record(records, upsert, run)


def _deduplicate_by_day(forecasts: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*ARRIVAL_ORDER, *REVENUE_COLUMNS)).alias("newest")
    values = (f"newest.{name}" for name in (*REVENUE_COLUMNS, *ARRIVAL_ORDER))
    return forecasts.groupBy(*_DAY_KEY).agg(latest).select(*_DAY_KEY, *values)


def _merge_chart_points(points: DataFrame) -> DataFrame:
    count = F.col("forecast_count")
    aggs = [F.sum(count).alias("forecast_count")]
    for horizon in HORIZONS:
        min_col, mean_col, max_col = (f"{horizon}_{stat}" for stat in _CHART_STATS)
        weighted_mean = F.sum(F.col(mean_col) * count) / F.sum(count)
        aggs += [
            F.min(min_col).alias(min_col),
            weighted_mean.alias(mean_col),
            F.max(max_col).alias(max_col),
        ]
    return points.groupBy("hour_start").agg(*aggs)
