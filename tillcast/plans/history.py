"""Queries on the stored forecast history."""

from collections.abc import Mapping
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.batch.upkeep import compact_history
from tillcast.functions.times import DAY, within_days
from tillcast.operators import evaluation, history, reconciliation
from tillcast.operators.downsampling import downsample_chart
from tillcast.plans.inputs import (
    LAST_MONTH_LABEL_DATE,
    LAST_WEEK_LABEL_DATE,
    Workspace,
    read_archived_sales,
)
from tillcast.sources.batch_log import BatchId
from tillcast.sources.history import ForecastHistory, Lookup
from tillcast.sources.tables import read_table
from tillcast.sources.versioned_table import VersionedTable
from tillcast.streaming.replay import period_starts

# Time range of the deployment that produced the history.
DEPLOYED_FROM = datetime(2025, 4, 14, tzinfo=UTC)
DEPLOYED_UNTIL = datetime(2025, 6, 1, tzinfo=UTC)
KEEP_REVISIONS_FROM = datetime(2025, 5, 18, tzinfo=UTC)
CALIBRATE_THROUGH = date(2025, 5, 3)
LOOKUPS = {
    "salon": Lookup("salon_007"),
    "day": Lookup(first=date(2025, 5, 9), last=date(2025, 5, 9)),
    "salon_week": Lookup("salon_001", date(2025, 5, 22), date(2025, 5, 28)),
    "all": Lookup(),
}


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows written by each batch, showing replays and missing values."""
    return history.batch_counts(_log(spark, data_dir))


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast per salon and timestamp."""
    return history.latest_forecasts(_log(spark, data_dir))


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard chart series: weekly and monthly forecasts by arrival position."""
    return history.forecast_series(_log(spark, data_dir)).drop("create_date")


def downsample_forecast_chart(
    spark: SparkSession, data_dir: str, size: int = 500
) -> DataFrame:
    """Downsample each chart series to ``size`` of its original points, preserving its shape."""
    return downsample_chart(_log(spark, data_dir), size)


def history_lookup(
    spark: SparkSession, data_dir: str, lookups: Mapping[str, Lookup] = LOOKUPS
) -> DataFrame:
    """Load the history in weekly batches, merge them, and look up rows by salon and date.

    The first batch is replayed after the merge. Scan statistics are logged for each lookup.
    """
    forecast_log = _log(spark, data_dir)
    store = ForecastHistory(spark, Workspace(spark, "lookup").path("history"))
    week_starts = [
        start.date() for start in period_starts(forecast_log, "written_at", "week")
    ]
    batches = [
        forecast_log.where(within_days("written_at", day, day + 6 * DAY))
        for day in week_starts
    ] or [forecast_log]
    for batch_number, batch_df in enumerate(batches):
        store.append(batch_df, BatchId("weekly loads", batch_number))
    store.merge()
    store.batches.remove_own_unused()
    store.append(batches[0], BatchId("weekly loads", 0))

    def run_lookup(name: str) -> DataFrame:
        store.effort(lookups[name])
        return store.find(lookups[name]).select(F.lit(name).alias("lookup"), "*")

    return reduce(DataFrame.unionByName, map(run_lookup, lookups))


def forecast_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salon's forecast as of the start of every week."""
    return history.forecasts_as_of_mondays(_log(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the forecast for each salon and day changed as more sales arrived."""
    return history.forecast_revisions(_log(spark, data_dir))


def compact_forecast_log(
    spark: SparkSession,
    data_dir: str,
    keep_revisions_from: datetime = KEEP_REVISIONS_FROM,
) -> DataFrame:
    """Compact a copy of the history, retaining only current forecasts and recent revisions."""
    table = VersionedTable(spark, Workspace(spark, "compaction").path("history"))
    table.replace(_log(spark, data_dir))
    compact_history(table, keep_revisions_from)
    return table.read()


def region_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the current forecasts of open salons by region."""
    return history.region_outlook(
        _log(spark, data_dir), read_table(spark, data_dir, "salons")
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored forecasts with actual revenue, per salon and horizon."""
    sales = read_archived_sales(spark, data_dir)
    return evaluation.forecast_accuracy(
        _log(spark, data_dir), sales, LAST_MONTH_LABEL_DATE
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an 80% prediction interval for each weekly forecast, calibrated on earlier ones."""
    forecast_log = _log(spark, data_dir)
    sales = read_archived_sales(spark, data_dir)
    return evaluation.weekly_intervals(
        forecast_log, sales, CALIBRATE_THROUGH, LAST_WEEK_LABEL_DATE
    )


def forecast_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with a missing or stale forecast, and forecasts with no matching sale."""
    sales = read_archived_sales(spark, data_dir)
    return reconciliation.forecast_gaps(
        sales, _log(spark, data_dir), DEPLOYED_FROM, DEPLOYED_UNTIL
    )


def placeholder_forecast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of forecasts that look like unflagged placeholder output."""
    return reconciliation.placeholder_audit(
        read_archived_sales(spark, data_dir), _log(spark, data_dir)
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")
