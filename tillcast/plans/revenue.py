"""Batch queries on archived receipts: revenue aggregates, reports and trend analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.batch import salon_ids, upkeep
from tillcast.batch.daily_totals import DailyTotals, daily_table
from tillcast.batch.exact_totals import ExactTotals
from tillcast.models.basic import MID_RANGE_MODEL
from tillcast.operators import (
    day_factors,
    lateness,
    patterns,
    reconciliation,
    revenue,
    sales,
    segments,
    sketches,
)
from tillcast.operators.messages import FORECAST_FIELDS, read_forecasts
from tillcast.plans.inputs import (
    LAST_MONTH_LABEL_DATE,
    RUN_DATE,
    Workspace,
    read_archived_sales,
)
from tillcast.sources.tables import read_table


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum all receipts, unfiltered, by salon and exact timestamp."""
    return sales.sale_totals(read_table(spark, data_dir, "salon_receipts"))


def revenue_daily(
    spark: SparkSession, data_dir: str, zone: str = "+07:00"
) -> DataFrame:
    """Aggregate revenue by salon and local trading day."""
    return sales.aggregate_by_local_day(read_archived_sales(spark, data_dir), zone)


def merge_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived daily totals, then merge the input topic twice to exercise idempotency."""
    totals = DailyTotals(spark, Workspace(spark, "daily-totals").path("table"))
    totals.load_archive(read_table(spark, data_dir, "salon_receipts"))
    messages = read_table(spark, data_dir, "sale_messages")
    totals.merge(messages)
    totals.merge(messages)
    return totals.read()


def reproducible_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily and monthly totals per salon, bit-identical for any row order."""
    totals = ExactTotals(spark, Workspace(spark, "exact-totals").path("table"))
    totals.add(read_table(spark, data_dir, "salon_receipts"))
    return totals.read("day").unionByName(totals.read("month"))


def merge_salon_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign daily totals from misspelt salon ids and return the published corrections."""
    workspace = Workspace(spark, "salon-ids")
    totals = daily_table(spark, workspace.path("table"))
    topic = workspace.topic("output")
    totals.replace(sales.daily_revenue(read_archived_sales(spark, data_dir)))
    salon_ids.merge_ids(
        totals, read_table(spark, data_dir, "salons"), topic, MID_RANGE_MODEL
    )
    corrections = salon_ids.read_corrections(totals).select(
        "id_salon",
        F.col("sale_date").cast("string").alias("date_predict"),
        "action",
        "old_total",
        F.col("revenue").alias("total"),
    )
    published = read_forecasts(topic.read(spark, missing_ok=True)).select(
        *FORECAST_FIELDS
    )
    return corrections.join(published, ["id_salon", "date_predict"])


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual weekly and monthly revenue per salon, with period-over-period growth."""
    return revenue.revenue_by_period(read_archived_sales(spark, data_dir))


def revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series per salon, with trailing 7-day and 30-day sums."""
    return revenue.rolling_revenue(read_archived_sales(spark, data_dir))


def revenue_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare point-in-time daily and weekly revenue at each day's end with the final totals."""
    return lateness.point_in_time_revenue(read_archived_sales(spark, data_dir))


def region_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly revenue at the salon, region and chain levels."""
    salons = read_table(spark, data_dir, "salons")
    return revenue.region_rollup(read_archived_sales(spark, data_dir), salons)


def top_salons_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten salons, with revenue share and previous month's rank."""
    return revenue.top_salons(read_archived_sales(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each weekday's revenue with the salon's typical daily revenue."""
    return patterns.weekday_profile(read_archived_sales(spark, data_dir))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily revenue outliers per salon, which a forecast would amplify."""
    return patterns.daily_anomalies(read_archived_sales(spark, data_dir))


def revenue_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of each salon's largest revenue level shift."""
    return patterns.level_shifts(read_archived_sales(spark, data_dir))


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each salon's sale amounts from earlier months, as a retraining signal."""
    return patterns.amount_drift(read_archived_sales(spark, data_dir))


def nowcast_open_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final revenue for the last eight days, whose sales are still arriving."""
    return lateness.nowcast(
        read_archived_sales(spark, data_dir), RUN_DATE, LAST_MONTH_LABEL_DATE
    )


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and restated totals of days that changed after closing."""
    return lateness.late_restatements(read_archived_sales(spark, data_dir))


def salon_roster_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report misspelt, unknown and inactive salons, and sales outside a salon's trading dates."""
    receipts = read_table(spark, data_dir, "salon_receipts")
    return reconciliation.reconcile_salon_ids(
        receipts, read_table(spark, data_dir, "salons")
    )


def calendar_day_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-wide activity factor per day, adjusted for openings and closures."""
    return day_factors.day_factors(read_archived_sales(spark, data_dir))


def salon_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster salons into four segments by weekday pattern."""
    return segments.salon_segments(read_archived_sales(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly median and tail quantiles of sale amounts, per salon and chain-wide."""
    return sketches.amount_quantiles(read_archived_sales(spark, data_dir))


def approx_active_salons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct salons and keys per period."""
    summaries_path = Workspace(spark, "activity").path("days")
    upkeep.summarize_days(read_table(spark, data_dir, "salon_receipts"), summaries_path)
    return sketches.activity_by_period(upkeep.read_day_summaries(spark, summaries_path))
