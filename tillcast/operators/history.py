"""Views over the forecast history, where a key gets a new row each time a later sale revises it.

The history has ``batch_id``, ``written_at``, ``id_salon``, ``create_date``, ``date_predict``,
``revenue_month`` and ``revenue_week``. Summing its rows would double-count revisions, so these
views first deduplicate to the latest row, using partial aggregation before the shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import finite_or_null, is_finite
from tillcast.functions.times import day_label, day_start, timestamp_literal, utc_day
from tillcast.operators.ordering import with_position

FORECAST_KEY = ("id_salon", "create_date")
REVENUE_COLUMNS = ("revenue_month", "revenue_week")
# The latest record is the lexicographic maximum. Revenues only break ties between replays.
_RECENCY_ORDER = ("batch_id", "create_date", *REVENUE_COLUMNS)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    how: str = "left",
    key: Sequence[str] = FORECAST_KEY,
) -> DataFrame:
    """Join on ``key`` with null-safe equality, matching how a running sum groups null keys."""
    left, right = (
        df.withColumn("_key", F.struct(*key)).drop(*key) for df in (left, right)
    )
    return left.join(right, "_key", how).select("_key.*", "*").drop("_key")


def keyed_forecasts(history: DataFrame) -> DataFrame:
    """Return rows with a non-null salon ID and timestamp."""
    return history.where(
        F.col("id_salon").isNotNull() & F.col("create_date").isNotNull()
    )


def valid_forecasts(history: DataFrame) -> DataFrame:
    """Return rows with a non-null salon ID and timestamp, and both revenues finite."""
    return keyed_forecasts(history).where(_has_revenues())


def latest_forecasts(history: DataFrame) -> DataFrame:
    """Return the latest forecast and the distinct batch count for each salon and timestamp."""
    return (
        valid_forecasts(history)
        .groupBy(*FORECAST_KEY)
        .agg(_latest_record(), F.count_distinct("batch_id").alias("version_count"))
        .select(
            *FORECAST_KEY,
            day_label("create_date").alias("date_predict"),
            "latest.batch_id",
            "latest.revenue_month",
            "latest.revenue_week",
            "version_count",
        )
    )


def latest_daily_forecasts(history: DataFrame) -> DataFrame:
    """Return the latest forecast for each salon and ``sale_date``."""
    return (
        valid_forecasts(history)
        .groupBy("id_salon", utc_day("create_date").alias("sale_date"))
        .agg(_latest_record())
        .select("id_salon", "sale_date", "latest.revenue_month", "latest.revenue_week")
    )


def forecasts_as_of_mondays(history: DataFrame) -> DataFrame:
    """Return each salon's latest forecast as of every Monday midnight that the history spans."""
    forecasts = valid_forecasts(history).withColumn(
        "monday", F.next_day(utc_day("written_at"), "Monday")
    )
    window = Window.partitionBy("id_salon").orderBy("monday")
    last_monday = forecasts.agg(F.max("monday")).scalar()
    valid_until = F.coalesce(
        F.date_sub(F.lead("monday").over(window), 7), F.col("last_monday")
    )
    day_offsets = F.sequence(F.lit(0), F.datediff("holds_until", "monday"), F.lit(7))
    return (
        forecasts.groupBy("id_salon", "monday")
        .agg(_latest_record())
        .withColumn("last_monday", last_monday)
        .withColumns(
            {"latest": F.max("latest").over(window), "holds_until": valid_until}
        )
        .withColumn("days", F.explode(day_offsets))
        .select(
            day_start(F.date_add("monday", "days")).alias("as_of"),
            "id_salon",
            "latest.*",
        )
    )


def forecast_revisions(history: DataFrame) -> DataFrame:
    """Summarize monthly forecast revisions for each salon and day scored by multiple batches."""
    day_key = ("id_salon", "sale_date")
    versions = (
        valid_forecasts(history)
        .groupBy("id_salon", utc_day("create_date").alias("sale_date"), "batch_id")
        .agg(_latest_record())
        .select(*day_key, "batch_id", F.col("latest.revenue_month").alias("month"))
    )
    window = Window.partitionBy(*day_key).orderBy("batch_id")
    return (
        versions.withColumn("step", F.abs(F.col("month") - F.lag("month").over(window)))
        .groupBy(*day_key)
        .agg(
            F.count("*").alias("version_count"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
            F.min_by("month", "batch_id").alias("first_month"),
            F.max_by("month", "batch_id").alias("last_month"),
            F.max("step").alias("largest_step"),
        )
        .where(F.col("version_count") > 1)
    )


def region_outlook(history: DataFrame, salons: DataFrame) -> DataFrame:
    """Sum the latest forecasts of open salons by region, using one row per salon."""
    latest = valid_forecasts(history).groupBy("id_salon").agg(_latest_record())
    return (
        salons.where(F.col("closed_on").isNull())
        .join(latest, "id_salon", "left")
        .groupBy("region")
        .agg(
            F.count("*").alias("salon_count"),
            F.count("latest").alias("forecast_count"),
            *(F.sum(f"latest.{name}").alias(name) for name in REVENUE_COLUMNS),
        )
    )


def batch_counts(history: DataFrame) -> DataFrame:
    """Compute output counts per batch. Fewer keys than rows indicates replayed rows."""
    per_key = history.groupBy("batch_id", *FORECAST_KEY).agg(
        F.max("written_at").alias("written_at"),
        F.count("*").alias("rows"),
        F.count_if(_has_revenues()).alias("whole_rows"),
    )
    return per_key.groupBy("batch_id").agg(
        F.max("written_at").alias("written_at"),
        F.sum("rows").alias("row_count"),
        F.count("*").alias("key_count"),
        F.count_distinct("id_salon").alias("salon_count"),
        F.sum(F.col("rows") - F.col("whole_rows")).alias("missing_count"),
    )


def forecast_series(
    history: DataFrame, arrival: Sequence[str] = ("batch_id", *FORECAST_KEY)
) -> DataFrame:
    """Return both forecast series for charting, indexed by ``position`` in ``arrival`` order.

    For a history read from the output topic, pass the broker timestamp, partition and offset.
    """
    revenues = (finite_or_null(F.col(name)).alias(name) for name in REVENUE_COLUMNS)
    points = history.select(*arrival, *revenues)
    return with_position(points, points.columns).select("position", *points.columns)


def compact(history: DataFrame, keep_revisions_from: datetime) -> DataFrame:
    """Drop exact duplicates, and pre-cutoff rows superseded by a later pre-cutoff batch.

    Every key retains at least one row, and compaction is idempotent.
    """
    is_recent = F.col("written_at") >= timestamp_literal(keep_revisions_from)
    rank_window = Window.partitionBy(*FORECAST_KEY).orderBy(F.desc("batch_id"))
    # Spark also applies the rank limit within each task, so hot keys are pruned before the shuffle.
    latest_before_cutoff = (
        history.where(~is_recent)
        .distinct()
        .withColumn("rank", F.rank().over(rank_window))
        .where(F.col("rank") == 1)
        .drop("rank")
    )
    return latest_before_cutoff.unionByName(history.where(is_recent).distinct())


def _latest_record() -> Column:
    return F.max(F.struct(*_RECENCY_ORDER)).alias("latest")


def _has_revenues() -> Column:
    return is_finite("revenue_month") & is_finite("revenue_week")
