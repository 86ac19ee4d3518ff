"""Measure the delay of late-arriving sales and their effect on revenue totals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import sum_columns, zero_if_null, sum_where
from tillcast.functions.times import (
    DAY,
    HOUR,
    bucket_start,
    duration_micros,
    micros_between,
    midnight_literal,
    utc_day,
)
from tillcast.operators.sales import (
    Grain,
    daily_revenue,
    filter_by_date_range,
    sum_over_days,
    trailing_revenue,
)

# Tills that were offline catch up within this many days; only outliers take longer.
USUAL_DELAY_DAYS = 8


def point_in_time_revenue(receipts: DataFrame) -> DataFrame:
    """Return daily and trailing 7-day revenue, both as known at the end of each day and final.

    Backtesting on the final figures would leak sales that had not yet arrived.
    """
    ages = range(7)
    daily = daily_revenue(
        receipts,
        *(sum_where(_days_late() <= age, "total").alias(f"by_{age}") for age in ages),
    )
    return daily.select(
        "id_salon",
        "sale_date",
        zero_if_null("by_0").alias("known_1d"),
        F.col("revenue").alias("final_1d"),
        sum_columns(sum_over_days(-age, -age, f"by_{age}") for age in ages).alias(
            "known_7d"
        ),
        trailing_revenue(7).alias("final_7d"),
    )


def late_restatements(
    receipts: DataFrame, open_days: int = USUAL_DELAY_DAYS
) -> DataFrame:
    """Return daily totals with receipts that arrived ``open_days`` or more after the day ended."""
    is_late = _days_late() > open_days
    daily = daily_revenue(
        receipts,
        sum_where(~is_late, "total").alias("closed_total"),
        F.count_if(is_late).alias("late_count"),
        sum_where(is_late, "total").alias("late_total"),
        F.max("received_at").alias("last_received"),
    )
    return daily.where(F.col("late_count") > 0).select(
        "id_salon",
        "sale_date",
        "closed_total",
        "late_count",
        "late_total",
        F.col("revenue").alias("final_total"),
        "last_received",
    )


def nowcast(
    receipts: DataFrame,
    run_date: date,
    mature_through: date,
    open_days: int = USUAL_DELAY_DAYS,
) -> DataFrame:
    """Estimate final revenue for the last ``open_days`` days from typical completeness by age.

    Completeness is measured across all salons on the days through ``mature_through``.
    """
    known_receipts = receipts.where(
        F.col("received_at") < midnight_literal(run_date + DAY)
    )
    total = F.sum("total")
    subtotals = (sum_where(_days_late() <= age, "total") for age in range(open_days))
    completeness_by_age = filter_by_date_range(known_receipts, last=mature_through).agg(
        F.array(
            *(
                F.when((subtotal > 0) & (total > 0), subtotal / total)
                for subtotal in subtotals
            )
        )
    )
    recent_receipts = filter_by_date_range(
        known_receipts, run_date - (open_days - 1) * DAY, run_date
    )
    return (
        daily_revenue(recent_receipts)
        .select(
            "id_salon",
            "sale_date",
            F.datediff(F.lit(run_date), "sale_date").alias("age_days"),
            F.col("revenue").alias("known_total"),
        )
        .withColumn("completeness", F.get(completeness_by_age.scalar(), "age_days"))
        .withColumn("estimated_total", F.col("known_total") / F.col("completeness"))
    )


def delay_profile(
    sales: DataFrame, thresholds: Sequence[int] = (0, 1, 2, 4, 8, 16, 32)
) -> DataFrame:
    """Summarize late sales, affected salons and late revenue for each delay threshold in days."""
    delay = micros_between("create_date", "broker_time")
    late_conditions = {days: delay > duration_micros(days * DAY) for days in thresholds}
    per_salon = sales.groupBy("id_salon").agg(
        F.count("*").alias("sale_count"),
        *(
            F.count_if(is_late).alias(f"count_{days}")
            for days, is_late in late_conditions.items()
        ),
        *(
            sum_where(is_late, "total").alias(f"sum_{days}")
            for days, is_late in late_conditions.items()
        ),
    )
    threshold_stats = (
        F.struct(
            F.lit(days).alias("limit_days"),
            zero_if_null(F.sum(f"count_{days}")).alias("late_count"),
            F.count_if(F.col(f"count_{days}") > 0).alias("salon_count"),
            zero_if_null(F.sum(f"sum_{days}")).alias("late_revenue"),
            (F.sum(f"count_{days}") / F.sum("sale_count")).alias("late_share"),
        )
        for days in thresholds
    )
    return per_salon.agg(F.array(*threshold_stats).alias("limits")).select(
        F.inline("limits")
    )


def state_growth(
    sales: DataFrame, max_lateness_days: int = USUAL_DELAY_DAYS
) -> DataFrame:
    """Count the keys in the streaming aggregation state, per grain and day that added new keys.

    ``keys_held`` is the job's default state size. ``keys_open`` excludes keys whose day ended
    ``max_lateness_days`` or more ago, which approximates the state size with that lateness limit.
    """
    grains = (
        F.struct(F.lit(grain.value).alias("grain"), grain.key_time().alias("key_time"))
        for grain in Grain
    )
    state_keys = (
        sales.select("id_salon", "broker_time", F.inline(F.array(*grains)))
        .groupBy("grain", "id_salon", "key_time")
        .agg(F.min("broker_time").alias("arrived"))
    )
    arrival_date = utc_day("arrived")
    eviction_date = F.greatest(
        F.date_add(utc_day("key_time"), max_lateness_days), arrival_date
    )
    state_deltas = F.array(
        F.struct(arrival_date.alias("arrival_date"), F.lit(1).alias("step")),
        F.struct(eviction_date.alias("arrival_date"), F.lit(-1).alias("step")),
    )
    # The window has one row per calendar day.
    cumulative_window = Window.partitionBy("grain").orderBy("arrival_date")
    return (
        state_keys.select("grain", F.inline(state_deltas))
        .groupBy("grain", "arrival_date")
        .agg(
            F.count_if(F.col("step") > 0).alias("new_keys"),
            F.sum("step").alias("change"),
        )
        .select(
            "grain",
            "arrival_date",
            "new_keys",
            F.sum("new_keys").over(cumulative_window).alias("keys_held"),
            F.sum("change").over(cumulative_window).alias("keys_open"),
        )
        .where(F.col("new_keys") > 0)
    )


def totals_changelog(sales: DataFrame) -> DataFrame:
    """Return the running totals the stream would emit with one micro-batch per arrival hour.

    Each key's window has at most one row per hour, regardless of its number of sales.
    """
    hourly = sales.groupBy(
        bucket_start("broker_time", HOUR).alias("batch_start"),
        "id_salon",
        "create_date",
    ).agg(F.sum("total").alias("added"))
    cumulative_window = (
        Window.partitionBy("id_salon", "create_date")
        .orderBy("batch_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return hourly.withColumns(
        {
            "total": F.sum("added").over(cumulative_window),
            "revision": F.count("*").over(cumulative_window),
        }
    )


def _days_late() -> Column:
    return F.datediff(utc_day("received_at"), utc_day("create_date"))
