"""Forecast each salon's revenue for the next week and month from its history up to a run date."""

import sys
from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import clamp_non_negative, zero_if_null, sum_where
from tillcast.functions.times import DAY, WEEKDAYS
from tillcast.operators.sales import (
    HORIZONS,
    daily_revenue,
    filter_by_date_range,
    fill_missing_days,
    filter_by_min_trading_days,
)
from tillcast.sources.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trend_outlook(sales: DataFrame, run_date: date, min_days: int = 28) -> DataFrame:
    """Fit and extrapolate a linear trend with weekday intercepts for each salon's daily revenue.

    With one intercept per weekday, the least-squares slope is the pooled within-weekday slope,
    so the fit needs only two aggregations.
    """
    daily = filter_by_min_trading_days(
        daily_revenue(filter_by_date_range(sales, last=run_date)), min_days
    )
    day_offset = F.datediff("sale_date", F.lit(run_date))
    weekday_stats = (
        fill_missing_days(daily, through=run_date)
        .groupBy("id_salon", F.pmod(day_offset, 7).alias("weekday"))
        .agg(
            F.count("*").alias("days"),
            F.avg(day_offset).alias("mean_day"),
            F.avg("revenue").alias("mean_revenue"),
            F.regr_sxy("revenue", day_offset).alias("sxy"),
            F.regr_sxx("revenue", day_offset).alias("sxx"),
        )
    )
    slope = F.try_divide(F.sum("sxy"), F.sum("sxx"))

    def forecast_revenue(horizon_days: int) -> Column:
        future_days = range(1, horizon_days + 1)
        count = F.get(
            F.lit([sum(d % 7 == n for d in future_days) for n in WEEKDAYS]), "weekday"
        )
        intercepts = F.sum(count * F.col("mean_revenue")) - slope * F.sum(
            count * F.col("mean_day")
        )
        return clamp_non_negative(intercepts + slope * sum(future_days))

    return weekday_stats.groupBy("id_salon").agg(
        F.sum("days").alias("day_count"),
        slope.alias("daily_slope"),
        forecast_revenue(HORIZONS["week"]).alias("revenue_week"),
        forecast_revenue(HORIZONS["month"]).alias("revenue_month"),
    )


def smoothing_outlook(
    sales: DataFrame,
    run_date: date,
    alphas: Sequence[float] = (0.02, 0.05, 0.1, 0.2, 0.4),
    weekday_rate: float = 0.1,
    min_days: int = 28,
) -> DataFrame:
    """Forecast by exponential smoothing with weekly seasonality and each salon's best ``alpha``.

    The day-to-day recurrence can't be expressed as an aggregate, so Spark collects each salon's
    daily totals (at most one per calendar day) and NumPy vectorizes the updates across salons.
    """
    alpha_grid = np.array(sorted(alphas))

    @F.arrow_udf("alpha DOUBLE, revenue_week DOUBLE, revenue_month DOUBLE")
    def smooth(series: pa.Array) -> pa.Array:
        return _fit_smoothing(series, alpha_grid, weekday_rate)

    age = F.datediff(F.lit(run_date), "sale_date").alias("age")
    return (
        daily_revenue(filter_by_date_range(sales, last=run_date))
        .groupBy("id_salon")
        .agg(F.collect_list(F.struct(age, "revenue")).alias("series"))
        .where(F.size("series") >= max(min_days, 7))
        .select("id_salon", smooth("series").alias("fit"))
        .select("id_salon", "fit.*")
    )


def new_salon_outlook(
    sales: DataFrame,
    salons: DataFrame,
    run_date: date,
    recent_days: int = 30,
    peer_days: int = 14,
) -> DataFrame:
    """Forecast salons that opened in the last ``recent_days`` days or have not opened yet.

    Each salon's daily average is shrunk towards a prior weighted as ``peer_days`` days. The prior
    is the recent average of established salons in its region, or chain-wide if the region has none.
    """
    start_date = run_date - (recent_days - 1) * DAY
    opened_on = F.col("opened_on")
    recent_revenue = materialize(
        salons.where(opened_on.isNotNull() & F.col("closed_on").isNull())
        .join(
            daily_revenue(filter_by_date_range(sales, start_date, run_date)),
            "id_salon",
            "left",
        )
        .groupBy("id_salon", "region", "opened_on")
        .agg(
            zero_if_null(sum_where(F.col("sale_date") >= opened_on, "revenue")).alias(
                "own_revenue"
            )
        )
    )
    established = recent_revenue.where(opened_on < start_date)
    daily_mean = (F.avg("own_revenue") / recent_days).alias("regional")
    peer_daily = F.coalesce("regional", established.agg(daily_mean).scalar())
    blended_total = F.col("own_revenue") + peer_days * F.col("peer_daily")
    blended_daily = blended_total / (F.col("days_open") + peer_days)
    return (
        recent_revenue.where(opened_on >= start_date)
        .join(established.groupBy("region").agg(daily_mean), "region", "left")
        .select(
            "id_salon",
            F.greatest(F.datediff(F.lit(run_date), opened_on) + 1, F.lit(0)).alias(
                "days_open"
            ),
            "own_revenue",
            peer_daily.alias("peer_daily"),
        )
        .withColumns(
            {f"revenue_{h}": HORIZONS[h] * blended_daily for h in ("week", "month")}
        )
    )


def _fit_smoothing(
    series: pa.ListArray, alphas: np.ndarray, weekday_rate: float
) -> pa.StructArray:
    """Grid-search ``alphas`` on each salon's ``(age, revenue)`` list and forecast with the best."""
    revenue, starts, lengths = _dense_days(series)
    salon_idx = np.arange(len(series))
    first_week = revenue[starts[:, None] + np.arange(7)]
    mean = first_week.mean(axis=1, keepdims=True)
    level = np.repeat(mean, len(alphas), axis=1)
    # Weekday indices are relative to each salon's first day.
    seasonal = np.repeat((first_week - mean)[:, :, None], len(alphas), axis=2)
    squared_error = np.zeros_like(level)
    for day in range(7, lengths.max(initial=0)):
        active = np.flatnonzero(lengths > day)
        error = (
            revenue[starts[active] + day, None]
            - level[active]
            - seasonal[active, day % 7]
        )
        squared_error[active] += error**2
        level[active] += alphas * error
        seasonal[active, day % 7] += weekday_rate * error

    best_idx = squared_error.argmin(axis=1)
    expected = level[salon_idx, best_idx, None] + seasonal[salon_idx, :, best_idx]
    forecast = np.take_along_axis(
        expected, (lengths[:, None] + np.arange(HORIZONS["month"])) % 7, 1
    )
    week, month = (
        np.maximum(forecast[:, : HORIZONS[h]].sum(axis=1), 0) for h in ("week", "month")
    )
    names = ["alpha", "revenue_week", "revenue_month"]
    return pa.StructArray.from_arrays([alphas[best_idx], week, month], names=names)


def _dense_days(series: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all salons' zero-filled series concatenated, with each one's offset and length."""
    salon_idx = np.repeat(np.arange(len(series)), series.value_lengths().to_numpy())
    age, daily_totals = (column.to_numpy() for column in series.flatten().flatten())
    lengths = np.zeros(len(series), dtype=np.int64)
    np.maximum.at(lengths, salon_idx, age + 1)
    ends = np.cumsum(lengths)
    revenue = np.zeros(lengths.sum())
    revenue[ends[salon_idx] - 1 - age] = daily_totals
    return revenue, ends - lengths, lengths
