"""Evaluate forecasts against actual revenue."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.times import DAY, day_start
from tillcast.models.basic import MID_RANGE_MODEL
from tillcast.models.releases import Release, apply_release, release_array
from tillcast.operators.history import latest_daily_forecasts
from tillcast.operators.ordering import exact_percentiles
from tillcast.operators.sales import (
    HORIZONS,
    daily_revenue,
    filter_by_date_range,
    trailing_revenue,
    with_actuals,
)
from tillcast.sources.scratch import materialize


def build_evaluation_cases(daily: DataFrame, through: date) -> DataFrame:
    """Return the trading days up to ``through`` with model input columns and actuals."""
    return (
        with_actuals(daily)
        .where(F.col("sale_date") <= through)
        .withColumns({"create_date": day_start("sale_date"), "total": F.col("revenue")})
    )


def unpivot_horizons(scored: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each scored case into one row per ``horizon``, with its ``error`` and ``actual``."""
    return scored.select(*id_columns, F.inline(F.array(*map(_horizon_error, HORIZONS))))


def forecast_accuracy(history: DataFrame, sales: DataFrame, through: date) -> DataFrame:
    """Compute bias, MAE and WAPE per salon and horizon for the days up to ``through``."""
    labeled = _with_actual_revenue(
        latest_daily_forecasts(filter_by_date_range(history, last=through)), sales
    )
    return (
        unpivot_horizons(labeled, "id_salon")
        .groupBy("id_salon", "horizon")
        .agg(
            F.count("*").alias("forecast_count"),
            F.avg("error").alias("bias"),
            _mae(),
            _wape(),
        )
    )


def weekly_intervals(
    history: DataFrame,
    sales: DataFrame,
    calibrate_through: date,
    through: date,
    percentiles: tuple[int, int] = (10, 90),
) -> DataFrame:
    """Compute weekly prediction intervals from historical actual-to-forecast ratios.

    To avoid leakage, intervals start only after the last calibration day's target week has ended.
    """
    weekly = F.col("revenue_week")
    forecasts = latest_daily_forecasts(
        filter_by_date_range(history, last=through)
    ).where(weekly > 0)
    labeled = materialize(
        _with_actual_revenue(forecasts, sales).select(
            "id_salon", "sale_date", weekly, "actual_week"
        )
    )
    ratios = (
        labeled.where(F.col("sale_date") <= calibrate_through)
        .groupBy((F.col("actual_week") / weekly).alias("ratio"))
        .count()
    )
    low, high = exact_percentiles(ratios, "ratio", percentiles).first()
    return labeled.where(
        F.col("sale_date") > calibrate_through + HORIZONS["week"] * DAY
    ).select(
        "id_salon",
        "sale_date",
        weekly,
        (weekly * F.lit(low)).alias("lower_week"),
        (weekly * F.lit(high)).alias("upper_week"),
        "actual_week",
    )


def method_backtest(sales: DataFrame, through: date) -> DataFrame:
    """Backtest three baseline methods per horizon and month, as a benchmark for trained models."""
    methods: dict[str, Mapping[str, Column]] = {
        "placeholder": {
            h: F.col("revenue") * MID_RANGE_MODEL.factor(h) for h in HORIZONS
        },
        "last_period": {h: F.col(f"last_{days}") for h, days in HORIZONS.items()},
        "mean_28": {h: F.col("last_28") * days / 28 for h, days in HORIZONS.items()},
    }
    forecasts = (
        F.struct(
            F.lit(method).alias("method"),
            *(forecast.alias(f"revenue_{h}") for h, forecast in expressions.items()),
        )
        for method, expressions in methods.items()
    )
    daily = daily_revenue(sales).withColumns(
        {f"last_{days}": trailing_revenue(days) for days in (28, *HORIZONS.values())}
    )
    scored = build_evaluation_cases(daily, through).select(
        "*",
        F.trunc("sale_date", "month").alias("month_start"),
        F.inline(F.array(*forecasts)),
    )
    return (
        unpivot_horizons(scored, "method", "month_start")
        .groupBy("method", "horizon", "month_start")
        .agg(F.count("*").alias("case_count"), _mae(), _wape())
    )


def release_errors(test_cases: DataFrame, releases: Sequence[Release]) -> DataFrame:
    """Compute ``case_count`` and ``mae`` per release and horizon in a single pass.

    ``test_cases`` is the output of :func:`build_evaluation_cases`.
    """
    release_cases = test_cases.withColumn("release", F.explode(release_array(releases)))
    return (
        unpivot_horizons(apply_release(release_cases, F.col("release")), "release_id")
        .groupBy("release_id", "horizon")
        .agg(F.count("*").alias("case_count"), _mae())
    )


def release_backtest(
    sales: DataFrame, releases: Sequence[Release], through: date
) -> DataFrame:
    """Backtest every release on the trading days up to ``through``, ranked by MAE per horizon."""
    rank_window = Window.partitionBy("horizon").orderBy("mae", "release_id")
    errors = release_errors(
        build_evaluation_cases(daily_revenue(sales), through), releases
    )
    return errors.withColumn(
        "error_rank", F.row_number().over(rank_window).cast("long")
    )


def _with_actual_revenue(daily_forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Add actuals to the forecasts for each salon and day, including days without sales."""
    joined = daily_forecasts.join(
        daily_revenue(sales), ["id_salon", "sale_date"], "full"
    )
    return with_actuals(joined).where(F.col("revenue_week").isNotNull())


def _horizon_error(horizon: str) -> Column:
    actual = F.col(f"actual_{horizon}")
    return F.struct(
        F.lit(horizon).alias("horizon"),
        (F.col(f"revenue_{horizon}") - actual).alias("error"),
        actual.alias("actual"),
    )


def _mae() -> Column:
    return F.avg(F.abs("error")).alias("mae")


def _wape() -> Column:
    return F.try_divide(F.sum(F.abs("error")), F.sum(F.abs("actual"))).alias("wape")
