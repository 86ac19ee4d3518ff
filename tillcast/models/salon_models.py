"""Models with per-salon parameters.

The parameters grow with the number of salons, so they are stored in a Parquet table and joined to
the totals at scoring time. The model file holds only the table's path and the chain-wide settings.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import (
    MIN_AMOUNT,
    clip,
    clamp_non_negative,
    zero_if_null,
    divide_by_amount,
)
from tillcast.functions.times import DAY
from tillcast.models.basic import MID_RANGE_MODEL, ForecastModel, MultiplierModel
from tillcast.operators.evaluation import build_evaluation_cases
from tillcast.operators.sales import HORIZONS, daily_revenue, filter_by_date_range
from tillcast.sources import files
from tillcast.sources.scratch import materialize, scratch_scope

# Daily revenue is capped at this multiple of the salon's median.
SPIKE_FACTOR = 8
# Estimates from a salon's first few days are unreliable, so require a minimum sample size for its
# median and a minimum averaging window for its level.
_MIN_MEDIAN_DAYS = 7
_MIN_LEVEL_DAYS = 14


@dataclass(frozen=True)
class SalonMultiplierModel(ForecastModel):
    """Applies per-salon factors from :func:`fit_multipliers`, falling back to ``unseen``."""

    table: str
    unseen: MultiplierModel = MID_RANGE_MODEL

    def score(self, totals: DataFrame) -> DataFrame:
        factor_cols = [f"{horizon}_factor" for horizon in HORIZONS]
        factors = totals.sparkSession.read.parquet(self.table).select(
            "id_salon", *factor_cols
        )
        forecasts = {
            f"revenue_{h}": F.col("total")
            * F.coalesce(f"{h}_factor", self.unseen.factor(h))
            for h in HORIZONS
        }
        return (
            totals.join(factors, "id_salon", "left")
            .withColumns(forecasts)
            .drop(*factor_cols)
        )


@dataclass(frozen=True)
class SalonLevelModel(ForecastModel):
    """Extrapolates a weighted average of the salon's level and the scored total over each horizon.

    ``day_weights`` holds the scored total's weight per horizon; outliers are clipped to the salon's
    ceiling. Salons missing from the table use the chain-wide ``typical_day`` as their level.
    """

    table: str
    day_weights: Mapping[str, float]
    typical_day: float

    def score(self, totals: DataFrame) -> DataFrame:
        levels = totals.sparkSession.read.parquet(self.table)
        level = F.coalesce("level", F.lit(self.typical_day))
        ceiling = F.coalesce("ceiling", F.lit(SPIKE_FACTOR * self.typical_day))
        deviation = clip(F.col("total"), -ceiling, ceiling) - level
        forecasts = {
            f"revenue_{h}": clamp_non_negative(
                days * (level + self.day_weights[h] * deviation)
            )
            for h, days in HORIZONS.items()
        }
        scored = totals.join(levels, "id_salon", "left").withColumns(forecasts)
        return scored.drop("level", "ceiling")


def fit_multipliers(sales: DataFrame, through: date, min_cases: int = 14) -> DataFrame:
    """Fit a least-squares multiplier from daily to future revenue for each salon and horizon.

    RMSE is computed directly from the residuals to avoid losing precision on a close fit.
    """
    total = F.col("total")
    by_salon = Window.partitionBy("id_salon")
    sum_xx = F.sum(total * total).over(by_salon)
    factors = {
        h: F.sum(total * F.col(f"actual_{h}")).over(by_salon) / sum_xx for h in HORIZONS
    }
    valid_cases = build_evaluation_cases(daily_revenue(sales), through).where(
        total >= MIN_AMOUNT
    )
    agg_exprs = []
    for horizon in HORIZONS:
        residual = F.col(f"actual_{horizon}") - F.col(horizon) * total
        agg_exprs.append(F.max(horizon).alias(f"{horizon}_factor"))
        agg_exprs.append(F.sqrt(F.avg(residual * residual)).alias(f"{horizon}_rmse"))
    return (
        valid_cases.withColumns(factors)
        .groupBy("id_salon")
        .agg(F.count("*").alias("case_count"), *agg_exprs)
        .where(F.col("case_count") >= min_cases)
    )


@scratch_scope()
def train_levels(
    sales: DataFrame, through: date, table: str, half_life_days: float = 30
) -> SalonLevelModel:
    """Train on sales dated up to ``through`` and write the per-salon levels to ``table``.

    The day weights are fitted on a backtest: levels are computed as of 60 days earlier and applied
    to the following 30 days, whose actuals are all complete by ``through``.
    """
    raw_daily = materialize(daily_revenue(filter_by_date_range(sales, last=through)))
    global_median = (
        raw_daily.agg(F.percentile_approx(F.abs("revenue"), 0.5)).first()[0] or 0.0
    )
    daily = cap_spikes(raw_daily, global_median)
    _levels(daily, through, half_life_days).write.parquet(table)

    month = HORIZONS["month"] * DAY
    cutoff = through - 2 * month
    backtest = build_evaluation_cases(
        daily.where(F.col("sale_date") > cutoff), through - month
    ).join(_levels(daily, cutoff, half_life_days), "id_salon")
    level, total = F.col("level"), F.col("total")
    # Variance grows with salon size, so divide by the level to keep large salons from dominating.
    relative_deviation = divide_by_amount(total - level, level)
    weights = (
        F.try_divide(
            F.sum(relative_deviation * (F.col(f"actual_{horizon}") / days - level)),
            F.sum(relative_deviation * (total - level)),
        )
        for horizon, days in HORIZONS.items()
    )
    fitted = backtest.agg(
        *(clip(zero_if_null(weight), 0.0, 1.0) for weight in weights)
    ).first()
    day_weights = dict(zip(HORIZONS, fitted, strict=True))
    return SalonLevelModel(
        files.absolute(sales.sparkSession, table), day_weights, global_median
    )


def cap_spikes(daily: DataFrame, global_median: float) -> DataFrame:
    """Clip daily revenue to the salon's ``ceiling`` so one till error can't skew its level."""
    by_salon = Window.partitionBy("id_salon")
    salon_median = F.when(
        F.count("*").over(by_salon) >= _MIN_MEDIAN_DAYS,
        F.median(F.abs("revenue")).over(by_salon),
    )
    ceiling = F.col("ceiling")
    return daily.withColumn(
        "ceiling", SPIKE_FACTOR * F.coalesce(salon_median, F.lit(global_median))
    ).withColumn("revenue", clip(F.col("revenue"), -ceiling, ceiling))


def _levels(daily: DataFrame, as_of: date, half_life_days: float) -> DataFrame:
    """Compute each salon's exponentially weighted mean daily revenue since its first sale."""
    decay = 0.5 ** (1 / half_life_days)
    age = F.datediff(F.lit(as_of), "sale_date")
    num_days = F.greatest(F.max(age) + 1, F.lit(_MIN_LEVEL_DAYS))
    total_weight = (1 - F.pow(decay, num_days)) / (1 - decay)
    level = F.sum(F.col("revenue") * F.pow(decay, age)) / total_weight
    return (
        daily.where(F.col("sale_date") <= as_of)
        .groupBy("id_salon")
        .agg(level.alias("level"), F.max("ceiling").alias("ceiling"))
    )
