"""A weekly model based on each salon's recent revenue, selected by time-series cross-validation."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numbers import MIN_AMOUNT, sum_columns, clip, clamp_non_negative
from tillcast.functions.times import DAY
from tillcast.operators.sales import (
    HORIZONS,
    salon_day_window,
    sum_over_days,
    trailing_revenue,
    with_actuals,
)
from tillcast.sources import files
from tillcast.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

WEEK = HORIZONS["week"] * DAY
_WINDOW_DAYS = (7, 28, 56, 91)
# Four-week sale count at which a salon's `smallness` weight is 0.5.
_HALF_WEIGHT_SALES = 200
# Averages that differ by more than this factor indicate a spike or structural break, not noise.
_MAX_DISAGREEMENT = 2
# When fitting, weekly actuals are capped at this multiple of the four-week average.
_MAX_OUTCOME = 4

# Each candidate adjusts the four-week average using the listed features. `gap_28` corrects for
# a new salon's incomplete history, and the other gaps are the N-day average minus that corrected
# baseline. `small_gap_N` shrinks the gap toward zero for high-volume salons, whose four-week
# average has little noise.
CANDIDATE_FEATURE_SETS = {
    "four_weeks": (),
    "longer_memory": ("gap_28", "gap_56"),
    "all_spans": ("gap_7", "gap_28", "gap_56", "gap_91"),
    "by_size": ("gap_28", "small_gap_56", "small_gap_91"),
    "all_spans_by_size": (
        "gap_7",
        "gap_28",
        "small_gap_7",
        "small_gap_56",
        "small_gap_91",
    ),
}
_FEATURES = sorted(
    {feature for features in CANDIDATE_FEATURE_SETS.values() for feature in features}
)


@dataclass(frozen=True)
class WeeklyModel:
    """A candidate's fitted weights, with the validation MAE of all candidates for reference."""

    name: str
    weights: Mapping[str, float]
    validation_mae: Mapping[str, float] = field(default_factory=dict)

    def forecast(self) -> Column:
        """Predict the next week's revenue from the columns of :func:`weekly_features`."""
        corrections = (
            F.col(feature) * weight for feature, weight in self.weights.items()
        )
        return clamp_non_negative(sum_columns([F.col("benchmark_week"), *corrections]))

    def save(self, spark: SparkSession, path: str) -> None:
        files.create_file(spark, path, json.dumps(asdict(self), indent=2).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WeeklyModel":
        return cls(**json.loads(files.read_bytes(spark, path)))


def weekly_features(daily: DataFrame) -> DataFrame:
    """Compute the actuals, ``benchmark_week`` and the features. Features use no future data."""
    # Average a new salon over its available history, with a minimum of one week.
    age = F.datediff("sale_date", F.min("sale_date").over(salon_day_window())) + 1
    weeks = F.greatest(age / 7, F.lit(1))
    averages = {
        f"average_{days}": trailing_revenue(days) / F.least(weeks, F.lit(days / 7))
        for days in _WINDOW_DAYS
    }
    size_weight = _HALF_WEIGHT_SALES / (
        _HALF_WEIGHT_SALES + sum_over_days(-27, 0, "sale_count")
    )
    gaps = {
        f"gap_{days}": _gap_from_baseline(F.col(f"average_{days}"), F.col("average_28"))
        for days in _WINDOW_DAYS
    }
    gaps["gap_28"] = F.col("average_28") - F.col("benchmark_week")
    features = gaps | {
        f"small_{name}": gap * F.col("smallness") for name, gap in gaps.items()
    }
    return (
        with_actuals(daily)
        .withColumns(averages)
        .withColumns(
            {"benchmark_week": trailing_revenue(28) / 4, "smallness": size_weight}
        )
        .select(
            "id_salon",
            "sale_date",
            "actual_week",
            "benchmark_week",
            *(features[name].alias(name) for name in _FEATURES),
        )
    )


@scratch_scope()
def tune(
    daily: DataFrame, through: date, folds: int = 3, fold_days: int = 14
) -> WeeklyModel:
    """Select the candidate with the lowest validation MAE and refit it on data up to ``through``.

    Validation uses the last ``folds`` windows of ``fold_days`` days. Each fold is trained only on
    days whose target week ended before its window starts. All candidates and folds share two
    passes over the data: one for the normal equations and one for the errors.
    """
    day = F.col("sale_date")
    cutoff = through - WEEK
    examples = materialize(
        weekly_features(daily.where(day <= through)).where(day <= cutoff)
    )
    moments = _daily_moments(examples)
    starts = [cutoff + DAY - fold * fold_days * DAY for fold in range(1, folds + 1)]

    def validation_error(name: str) -> Column:
        models = {
            start: _fit_candidate(name, moments, through=start - WEEK - DAY)
            for start in starts
        }
        forecasts = (
            F.when(day >= start, model.forecast()) for start, model in models.items()
        )
        return F.avg(F.abs(F.coalesce(*forecasts) - F.col("actual_week"))).alias(name)

    metrics = examples.where(day >= starts[-1]).agg(
        *map(validation_error, CANDIDATE_FEATURE_SETS)
    )
    errors = metrics.first().asDict()
    best_name = min(errors, key=lambda name: errors[name] or 0.0)
    log.info("chose the weekly model %s; validation errors were %s", best_name, errors)
    return WeeklyModel(
        best_name, _fit_candidate(best_name, moments, cutoff).weights, errors
    )


def _gap_from_baseline(average: Column, baseline: Column) -> Column:
    in_range = average.between(
        baseline / _MAX_DISAGREEMENT, baseline * _MAX_DISAGREEMENT
    )
    return F.when(in_range, average - baseline).otherwise(0.0)


def _daily_moments(examples: DataFrame) -> list[Row]:
    """Collect the normal equation terms (X'X and X'y) for each calendar day.

    Values are normalized by the four-week average so that no salon or spike dominates the fit.
    """
    benchmark = F.col("benchmark_week")
    normalized = examples.where(benchmark >= MIN_AMOUNT).select(
        "sale_date",
        *((F.col(name) / benchmark).alias(name) for name in _FEATURES),
        (clip(F.col("actual_week") / benchmark, 0, _MAX_OUTCOME) - 1).alias("target"),
    )
    matrix_rows = (
        F.array(
            *(F.sum(F.col(left) * F.col(right)) for right in (*_FEATURES, "target"))
        )
        for left in _FEATURES
    )
    return (
        normalized.groupBy("sale_date")
        .agg(F.array(*matrix_rows).alias("products"))
        .collect()
    )


def _fit_candidate(name: str, moments: Sequence[Row], through: date) -> WeeklyModel:
    """Solve a candidate's normal equations over the days up to ``through``."""
    products = np.zeros((len(_FEATURES), len(_FEATURES) + 1))
    for row in sorted(moments):
        if row.sale_date <= through:
            products += row.products
    indices = [_FEATURES.index(feature) for feature in CANDIDATE_FEATURE_SETS[name]]
    weights = np.linalg.lstsq(
        products[np.ix_(indices, indices)], products[indices, -1], rcond=1e-8
    )[0]
    return WeeklyModel(
        name, dict(zip(CANDIDATE_FEATURE_SETS[name], weights.tolist(), strict=True))
    )
