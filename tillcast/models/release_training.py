"""Train candidate releases and promote them only if they outperform the active release.

A release is a weighted regression, so it can be fitted from daily sufficient statistics
(*moments*). Spark computes these; they are additive across days and can be recomputed per day.
"""

import logging
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.times import DAY, WEEKDAYS
from tillcast.models.releases import (
    FALLBACK_RELEASE,
    Release,
    read_releases,
    get_release_as_of,
)
from tillcast.operators.evaluation import build_evaluation_cases, release_errors
from tillcast.operators.sales import HORIZONS
from tillcast.sources.scratch import materialize, scratch_scope
from tillcast.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

TEST_DAYS = 14
# Minimum relative error reduction for promotion, so a rerun doesn't promote the same fit again.
MIN_GAIN = 0.001
# Retraining needs one training day and the test days, each followed by a month-long target window.
MIN_HISTORY = (1 + HORIZONS["month"] + TEST_DAYS + HORIZONS["month"]) * DAY


def daily_moments(examples: DataFrame) -> DataFrame:
    """Compute weighted sums of daily revenue x and target y per ``sale_date`` and ``horizon``.

    ``examples`` holds daily revenue with the actuals for each horizon. Rows are weighted by
    inverse sale count, since larger salons' targets have higher variance.
    """
    targets = (
        F.struct(F.lit(h).alias("horizon"), F.col(f"actual_{h}").alias("y"))
        for h in HORIZONS
    )
    x = F.col("revenue")
    y = F.col("y")
    weight = 1 / F.col("sale_count")
    terms = {"w": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    return (
        examples.select("*", F.inline(F.array(*targets)))
        .groupBy("sale_date", "horizon")
        .agg(
            F.count("*").alias("case_count"),
            *(F.sum(weight * term).alias(name) for name, term in terms.items()),
        )
    )


@dataclass(frozen=True)
class Moments:
    """The output of :func:`daily_moments` collected to the driver: two rows per calendar day."""

    rows: pd.DataFrame

    @classmethod
    def collect(cls, moments: DataFrame) -> "Moments":
        horizon_days = F.coalesce(
            *(F.when(F.col("horizon") == h, days) for h, days in HORIZONS.items())
        )
        rows = moments.withColumns(
            {
                "weekday": F.weekday("sale_date"),
                "outcome_end": F.date_add("sale_date", horizon_days),
            }
        )
        return cls(rows.toArrow().to_pandas().sort_values(["sale_date", "horizon"]))

    def known(self, through: date, after: date = date.min) -> "Moments":
        """Return the moments whose target window ends in the interval ``(after, through]``."""
        end_dates = self.rows["outcome_end"]
        return Moments(self.rows[(end_dates > after) & (end_dates <= through)])

    def case_count(self, horizon: str) -> int:
        return int(self._of(horizon)["case_count"].sum())

    def fit(self, release_id: int, released_at: datetime) -> Release:
        """Fit a release by weighted least squares. Horizons without data keep the fallback."""
        factors = self._weekday_factors()
        coefficients = {}
        for horizon in HORIZONS:
            w, x, y, xx, xy, _ = self._sums(horizon, factors)
            determinant = w * xx - x * x
            if determinant > 1e-9 * w * xx:
                slope = (w * xy - x * y) / determinant
                coefficients |= {
                    f"{horizon}_base": (y - slope * x) / w,
                    f"{horizon}_slope": slope,
                }
        return replace(
            FALLBACK_RELEASE,
            release_id=release_id,
            released_at=released_at,
            weekday_factors=factors,
            **coefficients,
        )

    def rmse(self, release: Release, horizon: str) -> float | None:
        """Return the release's weighted RMSE on these days, or None if there is no data."""
        w, x, y, xx, xy, yy = self._sums(horizon, release.weekday_factors)
        base = getattr(release, f"{horizon}_base")
        slope = getattr(release, f"{horizon}_slope")
        fitted_squares = base * base * w + 2 * base * slope * x + slope * slope * xx
        squared_error = yy - 2 * (base * y + slope * xy) + fitted_squares
        return float(np.sqrt(max(squared_error, 0) / w)) if w else None

    def _of(self, horizon: str) -> pd.DataFrame:
        return self.rows[self.rows["horizon"] == horizon]

    def _weekday_factors(self) -> tuple[float, ...]:
        """Estimate weekday adjustment factors from the ratio of next-week to daily revenue."""
        sums = self._of("week").groupby("weekday")[["x", "y"]].sum().reindex(WEEKDAYS)
        ratios = (sums["y"] / sums["x"]).where((sums["x"] > 0) & (sums["y"] > 0))
        return tuple((ratios / ratios.mean()).fillna(1.0))

    def _sums(self, horizon: str, factors: tuple[float, ...]) -> list[float]:
        """Return the sums w, x, y, xx, xy and yy, with x scaled by its weekday factor."""
        rows = self._of(horizon)
        factor = np.array(factors)[rows["weekday"].to_numpy(int)]
        powers = {"w": 0, "x": 1, "y": 0, "xx": 2, "xy": 1, "yy": 0}
        return [
            float((rows[name] * factor**power).sum()) for name, power in powers.items()
        ]


@dataclass(frozen=True)
class RetrainingResult:
    """The result of one retraining run, with mean absolute errors on the holdout set."""

    run_date: date
    training_cases: int
    test_cases: int
    current_release: int | None
    current_month_mae: float
    current_week_mae: float
    candidate_month_mae: float
    candidate_week_mae: float
    promoted_release: int | None


RETRAINING_RESULT_SCHEMA = pa.schema(
    {
        "run_date": pa.date32(),
        "training_cases": pa.int64(),
        "test_cases": pa.int64(),
        "current_release": pa.int64(),
        "current_month_mae": pa.float64(),
        "current_week_mae": pa.float64(),
        "candidate_month_mae": pa.float64(),
        "candidate_week_mae": pa.float64(),
        "promoted_release": pa.int64(),
    }
)


@scratch_scope()
def retrain(
    known_daily: DataFrame, registry: str, run_date: date
) -> RetrainingResult | None:
    """Fit a candidate as of the start of ``run_date`` and append it to ``registry`` if promoted.

    ``known_daily`` holds daily aggregates of the sales received by then. The last ``TEST_DAYS``
    days with complete actuals are held out, and training only uses target windows that end before
    them. Promotion requires a lower error than the active release on both horizons. Returns None
    if there is too little history to train or test on.
    """
    spark = known_daily.sparkSession
    last_test_day = run_date - (HORIZONS["month"] + 1) * DAY
    last_training_day = last_test_day - TEST_DAYS * DAY
    is_held_out = F.col("sale_date") > last_training_day
    examples = materialize(
        build_evaluation_cases(
            known_daily.where(F.col("sale_date") < run_date), last_test_day
        )
    )
    moments = Moments.collect(daily_moments(examples.where(~is_held_out))).known(
        last_training_day
    )
    if not moments.case_count("month"):
        return None

    releases_df = spark.read.schema(SCHEMAS["model_releases"]).parquet(registry)
    as_of = datetime.combine(run_date, time(), UTC)
    current = get_release_as_of(read_releases(releases_df), as_of)
    candidate = moments.fit(
        (releases_df.agg(F.max("release_id")).first()[0] or 0) + 1, as_of
    )
    errors = release_errors(examples.where(is_held_out), [current, candidate]).collect()
    if not errors:
        return None

    mae = {(row.release_id, row.horizon): row.mae for row in errors}
    current_errors = [mae[current.release_id, horizon] for horizon in HORIZONS]
    candidate_errors = [mae[candidate.release_id, horizon] for horizon in HORIZONS]
    error_pairs = zip(candidate_errors, current_errors, strict=True)
    should_promote = all(new < old * (1 - MIN_GAIN) for new, old in error_pairs)
    if should_promote:
        candidate.as_row(spark).write.mode("append").parquet(registry)
    log.info(
        "%s: the candidate was %s",
        run_date,
        "promoted" if should_promote else "no better",
    )
    return RetrainingResult(
        run_date,
        moments.case_count("month"),
        errors[0].case_count,
        current.release_id,
        *current_errors,
        *candidate_errors,
        candidate.release_id if should_promote else None,
    )
