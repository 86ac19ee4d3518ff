"""Released model versions, each forecasting ``base + slope * total * weekday_factor``."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numbers import is_finite
from tillcast.functions.times import from_epoch_micros, timestamp_literal, utc_day
from tillcast.models.basic import MID_RANGE_MODEL, ForecastModel
from tillcast.operators.sales import HORIZONS

log = logging.getLogger(__name__)

COEFFICIENTS = ("month_base", "month_slope", "week_base", "week_slope")
# Releases used for scoring are inlined in the query plan, so their number must be limited.
MAX_RELEASES = 2_000


@dataclass(frozen=True)
class Release(ForecastModel):
    """One model version. ``weekday_factors`` start with Monday."""

    release_id: int | None
    released_at: datetime
    month_base: float
    month_slope: float
    week_base: float
    week_slope: float
    weekday_factors: tuple[float, ...]

    def score(self, totals: DataFrame) -> DataFrame:
        return apply_release(totals, self.as_struct())

    def as_struct(self) -> Column:
        """Return the release as a struct literal matching the release table schema."""
        return F.struct(
            F.lit(self.release_id).cast("long").alias("release_id"),
            timestamp_literal(self.released_at).alias("released_at"),
            *(F.lit(float(getattr(self, name))).alias(name) for name in COEFFICIENTS),
            F.lit([float(factor) for factor in self.weekday_factors]).alias(
                "weekday_factors"
            ),
        )

    def as_row(self, spark: SparkSession) -> DataFrame:
        """Return the release as a single-row DataFrame matching the release table schema."""
        return spark.range(1, numPartitions=1).select(
            F.inline(F.array(self.as_struct()))
        )


# The default model, active before the first release.
FALLBACK_RELEASE = Release(
    release_id=None,
    released_at=from_epoch_micros(0),
    month_base=0.0,
    month_slope=MID_RANGE_MODEL.month,
    week_base=0.0,
    week_slope=MID_RANGE_MODEL.week,
    weekday_factors=(1.0,) * 7,
)


@dataclass(frozen=True)
class ReleaseSchedule(ForecastModel):
    """Scores each row with the release active as of the timestamp in its ``clock`` column."""

    releases: Sequence[Release]
    clock: str

    def score(self, totals: DataFrame) -> DataFrame:
        candidates = (
            F.when(
                F.col(self.clock) >= timestamp_literal(release.released_at),
                release.as_struct(),
            )
            for release in sorted(self.releases, key=_release_sort_key, reverse=True)
        )
        with_release = totals.withColumn(
            "release", F.coalesce(*candidates, FALLBACK_RELEASE.as_struct())
        )
        return apply_release(with_release, F.col("release")).drop("release")


def apply_release(totals: DataFrame, release: Column) -> DataFrame:
    """Add ``release_id`` and both forecast columns using the ``release`` struct column."""
    factor = F.get(release["weekday_factors"], F.weekday(utc_day("create_date")))
    forecasts = {
        f"revenue_{h}": release[f"{h}_base"]
        + release[f"{h}_slope"] * F.col("total") * factor
        for h in HORIZONS
    }
    return totals.withColumns({"release_id": release["release_id"], **forecasts})


def release_array(releases: Sequence[Release]) -> Column:
    """Return the releases as an array literal that keeps its element type even when empty."""
    padded = F.array(
        *(release.as_struct() for release in (*releases, FALLBACK_RELEASE))
    )
    return F.slice(padded, 1, len(releases))


def read_releases(releases_df: DataFrame) -> list[Release]:
    """Collect the valid releases from a release table, skipping invalid ones with a warning."""
    flagged_df = releases_df.withColumns(
        {"released_at": F.unix_micros("released_at"), "ok": _is_valid_release()}
    )
    rows = flagged_df.head(MAX_RELEASES + 1)
    if len(rows) > MAX_RELEASES:
        raise ValueError(f"can't score with over {MAX_RELEASES} releases at once")
    releases = []
    for row in rows:
        if row.ok:
            coefficients = (row[name] for name in COEFFICIENTS)
            released_at = from_epoch_micros(row.released_at)
            factors = tuple(row.weekday_factors)
            releases.append(
                Release(row.release_id, released_at, *coefficients, factors)
            )
        else:
            log.warning("release %d is damaged and is skipped", row.release_id)
    return releases


def releases_during(
    releases_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Filter a release table of any size to the rows needed to score from ``start`` to ``end``."""
    released_at = F.col("released_at")
    active_since = releases_df.where(
        _is_valid_release() & (released_at <= timestamp_literal(start))
    ).agg(F.max(released_at))
    return releases_df.where(
        released_at.between(
            F.coalesce(active_since.scalar(), released_at), timestamp_literal(end)
        )
    )


def get_latest_release(releases: Sequence[Release]) -> Release:
    """Return the release with the highest ID."""
    if not releases:
        raise LookupError("there is no usable model release")
    return max(releases, key=lambda release: release.release_id)


def get_release_as_of(releases: Sequence[Release], as_of: datetime) -> Release:
    """Return the latest release at or before ``as_of``, breaking ties by highest ID."""
    candidates = (release for release in releases if release.released_at <= as_of)
    return max(candidates, key=_release_sort_key, default=FALLBACK_RELEASE)


def _release_sort_key(release: Release) -> tuple[datetime, int]:
    return release.released_at, release.release_id


def _is_valid_release() -> Column:
    parameters = F.concat(F.array(*COEFFICIENTS), "weekday_factors")
    return (F.size("weekday_factors") == 7) & F.forall(parameters, is_finite)
