"""Cluster salons by their weekday revenue pattern, so that similar salons can share a model."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import floor_div, zero_if_null, sum_where
from tillcast.functions.times import WEEKDAYS, utc_day
from tillcast.operators.ordering import with_position
from tillcast.sources.scratch import materialize

log = logging.getLogger(__name__)

_SHARE_COLUMNS = [f"share_{weekday}" for weekday in WEEKDAYS]
# Differences in squared distance below this are floating-point noise.
_EPSILON = 1e-15


def weekday_shares(sales: DataFrame, min_sales: int) -> DataFrame:
    """Compute weekday revenue shares from positive sales, for salons with at least ``min_sales``."""
    weekday = F.weekday(utc_day("create_date"))
    shares = (
        (zero_if_null(sum_where(weekday == n, "total")) / F.sum("total")).alias(name)
        for n, name in enumerate(_SHARE_COLUMNS)
    )
    return (
        sales.where(F.col("total") > 0)
        .groupBy("id_salon")
        .agg(F.count("*").alias("sale_count"), *shares)
        .where(F.col("sale_count") >= min_sales)
        .withColumn(
            "weekend_share", F.col(_SHARE_COLUMNS[5]) + F.col(_SHARE_COLUMNS[6])
        )
    )


def salon_segments(
    sales: DataFrame,
    num_segments: int = 4,
    min_sales: int = 50,
    tolerance: float = 0.02,
    max_iterations: int = 100,
) -> DataFrame:
    """Cluster salons by their weekday shares using k-means.

    Initial segments are equal-sized groups ordered by weekend share, so results are deterministic,
    and each iteration can only improve the fit. Iteration stops once the fraction of salons
    closer to another segment's centroid than to their own is at most ``tolerance``.
    """
    shares = materialize(weekday_shares(sales, min_sales))
    salon_count = shares.count()
    profiles = materialize(with_position(shares, ["weekend_share", "id_salon"]))
    segment = floor_div(F.col("position") * num_segments, max(salon_count, 1))

    centroids = _compute_centroids(profiles, segment, F.lit(False))[0]
    for _ in range(max_iterations):
        distances = _squared_distances(centroids, num_segments)
        min_distance = F.array_min(distances)
        nearest_segment = F.array_position(distances, min_distance) - 1
        is_misassigned = F.get(distances, segment.cast("int")) > min_distance + _EPSILON
        centroids, misassigned_count = _compute_centroids(
            profiles, nearest_segment, is_misassigned
        )
        if misassigned_count <= tolerance * salon_count:
            break
        segment = nearest_segment
    else:
        log.warning("segments were still changing after %d passes", max_iterations)
    return profiles.select(
        "id_salon", "sale_count", "weekend_share", segment.cast("int").alias("segment")
    )


def _compute_centroids(
    profiles: DataFrame, segment: Column, condition: Column
) -> tuple[dict[int, Sequence[float]], int]:
    """Return each segment's centroid and the number of salons that satisfy ``condition``."""
    rows = (
        profiles.groupBy(segment.alias("segment"))
        .agg(
            F.array(*map(F.avg, _SHARE_COLUMNS)).alias("mean"),
            F.count_if(condition).alias("flagged"),
        )
        .collect()
    )
    return {row.segment: row.mean for row in rows}, sum(row.flagged for row in rows)


def _squared_distances(
    centroids: Mapping[int, Sequence[float]], num_segments: int
) -> Column:
    """Return a salon's squared distance to each centroid, using infinity for empty segments."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        diffs = (
            f"({share} - {value!r}D)"
            for share, value in zip(_SHARE_COLUMNS, centroid, strict=True)
        )
        return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    infinity = F.lit(float("inf"))
    return F.array(
        *(
            squared_distance(centroids[n]) if n in centroids else infinity
            for n in range(num_segments)
        )
    )
