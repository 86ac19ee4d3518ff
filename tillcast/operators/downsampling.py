"""Downsample the dashboard's two series to a fixed-size subset of points that preserves shape.

This is a variant of Largest-Triangle-Three-Buckets (LTTB). Each series is split into equal-count
buckets, which Spark aggregates to their minimum, maximum and mean. Only the final pass is
sequential: it keeps the extreme that forms the larger triangle with its neighbours, which
preserves spikes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import finite_or_null, floor_div
from tillcast.operators.history import FORECAST_KEY
from tillcast.operators.ordering import with_running_counts
from tillcast.operators.sales import HORIZONS


def downsample_chart(
    history: DataFrame,
    size: int = 500,
    arrival: Sequence[str] = ("batch_id", *FORECAST_KEY),
) -> DataFrame:
    """Return ``series``, ``position`` and ``revenue`` for up to ``size`` points per series.

    Positions index all rows in ``arrival`` order. Non-finite revenues are dropped. The first and
    last points of each series are always kept, and ties are broken by the lower position.
    """
    if size < 3:
        raise ValueError(
            "a chart needs its two ends and at least one point between them"
        )
    revenues = (
        finite_or_null(F.col(f"revenue_{name}")).alias(name) for name in HORIZONS
    )
    df = history.select(*arrival, *revenues)
    lengths = df.agg(*map(F.count, HORIZONS)).first()
    counters = {f"{name}_index": F.col(name).isNotNull() for name in HORIZONS}
    indexed = with_running_counts(df, df.columns, {"position": F.lit(True)} | counters)

    series_structs = (
        F.struct(
            F.lit(name).alias("series"),
            _bucket(F.col(f"{name}_index"), length, size).alias("bucket"),
            F.col(name).alias("revenue"),
        )
        for name, length in zip(HORIZONS, lengths, strict=True)
    )
    position = F.col("position")
    point = F.struct("position", "revenue")
    buckets = (
        indexed.select("position", F.inline(F.array(*series_structs)))
        .where(F.col("revenue").isNotNull())
        .groupBy("series", "bucket")
        .agg(
            F.min_by(point, F.struct("revenue", position)).alias("low"),
            F.max_by(point, F.struct("revenue", -position)).alias("high"),
            F.avg("position").alias("mean_position"),
            F.avg("revenue").alias("mean_revenue"),
        )
    )
    summary = F.struct("bucket", "low", "high", "mean_position", "mean_revenue")
    ordered = buckets.groupBy("series").agg(
        F.sort_array(F.collect_list(summary)).alias("buckets")
    )
    return ordered.select("series", F.inline(_largest_triangles(F.col("buckets"))))


def _bucket(index: Column, length: int, size: int) -> Column:
    """Map a point's ``index`` to its bucket. Each endpoint gets its own bucket."""
    return (
        index if length <= size else floor_div((index - 1) * (size - 2), length - 2) + 1
    )


def _largest_triangles(buckets: Column) -> Column:
    def select_point(acc: Column, bucket: Column) -> Column:
        prev = F.element_at(acc, -1)
        low = bucket["low"]
        high = bucket["high"]
        next_ = F.get(buckets, F.size(acc) + 1)

        def score_point(point: Column) -> Column:
            area = F.abs(
                (prev["position"] - next_["mean_position"])
                * (point["revenue"] - prev["revenue"])
                - (prev["position"] - point["position"])
                * (next_["mean_revenue"] - prev["revenue"])
            )
            return F.struct(area.alias("area"), (-point["position"]).alias("earliness"))

        return F.array_append(
            acc, F.when(score_point(high) > score_point(low), high).otherwise(low)
        )

    return F.aggregate(
        F.slice(buckets, 2, F.size(buckets)), F.array(buckets[0]["low"]), select_point
    )
