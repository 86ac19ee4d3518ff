"""Estimate chain-wide daily demand factors, adjusted for salon openings and closures."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import array_literal
from tillcast.functions.times import utc_day
from tillcast.sources.scratch import materialize, scratch_scope


@scratch_scope()
def day_factors(sales: DataFrame, passes: int = 20) -> DataFrame:
    """Fit ``daily sale count = day factor * sum of active salons' levels``.

    A salon is active from its first sale to its last. Levels and factors are updated alternately
    for ``passes`` iterations, and the factors are normalized to a mean of 1.

    Salons with the same first and last day can be grouped, so sales are pre-aggregated to one row
    per active span and one per day. Each iteration is then a Spark job over the spans that
    collects only one value per day to the driver.
    """
    days = sales.select("id_salon", F.unix_date(utc_day("create_date")).alias("day"))
    per_day = days.groupBy("day").count().toArrow().to_pandas()
    first_day = int(per_day["day"].min()) if len(per_day) else 0
    sale_counts = np.bincount(
        per_day["day"].to_numpy(int) - first_day, per_day["count"].to_numpy()
    )
    spans = materialize(
        days.groupBy("id_salon")
        .agg(
            (F.min("day") - first_day).alias("start"),
            (F.max("day") - first_day + 1).alias("end"),
            F.count("*").alias("sales"),
        )
        .groupBy("start", "end")
        .agg(F.count("*").alias("salons"), F.sum("sales").alias("sales"))
    )

    active_salons = (
        _sum_by_day(spans, F.col("salons"), len(sale_counts)).round().astype("int64")
    )
    active = active_salons > 0
    factors = active.astype(float)
    for _ in range(passes):
        levels = _sum_by_day(spans, _span_levels(factors), len(sale_counts))
        factors = np.divide(
            sale_counts, levels, out=np.zeros_like(factors), where=sale_counts > 0
        )

    columns = {
        "sale_date": pa.array(
            (np.flatnonzero(active) + first_day).astype("int32"), pa.date32()
        ),
        "active_salons": active_salons[active],
        "sale_count": sale_counts[active].astype("int64"),
        "day_factor": factors[active] * active.sum() / factors.sum(),
    }
    return sales.sparkSession.createDataFrame(pa.table(columns))


def _span_levels(factors: np.ndarray) -> Column:
    """Return each span's level: its sale count divided by the sum of its day factors."""
    prefix_sums = array_literal(np.concatenate([[0.0], np.cumsum(factors)]))
    return F.col("sales") / (prefix_sums[F.col("end")] - prefix_sums[F.col("start")])


def _sum_by_day(spans: DataFrame, value: Column, day_count: int) -> np.ndarray:
    """For each day, sum ``value`` over the spans that cover it."""
    deltas = F.explode(F.create_map(F.col("start"), value, F.col("end"), -value))
    days, sums = spans.select(deltas).groupBy("key").sum("value").toArrow().columns
    return np.cumsum(np.bincount(days.to_numpy(), sums.to_numpy()))[:day_count]
