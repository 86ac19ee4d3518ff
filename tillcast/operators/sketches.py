"""Approximate aggregates from fixed-size sketches that can be merged across tasks and batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.times import utc_day, utc_month

# 2^14 registers give distinct counts with a standard error of 0.8%, in at most 16 kB.
HLL_BITS = 14
# Counters per weekly sketch. The estimation error is about 3.5 / 4096 of the week's message count.
MAX_TRACKED_SALONS = 2000


def amount_quantiles(sales: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate p50, p90 and p99 sale amounts per month and salon.

    Rows with a null salon id cover the whole chain. Each quantile is an observed amount within
    ``rank_error`` of the target rank.
    """
    amounts = sales.select(
        utc_month("create_date").alias("month_start"), "id_salon", "total"
    )
    agg_exprs = (
        F.count("*").alias("sale_count"),
        F.percentile_approx("total", [0.5, 0.9, 0.99], round(1 / rank_error)).alias(
            "quantiles"
        ),
    )
    per_salon = amounts.groupBy("month_start", "id_salon").agg(*agg_exprs)
    chain_wide = amounts.groupBy("month_start").agg(*agg_exprs)
    quantiles = F.col("quantiles")
    return (
        per_salon.unionByName(chain_wide, allowMissingColumns=True)
        .withColumns({"p50": quantiles[0], "p90": quantiles[1], "p99": quantiles[2]})
        .drop("quantiles")
    )


def daily_activity(sales: DataFrame) -> DataFrame:
    """Aggregate sales per day into a count and HLL sketches of the salons and forecast keys."""
    # Hash the ids first because the sketch ignores empty strings.
    return sales.groupBy(utc_day("create_date").alias("sale_date")).agg(
        F.count("*").alias("sale_count"),
        F.hll_sketch_agg(F.xxhash64("id_salon"), HLL_BITS).alias("salons"),
        F.hll_sketch_agg(F.xxhash64("id_salon", "create_date"), HLL_BITS).alias("keys"),
    )


def activity_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge :func:`daily_activity` rows into estimates per day, week and month."""
    period_starts = {
        "day": F.col("sale_date"),
        "week": F.trunc("sale_date", "week"),
        "month": F.trunc("sale_date", "month"),
    }
    periods = (
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    )
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("period", "period_start")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.hll_sketch_estimate(F.hll_union_agg("salons")).alias("salon_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("key_estimate"),
        )
    )


def weekly_traffic(messages: DataFrame, min_share: float) -> DataFrame:
    """Count messages per arrival week and find the salons that sent at least ``min_share``.

    In streaming, state is one frequent-items sketch per week, regardless of the number of salons.
    """
    k = int(1 / min_share) + 1
    top_salons = F.call_function(
        "approx_top_k", F.col("id_salon"), F.lit(k), F.lit(max(MAX_TRACKED_SALONS, k))
    )
    return (
        messages.where(F.col("id_salon").isNotNull())
        .groupBy(F.trunc(utc_day("broker_time"), "week").alias("week_start"))
        .agg(F.count("*").alias("week_messages"), top_salons.alias("busiest"))
        .withColumn(
            "busiest",
            F.filter(
                "busiest",
                lambda salon: salon["count"] >= min_share * F.col("week_messages"),
            ),
        )
    )


def hot_salons(traffic: DataFrame) -> DataFrame:
    """Explode :func:`weekly_traffic` into one row per week and high-traffic salon."""
    return traffic.select("week_start", "week_messages", F.inline("busiest")).select(
        "week_start",
        F.col("item").alias("id_salon"),
        "week_messages",
        F.col("count").alias("message_estimate"),
    )
