"""Revenue reports by period, region and rank. Inputs must be valid sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import zero_if_null, divide_by_amount, sum_where
from tillcast.functions.times import utc_month
from tillcast.operators.sales import daily_revenue, fill_missing_days, trailing_revenue
from tillcast.sources.scratch import materialize


def revenue_by_period(sales: DataFrame) -> DataFrame:
    """Compute each salon's revenue and growth per week (starting Monday) and month.

    ``previous_revenue`` is null if the immediately preceding calendar period had no sales.
    """
    periods = F.array(
        *(
            F.struct(
                F.lit(name).alias("period"),
                F.trunc("sale_date", name).alias("period_start"),
            )
            for name in ("week", "month")
        )
    )
    totals = (
        daily_revenue(sales, sum_where(F.col("total") < 0, "total").alias("refunds"))
        .repartition("id_salon")
        .select("*", F.inline(periods))
        .groupBy("id_salon", "period", "period_start")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.count("*").alias("trading_days"),
            F.sum("revenue").alias("revenue"),
            zero_if_null(F.sum("refunds")).alias("refunds"),
        )
    )
    period_window = Window.partitionBy("id_salon", "period").orderBy("period_start")
    previous_start = F.when(
        F.col("period") == "week", F.date_sub("period_start", 7)
    ).otherwise(F.add_months("period_start", -1))
    is_consecutive = F.lag("period_start").over(period_window) == previous_start
    return totals.withColumn(
        "previous_revenue", F.when(is_consecutive, F.lag("revenue").over(period_window))
    ).withColumn(
        "growth_factor", divide_by_amount(F.col("revenue"), F.col("previous_revenue"))
    )


def rolling_revenue(sales: DataFrame) -> DataFrame:
    """Return a gap-filled daily series per salon with rolling 7-day and 30-day revenue."""
    return fill_missing_days(daily_revenue(sales)).withColumns(
        {"revenue_7d": trailing_revenue(7), "revenue_30d": trailing_revenue(30)}
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate ``sale_count`` and ``revenue`` per ``month_start`` and salon."""
    return sales.groupBy(utc_month("create_date").alias("month_start"), "id_salon").agg(
        F.count("*").alias("sale_count"), F.sum("total").alias("revenue")
    )


def region_rollup(sales: DataFrame, salons: DataFrame) -> DataFrame:
    """Roll up monthly revenue to the ``salon``, ``region`` and ``chain`` levels.

    Unlisted salons and those without a region fall under the null region, so the levels add up.
    """
    group_cols = ["month_start", "region", "id_salon"]
    level = (
        F.when(F.grouping("id_salon") == 0, "salon")
        .when(F.grouping("region") == 0, "region")
        .otherwise("chain")
    )
    return (
        monthly_revenue(sales)
        .join(salons.select("id_salon", "region"), "id_salon", "left")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            F.count("*").alias("salon_count"),
            F.sum("sale_count").alias("sale_count"),
            F.sum("revenue").alias("revenue"),
        )
        .select(
            "month_start",
            "level",
            *group_cols[1:],
            "salon_count",
            "sale_count",
            "revenue"
        )
    )


def top_salons(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top salons with their revenue share and overall rank the month before.

    Salons rank by revenue rounded to two decimals, then by id. No month is fully sorted: Spark
    keeps only the top rows of each task, and the previous rank is derived by counting
    higher-ranked salons. The broadcast sides hold at most ``top_n`` rows per calendar month.
    """
    monthly = materialize(
        monthly_revenue(sales).withColumn("loss", -F.round("revenue", 2))
    )
    rank_window = Window.partitionBy("month_start").orderBy("loss", "id_salon")
    top_ranked = materialize(
        monthly.withColumn("place", F.row_number().over(rank_window)).where(
            F.col("place") <= top_n
        )
    )
    previous_month = monthly.select(
        F.add_months("month_start", 1).alias("month_start"),
        "id_salon",
        F.struct("loss", "id_salon").alias("standing"),
    )
    top_ranked_previous = previous_month.join(
        F.broadcast(top_ranked.select("month_start", "id_salon")),
        ["month_start", "id_salon"],
    )
    previous_ranks = (
        previous_month.select("month_start", F.col("standing").alias("rival"))
        .join(F.broadcast(top_ranked_previous), "month_start")
        .where(F.col("rival") <= F.col("standing"))
        .groupBy("month_start", "id_salon")
        .agg(F.count("*").alias("previous_place"))
    )
    chain_totals = monthly.groupBy("month_start").agg(
        F.sum("revenue").alias("chain_revenue")
    )
    return (
        top_ranked.join(F.broadcast(chain_totals), "month_start")
        .join(F.broadcast(previous_ranks), ["month_start", "id_salon"], "left")
        .select(
            "month_start",
            F.col("place").cast("long"),
            "id_salon",
            "revenue",
            divide_by_amount(F.col("revenue"), F.col("chain_revenue")).alias(
                "revenue_share"
            ),
            "previous_place",
        )
    )
