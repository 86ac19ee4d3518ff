"""Detect per-salon seasonality, anomalies, level shifts and drift. Inputs must be valid sales."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import (
    MIN_AMOUNT,
    sum_columns,
    floor_div,
    zero_if_null,
    divide_by_amount,
    sum_where,
)
from tillcast.functions.times import WEEKDAYS, utc_day, utc_month
from tillcast.operators.sales import (
    daily_revenue,
    fill_missing_days,
    salon_day_window,
    filter_by_min_trading_days,
)

# Edges of the amount bins in VND; the first and last bins are unbounded.
AMOUNT_BIN_EDGES = tuple(range(500_000, 5_000_001, 500_000))
# Pseudocount added to every bin, so that an empty bin has a non-zero share.
_BIN_PRIOR = 0.5
# Splits whose explained variance ratios match to this many decimal places are tied.
_TIE_DIGITS = 12


def weekday_profile(sales: DataFrame, min_days: int = 28) -> DataFrame:
    """Compute mean revenue per salon and weekday (1 is Monday), and its ratio to the daily mean.

    Days without sales between a salon's first and last sale count as zero.
    """
    day = utc_day("create_date")
    weekday_totals = (
        zero_if_null(sum_where(F.weekday(day) == n, "total")) for n in WEEKDAYS
    )
    per_salon = sales.groupBy("id_salon").agg(
        F.weekday(F.min(day)).alias("first_weekday"),
        (F.datediff(F.max(day), F.min(day)) + 1).alias("days"),
        F.sum("total").alias("revenue"),
        F.array(*weekday_totals).alias("sums"),
    )
    weekday_offset = F.pmod(F.col("n") - F.col("first_weekday"), 7)
    day_count = floor_div(F.col("days") - weekday_offset + 6, 7)
    mean_revenue = F.try_divide("sum", day_count)
    return (
        per_salon.where(F.col("days") >= min_days)
        .select("*", F.posexplode("sums").alias("n", "sum"))
        .select(
            "id_salon",
            (F.col("n") + 1).alias("weekday"),
            day_count.alias("day_count"),
            mean_revenue.alias("mean_revenue"),
            divide_by_amount(mean_revenue, F.col("revenue") / F.col("days")).alias(
                "weekday_index"
            ),
        )
    )


def daily_anomalies(
    sales: DataFrame, threshold: float = 5, min_days: int = 28
) -> DataFrame:
    """Find trading days over ``threshold`` median absolute deviations from the salon's median."""
    salon_window = Window.partitionBy("id_salon")
    deviation = F.col("revenue") - F.col("median_revenue")
    mad = F.col("spread")
    return (
        filter_by_min_trading_days(daily_revenue(sales), min_days)
        .withColumn("median_revenue", F.median("revenue").over(salon_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(salon_window))
        .where((mad >= MIN_AMOUNT) & (F.abs(deviation) > threshold * mad))
        .drop("sale_count")
        .withColumn("score", deviation / mad)
    )


def level_shifts(
    sales: DataFrame, min_days: int = 56, min_segment_days: int = 14
) -> DataFrame:
    """Find the best change point in each salon's mean daily revenue, taking the earliest if tied.

    Minimizing squared error is equivalent to maximizing explained variance, which can be derived
    from running sums, so all candidate splits are evaluated in one pass.
    """
    series = fill_missing_days(
        filter_by_min_trading_days(daily_revenue(sales), min_days)
    )
    full_window = salon_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = salon_day_window().rowsBetween(Window.unboundedPreceding, -1)
    splits = series.select(
        "id_salon",
        F.col("sale_date").alias("shift_date"),
        F.count("*").over(preceding_window).alias("days_before"),
        (F.count("*").over(full_window) - F.count("*").over(preceding_window)).alias(
            "days_after"
        ),
        F.sum("revenue").over(preceding_window).alias("sum_before"),
        F.sum("revenue").over(full_window).alias("sum"),
        F.var_pop("revenue").over(full_window).alias("variance"),
    ).where(F.least("days_before", "days_after") >= min_segment_days)

    days_before = F.col("days_before")
    days_after = F.col("days_after")
    mean_before = F.col("sum_before") / days_before
    mean_after = (F.col("sum") - F.col("sum_before")) / days_after
    scaled_shift = (mean_after - mean_before) / (days_before + days_after)
    explained_ratio = F.try_divide(
        days_before * days_after * scaled_shift**2, "variance"
    )
    best_split = F.min(
        F.struct(
            (-F.round(explained_ratio, _TIE_DIGITS)).alias("rank"),
            "shift_date",
            mean_before.alias("mean_before"),
            mean_after.alias("mean_after"),
            explained_ratio.alias("explained"),
        )
    ).alias("best")
    return (
        splits.groupBy("id_salon")
        .agg(best_split)
        .select("id_salon", "best.*")
        .drop("rank")
    )


def amount_drift(sales: DataFrame, min_sales: int = 30) -> DataFrame:
    """Compute each salon's monthly population stability index of amounts against prior months."""
    total = F.col("total")
    bin_bounds = pairwise([float("-inf"), *AMOUNT_BIN_EDGES, float("inf")])
    bins = {
        f"band_{n}": (total >= low) & (total < high)
        for n, (low, high) in enumerate(bin_bounds)
    }
    monthly = sales.groupBy(
        "id_salon", utc_month("create_date").alias("month_start")
    ).agg(
        F.count("*").alias("sale_count"),
        *(
            F.count_if(is_in_bin).alias(bin_name)
            for bin_name, is_in_bin in bins.items()
        ),
    )
    preceding_window = (
        Window.partitionBy("id_salon")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_baseline = monthly.select(
        "*",
        F.sum("sale_count").over(preceding_window).alias("earlier_count"),
        *(
            F.sum(bin_name).over(preceding_window).alias(f"earlier_{bin_name}")
            for bin_name in bins
        ),
    ).where((F.col("sale_count") >= min_sales) & (F.col("earlier_count") >= min_sales))

    def smoothed_share(count_col: str, total_col: str) -> Column:
        return (F.col(count_col) + _BIN_PRIOR) / (
            F.col(total_col) + _BIN_PRIOR * len(bins)
        )

    shares = (
        (
            smoothed_share(b, "sale_count"),
            smoothed_share(f"earlier_{b}", "earlier_count"),
        )
        for b in bins
    )
    psi = sum_columns(
        (actual - expected) * F.ln(actual / expected) for actual, expected in shares
    )
    return with_baseline.select(
        "id_salon", "month_start", "sale_count", "earlier_count", psi.alias("drift")
    )
