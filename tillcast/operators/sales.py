"""Sales filters and aggregations shared by all revenue reports and forecasts.

A *sale* has ``id_salon``, ``create_date`` and ``total``. Ids are matched exactly and rows are not
deduplicated. A *daily* DataFrame has one row per ``id_salon`` and ``sale_date``, with its
``sale_count`` and ``revenue``. Sums are partially aggregated before the shuffle and windows only
run over daily rows, so skew from a high-volume salon is bounded by the number of days.
"""

from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.functions.numbers import is_plausible_amount, zero_if_null
from tillcast.functions.times import DAY, bucket_start, local_day, utc_day, within_days

# Forecast horizons and their lengths in days.
HORIZONS = {"month": 30, "week": 7}


class Grain(StrEnum):
    """The time granularity at which a salon's sales are aggregated before scoring."""

    INSTANT = "instant"
    DAY = "day"

    def key_time(self) -> Column:
        """Return the grouping key timestamp: ``create_date`` as is, or its day's UTC midnight."""
        return (
            bucket_start("create_date", DAY)
            if self == Grain.DAY
            else F.col("create_date")
        )


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Keep sales that have a salon id, a timestamp and a plausible amount."""
    return sales.where(
        F.col("id_salon").isNotNull()
        & F.col("create_date").isNotNull()
        & is_plausible_amount(F.col("total"))
    )


def filter_by_date_range(
    sales: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Keep sales from UTC date ``first`` to ``last`` inclusive; either bound may be omitted."""
    return sales.where(within_days("create_date", first, last))


def sale_totals(
    sales: DataFrame, grain: Grain = Grain.INSTANT, *extra: Column
) -> DataFrame:
    """Compute ``sale_count``, ``total`` and any ``extra`` aggregates per salon and ``create_date``.

    At day grain ``create_date`` is truncated to UTC midnight. Nothing is filtered: null keys
    form groups and null amounts are skipped. On a stream the sums are running totals.
    """
    return sales.groupBy("id_salon", Grain(grain).key_time().alias("create_date")).agg(
        F.count("*").alias("sale_count"), F.sum("total").alias("total"), *extra
    )


def daily_revenue(sales: DataFrame, *extra: Column) -> DataFrame:
    """Aggregate ``sales`` into a daily DataFrame by UTC day, with any ``extra`` aggregates."""
    return sales.groupBy("id_salon", utc_day("create_date").alias("sale_date")).agg(
        F.count("*").alias("sale_count"), F.sum("total").alias("revenue"), *extra
    )


def add_days(daily: DataFrame) -> DataFrame:
    """Merge daily rows with the same salon and date by summing all other columns."""
    key_cols = ("id_salon", "sale_date")
    sums = (F.sum(name).alias(name) for name in daily.columns if name not in key_cols)
    return daily.groupBy(*key_cols).agg(*sums)


def aggregate_by_local_day(sales: DataFrame, time_zone: str) -> DataFrame:
    """Compute the count, total, and first and last sale time per salon and day in ``time_zone``."""
    return sales.groupBy(
        "id_salon", local_day("create_date", time_zone).alias("sale_date")
    ).agg(
        F.count("*").alias("sale_count"),
        F.sum("total").alias("total"),
        F.min("create_date").alias("first_sale"),
        F.max("create_date").alias("last_sale"),
    )


def salon_day_window() -> WindowSpec:
    """Return a window partitioned by salon and ordered by ``sale_date``."""
    return Window.partitionBy("id_salon").orderBy(F.unix_date("sale_date"))


def sum_over_days(first: int, last: int, value_col: str = "revenue") -> Column:
    """Sum a salon's daily ``value_col`` from ``first`` to ``last`` days after the row's date."""
    return zero_if_null(
        F.sum(value_col).over(salon_day_window().rangeBetween(first, last))
    )


def trailing_revenue(days: int) -> Column:
    """Sum a salon's daily revenue over the ``days`` days up to and including the row's date."""
    return sum_over_days(1 - days, 0)


def with_actuals(daily: DataFrame) -> DataFrame:
    """Add ``actual_month`` and ``actual_week``: the revenue of the following 30 and 7 days."""
    return daily.withColumns(
        {
            f"actual_{horizon}": sum_over_days(1, days)
            for horizon, days in HORIZONS.items()
        }
    )


def fill_missing_days(daily: DataFrame, through: date | None = None) -> DataFrame:
    """Add zero-filled rows for the days without sales after each salon's first day.

    A salon's series ends with its last sale, or on the date ``through`` if given.
    """
    sale_date = F.col("sale_date")
    series_end = F.lit(through) if through else sale_date
    fill_end = F.coalesce(
        F.date_sub(F.lead(sale_date).over(salon_day_window()), 1), series_end
    )
    is_trading_day = F.col("day") == sale_date
    return (
        daily.withColumn("until", fill_end)
        .withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.datediff("until", sale_date)))
        )
        .withColumn("day", F.date_add(sale_date, F.col("day")))
        .select(
            "id_salon",
            F.col("day").alias("sale_date"),
            F.when(is_trading_day, F.col("sale_count"))
            .otherwise(0)
            .alias("sale_count"),
            F.when(is_trading_day, F.col("revenue")).otherwise(0.0).alias("revenue"),
        )
    )


def filter_by_min_trading_days(daily: DataFrame, min_days: int) -> DataFrame:
    """Keep the daily rows of salons that have sales on at least ``min_days`` days."""
    with_day_count = daily.withColumn(
        "_days", F.count("*").over(Window.partitionBy("id_salon"))
    )
    return with_day_count.where(F.col("_days") >= min_days).drop("_days")
