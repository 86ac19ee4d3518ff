"""Streaming revenue aggregations over the input topic. Each batch emits the keys it updated."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.batch.daily_totals import daily_table
from tillcast.functions.times import (
    DAY,
    HOUR,
    duration_micros,
    micros_between,
    utc_day,
    utc_month,
)
from tillcast.operators.messages import (
    SALE_FIELDS,
    select_valid_sales,
    decode_sales,
    read_sales,
    select_rejected_messages,
)
from tillcast.operators.sales import Grain, add_days, daily_revenue, sale_totals
from tillcast.operators.sketches import weekly_traffic
from tillcast.sources.batch_log import BatchId, BatchLog
from tillcast.sources.topics import Topic
from tillcast.streaming.memory import deduplicate_stream
from tillcast.streaming.runner import (
    RunConfig,
    follow,
    start_changelog,
    start_job,
    start_job_with_side_output,
)


@dataclass(frozen=True)
class LatenessPolicy:
    """Event-time bounds relative to each message's broker time, independent of batch boundaries.

    A sale's event time may be up to ``limit`` before its broker time and up to ``ahead`` after.
    ``disorder`` is the allowed read lag between partitions. Beyond that, a sale's state may already
    be evicted; Spark then drops the sale and reports it in ``numRowsDroppedByWatermark``.
    """

    limit: timedelta
    ahead: timedelta = DAY
    disorder: timedelta = HOUR

    def mark(self, decoded_df: DataFrame) -> DataFrame:
        """Flag out-of-bounds sales with the rejection ``reason`` ``too_late`` or ``too_early``."""
        delay = micros_between("create_date", "broker_time")
        too_late = F.when(delay > duration_micros(self.limit), "too_late")
        too_early = F.when(-delay > duration_micros(self.ahead), "too_early")
        return decoded_df.withColumn(
            "reason", F.coalesce("reason", too_late, too_early)
        )

    def totals(self, sales: DataFrame, grain: Grain, *extra_aggs: Column) -> DataFrame:
        """Compute running totals of sales accepted by :meth:`mark`, evicting finalized keys.

        Far-future sales were already rejected, so they can't advance the watermark past valid ones.
        """
        delay = self.limit + self.ahead + self.disorder
        watermarked_df = sales.withWatermark(
            "create_date", f"{duration_micros(delay)} microseconds"
        )
        if grain == Grain.INSTANT:
            return sale_totals(watermarked_df, grain, *extra_aggs)
        # Spark only evicts state for grouping keys tied to the watermark, such as windows.
        daily_totals = watermarked_df.groupBy(
            "id_salon", F.window("create_date", "1 day")
        ).agg(
            F.count("*").alias("sale_count"), F.sum("total").alias("total"), *extra_aggs
        )
        return daily_totals.withColumn("create_date", F.col("window.start")).drop(
            "window"
        )


def validate_sales(
    messages: DataFrame, strict: bool, lateness: LatenessPolicy | None
) -> DataFrame:
    """Decode ``messages``, setting ``reason`` only on those rejected under the given rules."""
    decoded_df = decode_sales(messages)
    if lateness:
        return lateness.mark(decoded_df)
    return (
        decoded_df
        if strict
        else decoded_df.withColumn("reason", F.lit(None).cast("string"))
    )


def start_closed_days(
    spark: SparkSession,
    source: Topic,
    table: str,
    quarantine: str,
    run: RunConfig,
    lateness: LatenessPolicy,
) -> StreamingQuery:
    """Maintain daily totals with bounded state, writing rejected messages to ``quarantine``."""
    decoded_df = lateness.mark(decode_sales(follow(spark, source, run)))
    max_broker_time = F.max("broker_time").alias("broker_time")
    totals = lateness.totals(select_valid_sales(decoded_df), Grain.DAY, max_broker_time)
    write_batch = BatchLog(spark, table).append
    return start_job_with_side_output(
        totals, write_batch, select_rejected_messages(decoded_df), quarantine, run
    )


def read_closed_days(
    spark: SparkSession, table: str, quarantine: str, lateness: LatenessPolicy
) -> DataFrame:
    """Return the latest daily totals; ``is_final`` once broker time reaches a day's late cutoff."""
    changelog = BatchLog(spark, table)
    combined_df = changelog.read().unionByName(
        BatchLog(spark, quarantine).read(), allowMissingColumns=True
    )
    max_broker_time = combined_df.agg(F.max("broker_time")).scalar()
    return changelog.latest(["id_salon", "create_date"]).select(
        "id_salon",
        utc_day("create_date").alias("sale_date"),
        "sale_count",
        "total",
        (
            micros_between("create_date", max_broker_time)
            >= duration_micros(DAY + lateness.limit)
        ).alias("is_final"),
    )


def start_deduplicated_totals(
    spark: SparkSession, source: Topic, table: str, run: RunConfig
) -> StreamingQuery:
    """Maintain a ``daily_table`` of sales deduplicated by salon, timestamp and amount."""

    def merge_totals(new_sales: DataFrame, batch_id: BatchId) -> None:
        totals_table = daily_table(new_sales.sparkSession, table)
        totals_table.merge_batch(daily_revenue(new_sales), add_days, batch_id)

    sales = read_sales(follow(spark, source, run)).select(*SALE_FIELDS)
    return start_job(deduplicate_stream(sales), merge_totals, run)


def start_running_totals(
    spark: SparkSession, source: Topic, table: str, run: RunConfig
) -> StreamingQuery:
    """Write a changelog of the forecast's input totals per salon and timestamp, unfiltered."""
    return start_changelog(
        sale_totals(decode_sales(follow(spark, source, run))), table, run
    )


def start_sliding_weeks(
    spark: SparkSession, source: Topic, table: str, run: RunConfig
) -> StreamingQuery:
    """Write a changelog of each salon's sales metrics over seven-day sliding windows."""
    return start_changelog(
        sliding_week_totals(read_sales(follow(spark, source, run))), table, run
    )


def start_run_rates(
    spark: SparkSession, source: Topic, table: str, run: RunConfig
) -> StreamingQuery:
    """Write a changelog of each salon's monthly revenue, projected from month-to-date sales."""
    return start_changelog(
        month_run_rates(read_sales(follow(spark, source, run))), table, run
    )


def start_hot_salons(
    spark: SparkSession,
    source: Topic,
    table: str,
    run: RunConfig,
    min_share: float = 0.015,
) -> StreamingQuery:
    """Write a changelog of salons with at least ``min_share`` of weekly traffic, in fixed memory."""
    traffic = weekly_traffic(decode_sales(follow(spark, source, run)), min_share)
    return start_changelog(traffic, table, run)


def sliding_week_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales per salon over seven-day sliding windows starting at each UTC midnight."""
    return (
        sales.groupBy("id_salon", F.window("create_date", "7 days", "1 day"))
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("total").alias("revenue"),
            F.max("total").alias("largest_sale"),
        )
        .select(
            "id_salon",
            F.col("window.start").alias("span_start"),
            F.col("window.end").alias("span_end"),
            "sale_count",
            "revenue",
            "largest_sale",
        )
    )


def month_run_rates(sales: DataFrame) -> DataFrame:
    """Project each salon's full-month revenue from its month-to-date daily average."""
    days_in_month = F.dayofmonth(F.last_day("month_start"))
    return (
        sales.groupBy("id_salon", utc_month("create_date").alias("month_start"))
        .agg(
            F.sum("total").alias("month_to_date"),
            F.dayofmonth(utc_day(F.max("create_date"))).alias("days_elapsed"),
        )
        .withColumn(
            "projected_month",
            F.col("month_to_date") / F.col("days_elapsed") * days_in_month,
        )
    )
