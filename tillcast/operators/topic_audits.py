"""Data quality checks on topics: offsets, duplicates, payload schemas and latency."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import wire
from tillcast.functions.numbers import floor_div, zero_if_null, sum_where
from tillcast.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    bucket_number,
    day_label,
    duration_micros,
    micros_between,
    utc_day,
)
from tillcast.operators.messages import decode_sales
from tillcast.operators.ordering import (
    MIN,
    exact_percentiles,
    with_previous,
    with_running_aggregate,
)
from tillcast.sources.scratch import materialize
from tillcast.sources.topics import ARRIVAL_ORDER, POSITION_COLUMNS

# Join key between a sale and its forecasts.
FORECAST_JOIN_KEY = ("id_salon", "date_predict")


def audit_offsets(messages: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Count offset gaps, duplicate deliveries and out-of-order broker times per partition.

    A partition can be too large for one task, so records are first compared within blocks of
    ``block_size`` offsets. Each block's first record is then compared with the previous block's last.
    """
    records = messages.groupBy(*POSITION_COLUMNS).agg(
        F.count("*").alias("rows"), F.min("broker_time").alias("time")
    )
    single_offset_ranges = records.select(
        "msg_partition",
        floor_div(F.col("msg_offset"), block_size).alias("block"),
        *(F.col("msg_offset").alias(name) for name in ("first_offset", "last_offset")),
        *(F.col("time").alias(name) for name in ("first_time", "last_time")),
        F.lit(1).alias("record_count"),
        (F.col("rows") - 1).alias("repeat_count"),
        *(F.lit(0).alias(name) for name in ("gap_count", "reversal_count")),
    )
    block_ranges = _merge_offset_ranges(single_offset_ranges, "msg_partition", "block")
    expected_count = F.col("last_offset") - F.col("first_offset") + 1
    return _merge_offset_ranges(block_ranges, "msg_partition").select(
        "msg_partition",
        "first_offset",
        "last_offset",
        "record_count",
        "repeat_count",
        "gap_count",
        (expected_count - F.col("record_count")).alias("missing_count"),
        "reversal_count",
    )


def resent_messages(
    messages: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return valid sales whose payload exactly duplicates one received up to ``max_gap`` earlier.

    Identical payloads decode identically, so only the few duplicates need to be decoded.
    """
    # Payloads share a common prefix, so sorting by hash first avoids most payload comparisons.
    hashed = messages.where(F.col("payload").isNotNull()).select(
        F.xxhash64("payload").alias("hash"), "payload", *ARRIVAL_ORDER
    )
    gap_micros = micros_between("previous.broker_time", "broker_time")
    duplicates = with_previous(
        hashed, keys=["hash", "payload"], order=ARRIVAL_ORDER
    ).where(gap_micros <= duration_micros(max_gap))
    return (
        decode_sales(duplicates)
        .where(F.col("reason").isNull())
        .select(
            *POSITION_COLUMNS,
            "id_salon",
            "total",
            F.col("previous.msg_partition").alias("previous_partition"),
            F.col("previous.msg_offset").alias("previous_offset"),
            (gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count sale messages per top-level key and JSON type, with first and last seen times."""
    return (
        messages.select(
            "broker_time", F.inline(wire.json_field_types(F.col("payload")))
        )
        .groupBy("field_name", "value_kind")
        .agg(
            F.col("field_name").isin(*wire.SALE_KEYS).alias("declared"),
            F.count("*").alias("message_count"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )


def forecast_latency(
    sales: DataFrame, forecasts: DataFrame, timeout: timedelta = HOUR
) -> DataFrame:
    """Count the sales forecast within ``timeout`` and summarize their latency, per arrival date.

    Avoids a join by unioning sales and forecasts into one timeline per salon and sale date. A
    running minimum in reverse time order then gives the time of each sale's next forecast.
    """
    sale_events = sales.select(
        "id_salon",
        day_label("create_date").alias("date_predict"),
        "broker_time",
        F.lit(True).alias("is_sale"),
    )
    forecast_events = forecasts.dropna(subset=list(FORECAST_JOIN_KEY)).select(
        *FORECAST_JOIN_KEY, "broker_time", F.lit(False).alias("is_sale")
    )
    timeline = with_running_aggregate(
        materialize(sale_events.unionByName(forecast_events)),
        "answered_at",
        MIN,
        F.when(~F.col("is_sale"), F.col("broker_time")),
        keys=FORECAST_JOIN_KEY,
        order=[F.desc("broker_time"), "is_sale"],
    )
    latency = micros_between("broker_time", "answered_at")
    latency_counts = materialize(
        timeline.where("is_sale")
        .groupBy(
            utc_day("broker_time").alias("arrival_date"),
            F.when(
                latency <= duration_micros(timeout), latency / MICROS_PER_SECOND
            ).alias("seconds"),
        )
        .count()
    )
    is_matched = F.col("seconds").isNotNull()
    percentiles = exact_percentiles(
        latency_counts.where(is_matched), "seconds", [50, 95], ["arrival_date"]
    )
    return (
        latency_counts.groupBy("arrival_date")
        .agg(
            F.sum("count").alias("sale_count"),
            zero_if_null(sum_where(is_matched, "count")).alias("answered_count"),
            F.max("seconds").alias("max_seconds"),
        )
        .join(percentiles, "arrival_date", "left")
        .select(
            "arrival_date",
            "sale_count",
            "answered_count",
            F.col("p50").alias("p50_seconds"),
            F.col("p95").alias("p95_seconds"),
            "max_seconds",
        )
    )


def find_unmatched_sales(
    sales: DataFrame, forecasts: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return sales not followed within ``timeout`` by a forecast matching on ``FORECAST_JOIN_KEY``.

    Time is split into buckets of length ``timeout``. If a sale has any match, the last forecast in
    its bucket or the first in the next is a match, so each sale joins to at most one aggregated row.
    """
    broker_time = F.col("broker_time")
    bucket = bucket_number(broker_time, timeout)
    same_bucket = F.col("slot") == bucket
    forecast_bounds = (
        forecasts.withColumn("slot", F.explode(F.array(bucket, bucket - 1)))
        .groupBy(
            "slot", F.col("id_salon").alias("salon"), F.col("date_predict").alias("day")
        )
        .agg(
            F.max(F.when(same_bucket, broker_time)).alias("last_in_slot"),
            F.min(F.when(~same_bucket, broker_time)).alias("first_in_next"),
        )
    )
    same_key = (F.col("id_salon") == F.col("salon")) & (
        F.col("date_predict") == F.col("day")
    )
    match_in_current = F.col("last_in_slot") >= broker_time
    match_in_next = micros_between(broker_time, "first_in_next") <= duration_micros(
        timeout
    )
    return sales.join(
        forecast_bounds,
        same_bucket & same_key & (match_in_current | match_in_next),
        "left_anti",
    )


def _merge_offset_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge the statistics of adjacent offset ranges into one row per key."""
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    has_gap = F.col("first_offset") > F.lag("last_offset").over(offset_window) + 1
    is_out_of_order = F.col("first_time") < F.lag("last_time").over(offset_window)

    def sum_with_boundaries(count_col: str, boundary_flag_col: str) -> Column:
        return (F.sum(count_col) + F.count_if(boundary_flag_col)).alias(count_col)

    return (
        ranges.withColumns({"after_gap": has_gap, "reversed_clock": is_out_of_order})
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.min_by("first_time", "first_offset").alias("first_time"),
            F.max_by("last_time", "last_offset").alias("last_time"),
            F.sum("record_count").alias("record_count"),
            F.sum("repeat_count").alias("repeat_count"),
            sum_with_boundaries("gap_count", "after_gap"),
            sum_with_boundaries("reversal_count", "reversed_clock"),
        )
    )
