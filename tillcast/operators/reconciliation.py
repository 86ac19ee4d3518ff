"""Reconcile sales against their forecasts and the salon reference table."""

import string
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import MIN_AMOUNT, all_of, zero_if_null, sum_where
from tillcast.functions.times import day_label, timestamp_literal, utc_day
from tillcast.models.basic import PLACEHOLDER_FACTORS
from tillcast.operators.history import (
    FORECAST_KEY,
    REVENUE_COLUMNS,
    keyed_forecasts,
    valid_forecasts,
)
from tillcast.operators.ordering import SUM, with_running_aggregate
from tillcast.operators.sales import Grain


def forecast_gaps(
    receipts: DataFrame, history: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Find keys whose forecast is ``missing``, ``stale`` (older than a receipt) or an ``orphan``.

    Only valid receipts that arrived in ``[start, end)`` are expected to have a forecast.
    """
    received_at = F.col("received_at")
    receipt_stats = (
        receipts.where(
            (received_at >= timestamp_literal(start))
            & (received_at < timestamp_literal(end))
        )
        .groupBy(*FORECAST_KEY)
        .agg(
            F.count("*").alias("receipt_count"),
            F.max(received_at).alias("last_received"),
        )
    )
    forecast_stats = (
        keyed_forecasts(history)
        .groupBy(*FORECAST_KEY)
        .agg(F.max("written_at").alias("last_written"))
    )
    finding = (
        F.when(F.col("last_written").isNull(), "missing")
        .when(F.col("last_received").isNull(), "orphan")
        .when(F.col("last_written") < F.col("last_received"), "stale")
    )
    return (
        receipt_stats.join(forecast_stats, list(FORECAST_KEY), "full")
        .select(
            *FORECAST_KEY,
            finding.alias("finding"),
            zero_if_null("receipt_count").alias("receipt_count"),
            "last_received",
            "last_written",
        )
        .where(F.col("finding").isNotNull())
    )


def daily_forecast_gaps(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Find daily totals whose forecast is ``missing`` or ``stale`` (older than the last sale).

    Both topics are unioned and aggregated together, so partial aggregation reduces a
    high-volume salon's rows before the shuffle.
    """
    sale_events = sales.select(
        "id_salon",
        day_label("create_date").alias("date_predict"),
        Grain.DAY.key_time().alias("create_date"),
        "total",
        F.col("broker_time").alias("last_sale"),
    )
    forecast_events = forecasts.select(
        "id_salon", "date_predict", F.col("broker_time").alias("last_answer")
    )
    by_salon_day = sale_events.unionByName(
        forecast_events, allowMissingColumns=True
    ).groupBy("id_salon", "date_predict")
    max_timestamps = (
        F.max(name).alias(name) for name in ("create_date", "last_sale", "last_answer")
    )
    reason = F.when(F.col("last_answer").isNull(), "missing").when(
        F.col("last_answer") < F.col("last_sale"), "stale"
    )
    return (
        by_salon_day.agg(F.sum("total").alias("total"), *max_timestamps)
        .select("id_salon", "create_date", "total", "last_sale", reason.alias("reason"))
        .where(F.col("last_sale").isNotNull() & F.col("reason").isNotNull())
    )


def placeholder_audit(receipts: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the share of forecasts within both placeholder model ranges, per write date.

    Each forecast is compared with its key's total as of its write time. That total is a running
    sum over the union of receipts and forecasts, which avoids a row-level join between them.
    """
    forecasts = valid_forecasts(history).select(
        *FORECAST_KEY, F.col("written_at").alias("time"), *REVENUE_COLUMNS
    )
    # The history usually covers a small part of the archive, so prune the scan to its time range.
    create_micros = F.unix_micros("create_date")
    bounds = forecasts.agg(F.min(create_micros), F.max(create_micros)).first()
    min_time, max_time = (F.timestamp_micros(F.lit(bound or 0)) for bound in bounds)
    sales = receipts.where(F.col("create_date").between(min_time, max_time)).select(
        *FORECAST_KEY, F.col("received_at").alias("time"), "total"
    )
    timeline = with_running_aggregate(
        sales.unionByName(forecasts, allowMissingColumns=True).withColumn(
            "is_forecast", F.col("total").isNull()
        ),
        "known",
        SUM,
        F.col("total"),
        keys=FORECAST_KEY,
        order=["time", "is_forecast"],
    )
    known_total = F.col("known")
    matches_placeholder = all_of(
        F.col(f"revenue_{horizon}").between(low * known_total, high * known_total)
        for horizon, (low, high) in PLACEHOLDER_FACTORS.items()
    )
    return (
        timeline.where(F.col("is_forecast") & (known_total >= MIN_AMOUNT))
        .groupBy(utc_day("time").alias("written_on"))
        .agg(
            F.count("*").alias("checked_count"),
            F.count_if(matches_placeholder).alias("suspect_count"),
        )
        .withColumn("suspect_share", F.col("suspect_count") / F.col("checked_count"))
    )


def reconcile_salon_ids(receipts: DataFrame, salons: DataFrame) -> DataFrame:
    """Flag ids as ``misspelt``, ``unknown``, ``silent`` (no receipts) or trading ``outside_dates``.

    An id is misspelt if it matches a listed salon only after trimming and ASCII lowercasing.
    """
    daily_counts = (
        receipts.where(F.col("id_salon").isNotNull())
        .groupBy("id_salon", utc_day("create_date").alias("day"))
        .count()
    )
    is_outside_dates = (F.col("day") < F.col("opened_on")) | (
        F.col("day") > F.col("closed_on")
    )
    per_id = (
        daily_counts.join(salons.withColumn("listed", F.lit(True)), "id_salon", "full")
        .groupBy("id_salon")
        .agg(
            (F.count("listed") > 0).alias("listed"),
            F.sum("count").alias("receipts"),
            sum_where(is_outside_dates, "count").alias("outside"),
        )
    )
    is_listed = F.col("listed")
    flagged = per_id.where(
        ~is_listed | F.col("receipts").isNull() | F.col("outside").isNotNull()
    )
    normalized_id = F.translate(
        F.trim("id_salon"), string.ascii_uppercase, string.ascii_lowercase
    )
    known_ids = salons.select(F.col("id_salon").alias("suggested_id"))
    finding = (
        F.when(F.col("suggested_id").isNotNull(), "misspelt")
        .when(~is_listed, "unknown")
        .when(F.col("receipts").isNull(), "silent")
        .otherwise("outside_dates")
    )
    return flagged.join(
        known_ids, ~is_listed & (normalized_id == F.col("suggested_id")), "left"
    ).select(
        "id_salon",
        finding.alias("finding"),
        "suggested_id",
        F.when(is_listed, zero_if_null("outside"))
        .otherwise(F.col("receipts"))
        .alias("receipt_count"),
    )
