"""Republish forecasts that are missing or stale after outages or lost writes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numbers import all_of, finite_or_null
from tillcast.models.basic import ForecastModel
from tillcast.operators.history import REVENUE_COLUMNS
from tillcast.operators.messages import encode_forecasts, read_forecasts, read_sales
from tillcast.operators.reconciliation import daily_forecast_gaps
from tillcast.sources.publishing import publish
from tillcast.sources.scratch import materialize
from tillcast.sources.topics import Topic

log = logging.getLogger(__name__)


def republish_missed(
    spark: SparkSession,
    sales_topic: Topic,
    forecast_topic: Topic,
    destination: Topic,
    model: ForecastModel,
) -> DataFrame:
    """Publish and return a forecast for every salon and day that has none since its last sale.

    ``destination`` is usually ``forecast_topic``. Forecasts in either topic count as delivered, so
    a rerun, even after an interruption, only fills the remaining gaps. Totals that the model can't
    score, or whose messages are rejected, are counted in an error log and remain as gaps.
    """
    delivered_messages = forecast_topic.read(spark, missing_ok=True)
    if destination != forecast_topic:
        delivered_messages = delivered_messages.unionByName(
            destination.read(spark, missing_ok=True)
        )
    delivered_forecasts = read_forecasts(delivered_messages, complete_only=True)
    gaps = daily_forecast_gaps(read_sales(sales_topic.read(spark)), delivered_forecasts)
    # Materialize first, since publishing changes the topic that these rows were derived from.
    scored = materialize(model.forecast(gaps))

    messages = encode_forecasts(scored)
    is_publishable = all_of(
        finite_or_null(F.col(name)).isNotNull() for name in REVENUE_COLUMNS
    )
    if (rejection_reason := destination.refusal(messages)) is not None:
        is_publishable &= rejection_reason.isNull()
    gap_reason = F.col("reason")
    missing_count, stale_count, skipped_count = messages.agg(
        F.count_if(is_publishable & (gap_reason == "missing")),
        F.count_if(is_publishable & (gap_reason == "stale")),
        F.count_if(~is_publishable),
    ).first()
    valid_messages = messages.where(is_publishable)
    if missing_count or stale_count:
        publish(
            valid_messages.withColumnRenamed("last_sale", "later_than"),
            destination.side_entrance(),
        )
    if skipped_count:
        log.error(
            "no finite forecast for %d sums, or none that %s takes",
            skipped_count,
            destination,
        )
    log.info(
        "republished %d missing and %d stale forecasts", missing_count, stale_count
    )
    return valid_messages.select(*scored.columns)
