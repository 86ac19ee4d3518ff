"""Reconcile the output topic against the history of published forecasts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import zero_if_null, sum_where
from tillcast.operators.delivery import delivery_differences
from tillcast.operators.messages import decode_forecasts
from tillcast.sources.scratch import materialize
from tillcast.sources.topics import Topic

log = logging.getLogger(__name__)


def audit_delivery(
    history: DataFrame, topic: Topic, capacity: int = 10_000
) -> DataFrame:
    """Return the forecasts that are missing or duplicated in ``topic``, and log the message counts.

    A message with no match in the history counts as a duplicate. Run the audit while the job is
    stopped, since an in-flight batch is reported as missing. See :func:`delivery_differences` for
    the output columns.
    """
    received = decode_forecasts(topic.read(history.sparkSession, missing_ok=True))
    differences = materialize(delivery_differences(history, received, capacity))
    count_diff = F.col("topic_count") - F.col("history_count")
    missing_count, duplicate_count = differences.agg(
        zero_if_null(sum_where(count_diff < 0, -count_diff)),
        zero_if_null(sum_where(count_diff > 0, count_diff)),
    ).first()
    level = logging.ERROR if missing_count or duplicate_count else logging.INFO
    log.log(
        level,
        "%s: %d messages lost and %d doubled",
        topic,
        missing_count,
        duplicate_count,
    )
    return differences
