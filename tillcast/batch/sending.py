"""Replay stored sales and forecasts into their topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.messages import (
    encode_forecasts,
    encode_sales,
    sale_rejection_reason,
)
from tillcast.operators.sales import filter_valid_sales
from tillcast.sources.publishing import publish
from tillcast.sources.topics import Topic


def publish_sales(
    sales: DataFrame, destination: Topic, dead_letter_path: str | None = None
) -> int:
    """Publish one unkeyed message per valid sale, and return the number published.

    Invalid rows, and those that the destination rejects, are appended to ``dead_letter_path`` with
    a ``reason``. Without that path, a rejection by the destination is an error and nothing is sent.
    """
    messages = encode_sales(filter_valid_sales(sales)).select("payload")
    if dead_letter_path:
        reason = sale_rejection_reason()
        topic_rejection = destination.refusal(messages)
        if topic_rejection is not None:
            reason = F.coalesce(reason, topic_rejection)
            messages = messages.where(topic_rejection.isNull())
        with_reason = encode_sales(sales).withColumn("reason", reason).drop("payload")
        with_reason.where(F.col("reason").isNotNull()).write.mode("append").parquet(
            dead_letter_path
        )
    return publish(messages, destination)


def publish_history(
    history: DataFrame, destination: Topic, dead_letter_path: str | None = None
) -> int:
    """Publish one keyed message per forecast history row, and return the number published."""
    return publish(encode_forecasts(history), destination, refusals=dead_letter_path)
