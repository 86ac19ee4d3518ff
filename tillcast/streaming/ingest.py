"""Ingest the input topic into a typed sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.times import utc_day
from tillcast.operators.messages import (
    select_valid_sales,
    decode_sales,
    select_rejected_messages,
)
from tillcast.sources.batch_log import BatchId, BatchLog
from tillcast.sources.scratch import cached
from tillcast.sources.topics import Topic
from tillcast.streaming.runner import RunConfig, follow, start_job


def start_ingest(
    spark: SparkSession, source: Topic, sales: str, quarantine: str, run: RunConfig
) -> StreamingQuery:
    """Append each message exactly once: to ``sales`` if it is valid, else to ``quarantine``."""

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            valid_sales = select_valid_sales(batch_df).withColumn(
                "sale_date", utc_day("create_date")
            )
            BatchLog(spark, sales).append(valid_sales, batch_id)
            BatchLog(spark, quarantine).append(
                select_rejected_messages(batch_df), batch_id
            )

    # Only rejected messages keep their payload, which makes the cached batch much smaller.
    decoded_df = decode_sales(follow(spark, source, run)).withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )
    return start_job(decoded_df, write_batch, run)
