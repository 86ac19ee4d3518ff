"""Input tables, each stored as a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

_STORED_TOPIC_SCHEMA = (
    "msg_partition BIGINT, msg_offset BIGINT, broker_time TIMESTAMP, payload BINARY"
)

SCHEMAS = {
    "sale_messages": _STORED_TOPIC_SCHEMA,
    "forecast_messages": _STORED_TOPIC_SCHEMA,
    "salon_receipts": "id_salon STRING, create_date TIMESTAMP, total DOUBLE, received_at TIMESTAMP",
    "forecast_log": (
        "batch_id BIGINT, written_at TIMESTAMP, id_salon STRING, create_date TIMESTAMP, "
        "date_predict STRING, revenue_month DOUBLE, revenue_week DOUBLE"
    ),
    "salons": "id_salon STRING, region STRING, opened_on DATE, closed_on DATE",
    "model_releases": (
        "release_id BIGINT, released_at TIMESTAMP, month_base DOUBLE, month_slope DOUBLE, "
        "week_base DOUBLE, week_slope DOUBLE, weekday_factors ARRAY<DOUBLE>"
    ),
    "events": "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, value DOUBLE",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, treating timezone-naive timestamps as UTC."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
