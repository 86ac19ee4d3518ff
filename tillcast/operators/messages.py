"""Decode messages into typed rows and encode them back, for batch and streaming DataFrames."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import wire
from tillcast.functions.numbers import all_of, finite_or_null, is_plausible_amount
from tillcast.functions.times import timestamp_literal, second_label
from tillcast.operators.sales import filter_valid_sales
from tillcast.sources.topics import ARRIVAL_ORDER

SALE_FIELDS = ("id_salon", "create_date", "total")
FORECAST_FIELDS = ("id_salon", "date_predict", "revenue_month", "revenue_week")


def decode_sales(messages: DataFrame) -> DataFrame:
    """Add each message's ``id_salon``, ``create_date`` and ``total``; unparseable fields are null.

    No message is dropped. ``reason`` is null for a valid sale, and otherwise the first match
    among ``empty``, ``malformed``, ``missing_field`` and ``bad_amount``.
    """
    sale = F.col("parsed")
    # Epoch values in the wrong unit produce years that downstream steps cannot format or store.
    is_date_in_range = sale["create_date"].between(
        timestamp_literal(datetime.min), timestamp_literal(datetime.max)
    )
    decoded = _with_parsed_payload(
        messages, wire.parse_sale(F.col("payload"))
    ).withColumns(
        {
            "id_salon": sale["Id_salon"],
            "create_date": F.when(is_date_in_range, sale["create_date"]),
            "total": sale["total"],
        }
    )
    reason = (
        F.when(sale.isNull(), "empty")
        .when(
            sale[wire.CORRUPT_RECORD_FIELD].isNotNull() | ~is_date_in_range, "malformed"
        )
        .otherwise(sale_rejection_reason())
    )
    return decoded.withColumn("reason", reason).drop("parsed")


def sale_rejection_reason() -> Column:
    """Return ``missing_field`` or ``bad_amount`` for an invalid typed sale, or null if valid."""
    id_salon, create_date, total = map(F.col, SALE_FIELDS)
    has_missing_field = id_salon.isNull() | create_date.isNull() | total.isNull()
    return F.when(has_missing_field, "missing_field").when(
        ~is_plausible_amount(total), "bad_amount"
    )


def select_valid_sales(decoded: DataFrame) -> DataFrame:
    """Select the valid sales from decoded messages, with their arrival position."""
    return decoded.where(F.col("reason").isNull()).select(*ARRIVAL_ORDER, *SALE_FIELDS)


def select_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Select the rejected messages, with their arrival position, raw payload and reason."""
    return decoded.where(F.col("reason").isNotNull()).select(
        *ARRIVAL_ORDER, "payload", "reason"
    )


def read_sales(messages: DataFrame) -> DataFrame:
    """Decode raw messages and return the valid sales."""
    return select_valid_sales(decode_sales(messages))


def decode_forecasts(messages: DataFrame) -> DataFrame:
    """Add each message's four forecast fields, skipping messages that are null or blank.

    Revenues that aren't finite numbers are null. ``status`` is ``malformed`` if the payload is
    not a JSON object, ``incomplete`` if a field is null, and otherwise ``ok``.
    """
    forecast = F.col("parsed")
    decoded = (
        _with_parsed_payload(
            messages, wire.parse_message(F.col("payload"), wire.FORECAST_SCHEMA)
        )
        .where(forecast.isNotNull())
        .withColumns(
            {
                "id_salon": forecast["Id_salon"],
                "date_predict": forecast["date_predict"],
                "revenue_month": finite_or_null(forecast["revenue_month"]),
                "revenue_week": finite_or_null(forecast["revenue_week"]),
            }
        )
    )
    status = (
        F.when(forecast[wire.CORRUPT_RECORD_FIELD] == wire.NOT_JSON_OBJECT, "malformed")
        .when(all_of(F.col(name).isNotNull() for name in FORECAST_FIELDS), "ok")
        .otherwise("incomplete")
    )
    return decoded.withColumn("status", status).drop("parsed")


def read_forecasts(messages: DataFrame, complete_only: bool = False) -> DataFrame:
    """Decode every JSON object message as a forecast; ``complete_only`` requires all four fields."""
    status_filter = (
        F.col("status") == "ok" if complete_only else F.col("status") != "malformed"
    )
    return (
        decode_forecasts(messages)
        .where(status_filter)
        .select(*ARRIVAL_ORDER, *FORECAST_FIELDS)
    )


def encode_sales(sales: DataFrame) -> DataFrame:
    """Serialize each valid sale into a ``payload`` column for the input topic."""
    return sales.withColumn("payload", wire.sale_payload(*map(F.col, SALE_FIELDS)))


def encode_numbered_sales(
    rows: DataFrame, number: str, time: str, amount: str
) -> DataFrame:
    """Encode rows that identify their salon by ``number``, dropping invalid sales.

    The three source columns are replaced by the sale fields as serialized, plus the ``payload``.
    """
    sales = rows.where(F.col(number) >= 0).select(
        *(name for name in rows.columns if name not in (number, time, amount)),
        wire.format_salon_id(F.col(number)).alias("id_salon"),
        F.col(time).alias("create_date"),
        F.col(amount).alias("total"),
    )
    wire_values = {
        "create_date": second_label("create_date"),
        "total": wire.format_amount(F.col("total")).cast("double"),
    }
    return encode_sales(filter_valid_sales(sales)).withColumns(wire_values)


def encode_forecasts(forecasts: DataFrame) -> DataFrame:
    """Add each forecast's ``payload`` and a ``message_key`` that is stable across revisions."""
    return forecasts.withColumns(
        {
            "message_key": wire.forecast_key(F.col("id_salon"), F.col("create_date")),
            "payload": wire.forecast_payload(*map(F.col, FORECAST_FIELDS)),
        }
    )


def _with_parsed_payload(messages: DataFrame, parsed: Column) -> DataFrame:
    """Add the ``parsed`` payload through ``explode``, which acts as an optimizer barrier.

    Spark would otherwise inline the JSON parsing into every downstream filter that reads a field.
    """
    return messages.withColumn("parsed", F.explode(F.array(parsed)))
