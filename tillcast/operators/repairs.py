"""Recover rejected sales whose formatting errors can be fixed unambiguously."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import wire
from tillcast.operators.messages import SALE_FIELDS, decode_sales
from tillcast.sources.topics import ARRIVAL_ORDER

_INTEGER_PATTERN = r"^-?\d+\z"
_NUMBER_PATTERN = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def repair_sales(rejects: DataFrame) -> DataFrame:
    """Recover valid sales from quarantined messages, with the original reason in ``rejected_as``.

    Three errors are fixed: a single sale wrapped in an array, keys in the wrong case, and a
    quoted plain number. Anything ambiguous, such as a day-first date, thousands separators or a
    duplicate key in a different case, stays rejected. Repaired sales pass through the standard
    decoder, so they get the same validation as all other sales.
    """
    text = F.col("payload").cast("string")
    is_wrapped = F.json_array_length(text) == 1
    body = F.when(is_wrapped, F.get_json_object(text, "$[0]")).otherwise(text)
    parsed_rejects = rejects.select(
        *ARRIVAL_ORDER,
        F.col("reason").alias("rejected_as"),
        wire.parse_string_map(body).alias("fields")
    )
    salon_id, raw_time, raw_total = map(_get_case_insensitive, wire.SALE_KEYS)
    epoch = F.when(raw_time.rlike(_INTEGER_PATTERN), raw_time.try_cast("long"))
    amount = F.when(raw_total.rlike(_NUMBER_PATTERN), raw_total.try_cast("double"))

    def build_payload(create_date: Column) -> Column:
        return wire.json_object(
            Id_salon=salon_id, create_date=create_date, total=amount
        )

    repaired_payload = F.when(epoch.isNotNull(), build_payload(epoch)).otherwise(
        build_payload(raw_time)
    )
    decoded = decode_sales(
        parsed_rejects.withColumn("payload", repaired_payload).drop("fields")
    )
    return decoded.where(F.col("reason").isNull()).select(
        *ARRIVAL_ORDER, "rejected_as", *SALE_FIELDS
    )


def _get_case_insensitive(key: str) -> Column:
    """Look up ``key`` case-insensitively, returning null unless exactly one field matches."""
    matches = F.filter(
        F.map_entries("fields"), lambda field: F.lower(field["key"]) == key.lower()
    )
    return F.when(F.size(matches) == 1, F.get(matches, 0)["value"])
