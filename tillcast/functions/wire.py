"""JSON serialization and parsing for the sales and forecast topics."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.numbers import finite_or_null
from tillcast.functions.times import DAY, timestamp_literal, second_label

# Schemas for sale and forecast messages. Keys are case-sensitive.
SALE_SCHEMA = "Id_salon STRING, create_date TIMESTAMP, total DOUBLE"
FORECAST_SCHEMA = (
    "Id_salon STRING, date_predict STRING, revenue_month DOUBLE, revenue_week DOUBLE"
)
SALE_KEYS = ("Id_salon", "create_date", "total")

# The corrupt-record field of a parsed message, and its value when the payload is not a JSON object.
CORRUPT_RECORD_FIELD = "_flaw"
NOT_JSON_OBJECT = "no JSON object"

_READ_OPTIONS = {
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
    "timeZone": "UTC",
}
# Slower fallback for timestamps with an offset but no seconds, which Spark's fast parser rejects.
_SHORT_ISO_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm[XXX][X]",
    "enableDateTimeParsingFallback": "true",
}
_TIME_ONLY_PATTERN = r"\s*(T\d|\d\d?:)"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def parse_message(payload: Column, schema: str) -> Column:
    """Parse a payload into a struct, which is null if the payload is null or blank.

    An unparseable field is null and populates the extra ``CORRUPT_RECORD_FIELD``. If the payload
    isn't one complete JSON object, all data fields are null and ``CORRUPT_RECORD_FIELD`` is
    ``NOT_JSON_OBJECT``.
    """
    non_object_record = _parse_json(F.lit("{}"), schema).withField(
        CORRUPT_RECORD_FIELD, F.lit(NOT_JSON_OBJECT)
    )

    def reparse_if_corrupt(message: Column) -> Column:
        # Spark reports invalid values and malformed JSON alike, so reparse the few corrupt records.
        text = message[CORRUPT_RECORD_FIELD]
        is_object = _parse_json(text, "anything STRING")[CORRUPT_RECORD_FIELD].isNull()
        return (
            F.when(text.isNull(), message)
            .when(is_object, _parse_json(text, schema, **_SHORT_ISO_OPTIONS))
            .otherwise(non_object_record)
        )

    return _evaluate_once(
        _parse_json(payload.cast("string"), schema), reparse_if_corrupt
    )


def parse_sale(payload: Column) -> Column:
    """Parse a sale with :func:`parse_message`, treating a time-only ``create_date`` as corrupt.

    Spark would fill in the current date, changing the key on replay. Only recent timestamps can
    be affected, so older sales skip the check.
    """
    recent_cutoff = timestamp_literal(datetime.now(UTC) - 2 * DAY)

    def reject_time_only(text: Column, sale: Column) -> Column:
        maybe_time_only = (sale["create_date"] >= recent_cutoff) & text.rlike(
            f'"{_TIME_ONLY_PATTERN}'
        )
        is_time_only = maybe_time_only & parse_string_map(text)["create_date"].rlike(
            f"^{_TIME_ONLY_PATTERN}"
        )
        corrupt_sale = sale.withField(
            "create_date", F.lit(None).cast("timestamp")
        ).withField(CORRUPT_RECORD_FIELD, text)
        return F.when(is_time_only, corrupt_sale).otherwise(sale)

    def parse(text: Column) -> Column:
        return _evaluate_once(
            parse_message(text, SALE_SCHEMA), lambda sale: reject_time_only(text, sale)
        )

    return _evaluate_once(payload.cast("string"), parse)


def parse_string_map(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a string map. Return null for other input."""
    return F.from_json(text, "MAP<STRING, STRING>", _READ_OPTIONS)


def json_field_types(payload: Column) -> Column:
    """Return a JSON object's distinct top-level keys and the JSON types of their values.

    The result is an array of ``(field_name, value_kind)`` structs, or null for any other payload.
    """

    def infer_field_types(fields: Column) -> Column:
        return F.transform(
            F.array_distinct(F.map_keys(fields)),
            lambda key: F.struct(
                F.substr(key, F.lit(2)).alias("field_name"),
                _json_type(fields[key]).alias("value_kind"),
            ),
        )

    # Prefix strings with "~" so the string "1" and the number 1 stay distinct in a string map.
    tagged_json = F.regexp_replace(
        payload.cast("string"), _JSON_STRING_PATTERN, '"~$1"'
    )
    return _evaluate_once(parse_string_map(tagged_json), infer_field_types)


def format_salon_id(salon_number: Column) -> Column:
    """Format a salon number as an ID: 7 gives ``salon_007`` and 1234 gives ``salon_1234``."""
    return F.format_string("salon_%03d", salon_number)


def format_amount(total: Column) -> Column:
    """Cast an amount so it serializes with two decimal places and no scientific notation."""
    return total.try_cast("decimal(18, 2)")


def sale_payload(id_salon: Column, create_date: Column, total: Column) -> Column:
    """Serialize a sale to JSON, truncating time to seconds and rounding to two decimal places."""
    return json_object(
        Id_salon=id_salon,
        create_date=second_label(create_date),
        total=format_amount(total),
    )


def forecast_payload(
    id_salon: Column, forecast_date: Column, revenue_month: Column, revenue_week: Column
) -> Column:
    """Serialize a forecast to strictly valid JSON: missing and non-finite values become null."""
    return json_object(
        Id_salon=id_salon,
        date_predict=forecast_date,
        revenue_month=finite_or_null(revenue_month),
        revenue_week=finite_or_null(revenue_week),
    )


def forecast_key(id_salon: Column, create_date: Column) -> Column:
    """Build a message key that is unique to a forecast and stable across its revisions."""
    return json_object(Id_salon=id_salon, epoch_micros=F.unix_micros(create_date))


def json_object(**fields: Column) -> Column:
    """Serialize ``fields`` to a JSON object, preserving key order and null values."""
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.to_json(record, {"ignoreNullFields": "false"})


def _parse_json(text: Column, schema: str, **options: str) -> Column:
    return F.from_json(
        text, f"{schema}, {CORRUPT_RECORD_FIELD} STRING", _READ_OPTIONS | options
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _json_type(tagged_value: Column) -> Column:
    return (
        F.when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith("~"), "string")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
