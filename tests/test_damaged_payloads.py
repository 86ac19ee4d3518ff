"""Fuzz tests comparing the decoder with Python's JSON parser on randomly corrupted payloads."""

import json
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import naive_utc, make_df, make_sale_payload
from tests.compare import collect_rows
from tillcast.functions import wire
from tillcast.operators import messages

# Synthetic seed payloads and the bytes used to mutate them.
SEED_PAYLOADS = [
    make_sale_payload("salon_1", "2025-07-03 09:15:20", 1250000.5),
    b'{"total":-5,"create_date":"2025-07-03T09:15:20.5+07:00","Id_salon":"a\\u0111\\"b"}',
    b'{"Id_salon": 3, "tip": {"total": [1, "x"]}, "create_date": 1754115335, "total": NaN}',
    b'{"create_date": "n/a", "total": "12", "date_predict": "d", "Id_salon": "s"}',
    b'{"total": true, "create_date": [1, {"a": null}], "Id_salon": "s"}',
]
MUTATION_BYTES = b'{}[]",:\\ \n\t0159-+.eEtTZ\x00\xffxu/'
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}
STANDARD_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]0\d:[0-5]\d)?)?"
)


def generate_corrupt_payloads():
    """Yield truncations, single-byte deletions and single-byte substitutions of each seed payload."""
    rng = random.Random(1)
    for payload in SEED_PAYLOADS:
        for offset in range(1, len(payload)):
            prefix = payload[:offset]
            suffix = payload[offset + 1 :]
            yield prefix
            yield prefix + suffix
            for byte in (*b'\t"', *rng.sample(MUTATION_BYTES, 8)):
                yield prefix + bytes([byte]) + suffix


@pytest.fixture(scope="module")
def readings(spark):
    """Pair each payload's Python-parsed JSON (None if malformed) with its Spark-decoded fields."""
    rows = [
        (0, n, naive_utc("2025-01-01"), data)
        for n, data in enumerate(generate_corrupt_payloads())
    ]
    decoded_df = messages.decode_sales(make_df(spark, rows, "sale_messages"))
    field_types = wire.json_field_types(F.col("payload"))
    pairs = []
    for payload, *fields in collect_rows(
        decoded_df.select("payload", *messages.SALE_FIELDS, field_types)
    ):
        try:
            pairs.append((json.loads(payload.decode(errors="replace")), fields))
        except json.JSONDecodeError as error:
            # Skip payloads with trailing data after a complete object: Spark ignores it, and
            # producers never write it.
            if error.msg != "Extra data":
                pairs.append((None, fields))
    return pairs


def test_malformed_json_decodes_to_nulls(readings):
    malformed = [fields for parsed, fields in readings if parsed is None]
    assert len(malformed) > 1000
    assert [fields for fields in malformed if fields != [None] * 4] == []


def test_valid_json_fields_match_python_parser(readings):
    valid_pairs = [
        (parsed, fields) for parsed, fields in readings if parsed is not None
    ]
    assert len(valid_pairs) > 1000
    for parsed, (salon, timestamp, total, field_types) in valid_pairs:
        if type(parsed.get("Id_salon")) in (str, int):
            assert salon == str(parsed["Id_salon"])
        raw_total = parsed.get("total")
        assert repr(total) == repr(
            float(raw_total) if type(raw_total) in (int, float) else None
        )
        if re.fullmatch(STANDARD_TIMESTAMP_PATTERN, str(parsed.get("create_date"))):
            assert timestamp == parse_utc_timestamp(parsed["create_date"])
        expected_types = {
            key: JSON_TYPE_NAMES.get(type(value), "number")
            for key, value in parsed.items()
        }
        assert {
            field["field_name"]: field["value_kind"] for field in field_types
        } == expected_types


def parse_utc_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
