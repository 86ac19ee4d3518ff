"""Tests for decoding and encoding sale and forecast messages."""

import json
import math
from collections import Counter
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    naive_utc,
    forecast,
    make_df,
    make_sale_payload,
    make_sales_df,
    parse_strict_json,
)
from tests.compare import assert_rows_equal, collect_rows
from tillcast.functions import wire
from tillcast.operators import messages, topic_audits
from tillcast.operators.history import forecast_series
from tillcast.operators.messages import FORECAST_FIELDS, SALE_FIELDS
from tillcast.operators.repairs import repair_sales
from tillcast.plans.messages import publish_forecasts
from tillcast.sources.tables import read_table
from tillcast.sources.topics import ARRIVAL_ORDER

TIME_STRING = "2024-03-01 09:00:00"
TIME = naive_utc(TIME_STRING)
VALID_PAYLOAD = make_sale_payload("s", TIME_STRING, 100.25)
NULL_SALE = (None, None, None)

# Synthetic cases, many deliberately invalid: (payload, decoded fields, rejection reason).
SALE_CASES = [
    (VALID_PAYLOAD, ("s", TIME, 100.25), None),
    (
        make_sale_payload("s", "2024-03-01T02:00:00+07:00", 1),
        ("s", naive_utc("2024-02-29 19:00"), 1.0),
        None,
    ),
    (
        make_sale_payload("s", "2024-03-01T09:00:00.125Z", 1),
        ("s", naive_utc("2024-03-01 09:00:00.125"), 1.0),
        None,
    ),
    (make_sale_payload("s", "2024-03-01T05:30:00.0-0330", 1), ("s", TIME, 1.0), None),
    (make_sale_payload("s", "2024-03-01T16:00:00+07", 1), ("s", TIME, 1.0), None),
    (make_sale_payload("s", "2024-03-01T09:00", 1), ("s", TIME, 1.0), None),
    (make_sale_payload("s", "2024-03-01T16:00+07:00", 1), ("s", TIME, 1.0), None),
    (
        make_sale_payload("s", "2024-03-10T02:30:00", 1),
        ("s", naive_utc("2024-03-10 02:30"), 1.0),
        None,
    ),
    (
        make_sale_payload("s", "2024-03-01", 0),
        ("s", naive_utc("2024-03-01"), 0.0),
        None,
    ),
    (make_sale_payload("s", 1709283600, -5.5), ("s", TIME, -5.5), None),
    (make_sale_payload(7, TIME_STRING, 1), ("7", TIME, 1.0), None),
    (make_sale_payload("", TIME_STRING, 1), ("", TIME, 1.0), None),
    (b'{"tip": {"total": 9},\n' + VALID_PAYLOAD[1:], ("s", TIME, 100.25), None),
    (VALID_PAYLOAD.replace(b'"s"', b'"s\xff"'), ("s�", TIME, 100.25), None),
    (make_sale_payload("s", TIME_STRING, None), ("s", TIME, None), "missing_field"),
    (VALID_PAYLOAD.replace(b"Id_", b"id_"), (None, TIME, 100.25), "missing_field"),
    (b"{}", NULL_SALE, "missing_field"),
    (make_sale_payload("s", "soon", 1), ("s", None, 1.0), "malformed"),
    (make_sale_payload("s", "today", 1), ("s", None, 1.0), "malformed"),
    (make_sale_payload("s", "09:00:00", 1), ("s", None, 1.0), "malformed"),
    (
        make_sale_payload("09:00", "2999-01-01", 1),
        ("09:00", naive_utc("2999-01-01"), 1.0),
        None,
    ),
    (make_sale_payload("s", "2024-02-30 09:00:00", 1), ("s", None, 1.0), "malformed"),
    (make_sale_payload("s", "14/07/2025 09:30", 1), ("s", None, 1.0), "malformed"),
    (make_sale_payload("s", 1709283600000, 1), ("s", None, 1.0), "malformed"),
    (make_sale_payload("s", TIME_STRING, "100.25"), ("s", TIME, None), "malformed"),
    (make_sale_payload(None, TIME_STRING, True), (None, TIME, None), "malformed"),
    (make_sale_payload("s", TIME_STRING, {"total": 5}), ("s", TIME, None), "malformed"),
    (VALID_PAYLOAD[:-1], NULL_SALE, "malformed"),
    (b"[" + VALID_PAYLOAD + b"]", NULL_SALE, "malformed"),
    (VALID_PAYLOAD.replace(b'"', b"'"), NULL_SALE, "malformed"),
    (b"null", NULL_SALE, "malformed"),
    (b"\x0b", NULL_SALE, "malformed"),
    (
        make_sale_payload("s", TIME_STRING, math.nan),
        ("s", TIME, math.nan),
        "bad_amount",
    ),
    (
        make_sale_payload("s", TIME_STRING, -math.inf),
        ("s", TIME, -math.inf),
        "bad_amount",
    ),
    (make_sale_payload("s", TIME_STRING, 1e16), ("s", TIME, 1e16), "bad_amount"),
    (b"", NULL_SALE, "empty"),
    (b" \t\r\n", NULL_SALE, "empty"),
    (None, NULL_SALE, "empty"),
]


def make_messages_df(spark, payloads):
    return make_df(
        spark, [(0, n, TIME, p) for n, p in enumerate(payloads)], "sale_messages"
    )


def test_sale_fields_are_decoded_independently(spark):
    decoded_df = messages.decode_sales(
        make_messages_df(spark, [case[0] for case in SALE_CASES])
    )
    expected = [
        (n, *fields, reason) for n, (_, fields, reason) in enumerate(SALE_CASES)
    ]
    assert_rows_equal(decoded_df.select("msg_offset", *SALE_FIELDS, "reason"), expected)


def test_validation_preserves_row_count_and_rejected_payloads(spark):
    decoded_df = messages.decode_sales(
        make_messages_df(spark, [case[0] for case in SALE_CASES])
    )
    expected_rejects = [
        (payload, reason) for payload, _, reason in SALE_CASES if reason
    ]
    assert_rows_equal(
        messages.select_rejected_messages(decoded_df).select("payload", "reason"),
        expected_rejects,
    )
    assert messages.select_valid_sales(decoded_df).count() + len(
        expected_rejects
    ) == len(SALE_CASES)


def test_forecast_status_distinguishes_invalid_values_from_malformed_json(spark):
    # Synthetic payloads; the last three are blank and must be filtered out.
    payloads = [
        forecast("s", "2025/07/01", 2, -1.5),
        forecast("s", "d", math.nan, "3"),
        b'{"revenue_month": "5"}',
        b"{}",
        b'{"Id_salon": "s"',
        b'{"date_predict": "d\t, "Id_salon": "s"}',
        b"",
        b"\n",
        None,
    ]
    decoded_df = messages.decode_forecasts(make_messages_df(spark, payloads))
    assert_rows_equal(
        decoded_df.select("msg_offset", *FORECAST_FIELDS, "status"),
        [
            (0, "s", "2025/07/01", 2.0, -1.5, "ok"),
            (1, "s", "d", None, None, "incomplete"),
            (2, None, None, None, None, "incomplete"),
            (3, None, None, None, None, "incomplete"),
            (4, None, None, None, None, "malformed"),
            (5, None, None, None, None, "malformed"),
        ],
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.text(st.characters(codec="utf-8")),
            st.datetimes(datetime(1000, 1, 1)),
            st.integers(-(10**14), 10**14).map(lambda cents: cents / 100),
        ),
        min_size=10,
    )
)
def test_sales_encode_decode_round_trip(spark, sales):
    payloads_df = messages.encode_sales(make_sales_df(spark, sales)).select("payload")
    expected = [
        (salon, time.replace(microsecond=0), total) for salon, time, total in sales
    ]
    assert_rows_equal(messages.decode_sales(payloads_df).select(*SALE_FIELDS), expected)


def test_sale_payload_has_fixed_keys_whole_seconds_and_two_decimal_places(spark):
    sales_df = make_sales_df(spark, [("a", "1969-12-31 23:59:59.9", 123456789.126)])
    assert messages.encode_sales(sales_df).first().payload == (
        '{"Id_salon":"a","create_date":"1969-12-31 23:59:59","total":123456789.13}'
    )


def test_salon_ids_are_zero_padded_without_truncation(spark):
    ids_df = spark.range(1).select(
        *(wire.format_salon_id(F.lit(number)) for number in (0, 7, 1234))
    )
    assert tuple(ids_df.first()) == ("salon_000", "salon_007", "salon_1234")


def test_forecast_keys_map_one_to_one_to_salon_and_timestamp(spark):
    timestamps = (None, TIME, TIME.replace(microsecond=1))
    keys = [(salon, time) for salon in (None, "", "null", "a") for time in timestamps]
    rows = [
        (batch_id, TIME, *key, None, math.inf, None)
        for key in keys
        for batch_id in (0, 1)
    ]
    encoded_df = messages.encode_forecasts(make_df(spark, rows, "forecast_log"))
    key_rows = set(
        collect_rows(encoded_df.select("id_salon", "create_date", "message_key"))
    )
    assert len(key_rows) == len({row[2] for row in key_rows} - {None}) == len(keys)
    assert list(json.loads(encoded_df.first().payload).items()) == [
        ("Id_salon", None),
        ("date_predict", None),
        ("revenue_month", None),
        ("revenue_week", None),
    ]


def test_published_forecasts_are_strict_json_and_match_history(spark, awkward_dir):
    def finite_or_none(value):
        return value if value is not None and math.isfinite(value) else None

    log_rows = collect_rows(read_table(spark, awkward_dir, "forecast_log"))
    result = collect_rows(publish_forecasts(spark, awkward_dir))
    assert Counter(row[2:] for row in result) == Counter(
        (salon, day, finite_or_none(month), finite_or_none(week))
        for _, _, salon, _, day, month, week in log_rows
    )
    assert all(tuple(parse_strict_json(row[1]).values()) == row[2:] for row in result)
    key_counts = Counter(row[0] for row in result).values()
    assert sorted(key_counts) == sorted(Counter(row[2:4] for row in log_rows).values())


def test_only_unambiguous_errors_are_repaired(spark):
    # Synthetic payloads: four are repairable, then six that cannot be repaired unambiguously.
    payloads = [
        b" [" + VALID_PAYLOAD + b"]",
        VALID_PAYLOAD.replace(b"Id_salon", b"ID_SALON"),
        make_sale_payload("s", TIME_STRING, "100.25"),
        make_sale_payload("s", 1709283600, "1.0025e2"),
        b"[" + VALID_PAYLOAD + b", " + VALID_PAYLOAD + b"]",
        make_sale_payload("s", TIME_STRING, "100,25"),
        make_sale_payload("s", TIME_STRING, "1e30"),
        make_sale_payload("s", "01/03/2024 09:00", "100.25"),
        b'{"Total": 1, ' + make_sale_payload("s", TIME_STRING, "100.25")[1:],
        VALID_PAYLOAD[:-1],
    ]
    repaired_df = repair_sales(
        messages.select_rejected_messages(
            messages.decode_sales(make_messages_df(spark, payloads))
        )
    )
    expected = [(offset, "s", TIME, 100.25) for offset in range(4)]
    assert_rows_equal(repaired_df.select("msg_offset", *SALE_FIELDS), expected)


def test_consumed_forecast_series_is_ordered_by_arrival(spark):
    records = [
        (1, 0, naive_utc("2024-03-01"), 3.0),
        (0, 9, TIME, 1.0),
        (1, 1, TIME, 2.0),
    ]
    rows = [
        (*metadata, forecast("s", "d", revenue_month))
        for *metadata, revenue_month in records
    ]
    history_df = messages.read_forecasts(make_df(spark, rows, "forecast_messages"))
    series_df = forecast_series(history_df, ARRIVAL_ORDER).select(
        "position", "revenue_month"
    )
    assert_rows_equal(series_df, [(0, 3.0), (1, 1.0), (2, 2.0)])


def test_field_profile_counts_each_message_once_per_key(spark):
    # Synthetic payloads with duplicate keys, escapes, and values that resemble another JSON type.
    payloads = [
        b'{"a": 1, "a": 2, "\\u0062": "[1]", "total": -Infinity}',
        b'{"a": 1e400, "b": {"x": 1, "x": 2}, "c": [NaN], "d": null, "e": false}',
        b'{"a": 123456789012345678901234567890123456789012, "b": "true"}',
        b'{"a": 1, "b": "cut off',
        json.dumps({"~": '\\"line\n' * 5000}).encode(),
    ]
    profile_df = topic_audits.profile_fields(make_messages_df(spark, payloads))
    assert_rows_equal(
        profile_df.select("field_name", "value_kind", "declared", "message_count"),
        [
            ("a", "number", False, 3),
            ("b", "string", False, 2),
            ("b", "object", False, 1),
            ("c", "array", False, 1),
            ("d", "null", False, 1),
            ("e", "boolean", False, 1),
            ("total", "number", True, 1),
            ("~", "string", False, 1),
        ],
    )
