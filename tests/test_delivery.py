"""Tests for dead-letter handling and the topic delivery audit."""

import logging
import math
import random
from collections import Counter

import pytest

from tests.builders import (
    FakeTopic,
    naive_utc,
    forecast,
    make_df,
    read_payloads,
    make_sales_df,
)
from tests.compare import assert_rows_equal, collect_rows
from tillcast.batch.auditing import audit_delivery
from tillcast.batch.sending import publish_history, publish_sales
from tillcast.operators.delivery import delivery_differences
from tillcast.plans.messages import refused_forecasts
from tillcast.sources import files
from tillcast.sources.publishing import DeadLetterQueue
from tillcast.sources.tables import read_table
from tillcast.sources.topics import FolderTopic

CONTENT_SCHEMA = (
    "id_salon STRING, date_predict STRING, revenue_month DOUBLE, revenue_week DOUBLE"
)
TIME = naive_utc("2025-05-01")


def history(spark, *salons: str):
    rows = [(7, TIME, salon, TIME, "2025-05-01", 2.5, math.nan) for salon in salons]
    return make_df(spark, rows, "forecast_log")


@pytest.mark.parametrize(("capacity", "from_summaries"), [(400, True), (20, False)])
def test_delivery_differences_match_full_comparison(
    spark, caplog, capacity, from_summaries
):
    caplog.set_level(logging.INFO, "tillcast")
    rng = random.Random(2)
    sent = [
        (f"s{rng.randrange(50)}", "d", float(rng.randrange(60)), None)
        for _ in range(5000)
    ]
    sent += [("hot", "d", 1.0, 1.0)] * 2500 + [
        ("a", None, 1.0, None),
        (None, None, None, None),
    ]
    near_duplicates = [
        (None, "a", 1.0, None),
        ("a", None, None, 1.0),
        ("a", None, 1 + 2**-52, None),
    ]
    received = sent[150:-900] + rng.sample(sent, 150) + near_duplicates * 3

    dfs = (
        make_df(spark, rows, CONTENT_SCHEMA).repartition(3) for rows in (sent, received)
    )
    diff_df = delivery_differences(*dfs, capacity)
    sent_counts = Counter(sent)
    received_counts = Counter(received)
    assert_rows_equal(
        diff_df,
        [
            (
                *row,
                sent_counts[row],
                received_counts[row],
                "lost" if received_counts[row] < sent_counts[row] else "doubled",
            )
            for row in sent_counts | received_counts
            if sent_counts[row] != received_counts[row]
        ],
    )
    assert ("comparing all of them" not in caplog.text) == from_summaries


def test_audit_compares_decoded_values_and_logs_counts(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tillcast")
    source = FakeTopic(tmp_path / "topic")
    source.send(
        b'{"revenue_month": 25e-1, "date_predict": "2025-05-01", "Id_salon": "\\u0061"}'
    )
    assert audit_delivery(history(spark, "a"), source.topic).collect() == []
    assert "0 messages lost and 0 doubled" in caplog.text

    source.send(*[forecast("a", "2025-05-01", 2.5, math.inf)] * 3)
    diff_df = audit_delivery(history(spark, "a", "b", "b"), source.topic).drop(
        "date_predict"
    )
    assert_rows_equal(
        diff_df, [("a", 2.5, None, 1, 4, "doubled"), ("b", 2.5, None, 2, 0, "lost")]
    )
    assert "2 messages lost and 3 doubled" in caplog.text


@pytest.mark.parametrize(
    ("limit", "reasons"),
    [(None, ["missing_field"]), (10**6, ["missing_field", "too_large"])],
)
def test_receipts_of_any_size_are_published_or_quarantined(
    spark, tmp_path, limit, reasons
):
    sales_df = make_sales_df(
        spark, [("x" * 2_000_000, TIME, 1.0), ("a", TIME, 1.0), (None, TIME, 1.0)]
    )
    topic = FolderTopic(f"{tmp_path}/topic", max_payload_bytes=limit)
    sent_count = publish_sales(sales_df, topic, f"{tmp_path}/aside")
    assert sent_count == topic.read(spark).count() == 3 - len(reasons)
    quarantined_rows = spark.read.parquet(f"{tmp_path}/aside").collect()
    assert sorted(row.reason for row in quarantined_rows) == reasons


def test_rejected_message_raises_without_dead_letter_queue(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/t", max_payload_bytes=200)
    with pytest.raises(ValueError, match="refuses 1 messages"):
        publish_history(history(spark, "a", "x" * 500), topic)
    assert not (tmp_path / "t").exists()


def test_dead_letters_are_resent_once_as_size_limit_increases(
    spark, tmp_path, monkeypatch
):
    def make_topic(limit: int | None) -> FolderTopic:
        return FolderTopic(f"{tmp_path}/topic", max_payload_bytes=limit)

    salons = ["a", "m" * 300, "m" * 300, "x" * 900]
    dlq = DeadLetterQueue(spark, f"{tmp_path}/refusals")
    assert (
        publish_history(
            history(spark, *salons), make_topic(200), f"{tmp_path}/refusals"
        )
        == 1
    )
    assert [dlq.resend(make_topic(limit)) for limit in (200, 500, 500)] == [0, 2, 0]
    assert [record.row.id_salon for record in dlq.pending().collect()] == salons[-1:]

    original_create = files.create_file
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            files,
            "create_file",
            lambda *args: original_create(*args) if args[-1] else 1 / 0,
        )
        dlq.resend(make_topic(None))
    dlq.resend(make_topic(None))
    assert (
        sorted(
            message["Id_salon"] for message in read_payloads(spark, make_topic(None))
        )
        == salons
    )
    assert (dlq.pending().count(), dlq.read().count()) == (0, 3)


def test_rejected_forecasts_are_preserved_and_eventually_delivered(spark, awkward_dir):
    rows = collect_rows(read_table(spark, awkward_dir, "forecast_log"))
    counts_by_key = Counter((row[2], row[4]) for row in rows)
    rejected_df = refused_forecasts(spark, awkward_dir, max_bytes=10)
    expected = [
        (row[0], *row[2:], "too_large", counts_by_key[row[2], row[4]]) for row in rows
    ]
    assert_rows_equal(rejected_df.drop("payload_bytes"), expected)

    subset_df = refused_forecasts(spark, awkward_dir, max_bytes=100)
    assert_rows_equal(subset_df, collect_rows(rejected_df.where("payload_bytes > 100")))
    assert 0 < subset_df.count() < len(rows)
