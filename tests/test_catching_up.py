"""Tests for republishing forecasts that are missing or stale in the output topic."""

import logging

import pytest

from tests.builders import FakeTopic, forecast, read_payloads, make_sale_payload
from tillcast.batch.catching_up import republish_missed
from tillcast.cli import main
from tillcast.models.basic import MID_RANGE_MODEL, MultiplierModel
from tillcast.models.store import save_model
from tillcast.sources.batch_log import BatchId
from tillcast.sources.topics import FolderTopic

DAY = "2024-03-01"


@pytest.fixture
def topics(tmp_path):
    sales = FakeTopic(tmp_path / "in")
    forecasts = FakeTopic(tmp_path / "out")
    salons = ("fresh", "tied", "stale", "broken", "lost", "lost")
    sales.send(
        *(make_sale_payload(salon, f"{DAY} 09:00:00", 10) for salon in salons),
        arrived=f"{DAY} 10:00:00",
    )
    sales.send(
        make_sale_payload("stale", f"{DAY} 23:59:59", 5),
        b"junk",
        arrived="2024-03-05 00:00:00",
    )
    sales.send(make_sale_payload("fast clock", DAY, 1), arrived="2999-01-01 00:00:00")
    forecasts.send(forecast("tied", DAY, 1.0), arrived=f"{DAY} 10:00:00")
    payloads = (
        forecast(salon, DAY, 1.0) for salon in ("fresh", "fresh", "stale", "no sales")
    )
    forecasts.send(
        *payloads, forecast("broken", DAY, float("nan")), arrived=f"{DAY} 11:00:00"
    )
    return sales.topic, forecasts.topic


def collect_by_salon(df):
    return {row.id_salon: (row.reason, row.total) for row in df.collect()}


def test_republishes_only_missing_and_stale_forecasts_once(
    spark, topics, tmp_path, caplog
):
    destination = FolderTopic(str(tmp_path / "new"))
    with caplog.at_level(logging.INFO, "tillcast"):
        republished_df = republish_missed(spark, *topics, destination, MID_RANGE_MODEL)
    assert collect_by_salon(republished_df) == {
        "stale": ("stale", 15),
        "broken": ("missing", 10),
        "lost": ("missing", 20),
        "fast clock": ("missing", 1),
    }
    assert "republished 3 missing and 1 stale forecasts" in caplog.text
    message = {
        "Id_salon": "lost",
        "date_predict": DAY,
        "revenue_month": 500,
        "revenue_week": 120,
    }
    assert message in read_payloads(spark, destination)

    assert (
        collect_by_salon(republish_missed(spark, *topics, destination, MID_RANGE_MODEL))
        == {}
    )
    assert len(read_payloads(spark, destination)) == 4


def test_rerun_completes_interrupted_republish(spark, topics, tmp_path):
    partial_output = FakeTopic(tmp_path / "new")
    partial_output.send(
        forecast("lost", DAY, 500.0),
        forecast("stale", DAY, 375.0),
        arrived="2025-01-01",
    )
    republished_df = republish_missed(
        spark, *topics, partial_output.topic, MID_RANGE_MODEL
    )
    assert set(collect_by_salon(republished_df)) == {"broken", "fast clock"}


def test_skips_and_logs_non_finite_forecasts(spark, topics, tmp_path, caplog):
    destination = FolderTopic(str(tmp_path / "new"))
    assert (
        collect_by_salon(
            republish_missed(
                spark, *topics, destination, MultiplierModel(float("inf"), 6)
            )
        )
        == {}
    )
    assert "no finite forecast for 4 sums" in caplog.text
    assert read_payloads(spark, destination) == []


def test_republish_command_writes_to_output_topic(spark, topics, tmp_path):
    save_model(spark, MID_RANGE_MODEL, str(tmp_path / "model.pkl"))
    count_before = topics[1].read(spark).count()
    for _ in range(2):
        main(["republish", *map(str, topics), str(tmp_path / "model.pkl")])
        assert topics[1].read(spark).count() == count_before + 4


def test_forecast_job_can_write_to_topic_after_republish(spark, topics, tmp_path):
    output = FolderTopic(str(tmp_path / "shared"))
    batch_df = spark.createDataFrame([(forecast("fresh", DAY, 1.0),)], "payload BINARY")
    output.write(batch_df, BatchId("forecast job", 0))
    republish_missed(spark, topics[0], output, output, MID_RANGE_MODEL)
    output.write(batch_df, BatchId("forecast job", 1))
    partition_offsets = (
        output.read(spark).select("msg_partition", "msg_offset").collect()
    )
    assert len(set(partition_offsets)) == len(partition_offsets) == 7
