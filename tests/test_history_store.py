"""Tests for forecast history compaction and data skipping in lookups."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import FakeTopic, forecast, drop_last_commit, make_sale_payload
from tests.compare import collect_rows
from tillcast.models.basic import MID_RANGE_MODEL
from tillcast.sources import files
from tillcast.sources.batch_log import BatchId
from tillcast.sources.history import ForecastHistory, Lookup
from tillcast.sources.topics import FolderTopic
from tillcast.streaming.dashboard import start_history
from tillcast.streaming.forecasting import ForecastSink, start_forecasts
from tillcast.streaming.runner import RunConfig


def load(spark, first: int, last: int):
    """Generate forecasts round-robin across 1,000 salons, 4,000 per day from 1 January 2025."""
    return spark.range(first, last).select(
        F.format_string("salon_%04d", F.col("id") % 1000).alias("id_salon"),
        F.timestamp_seconds(1_735_689_600 + F.floor(F.col("id") * 21.6)).alias(
            "create_date"
        ),
        F.col("id").cast("double").alias("revenue_month"),
    )


def test_compaction_enables_data_skipping_by_salon_and_date(spark, tmp_path):
    history = ForecastHistory(spark, str(tmp_path))
    for batch_id, id_range in enumerate([(0, 400_000), (400_000, 400_010)]):
        history.append(load(spark, *id_range), BatchId("job", batch_id))
    by_salon = Lookup("salon_0421")
    by_day = Lookup(None, date(2025, 2, 9), date(2025, 2, 9))
    by_both = Lookup(by_salon.salon, date(2025, 2, 1), date(2025, 2, 7))
    rows_before = {
        lookup: sorted(collect_rows(history.find(lookup)))
        for lookup in (by_salon, by_day, by_both)
    }
    assert history.effort(by_salon).read >= 400_000

    history.merge()
    for lookup, row_count, max_scan_ratio in (
        (by_salon, 400, 0.1),
        (by_day, 4000, 0.1),
        (by_both, 28, 0.02),
    ):
        scan_stats = history.effort(lookup)
        assert (scan_stats.found, scan_stats.stored) == (row_count, 400_010)
        assert scan_stats.read < max_scan_ratio * scan_stats.stored
        assert sorted(collect_rows(history.find(lookup))) == rows_before[lookup]


def test_directory_count_is_bounded_and_appends_are_idempotent(spark, tmp_path):
    history = ForecastHistory(spark, str(tmp_path), merge_every=2)
    for batch_id in (*range(9), 0, 5, 8):
        history.append(
            load(spark, 10 * batch_id, 10 * batch_id + 10), BatchId("job", batch_id)
        )
    history.batches.remove_own_unused()
    assert len([*tmp_path.glob("batch_id=*"), *tmp_path.glob("_merged/*")]) <= 3
    stored_df = history.find(Lookup()).select("revenue_month", "batch_id")
    assert sorted(collect_rows(stored_df)) == [(n, n // 10) for n in range(90)]
    with pytest.raises(ValueError, match="another progress folder"):
        history.append(load(spark, 0, 1), BatchId("other job", 0))


def test_failed_compaction_loses_no_data_and_cleanup_skips_other_runs(
    spark, tmp_path, monkeypatch
):
    for n in range(3):
        ForecastHistory(spark, str(tmp_path)).append(
            load(spark, n, n + 1), BatchId("job", n)
        )
    history = ForecastHistory(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "rename", lambda *_: 1 / 0)
        history.merge()
    assert (history.find(Lookup()).count(), history.batches.unused_folders()) == (3, [])

    history.merge()
    history.batches.remove_own_unused()
    assert history.find(Lookup()).count() == 3
    assert history.batches.unused_folders() == [
        f"{tmp_path}/batch_id={n}" for n in (0, 1)
    ]


def test_forecast_job_compacts_history_while_running(spark, tmp_path):
    source = FakeTopic(tmp_path / "input")
    sink = ForecastSink(
        FolderTopic(f"{tmp_path}/out"), f"{tmp_path}/history", merge_every=1
    )
    run_config = RunConfig(f"{tmp_path}/progress", catch_up=True, batch_messages=1)
    for _ in range(4):
        source.send(make_sale_payload("a", "2024-03-01", 1))
    for _ in range(2):
        start_forecasts(
            spark, source.topic, sink, run_config, MID_RANGE_MODEL
        ).awaitTermination()
        drop_last_commit(tmp_path / "progress")
    result_df = (
        ForecastHistory(spark, sink.history)
        .find(Lookup("a"))
        .select("batch_id", "total")
    )
    assert sorted(collect_rows(result_df)) == [(0, 1), (1, 2), (2, 3), (3, 4)]
    assert sink.latest(spark).select("total").collect() == [(4,)]
    assert not (tmp_path / "history/batch_id=0").exists()


def test_history_ingested_from_topic_is_filtered_by_date_predict(spark, tmp_path):
    source = FakeTopic(tmp_path / "topic")
    run_config = RunConfig(f"{tmp_path}/progress", True, batch_messages=2)
    source.send(forecast("a", "2024-03-01", 1.0), forecast("a", "2024/03/05", 2.0))
    source.send(forecast("a", "2024-03-02", 3.0), forecast("A", None, 4.0))
    start_history(
        spark, source.topic, f"{tmp_path}/history", run_config, merge_every=1
    ).awaitTermination()
    history = ForecastHistory(spark, f"{tmp_path}/history")
    assert history.find(Lookup(first=date(2024, 3, 2))).select(
        "revenue_month"
    ).collect() == [(3,)]
    assert history.find(Lookup("a")).count() == 3
