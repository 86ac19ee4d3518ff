"""Test the forecast job by micro-batch. Each catch-up run restarts from the checkpoint."""

import logging
import math
from datetime import timedelta

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from tests.builders import (
    FakeTopic,
    naive_utc,
    drop_last_commit,
    make_df,
    read_payloads,
    make_sale_payload,
    make_sales_df,
)
from tests.compare import assert_rows_equal
from tillcast.models.basic import MultiplierModel
from tillcast.models.store import save_model
from tillcast.operators.sales import Grain
from tillcast.sources.batch_log import BatchLog
from tillcast.sources.publishing import DeadLetterQueue
from tillcast.sources.tables import SCHEMAS
from tillcast.sources.topics import FolderTopic, read_parquet_stream
from tillcast.streaming import forecasting
from tillcast.streaming.replay import running
from tillcast.streaming.runner import RunConfig
from tillcast.streaming.totals import LatenessPolicy

MODEL = MultiplierModel(month=10, week=2)
NINE_AM = "2024-03-01 09:00:00"


class ForecastJobHarness:
    """Run the forecast job with its topics and tables under a single directory."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.feed = FakeTopic(base_dir / "input")
        self.output = FolderTopic(str(base_dir / "output"))
        self.history = BatchLog(spark, str(base_dir / "history"))
        self.outlet = forecasting.ForecastSink(self.output, self.history.path)
        self.run = RunConfig(str(base_dir / "progress"), catch_up=True)

    def catch_up(self, model=MODEL, **options):
        query = forecasting.start_forecasts(
            self.spark, self.feed.topic, self.outlet, self.run, model, **options
        )
        query.awaitTermination()
        return query

    def totals(self):
        return self.history.read().select(
            "batch_id", "id_salon", "create_date", "total"
        )


@pytest.fixture
def job(spark, tmp_path):
    return ForecastJobHarness(spark, tmp_path)


def test_each_batch_publishes_running_totals_for_updated_keys(job, caplog):
    caplog.set_level(logging.INFO, "tillcast")
    job.feed.send(
        make_sale_payload("a", NINE_AM, 100.25),
        make_sale_payload("a", NINE_AM, 50.25),
        make_sale_payload("a", "2024-03-01", 7),
    )
    job.catch_up()
    job.feed.send(make_sale_payload("b", "2024-03-20 12:00:00", 5))
    job.catch_up()
    job.feed.send(make_sale_payload("a", NINE_AM, 1))
    job.catch_up()

    assert_rows_equal(
        job.totals(),
        [
            (0, "a", naive_utc(NINE_AM), 150.5),
            (0, "a", naive_utc("2024-03-01"), 7.0),
            (1, "b", naive_utc("2024-03-20 12:00"), 5.0),
            (2, "a", naive_utc(NINE_AM), 151.5),
        ],
    )
    assert list(read_payloads(job.spark, job.output)[-1].items()) == [
        ("Id_salon", "a"),
        ("date_predict", "2024-03-01"),
        ("revenue_month", 1515.0),
        ("revenue_week", 303.0),
    ]
    assert "batch 0: published 2 messages" in caplog.text
    assert "batch 2: published 1 messages" in caplog.text


def test_runs_until_stopped_and_warns_on_missing_model(job, caplog):
    run_config = RunConfig(job.run.progress)
    model_path = str(job.folder / "model.pkl")
    query = forecasting.start_forecasts(
        job.spark, job.feed.topic, job.outlet, run_config, model_path
    )
    with running(query):
        for _ in range(2):
            job.feed.send(make_sale_payload("a", NINE_AM, 1))
            query.processAllAvailable()
        assert query.isActive

    assert "is missing; forecasting with the placeholder" in caplog.text
    first, second = read_payloads(job.spark, job.output)
    assert 20 <= first["revenue_month"] <= 30 and 10 <= second["revenue_week"] <= 14


def test_saved_python_model_scores_running_total(job):
    model_path = str(job.folder / "model.pkl")
    save_model(
        job.spark, lambda pdf: list(zip(pdf.total, pdf.create_date.dt.hour)), model_path
    )
    job.feed.send(
        make_sale_payload("a", NINE_AM, 1), make_sale_payload("a", NINE_AM, 2)
    )
    job.catch_up(model_path)
    [message] = read_payloads(job.spark, job.output)
    assert (message["revenue_month"], message["revenue_week"]) == (3.0, 9.0)


def test_task_retries_do_not_lose_or_double_count_totals(job):
    def flaky_model(pdf):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor was lost")
        return list(zip(pdf.total, pdf.total))

    model_path = str(job.folder / "model.pkl")
    save_model(job.spark, flaky_model, model_path)
    for _ in range(2):
        job.feed.send(*(make_sale_payload(salon, NINE_AM, 1) for salon in "abcdefgh"))
        job.catch_up(model_path)
    assert [m["revenue_month"] for m in read_payloads(job.spark, job.output)] == [
        1.0
    ] * 8 + [2.0] * 8


def test_invalid_messages_produce_null_keys_and_valid_json(job):
    # The last payload is synthetic malformed input.
    job.feed.send(make_sale_payload("a", NINE_AM, math.nan), b"junk")
    job.catch_up()
    assert_rows_equal(
        [tuple(message.values()) for message in read_payloads(job.spark, job.output)],
        [("a", "2024-03-01", None, None), (None, None, None, None)],
    )


def test_batch_replay_is_idempotent_across_sinks(job):
    options = {"grain": Grain.DAY, "quarantine": str(job.folder / "quarantine")}
    # The second payload is synthetic malformed input.
    job.feed.send(
        make_sale_payload("a", NINE_AM, 1),
        b"junk",
        make_sale_payload("a", NINE_AM, 1e30),
    )
    job.catch_up(**options)
    drop_last_commit(job.folder / "progress")
    job.feed.send(make_sale_payload("a", "2024-03-01 23:59:59", 2))
    job.catch_up(**options)

    assert_rows_equal(
        job.totals(),
        [
            (0, "a", naive_utc("2024-03-01"), 1.0),
            (1, "a", naive_utc("2024-03-01"), 3.0),
        ],
    )
    assert [m["revenue_month"] for m in read_payloads(job.spark, job.output)] == [
        10.0,
        30.0,
    ]
    assert job.output.read(job.spark).select("message_key").distinct().count() == 1
    assert_rows_equal(
        job.spark.read.parquet(options["quarantine"]).select(
            "msg_offset", "payload", "reason"
        ),
        [
            (1, b"junk", "malformed"),
            (2, make_sale_payload("a", NINE_AM, 1e30), "bad_amount"),
        ],
    )


def test_write_failure_fails_batch_and_restart_replays_it(job):
    blocking_file = job.folder / "output"
    blocking_file.write_text("a file where the topic's folder should be")
    job.feed.send(make_sale_payload("a", NINE_AM, 1))
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    blocking_file.unlink()
    job.catch_up()
    assert [m["revenue_month"] for m in read_payloads(job.spark, job.output)] == [10.0]
    assert job.totals().count() == 1


def test_oversized_message_is_dead_lettered_and_others_are_published(job, caplog):
    job.outlet = forecasting.ForecastSink(
        FolderTopic(job.output.path, max_payload_bytes=1_000_000)
    )
    job.feed.send(
        make_sale_payload("x" * 1_100_000, NINE_AM, 1),
        make_sale_payload("a", NINE_AM, 1),
    )
    job.catch_up()
    drop_last_commit(job.folder / "progress")
    job.catch_up()
    assert [
        message["Id_salon"] for message in read_payloads(job.spark, job.output)
    ] == ["a"]
    assert "batch 0: 1 messages were not published" in caplog.text
    [rejected] = (
        DeadLetterQueue(job.spark, f"{job.run.progress}/refusals").read().collect()
    )
    assert (rejected.reason, rejected.row.id_salon, rejected.row.total) == (
        "too_large",
        "x" * 1_100_000,
        1.0,
    )


def test_latest_starting_offset_applies_only_to_first_run(job):
    job.feed.send(make_sale_payload("before", NINE_AM, 1))
    job.catch_up(start="latest")
    job.feed.send(make_sale_payload("while stopped", NINE_AM, 1))
    job.catch_up(start="latest")
    assert [m["Id_salon"] for m in read_payloads(job.spark, job.output)] == [
        "while stopped"
    ]


@pytest.mark.parametrize("grain", Grain)
def test_lateness_policy_quarantines_sales_and_evicts_state(job, grain):
    job.spark.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
    )
    options = {
        "grain": grain,
        "lateness": LatenessPolicy(timedelta(days=8)),
        "quarantine": str(job.folder / "aside"),
    }
    try:
        job.feed.send(
            make_sale_payload("a", "2024-03-01", 1),
            make_sale_payload("a", "2037-01-01", 1),
            arrived=NINE_AM,
        )
        job.catch_up(**options)
        job.feed.send(
            make_sale_payload("a", "2024-03-01", 2), arrived="2024-03-09 00:00:00"
        )
        job.feed.send(
            make_sale_payload("a", "2024-03-01", 4),
            make_sale_payload("a", "2024-03-20", 8),
            arrived="2024-03-20",
        )
        state_metrics = job.catch_up(**options).lastProgress.stateOperators[0]
    finally:
        job.spark.conf.unset(
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
        )

    latest_df = job.outlet.latest(job.spark).select("date_predict", "total")
    assert_rows_equal(latest_df, [("2024-03-01", 3.0), ("2024-03-20", 8.0)])
    quarantined_df = job.spark.read.parquet(options["quarantine"]).select(
        "msg_offset", "reason"
    )
    assert_rows_equal(quarantined_df, [(1, "too_early"), (3, "too_late")])
    assert state_metrics.numRowsTotal == 1


def test_starting_totals_count_once_across_restarts(job):
    archive_df = make_sales_df(
        job.spark, [("a", NINE_AM, 100.0), ("archive only", NINE_AM, 5.0)]
    )
    totals_path = str(job.folder / "starting")
    for amount in (1, 2):
        forecasting.store_starting_totals(archive_df, totals_path, Grain.DAY)
        job.feed.send(make_sale_payload("a", NINE_AM, amount))
        job.catch_up(grain=Grain.DAY, starting_totals=totals_path)
    assert [m["revenue_month"] for m in read_payloads(job.spark, job.output)] == [
        1010.0,
        1030.0,
    ]


def test_new_model_release_is_loaded_without_restart(job, caplog):
    releases_path = str(job.folder / "releases")
    receipts_path = str(job.folder / "receipts")

    def append_row(path, table, *row):
        make_df(job.spark, [row], table).coalesce(1).write.mode("append").parquet(path)

    append_row(
        releases_path,
        "model_releases",
        1,
        naive_utc("2024-03-02"),
        0.0,
        10.0,
        0.0,
        1.0,
        [1.0] * 7,
    )
    stream_df = read_parquet_stream(job.spark, receipts_path, SCHEMAS["salon_receipts"])
    run_config = RunConfig(job.run.progress)
    query = forecasting.start_rollover_forecasts(
        stream_df, releases_path, job.outlet, run_config
    )
    with running(query):
        for day, slope in ((1, None), (2, None), (3, 100.0), (4, math.nan)):
            now = naive_utc(f"2024-03-0{day}")
            if slope:
                append_row(
                    releases_path,
                    "model_releases",
                    day,
                    now,
                    0.0,
                    slope,
                    0.0,
                    1.0,
                    [1.0] * 7,
                )
            append_row(
                receipts_path, "salon_receipts", "a", naive_utc(NINE_AM), 1.0, now
            )
            query.processAllAvailable()

    scored_df = job.history.read().select("total", "release_id", "revenue_month")
    assert_rows_equal(
        scored_df, [(1.0, None, 25.0), (2.0, 1, 20.0), (3.0, 3, 300.0), (4.0, 3, 400.0)]
    )
    assert "release 4 is damaged" in caplog.text
