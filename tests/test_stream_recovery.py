"""Recovery tests for the non-forecasting streaming jobs, with a restart and replay for every batch."""

from datetime import date

import pytest

from tests.builders import (
    FakeTopic,
    naive_utc,
    forecast,
    drop_last_commit,
    make_sale_payload,
)
from tests.compare import assert_rows_equal
from tillcast.batch.daily_totals import daily_table
from tillcast.sources.batch_log import BatchLog
from tillcast.streaming import alerts, dashboard, totals
from tillcast.streaming.ingest import start_ingest
from tillcast.streaming.runner import RunConfig

NOON = "2024-03-01 12:00:00"


class RecoveryHarness:
    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.feed = FakeTopic(base_dir / "topic")
        self.table = str(base_dir / "table")
        self.run = RunConfig(str(base_dir / "progress"), catch_up=True)

    def catch_up(self, job, *args, **options):
        """Process new messages, then drop the last checkpoint commit and restart to force a replay."""
        job_args = args or (self.table,)
        job(
            self.spark, self.feed.topic, *job_args, self.run, **options
        ).awaitTermination()
        drop_last_commit(self.folder / "progress")
        job(
            self.spark, self.feed.topic, *job_args, self.run, **options
        ).awaitTermination()

    def log(self, *columns):
        return BatchLog(self.spark, self.table).read().select(*columns)


@pytest.fixture
def job(spark, tmp_path):
    return RecoveryHarness(spark, tmp_path)


def test_ingest_writes_each_message_to_exactly_one_table(job):
    quarantine_path = str(job.folder / "quarantine")
    for _ in range(2):
        job.feed.send(make_sale_payload("a", NOON, 1), None)
        job.catch_up(start_ingest, job.table, quarantine_path)
    assert_rows_equal(
        job.log("msg_offset", "sale_date"),
        [(0, date(2024, 3, 1)), (2, date(2024, 3, 1))],
    )
    rejected_df = job.spark.read.parquet(quarantine_path).select("msg_offset", "reason")
    assert_rows_equal(rejected_df, [(1, "empty"), (3, "empty")])


def test_deduplicates_sales_across_batches(job):
    job.feed.send(
        make_sale_payload("a", NOON, 100),
        make_sale_payload("a", NOON, 100.0),
        make_sale_payload("a", NOON, 0.0),
    )
    job.catch_up(totals.start_deduplicated_totals)
    job.feed.send(
        make_sale_payload("a", "2024-03-01T19:00:00+07:00", 100),
        make_sale_payload("a", NOON, -0.0),
    )
    job.feed.send(make_sale_payload("a", NOON, 5))
    job.catch_up(totals.start_deduplicated_totals)
    assert_rows_equal(
        daily_table(job.spark, job.table).read(), [("a", date(2024, 3, 1), 3, 105.0)]
    )


@pytest.mark.parametrize(
    ("once", "offsets"), [(False, [5, 5, 5, 6, 7]), (True, [5, 6, 7])]
)
def test_history_preserves_starting_offsets_across_restarts(job, once, offsets):
    def make_record(offset):
        return 0, offset, NOON, forecast("a", "d", 1.0)

    job.feed.deliver(make_record(4), make_record(5), make_record(5), make_record(7))
    job.catch_up(dashboard.start_history, start={0: 5}, once_per_record=once)
    job.feed.deliver(make_record(3), make_record(5), make_record(6))
    job.catch_up(dashboard.start_history, start="latest", once_per_record=once)
    assert_rows_equal(job.log("msg_offset"), [(offset,) for offset in offsets])


def test_stale_or_invalid_forecast_does_not_overwrite_current(job):
    job.feed.deliver(
        (0, 9, NOON, forecast("a", "2024-03-01", 2.0)),
        (0, 1, NOON, forecast("a", "?", 1.0)),
    )
    job.catch_up(dashboard.start_current_forecasts)
    job.feed.deliver(
        (1, 50, "2024-03-01 11:00:00", forecast("a", "2024-03-01", 1.0)),
        (0, 10, "2024-03-02 00:00:00", forecast("a", "2024-03-01", None)),
        (1, 0, NOON, forecast("a", "?", 3.0)),
    )
    job.catch_up(dashboard.start_current_forecasts)
    current_df = dashboard.current_forecasts_table(job.spark, job.table).read()
    assert_rows_equal(
        current_df.select("date_predict", "revenue_month"),
        [("2024-03-01", 2.0), ("?", 3.0)],
    )


def test_chart_points_aggregate_across_batches_and_ignore_redeliveries(job):
    first_record = (0, 0, NOON, forecast("a", "d", 1.0))
    job.feed.deliver(first_record, (0, 1, NOON, forecast("a", "d", 1.0)))
    job.catch_up(dashboard.start_chart)
    job.feed.deliver(
        first_record, (1, 0, "2024-03-01 12:59:59", forecast("b", "d", 7.0))
    )
    job.catch_up(dashboard.start_chart)
    points_df = dashboard.chart_points_table(job.spark, job.table).read()
    assert_rows_equal(points_df, [(naive_utc(NOON), 3, 1.0, 3.0, 7.0, 1.0, 1.0, 1.0)])


def test_detects_forecast_jumps_across_batches(job):
    initial_records = [
        (0, n, NOON, forecast("a", "d", revenue))
        for n, revenue in enumerate((10.0, 20.0, 5.0))
    ]
    job.feed.deliver(*initial_records)
    job.catch_up(alerts.start_jump_alerts)
    new_records = [
        (0, 3, NOON, forecast("a", "d", -1.0)),
        (0, 4, NOON, forecast("a", "e", 11.0)),
    ]
    job.feed.deliver(*initial_records, *new_records)
    job.catch_up(alerts.start_jump_alerts)
    jumps_df = job.log("msg_offset", "previous_month", "change_factor")
    assert_rows_equal(jumps_df, [(2, 20.0, 0.25), (4, 5.0, 2.2)])


def test_inactivity_alert_fires_once_and_closes_when_activity_resumes(job):
    def read_alerts():
        return alerts.read_inactivity_alerts(job.spark, job.table, job.run)

    job.feed.send(make_sale_payload("a", None, None), arrived="2024-03-01")
    job.feed.send(None, arrived="2024-03-03")
    job.catch_up(alerts.start_silence_alerts)
    assert_rows_equal(read_alerts(), [])

    for day, hours in (("2024-03-04", 72.0), ("2024-03-05", 96.0)):
        job.feed.send(None, arrived=day)
        job.catch_up(alerts.start_silence_alerts)
        assert_rows_equal(read_alerts(), [("a", naive_utc("2024-03-01"), None, hours)])

    job.feed.send(make_sale_payload("a", NOON, 1), arrived="2024-03-06")
    job.catch_up(alerts.start_silence_alerts)
    assert_rows_equal(
        read_alerts(), [("a", naive_utc("2024-03-01"), naive_utc("2024-03-06"), 120.0)]
    )
    assert_rows_equal(job.log("batch_id"), [(1,), (3,)])


@pytest.mark.parametrize("sales_first", [True, False])
def test_detects_unmatched_sales_regardless_of_topic_arrival_order(job, sales_first):
    forecast_source = FakeTopic(job.folder / "answers")

    def send_sales():
        job.feed.send(
            *(make_sale_payload(salon, NOON, 1) for salon in ("in time", "too slow")),
            arrived=NOON
        )
        job.feed.send(
            make_sale_payload("waiting", NOON, 1), arrived="2024-03-01 13:00:00"
        )

    def send_forecasts():
        forecast_source.send(
            forecast("in time", "2024-03-01", None), arrived="2024-03-01 12:10:00"
        )
        forecast_source.send(
            forecast("too slow", "2024-03-01", 1), arrived="2024-03-01 12:10:00.000001"
        )
        forecast_source.send(
            forecast("other", "2024-03-01", 1), arrived="2024-03-01 13:05:00"
        )

    for send in (
        (send_sales, send_forecasts) if sales_first else (send_forecasts, send_sales)
    ):
        send()
        job.catch_up(alerts.start_unanswered_alerts, forecast_source.topic, job.table)

    assert_rows_equal(job.log("id_salon"), [("too slow",)])
    unmatched_df = alerts.read_unmatched_sales(
        job.spark, job.table, job.run, topics_ended=True
    )
    assert_rows_equal(unmatched_df.select("id_salon"), [("too slow",), ("waiting",)])
    state_df = alerts.get_state_table(job.spark, job.run).read()
    assert_rows_equal(state_df.select("id_salon"), [("waiting",), ("other",)])
