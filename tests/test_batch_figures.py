"""Tests for the per-batch metrics recorded by the forecast job."""

import time
from datetime import timedelta

from tests.builders import FakeTopic, drop_last_commit, make_sale_payload
from tests.compare import connect_duckdb, collect_rows
from tillcast.models.basic import MID_RANGE_MODEL
from tillcast.operators.sales import Grain
from tillcast.plans.sql import with_shared_ctes
from tillcast.sources.topics import FolderTopic
from tillcast.streaming.figures import BatchMetrics
from tillcast.streaming.forecasting import ForecastSink, start_forecasts
from tillcast.streaming.runner import RunConfig
from tillcast.streaming.totals import LatenessPolicy

WEEKLY_FIGURES_AND_STATE_BOUNDS = with_shared_ctes("""
WITH judged AS (
    SELECT *, date_trunc('week', broker_time)::DATE AS week, create_date::DATE AS day, CASE
        WHEN NOT coalesce(id_salon IS NOT NULL AND day IS NOT NULL AND abs(total) < 1e16, false)
            THEN 'rejected'
        WHEN create_date < broker_time - INTERVAL 8 DAY THEN 'late'
        WHEN create_date > broker_time + INTERVAL 1 DAY THEN 'early' END AS fate
    FROM decoded_sales
), sums AS (
    SELECT day, min(week) AS since FROM judged WHERE fate IS NULL GROUP BY id_salon, day
)
SELECT * EXCLUDE (clock),
       (SELECT count(*) FROM sums WHERE since <= week AND day + INTERVAL 9 DAY > clock),
       (SELECT count(*) FROM sums WHERE since <= week)
FROM (
    SELECT week, count(*), count(*) FILTER (fate = 'rejected'), count(*) FILTER (fate = 'late'),
           count(*) FILTER (fate = 'early'), count(*) FILTER (fate IS NULL),
           count(DISTINCT (id_salon, day)) FILTER (fate IS NULL), max(broker_time) AS clock
    FROM judged GROUP BY week
) ORDER BY week
""")


def test_records_metrics_exactly_once_despite_replays_and_lost_reports(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    source = FakeTopic(tmp_path / "input")
    metrics = BatchMetrics(session, str(tmp_path / "figures"))

    def run_forecast_job() -> None:
        sink = ForecastSink(FolderTopic(f"{tmp_path}/out"))
        run_config = RunConfig(f"{tmp_path}/progress", True)
        options = {"grain": Grain.DAY, "lateness": LatenessPolicy(timedelta(days=2))}
        tables = {"figures": metrics.path, "quarantine": f"{tmp_path}/bad"}
        query = start_forecasts(
            session,
            source.topic,
            sink,
            run_config,
            MID_RANGE_MODEL,
            **options,
            **tables,
        )
        query.awaitTermination()
        deadline = time.monotonic() + 20
        while session.streams._jsqm.listListeners():
            assert time.monotonic() < deadline, "the listener should leave with its job"
            time.sleep(0.05)

    days = ("2024-03-01", "2024-03-01", "2024-02-29", "2024-01-01", "2024-04-01")
    source.send(
        *(make_sale_payload("a", day, 1) for day in days),
        b"broken",
        arrived="2024-03-01",
    )
    with monkeypatch.context() as patch:
        patch.setattr(BatchMetrics, "report", lambda *_: None)
        run_forecast_job()
    drop_last_commit(tmp_path / "progress")
    source.send(make_sale_payload("a", "2024-03-20", 1), arrived="2024-03-20")
    run_forecast_job()
    # Simulate a partition lagging by weeks: the record is on time relative to its broker
    # timestamp, but the state for its day has already been evicted.
    source.deliver((1, 0, "2024-03-01", make_sale_payload("a", "2024-03-01", 1)))
    run_forecast_job()

    counters = (
        "input rejected late early counted forecast state released dropped".split()
    )
    assert sorted(
        collect_rows(
            metrics.read().select("batch_id", *(f"{c}_count" for c in counters))
        )
    ) == [
        (0, 6, 1, 1, 1, 3, 2, 2, None, None),
        (1, 0, 0, 0, 0, 0, 0, 2, 0, 0),
        (2, 1, 0, 0, 0, 1, 1, 3, 0, 0),
        (3, 0, 0, 0, 0, 0, 0, 1, 2, 0),
        (4, 1, 0, 0, 0, 1, 0, 1, 0, 1),
    ]
