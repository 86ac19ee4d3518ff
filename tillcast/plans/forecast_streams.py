"""Queries that run the streaming forecast job on stored input and return its published output."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.batch.sending import publish_sales
from tillcast.functions.times import timestamp_literal, utc_day
from tillcast.models.basic import MID_RANGE_MODEL, ForecastModel
from tillcast.models.releases import get_latest_release
from tillcast.models.store import save_model
from tillcast.operators.history import REVENUE_COLUMNS
from tillcast.operators.sales import Grain
from tillcast.plans.forecasts import FORECAST_COLUMNS
from tillcast.plans.inputs import (
    NUM_REPLAY_BATCHES,
    Workspace,
    build_arrival_replay,
    open_stored_topic,
    read_valid_releases,
)
from tillcast.sources.batch_log import BatchLog
from tillcast.sources.tables import read_table, table_path
from tillcast.streaming import dashboard
from tillcast.streaming.forecasting import (
    ForecastSink,
    start_forecasts,
    start_rollover_forecasts,
    store_starting_totals,
)
from tillcast.streaming.learning import start_online_learning
from tillcast.streaming.replay import (
    Replay,
    equal_time_boundaries,
    period_starts,
    run_replays,
    running,
)

_DAY_NAMES = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job with no model file, so with the placeholder: each key's last forecast."""
    work = Workspace(spark, "forecasts")
    replay = build_arrival_replay(spark, data_dir, "sale_messages")
    query = start_forecasts(
        spark, replay.topic, work.outlet(), work.run(), work.path("model.pkl")
    )
    run_replays(query, replay)
    return work.outlet().latest(spark).select(*FORECAST_COLUMNS)


def stream_forecast_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job with a model file and return the latest forecast per key.

    The model file holds the latest valid release.
    """
    work = Workspace(spark, "forecasts")
    if releases := read_valid_releases(spark, data_dir):
        save_model(spark, get_latest_release(releases), work.path("model.pkl"))
    return _run_forecast_job(spark, data_dir, work, work.path("model.pkl")).select(
        *FORECAST_COLUMNS
    )


def stream_forecast_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job on daily totals and return the latest forecast per salon and day.

    Invalid messages are quarantined.
    """
    work = Workspace(spark, "forecasts")
    forecasts = _run_forecast_job(
        spark,
        data_dir,
        work,
        MID_RANGE_MODEL,
        grain=Grain.DAY,
        quarantine=work.path("quarantine"),
    )
    return forecasts.select(
        "id_salon", "date_predict", "sale_count", "total", *REVENUE_COLUMNS
    )


def stream_forecast_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job seeded with archived totals, so late sales update the full day's total."""
    work = Workspace(spark, "forecasts")
    totals_path = work.path("starting_totals")
    store_starting_totals(
        read_table(spark, data_dir, "salon_receipts"), totals_path, Grain.DAY
    )
    forecasts = _run_forecast_job(
        spark,
        data_dir,
        work,
        MID_RANGE_MODEL,
        grain=Grain.DAY,
        strict=True,
        starting_totals=totals_path,
    )
    return forecasts.select(
        "id_salon", "date_predict", "starting_total", "total", *REVENUE_COLUMNS
    )


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the receipts, switching models as each release takes effect.

    Returns the latest forecast and its release id per salon and day.
    """
    work = Workspace(spark, "rollover")
    replay = build_arrival_replay(spark, data_dir, "salon_receipts")
    releases_path = table_path(data_dir, "model_releases")
    run_replays(
        start_rollover_forecasts(
            replay.stream(), releases_path, work.outlet(), work.run()
        ),
        replay,
    )
    forecasts = (
        work.outlet().latest(spark).withColumn("sale_date", utc_day("create_date"))
    )
    return forecasts.select(
        "id_salon", "sale_date", "total", "release_id", *REVENUE_COLUMNS
    )


def stream_online_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the model after each monthly batch of receipts and return one release per month."""
    work = Workspace(spark, "learning")
    receipts = read_table(spark, data_dir, "salon_receipts")
    replay = Replay(
        receipts, "received_at", period_starts(receipts, "received_at", "month")[1:]
    )
    run_replays(
        start_online_learning(replay.stream(), work.path("releases"), work.run()),
        replay,
    )
    releases = BatchLog(spark, work.path("releases")).read()
    factor_columns = {
        f"{day}_factor": F.col("weekday_factors")[i] for i, day in enumerate(_DAY_NAMES)
    }
    return releases.withColumns(factor_columns).drop("weekday_factors", "batch_id")


def receipts_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer, forecast job and dashboard consumer end to end.

    Returns the latest forecast per salon and day.
    """
    work = Workspace(spark, "end-to-end")
    sales_topic = work.topic("input")
    sink = ForecastSink(work.topic("output"))
    history_path = work.path("history")
    receipts = read_table(spark, data_dir, "salon_receipts")
    received_at = F.col("received_at")
    boundaries = [
        timestamp_literal(ts)
        for ts in equal_time_boundaries(receipts, "received_at", NUM_REPLAY_BATCHES)
    ]

    # The forecast job runs in the inner block so that it finishes before the consumer does.
    with running(
        dashboard.start_history(spark, sink.topic, history_path, work.run("reader"))
    ):
        query = start_forecasts(
            spark, sales_topic, sink, work.run(), MID_RANGE_MODEL, grain=Grain.DAY
        )
        with running(query):
            for start, end in pairwise([None, *boundaries, None]):
                remaining = (
                    receipts if start is None else receipts.where(received_at >= start)
                )
                publish_sales(
                    remaining if end is None else remaining.where(received_at < end),
                    sales_topic,
                )
                query.processAllAvailable()
    return dashboard.get_latest_daily_forecasts(BatchLog(spark, history_path).read())


def _run_forecast_job(
    spark: SparkSession,
    data_dir: str,
    work: Workspace,
    model: ForecastModel | str,
    **options,
) -> DataFrame:
    source = open_stored_topic(data_dir, "sale_messages")
    run_replays(
        start_forecasts(spark, source, work.outlet(), work.run(), model, **options)
    )
    return work.outlet().latest(spark)
