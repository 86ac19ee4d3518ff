"""Fault injection queries that show how the forecast job handles failures on real data."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.times import DAY, utc_day
from tillcast.models.basic import MID_RANGE_MODEL
from tillcast.models.store import load_model_or_placeholder, save_model
from tillcast.operators.history import FORECAST_KEY, REVENUE_COLUMNS
from tillcast.operators.sales import Grain, sale_totals
from tillcast.plans.inputs import Workspace, read_archived_sales
from tillcast.sources import files
from tillcast.sources.batch_log import BatchId, BatchLog
from tillcast.sources.tables import read_table
from tillcast.streaming.forecasting import ForecastSink, start_forecasts
from tillcast.streaming.replay import Replay, run_replays

STOP_AT = datetime(2025, 7, 24, tzinfo=UTC)
_OUTAGE_MESSAGE = "the restart drill took the output topic down"


def forecast_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the daily totals with a valid, a missing and a corrupt model file."""
    workspace = Workspace(spark, "fallback")
    save_model(spark, MID_RANGE_MODEL, workspace.path("good"))
    files.create_file(spark, workspace.path("damaged"), b"\x00 not a model")
    totals = sale_totals(read_archived_sales(spark, data_dir), Grain.DAY)

    def score_scenario(scenario: str) -> DataFrame:
        model = load_model_or_placeholder(spark, workspace.path(scenario))
        return model.forecast(totals).select(
            F.lit(scenario).alias("scenario"),
            "id_salon",
            utc_day("create_date").alias("sale_date"),
            "total",
            F.lit(model.scored_by).alias("scored_by"),
            *REVENUE_COLUMNS,
        )

    return reduce(
        DataFrame.unionByName, map(score_scenario, ("good", "missing", "damaged"))
    )


def stream_forecast_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Fail the job mid-batch, restart it, and return each key's total at failure and at the end.

    Publishing fails in the last batch before ``stop_at``. That batch is already written to the
    history but not committed, so the restarted job must reprocess it without double counting.
    """
    workspace = Workspace(spark, "restart")
    sink = workspace.outlet()
    history = BatchLog(spark, workspace.outlet().history)
    boundaries = [stop_at - 7 * DAY, stop_at]
    replay = Replay(
        read_table(spark, data_dir, "sale_messages"), "broker_time", boundaries
    )
    initial_batches = [
        number for number in replay.instalments if number < len(boundaries)
    ]

    def run_job(job_sink: ForecastSink, batches: list[int]) -> None:
        query = start_forecasts(
            spark, replay.topic, job_sink, workspace.run(), MID_RANGE_MODEL, strict=True
        )
        run_replays(query, replay, order=batches)

    try:
        run_job(
            _FailingSink(sink.topic, sink.history, fails_in=len(initial_batches) - 1),
            initial_batches,
        )
    except StreamingQueryException as exc:
        if _OUTAGE_MESSAGE not in str(exc):
            raise
    stop_batch_id = max(history.batch_numbers(), default=-1)
    run_job(sink, replay.instalments[len(initial_batches) :])

    batch_id = F.col("batch_id")
    total_at_stop = F.max_by(
        "total", F.when(batch_id <= stop_batch_id, batch_id)
    ).alias("total_at_stop")
    final_values = (
        F.max_by(name, batch_id).alias(name) for name in ("total", *REVENUE_COLUMNS)
    )
    return history.read().groupBy(*FORECAST_KEY).agg(total_at_stop, *final_values)


@dataclass(frozen=True)
class _FailingSink(ForecastSink):
    """Sink that writes the history normally but fails to publish batch number ``fails_in``."""

    fails_in: int = 0

    def publish(self, forecasts: DataFrame, batch: BatchId) -> None:
        if batch.number == self.fails_in:
            raise ConnectionError(_OUTAGE_MESSAGE)
        super().publish(forecasts, batch)
