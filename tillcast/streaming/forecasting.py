"""The main job: aggregate sales into running totals and publish a forecast per updated total."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.numbers import zero_if_null
from tillcast.functions.times import from_epoch_micros, utc_month
from tillcast.models.basic import ForecastModel
from tillcast.models.releases import ReleaseSchedule, read_releases, releases_during
from tillcast.models.store import load_model_or_placeholder
from tillcast.operators.history import FORECAST_KEY, null_safe_join
from tillcast.operators.messages import (
    select_valid_sales,
    encode_forecasts,
    select_rejected_messages,
)
from tillcast.operators.sales import Grain, sale_totals, filter_valid_sales
from tillcast.sources.batch_log import BatchId, BatchLog
from tillcast.sources.history import ForecastHistory
from tillcast.sources.publishing import publish
from tillcast.sources.scratch import cached
from tillcast.sources.tables import SCHEMAS
from tillcast.sources.topics import POSITION_COLUMNS, StartingOffsets, Topic
from tillcast.sources.versioned_table import VersionedTable
from tillcast.streaming.figures import BatchMetrics
from tillcast.streaming.runner import (
    BatchHandler,
    RunConfig,
    follow,
    start_job,
    start_job_with_branch,
)
from tillcast.streaming.totals import LatenessPolicy, validate_sales


@dataclass(frozen=True)
class ForecastSink:
    """A sink that writes forecasts to a topic and, if ``history`` is set, to a history table.

    Messages contain only the four published fields. The history also stores the full key, total
    and batch, and is written first so that it includes everything published. If ``merge_every``
    is set, the history is compacted whenever that many batches accumulate. Messages the topic
    rejects go to the dead-letter path ``refusals``, by default ``<run.progress>/refusals``.
    """

    topic: Topic
    history: str | None = None
    refusals: str | None = None
    merge_every: int | None = None

    def sender(self, spark: SparkSession, run: RunConfig) -> BatchHandler:
        """Build the handler that writes each batch's forecasts during one job run."""
        history = self.history and ForecastHistory(
            spark, self.history, self.merge_every
        )
        sink = replace(self, refusals=self.refusals or f"{run.progress}/refusals")

        def write_batch(forecasts: DataFrame, batch: BatchId) -> None:
            if history:
                timestamped = forecasts.withColumn("written_at", F.current_timestamp())
                forecasts = history.append(timestamped, batch)
            sink.publish(forecasts, batch)

        return write_batch

    def publish(self, forecasts: DataFrame, batch: BatchId) -> None:
        publish(encode_forecasts(forecasts), self.topic, batch, self.refusals)

    def latest(self, spark: SparkSession) -> DataFrame:
        """Return the latest forecast written for each key."""
        return BatchLog(spark, self.history).latest([*FORECAST_KEY, "date_predict"])


def start_forecasts(
    spark: SparkSession,
    source: Topic,
    sink: ForecastSink,
    run: RunConfig,
    model: ForecastModel | str,
    *,
    grain: Grain = Grain.INSTANT,
    start: StartingOffsets = "earliest",
    strict: bool = False,
    quarantine: str | None = None,
    lateness: LatenessPolicy | None = None,
    starting_totals: str | None = None,
    figures: str | None = None,
    trace: str | None = None,
) -> StreamingQuery:
    """Sum sales per salon and time, and publish a new forecast whenever a total changes.

    By default no message is dropped: unparseable fields become null keys, and a sale of any age
    updates its total, so state grows without bound.

    Args:
        model: A model, or the path of a model file. If the file is missing or corrupt, the job
            warns and falls back to the placeholder.
        grain: Whether to aggregate by exact timestamp or by UTC day.
        start: Starting offsets to use when there is no checkpoint.
        strict: Drop messages that don't contain a valid sale.
        quarantine: Drop invalid messages and append them, with the reason, to this table path.
        lateness: Also drop sales that are too late or too early, and evict old totals from state.
        starting_totals: A table from :func:`store_starting_totals`, at the same grain.
        figures: Where to store the :class:`BatchMetrics` of every batch.
        trace: A table to append each message's partition, offset and key to, for
            :func:`join_trace_to_forecasts`.
    """
    if isinstance(model, str):
        model = load_model_or_placeholder(spark, model)
    write_batch = sink.sender(spark, run)
    decoded = validate_sales(
        follow(spark, source, run, start), strict or bool(quarantine), lateness
    )
    totals = (lateness.totals if lateness else sale_totals)(
        select_valid_sales(decoded), grain
    )

    def forecast_batch(updated_totals: DataFrame, batch: BatchId) -> None:
        if not starting_totals:
            write_batch(model.forecast(updated_totals), batch)
            return
        with cached(updated_totals):
            write_batch(
                model.forecast(_add_starting_totals(updated_totals, starting_totals)),
                batch,
            )

    def forecast_and_audit(
        updated_totals: DataFrame, messages: DataFrame, batch: BatchId
    ) -> None:
        if quarantine:
            BatchLog(spark, quarantine).append(
                select_rejected_messages(messages), batch
            )
        if trace:
            key = ("id_salon", Grain(grain).key_time().alias("create_date"))
            BatchLog(spark, trace).append(
                select_valid_sales(messages).select(*POSITION_COLUMNS, *key), batch
            )
        forecast_batch(updated_totals, batch)
        if figures:
            BatchMetrics(spark, figures).count(messages, updated_totals, batch)

    if not (quarantine or figures or trace):
        return start_job(totals, forecast_batch, run)
    payload_if_rejected = F.when(F.col("reason").isNotNull(), F.col("payload"))
    audit_records = decoded.withColumn("payload", payload_if_rejected).drop(
        "message_key"
    )
    branch = audit_records if figures or trace else select_rejected_messages(decoded)
    start_query = partial(
        start_job_with_branch, totals, branch, forecast_and_audit, run
    )
    return (
        BatchMetrics(spark, figures).watch(start_query, run)
        if figures
        else start_query()
    )


def join_trace_to_forecasts(spark: SparkSession, trace: str, history: str) -> DataFrame:
    """Join each traced message to the forecast produced for its key in the same batch."""
    messages, forecasts = (BatchLog(spark, path).read() for path in (trace, history))
    return null_safe_join(messages, forecasts, key=("batch_id", *FORECAST_KEY))


def store_starting_totals(archive: DataFrame, path: str, grain: Grain) -> None:
    """Store the archive's totals for :func:`start_forecasts`, unless the table already exists."""
    table = _starting_totals_table(archive.sparkSession, path)
    if not table.exists():
        table.replace(sale_totals(filter_valid_sales(archive), grain))


def start_rollover_forecasts(
    receipts: DataFrame, releases_path: str, sink: ForecastSink, run: RunConfig
) -> StreamingQuery:
    """Forecast daily totals of streamed ``receipts`` using the active model release.

    The table at ``releases_path`` is reloaded for every batch, so a new version takes effect
    without a restart. The release is selected by each total's last update time and recorded
    with the forecast.
    """
    last_received = F.max("received_at").alias("received_at")
    totals = sale_totals(filter_valid_sales(receipts), Grain.DAY, last_received)
    write_batch = sink.sender(receipts.sparkSession, run)

    def forecast_batch(updated_totals: DataFrame, batch: BatchId) -> None:
        releases = updated_totals.sparkSession.read.schema(
            SCHEMAS["model_releases"]
        ).parquet(releases_path)
        with cached(updated_totals):
            received_micros = F.unix_micros("received_at")
            time_range = updated_totals.agg(
                F.min(received_micros), F.max(received_micros)
            ).first()
            active_releases = releases_during(
                releases, *(from_epoch_micros(bound or 0) for bound in time_range)
            )
            schedule = ReleaseSchedule(read_releases(active_releases), "received_at")
            write_batch(schedule.forecast(updated_totals), batch)

    return start_job(totals, forecast_batch, run)


def _starting_totals_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, utc_month("create_date"))


def _add_starting_totals(updated_totals: DataFrame, path: str) -> DataFrame:
    """Add archived totals to the output. They never enter state, which avoids double counting."""
    table = _starting_totals_table(updated_totals.sparkSession, path)
    archived = table.read(table.partitions_of(updated_totals)).withColumnsRenamed(
        {"total": "starting_total", "sale_count": "starting_count"}
    )
    total = F.col("total")
    starting_total = F.col("starting_total")
    return (
        updated_totals.join(archived, list(FORECAST_KEY), "left")
        .withColumns(
            {
                "total": F.coalesce(total + starting_total, total, starting_total),
                "sale_count": F.col("sale_count") + zero_if_null("starting_count"),
            }
        )
        .drop("starting_count")
    )
