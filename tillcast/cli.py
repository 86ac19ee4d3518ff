"""Command-line interface: ``python -m tillcast <command>``.

A topic is ``kafka://<servers>/<name>`` or a directory. Tables are Parquet files or directories.
"""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.batch import resizing, salon_ids, sending, upkeep
from tillcast.batch.auditing import audit_delivery
from tillcast.batch.backfill import backfill
from tillcast.batch.catching_up import republish_missed
from tillcast.batch.daily_totals import DailyTotals, daily_table
from tillcast.batch.exact_totals import ExactTotals
from tillcast.batch.retraining import retrain_monthly
from tillcast.models.basic import ForecastModel
from tillcast.models.salon_models import train_levels
from tillcast.models.store import load_model, load_model_or_placeholder, save_model
from tillcast.models.trees import train_trees
from tillcast.operators.downsampling import downsample_chart
from tillcast.operators.repairs import repair_sales
from tillcast.operators.sales import Grain, filter_valid_sales
from tillcast.plans.catalog import QUERIES
from tillcast.session import build_session
from tillcast.sources.backlog import stage_backlog
from tillcast.sources.batch_log import BatchLog
from tillcast.sources.history import ForecastHistory, Lookup
from tillcast.sources.publishing import DeadLetterQueue
from tillcast.sources.tables import SCHEMAS
from tillcast.sources.topics import (
    ARRIVAL_ORDER,
    StartingOffsets,
    read_parquet_stream,
    open_topic,
)
from tillcast.sources.versioned_table import VersionedTable
from tillcast.streaming import alerts, dashboard, forecasting, totals
from tillcast.streaming.figures import BatchMetrics
from tillcast.streaming.ingest import start_ingest
from tillcast.streaming.learning import start_online_learning
from tillcast.streaming.runner import RunConfig, TableJob
from tillcast.streaming.saved_state import SavedState
from tillcast.streaming.tiers import Tiers, start_tiered_forecasts

Command = Callable[[SparkSession, Namespace], StreamingQuery | DataFrame | None]

# Streaming jobs that only need a source topic and a sink table.
TABLE_JOBS: dict[str, tuple[TableJob, str]] = {
    "running-totals": (
        totals.start_running_totals,
        "Log every change to a salon's sums.",
    ),
    "deduplicated-totals": (
        totals.start_deduplicated_totals,
        "Keep daily sums without resends.",
    ),
    "sliding-weeks": (
        totals.start_sliding_weeks,
        "Log revenue over every seven-day span.",
    ),
    "run-rates": (
        totals.start_run_rates,
        "Log each month as projected from its sales so far.",
    ),
    "hot-salons": (
        totals.start_hot_salons,
        "Log the salons that dominate a week's traffic.",
    ),
    "silence-alerts": (
        alerts.start_silence_alerts,
        "Alert on salons silent for over two days.",
    ),
    "jump-alerts": (
        alerts.start_jump_alerts,
        "Alert on forecasts that double or halve.",
    ),
    "current-forecasts": (
        dashboard.start_current_forecasts,
        "Keep each day's newest forecast.",
    ),
    "chart": (dashboard.start_chart, "Keep hourly chart points for both forecasts."),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    if options.command is None:
        for name, query in QUERIES.items():
            print(f"{name}: {_docstring_summary(query)}")
        return
    result = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    if isinstance(result, StreamingQuery):
        try:
            result.awaitTermination()
        finally:
            result.stop()
    elif isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(options.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Name the ready-made queries.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Command, *path_args: str, help_text: str = ""
    ) -> argparse.ArgumentParser:
        help_text = help_text or _docstring_summary(command)
        sub = subparsers.add_parser(name, help=help_text, description=help_text)
        sub.set_defaults(command=command)
        for arg in path_args:
            if arg.endswith("topic"):
                sub.add_argument(
                    arg, type=open_topic, help="kafka://<servers>/<name> or a folder"
                )
            else:
                sub.add_argument(arg)
        return sub

    sub = _add_streaming_args(
        add_command("forecast", _forecast, "input_topic", "output_topic"), start=True
    )
    _add_forecast_args(sub)
    sub.add_argument("--grain", type=Grain, choices=list(Grain), default=Grain.INSTANT)
    sub.add_argument(
        "--quarantine", help="table for unusable messages, which then touch no sum"
    )
    sub.add_argument(
        "--lateness-days", type=float, help="ignore later sales and bound the state"
    )
    sub.add_argument(
        "--archive", help="receipts whose sums the running totals start from"
    )
    sub.add_argument("--figures", help="folder that keeps the figures of every batch")
    sub.add_argument("--trace", help="table that records which batch took each message")

    sub = _add_streaming_args(
        add_command(
            "forecast-tiered", _forecast_tiered, "input_topic", "output_topic", "table"
        )
    )
    _add_forecast_args(sub)
    sub.add_argument(
        "--idle-hours", type=float, default=48, help="when a sum moves to the table"
    )
    sub.add_argument(
        "--shards-per-day", type=int, help="state rows for the keys of one day"
    )

    sub = _add_display_args(
        add_command("resize", _resize, "input_topic", "old_progress", "new_progress")
    )
    sub.add_argument("partitions", type=int)
    sub.add_argument("--grain", type=Grain, choices=list(Grain), default=Grain.INSTANT)
    sub.add_argument(
        "--strict", action="store_true", help="the job ran with a quarantine"
    )
    sub.add_argument(
        "--lateness-days", type=float, help="the limit that the job ran with"
    )
    _add_display_args(add_command("read-state", _read_state, "progress"))
    _add_display_args(add_command("read-figures", _read_batch_metrics, "figures"))
    sub = add_command("stage-backlog", _stage_backlog, "topic", "folder")
    sub.add_argument("--batch-messages", type=int, required=True)

    sub = _add_streaming_args(
        add_command("history", _record_history, "topic", "table"), start=True
    )
    sub.add_argument(
        "--merge-every", type=int, help="merge the history after so many batches"
    )
    sub.add_argument(
        "--once-per-record", action="store_true", help="drop repeated deliveries"
    )
    _add_streaming_args(add_command("ingest", _ingest, "topic", "table", "quarantine"))
    sub = _add_streaming_args(
        add_command(
            "closed-days", _aggregate_closed_days, "topic", "table", "set_aside"
        )
    )
    sub.add_argument("--lateness-days", type=float, default=8)
    _add_streaming_args(
        add_command(
            "unanswered-alerts",
            _alert_unmatched_sales,
            "input_topic",
            "output_topic",
            "table",
        )
    )
    sub = _add_streaming_args(
        add_command(
            "rollover", _forecast_with_rollover, "receipts", "releases", "output_topic"
        )
    )
    sub.add_argument(
        "--history", help="table that keeps every forecast with its release"
    )
    _add_streaming_args(add_command("learn", _train_online, "receipts", "releases"))
    for name, (job, help_text) in TABLE_JOBS.items():
        sub = _add_streaming_args(
            add_command(name, _start_table_job, "topic", "table", help_text=help_text)
        )
        sub.set_defaults(job=job)

    sub = add_command("send-sales", _send_sales, "receipts", "topic")
    sub.add_argument("--set-aside", help="table for the rows that can't be sent")
    add_command("send-repaired", _send_repaired, "quarantine", "topic")
    sub = add_command("send-forecasts", _send_forecasts, "history", "topic")
    sub.add_argument(
        "--refusals", help="folder for the forecasts that the topic refuses"
    )
    add_command("resend", _resend, "refusals", "topic")
    _add_display_args(
        add_command("audit-delivery", _audit_delivery, "history", "topic")
    )
    sub = add_command("republish", _republish, "input_topic", "output_topic", "model")
    sub.add_argument(
        "--to", type=open_topic, help="publish here instead of to the output topic"
    )
    sub = add_command("backfill", _backfill, "receipts", "table", "model")
    sub.add_argument("--first", type=date.fromisoformat, help="first day to replace")
    sub.add_argument("--last", type=date.fromisoformat, help="last day to replace")
    sub = add_command("merge-totals", _merge_totals, "topic", "table")
    sub.add_argument(
        "--archive", help="receipts to create the table from, if it doesn't exist"
    )
    add_command("merge-ids", _merge_ids, "table", "salons", "output_topic", "model")
    sub = _add_display_args(add_command("exact-totals", _exact_totals, "table"))
    sub.add_argument("--add", help="receipts to take in first")
    sub.add_argument(
        "--period", choices=("day", "week", "month", "quarter", "year"), default="day"
    )
    add_command("merge-history", _merge_history, "history")
    sub = _add_display_args(add_command("look-up", _look_up, "history"))
    sub.add_argument("--salon")
    sub.add_argument("--first", type=date.fromisoformat, help="first day of sales")
    sub.add_argument("--last", type=date.fromisoformat, help="last day of sales")
    sub = _add_display_args(add_command("downsample", _downsample, "history"))
    sub.add_argument("--points", type=int, default=500, help="most points per line")
    sub = add_command("compact", _compact, "history", "table")
    sub.add_argument(
        "--keep-revisions-from", type=datetime.fromisoformat, required=True
    )
    sub = add_command("train", _train, "receipts", "model")
    sub.add_argument(
        "--through", type=date.fromisoformat, required=True, help="last day to use"
    )
    sub.add_argument(
        "--trees", action="store_true", help="train boosted trees into a model folder"
    )
    sub = _add_display_args(add_command("retrain", _retrain, "receipts", "releases"))
    sub.add_argument(
        "--since", type=date.fromisoformat, default=date.min, help="first run date"
    )

    sub = _add_display_args(add_command("query", _query))
    sub.add_argument("name", choices=QUERIES, metavar="name")
    sub.add_argument("data_dir")
    _add_display_args(add_command("read-topic", _read_topic, "topic"))
    _add_display_args(add_command("read-table", _read_table, "table"))
    add_command("unused-folders", _list_unused_folders, "table")
    return parser


def _forecast(spark: SparkSession, options: Namespace) -> StreamingQuery:
    """Aggregate sales by salon and time, and publish a forecast for every updated total."""
    starting_totals_path = options.archive and f"{options.progress}/starting_totals"
    if starting_totals_path:
        archive_df = spark.read.parquet(options.archive)
        forecasting.store_starting_totals(
            archive_df, starting_totals_path, options.grain
        )
    return forecasting.start_forecasts(
        spark,
        options.input_topic,
        _build_sink(options),
        _run(options),
        _model(spark, options),
        grain=options.grain,
        start=options.start,
        quarantine=options.quarantine,
        lateness=_parse_lateness(options),
        starting_totals=starting_totals_path,
        figures=options.figures,
        trace=options.trace,
    )


def _forecast_tiered(spark: SparkSession, options: Namespace) -> StreamingQuery:
    """Forecast with unlimited lateness and bounded state by evicting idle totals to a table."""
    tiers = Tiers(
        options.table, timedelta(hours=options.idle_hours), options.shards_per_day
    )
    return start_tiered_forecasts(
        spark,
        options.input_topic,
        _build_sink(options),
        _run(options),
        _model(spark, options),
        tiers,
    )


def _resize(spark: SparkSession, options: Namespace) -> DataFrame:
    """Repartition a stopped job's state and show any mismatched totals."""
    checkpoint_dirs = (options.old_progress, options.new_progress)
    job_options = {
        "grain": options.grain,
        "strict": options.strict,
        "lateness": _parse_lateness(options),
    }
    return resizing.resize_job(
        spark, options.input_topic, *checkpoint_dirs, options.partitions, **job_options
    )


def _read_state(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the running totals in the forecast job's checkpointed state."""
    return SavedState(spark, RunConfig(options.progress)).sums()


def _read_batch_metrics(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the forecast job's micro-batch metrics, latest first."""
    return BatchMetrics(spark, options.figures).read().orderBy(F.desc("batch_id"))


def _stage_backlog(spark: SparkSession, options: Namespace) -> None:
    """Copy a topic to a directory of files small enough for --batch-messages."""
    stage_backlog(options.topic.read(spark), options.folder, options.batch_messages)


def _record_history(spark: SparkSession, options: Namespace) -> StreamingQuery:
    """Append every forecast on the output topic to a history table."""
    return dashboard.start_history(
        spark,
        options.topic,
        options.table,
        _run(options),
        start=options.start,
        once_per_record=options.once_per_record,
        merge_every=options.merge_every,
    )


def _ingest(spark: SparkSession, options: Namespace) -> StreamingQuery:
    """Ingest the input topic into a typed sales table and quarantine invalid messages."""
    return start_ingest(
        spark, options.topic, options.table, options.quarantine, _run(options)
    )


def _aggregate_closed_days(spark: SparkSession, options: Namespace) -> StreamingQuery:
    """Maintain daily totals with a lateness threshold."""
    return totals.start_closed_days(
        spark,
        options.topic,
        options.table,
        options.set_aside,
        _run(options),
        _parse_lateness(options),
    )


def _alert_unmatched_sales(spark: SparkSession, options: Namespace) -> StreamingQuery:
    """Alert on sales with no matching forecast within ten minutes."""
    return alerts.start_unanswered_alerts(
        spark, options.input_topic, options.output_topic, options.table, _run(options)
    )


def _forecast_with_rollover(spark: SparkSession, options: Namespace) -> StreamingQuery:
    """Stream receipts from a directory and forecast with the active model release."""
    receipts_df = read_parquet_stream(
        spark, options.receipts, SCHEMAS["salon_receipts"]
    )
    sink = forecasting.ForecastSink(options.output_topic, options.history)
    return forecasting.start_rollover_forecasts(
        receipts_df, options.releases, sink, _run(options)
    )


def _train_online(spark: SparkSession, options: Namespace) -> StreamingQuery:
    """Stream receipts from a directory and refit a model release after every micro-batch."""
    receipts_df = read_parquet_stream(
        spark, options.receipts, SCHEMAS["salon_receipts"]
    )
    return start_online_learning(receipts_df, options.releases, _run(options))


def _start_table_job(spark: SparkSession, options: Namespace) -> StreamingQuery:
    return options.job(spark, options.topic, options.table, _run(options))


def _send_sales(spark: SparkSession, options: Namespace) -> None:
    """Replay a table of sales into the input topic."""
    sending.publish_sales(
        spark.read.parquet(options.receipts), options.topic, options.set_aside
    )


def _send_repaired(spark: SparkSession, options: Namespace) -> None:
    """Repair recoverable quarantined messages and publish them to the input topic."""
    sending.publish_sales(
        repair_sales(spark.read.parquet(options.quarantine)), options.topic
    )


def _send_forecasts(spark: SparkSession, options: Namespace) -> None:
    """Publish a stored forecast history to the output topic."""
    sending.publish_history(
        _load_table(spark, options.history), options.topic, options.refusals
    )


def _resend(spark: SparkSession, options: Namespace) -> None:
    """Resend the dead-lettered messages that the topic now accepts, once each."""
    DeadLetterQueue(spark, options.refusals).resend(options.topic)


def _audit_delivery(spark: SparkSession, options: Namespace) -> DataFrame:
    """List forecasts in a history table that are missing or duplicated on the output topic."""
    return audit_delivery(_load_table(spark, options.history), options.topic)


def _republish(spark: SparkSession, options: Namespace) -> None:
    """Publish a new forecast for each salon and day whose latest forecast is missing or stale."""
    target_topic = options.to or options.output_topic
    model = load_model(spark, options.model)
    republish_missed(
        spark, options.input_topic, options.output_topic, target_topic, model
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Score the archive's daily totals with a saved model, overwriting the given date range."""
    model = load_model(spark, options.model)
    receipts_df = spark.read.parquet(options.receipts)
    backfill(receipts_df, options.table, model, options.first, options.last)


def _merge_totals(spark: SparkSession, options: Namespace) -> None:
    """Merge the topic's new sales into a daily totals table."""
    daily_totals = DailyTotals(spark, options.table)
    if options.archive and not daily_totals.table.exists():
        daily_totals.load_archive(spark.read.parquet(options.archive))
    daily_totals.merge(options.topic.read(spark))


def _merge_ids(spark: SparkSession, options: Namespace) -> None:
    """Merge daily totals for misspelled IDs into the correct salon and publish the corrections."""
    table = daily_table(spark, options.table)
    salons_df = spark.read.parquet(options.salons)
    salon_ids.merge_ids(
        table, salons_df, options.output_topic, load_model(spark, options.model)
    )


def _exact_totals(spark: SparkSession, options: Namespace) -> DataFrame:
    """Maintain and show revenue totals that are bitwise reproducible across runs."""
    exact_totals = ExactTotals(spark, options.table)
    if options.add:
        exact_totals.add(spark.read.parquet(options.add))
    return exact_totals.read(options.period)


def _merge_history(spark: SparkSession, options: Namespace) -> None:
    """Merge a history table's old batches so that lookups scan less data."""
    ForecastHistory(spark, options.history).merge()


def _look_up(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show forecast history filtered by salon, date range or both."""
    history = ForecastHistory(spark, options.history)
    lookup = Lookup(options.salon, options.first, options.last)
    history.effort(lookup)
    return history.find(lookup)


def _downsample(spark: SparkSession, options: Namespace) -> DataFrame:
    """Downsample forecast history to a fixed number of chart points."""
    history_df = _load_table(spark, options.history)
    order_kwargs = (
        {"arrival": ARRIVAL_ORDER} if "broker_time" in history_df.columns else {}
    )
    return downsample_chart(history_df, options.points, **order_kwargs)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact forecast history into a table that retains only current and recent forecasts."""
    history_df = _load_table(spark, options.history)
    table = VersionedTable(spark, options.table)
    upkeep.compact_history(table, options.keep_revisions_from, history_df)


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train and save a model for the forecast job, with its per-salon table alongside it."""
    sales_df = filter_valid_sales(spark.read.parquet(options.receipts))
    if options.trees:
        train_trees(sales_df, options.through, options.model)
    else:
        model = train_levels(sales_df, options.through, f"{options.model}.levels")
        save_model(spark, model, options.model)


def _retrain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Retrain for each month of the archive and promote improved models to releases."""
    return retrain_monthly(
        spark.read.parquet(options.receipts), options.releases, options.since
    )


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query over a directory of input tables."""
    return QUERIES[options.name](spark, options.data_dir)


def _read_topic(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a topic's messages from the earliest offset."""
    string_columns = {
        name: F.col(name).cast("string") for name in ("message_key", "payload")
    }
    return options.topic.read(spark).withColumns(string_columns)


def _read_table(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a job's output table."""
    return _load_table(spark, options.table)


def _list_unused_folders(spark: SparkSession, options: Namespace) -> None:
    """List directories that a table or history no longer references, for a retention job."""
    for table_cls in (VersionedTable, BatchLog):
        for folder in table_cls(spark, options.table).unused_folders():
            print(folder)


def _load_table(spark: SparkSession, path: str) -> DataFrame:
    versioned_table = VersionedTable(spark, path)
    batch_log = BatchLog(spark, path)
    if versioned_table.exists():
        return versioned_table.read()
    return batch_log.read() if batch_log.batch_numbers() else spark.read.parquet(path)


def _add_forecast_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model", default="model/model.pkl", help="model path (default: %(default)s)"
    )
    parser.add_argument(
        "--require-model", action="store_true", help="fail rather than fall back"
    )
    parser.add_argument(
        "--history", help="table that keeps every forecast with its sum and batch"
    )
    parser.add_argument(
        "--merge-every", type=int, help="merge the history after so many batches"
    )
    parser.add_argument(
        "--refusals", help="folder for refused forecasts (default: in --progress)"
    )


def _build_sink(options: Namespace) -> forecasting.ForecastSink:
    table_paths = (options.history, options.refusals)
    return forecasting.ForecastSink(
        options.output_topic, *table_paths, options.merge_every
    )


def _model(spark: SparkSession, options: Namespace) -> ForecastModel:
    loader = load_model if options.require_model else load_model_or_placeholder
    return loader(spark, options.model)


def _add_streaming_args(
    parser: argparse.ArgumentParser, start: bool = False
) -> argparse.ArgumentParser:
    parser.add_argument(
        "--progress", required=True, help="folder for the job's progress and state"
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="stop once the backlog is read"
    )
    parser.add_argument("--interval", help="time between batches, such as '30 seconds'")
    parser.add_argument(
        "--batch-messages", type=int, help="most messages of a topic in one batch"
    )
    if start:
        help_text = 'earliest (default), latest, or first offsets such as {"0": 17}'
        parser.add_argument(
            "--start", type=_parse_starting_offsets, default="earliest", help=help_text
        )
    return parser


def _add_display_args(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("--output", help="write all rows to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=20, help="otherwise print this many"
    )
    return parser


def _run(options: Namespace) -> RunConfig:
    return RunConfig(
        options.progress, options.catch_up, options.interval, options.batch_messages
    )


def _parse_lateness(options: Namespace) -> totals.LatenessPolicy | None:
    days = options.lateness_days
    return None if days is None else totals.LatenessPolicy(timedelta(days=days))


def _parse_starting_offsets(text: str) -> StartingOffsets:
    if text in ("earliest", "latest"):
        return text
    return {
        int(partition): int(offset) for partition, offset in json.loads(text).items()
    }


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")
