"""Persistent per-batch metrics for the forecast job.

Metrics are written in two steps. The job writes message counts within the batch, so no batch can
commit without them. A listener then adds the progress metrics that Spark reports afterwards. If
the application crashes in between, the state size is recovered from the checkpoint on restart.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillcast.sources import files
from tillcast.sources.batch_log import BatchId, check_owner
from tillcast.streaming.runner import COUNT_STATE_ROWS, RunConfig
from tillcast.streaming.saved_state import SavedState

_ARRIVAL_FIELDS = ("first_arrival", "last_arrival")
_FIELDS = {
    "counted": (
        *_ARRIVAL_FIELDS,
        "input_count",
        "rejected_count",
        "late_count",
        "early_count",
        "counted_count",
        "forecast_count",
    ),
    "reported": (
        "state_count",
        "state_bytes",
        "released_count",
        "dropped_count",
        "duration_ms",
    ),
}

# The listener thread and a restarting job can race to write the same progress report.
_write_lock = Lock()


@dataclass(frozen=True)
class BatchMetrics:
    """Batch metrics stored under ``path``. A replayed batch keeps its original metrics."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return one row per ``batch_id``, including no-data batches that only evict state.

        ``input_count`` is split into ``rejected_count``, ``late_count``, ``early_count`` and
        ``counted_count``. ``forecast_count`` is the number of totals updated, and ``state_count``
        the number in state afterwards. ``dropped_count`` is the number of totals dropped by the
        watermark: their sales were accepted but arrived after eviction. If it is nonzero,
        increase the tolerance for out-of-order data.
        """
        counts, progress = map(self._read_step, _FIELDS)
        timestamps = {name: F.timestamp_micros(name) for name in _ARRIVAL_FIELDS}
        return counts.withColumns(timestamps).join(progress, "batch_id", "left")

    def watch(
        self, start_query: Callable[[Mapping[str, str]], StreamingQuery], run: RunConfig
    ) -> StreamingQuery:
        """Call ``start_query`` with the required settings and record metrics until it terminates."""
        self.complete(run)
        query = start_query({COUNT_STATE_ROWS: "true"})
        listener = _MetricsListener(self, query.runId)
        self.spark.streams.addListener(listener)
        if not query.isActive:
            self.spark.streams.removeListener(listener)
        for progress in query.recentProgress:
            self.report(progress)
        return query

    def count(
        self, messages: DataFrame, updated_totals: DataFrame, batch: BatchId
    ) -> None:
        """Store a batch's counts of decoded ``messages`` by outcome, and of ``updated_totals``."""
        check_owner(self.spark, self.path, batch)
        reason = F.col("reason")
        arrival_micros = F.unix_micros("broker_time")
        counts = messages.agg(
            F.min(arrival_micros),
            F.max(arrival_micros),
            F.count("*"),
            F.count_if(~reason.isin("too_late", "too_early")),
            F.count_if(reason == "too_late"),
            F.count_if(reason == "too_early"),
            F.count_if(reason.isNull()),
        ).first()
        self._store("counted", batch.number, *counts, updated_totals.count())

    def report(self, progress: StreamingQueryProgress) -> None:
        """Store Spark's progress metrics for a completed batch, ignoring idle progress events."""
        if "addBatch" in progress.durationMs:
            [state] = progress.stateOperators
            sizes = (state.numRowsTotal, state.memoryUsedBytes)
            removal_counts = (state.numRowsRemoved, state.numRowsDroppedByWatermark)
            self._store(
                "reported",
                progress.batchId,
                *sizes,
                *removal_counts,
                progress.batchDuration,
            )

    def complete(self, run: RunConfig) -> None:
        """Backfill state row counts from the checkpoint for completed batches with no report."""
        saved_state = SavedState(self.spark, run)
        for batch_id in saved_state.batches():
            if self._has("counted", batch_id) and not self._has("reported", batch_id):
                self._store("reported", batch_id, saved_state.rows(batch_id).count())

    def _has(self, step: str, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self.path}/{step}/{batch_id}.json")

    def _store(self, step: str, batch_id: int, *values: int | None) -> None:
        record = json.dumps({"batch_id": batch_id, **dict(zip(_FIELDS[step], values))})
        with _write_lock:
            if not self._has(step, batch_id):
                files.create_file(
                    self.spark, f"{self.path}/{step}/{batch_id}.json", record.encode()
                )

    def _read_step(self, step: str) -> DataFrame:
        files.make_folder(self.spark, f"{self.path}/{step}")
        schema = ", ".join(f"{name} BIGINT" for name in ("batch_id", *_FIELDS[step]))
        return self.spark.read.json(f"{self.path}/{step}", schema)


class _MetricsListener(StreamingQueryListener):
    def __init__(self, figures: BatchMetrics, run_id: str) -> None:
        self._figures, self._run_id = figures, run_id

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if str(event.progress.runId) == self._run_id:
            self._figures.report(event.progress)

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self._run_id:
            self._figures.spark.streams.removeListener(self)
