"""Forecast history table with batch appends, compaction and lookups by salon and date."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.times import within_days
from tillcast.sources.batch_log import BatchId, BatchLog
from tillcast.sources.clustering import measure_scan

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lookup:
    """A forecast filter on exact ``salon`` id and UTC sale dates from ``first`` to ``last``.

    Omitted fields apply no filter. A null value never matches a filter on its column.
    """

    salon: str | None = None
    first: date | None = None
    last: date | None = None


@dataclass(frozen=True)
class ScanMetrics:
    """Lookup row counts: matched (``found``), scanned (``read``) and table total (``stored``)."""

    found: int
    read: int
    stored: int


class ForecastHistory:
    """A :class:`BatchLog` of forecasts whose old batches are clustered by salon and time."""

    def __init__(
        self, spark: SparkSession, path: str, merge_every: int | None = None
    ) -> None:
        self.batches = BatchLog(spark, path)
        self._merge_every = merge_every

    def append(self, forecasts: DataFrame, batch: BatchId) -> DataFrame:
        """Append a batch and return its rows. Replays are idempotent, even after compaction."""
        batch_df = self.batches.append(forecasts, batch)
        self.batches.merge_every(self._merge_every, _lookup_columns(forecasts))
        return batch_df

    def merge(self) -> None:
        """Compact all batches except the latest. Safe to run concurrently with the writer."""
        if numbers := self.batches.batch_numbers():
            self.batches.merge(_lookup_columns(self.batches.read_batch(numbers[-1])))

    def find(self, lookup: Lookup) -> DataFrame:
        """Return the rows matching ``lookup``, including superseded and duplicate rows."""
        df = self.batches.read()
        if lookup.salon is not None:
            df = df.where(F.col("id_salon") == lookup.salon)
        if "create_date" in df.columns:
            return df.where(within_days("create_date", lookup.first, lookup.last))
        if not (lookup.first or lookup.last):
            return df
        date_range = (str(lookup.first or date.min), str(lookup.last or date.max))
        forecast_date = F.col("date_predict")
        return df.where(
            forecast_date.between(*date_range) & forecast_date.like("____-__-__")
        )

    def effort(self, lookup: Lookup) -> ScanMetrics:
        """Run ``lookup``, selecting only the lookup columns, then log and return scan metrics."""
        matched_df = self.find(lookup)
        row_counts = measure_scan(matched_df.select(*_lookup_columns(matched_df)))
        metrics = ScanMetrics(*row_counts, stored=self.batches.read().count())
        log.info(
            "%s found %d rows by reading %d of %d", lookup, *row_counts, metrics.stored
        )
        return metrics


def _lookup_columns(forecasts: DataFrame) -> tuple[str, str]:
    """Return the salon and time columns. History read from the output topic only has dates."""
    return "id_salon", (
        "create_date" if "create_date" in forecasts.columns else "date_predict"
    )
