"""Routine table maintenance: history compaction and daily activity summaries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.times import day_start, within_days
from tillcast.operators.history import compact
from tillcast.operators.sales import filter_by_date_range, filter_valid_sales
from tillcast.operators.sketches import daily_activity
from tillcast.sources.versioned_table import VersionedTable


def compact_history(
    history: VersionedTable,
    keep_revisions_from: datetime,
    new_rows: DataFrame | None = None,
) -> None:
    """Atomically replace a history table with its compacted form.

    ``new_rows``, such as the log that the forecast job writes, are merged in during compaction.
    Previously ingested rows are duplicates or superseded, so they are safe to pass again.
    """
    base_version = history.current()
    if new_rows is None:
        rows = history.read()
    else:
        rows = history.read_or_empty(new_rows.schema).unionByName(new_rows)
    history.replace(compact(rows, keep_revisions_from), base=base_version)


def summarize_days(
    receipts: DataFrame,
    output_path: str,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Write one activity summary per day from ``first`` through ``last``, preserving other days."""
    table = VersionedTable(receipts.sparkSession, output_path)
    base_version = table.current()
    summaries = daily_activity(
        filter_by_date_range(filter_valid_sales(receipts), first, last)
    )
    if base_version.folders:
        outside_range = table.read().where(
            ~within_days(day_start("sale_date"), first, last)
        )
        summaries = summaries.unionByName(outside_range)
    table.replace(summaries, base=base_version)


def read_day_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily summaries written by :func:`summarize_days`."""
    return VersionedTable(spark, path).read()
