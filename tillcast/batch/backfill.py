"""Batch-score the sales archive, in full or for a date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.times import utc_month, within_days
from tillcast.models.basic import ForecastModel
from tillcast.operators.sales import (
    Grain,
    filter_by_date_range,
    sale_totals,
    filter_valid_sales,
)
from tillcast.sources.versioned_table import VersionedTable


def forecast_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table of :func:`backfill`, partitioned by month."""
    return VersionedTable(spark, path, utc_month("create_date"))


def backfill(
    sales: DataFrame,
    output_path: str,
    model: ForecastModel,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Forecast every salon and day from ``first`` through ``last``, overwriting only those days.

    Only month partitions in the range are rewritten. Days that no longer have sales are deleted.
    """
    table = forecast_table(sales.sparkSession, output_path)
    base_version = table.current()
    forecasts = model.forecast(
        sale_totals(
            filter_by_date_range(filter_valid_sales(sales), first, last), Grain.DAY
        )
    )

    start_month = (first or date.min).replace(day=1)
    end_date = last or date.max
    months = [
        name
        for name in base_version.folders
        if start_month <= date.fromisoformat(name) <= end_date
    ]
    if months:
        outside_range = table.read(months).where(
            ~within_days("create_date", first, last)
        )
        forecasts = forecasts.unionByName(outside_range, allowMissingColumns=True)
    table.replace(forecasts, months, base=base_version)
