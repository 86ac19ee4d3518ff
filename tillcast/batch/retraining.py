"""Run monthly retraining on an archive of receipts."""

from dataclasses import asdict
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.times import utc_day, utc_month
from tillcast.models.release_training import (
    MIN_HISTORY,
    RETRAINING_RESULT_SCHEMA,
    retrain,
)
from tillcast.operators.sales import add_days, filter_valid_sales
from tillcast.sources.scratch import materialize, scratch_scope


@scratch_scope()
def retrain_monthly(
    receipts: DataFrame, registry: str, since: date = date.min, lookback_months: int = 6
) -> DataFrame:
    """Retrain after every month in which receipts arrived, and return one row per retraining run.

    Each run uses only the receipts received before its run date. Its candidate is evaluated against
    the active release in ``registry``, which an earlier run may have promoted. The receipts are
    read once. A scheduled job passes the first of the current month as ``since`` to retrain once.
    """
    partial_totals = materialize(
        filter_valid_sales(receipts)
        .groupBy(
            F.add_months(utc_month("received_at"), 1).alias("known_from"),
            "id_salon",
            utc_day("create_date").alias("sale_date"),
        )
        .agg(F.count("*").alias("sale_count"), F.sum("total").alias("revenue"))
    )
    min_sale_dates = dict(
        partial_totals.groupBy("known_from").agg(F.min("sale_date")).collect()
    )
    results = []
    for run_date in sorted(min_sale_dates):
        if run_date < since or run_date - min(min_sale_dates.values()) < MIN_HISTORY:
            continue
        in_lookback = F.col("sale_date") >= F.add_months(
            F.lit(run_date), -lookback_months
        )
        as_of_totals = partial_totals.where(
            (F.col("known_from") <= run_date) & in_lookback
        ).drop("known_from")
        # Rows are already at daily grain, so one shuffle by salon covers both totals and actuals.
        if result := retrain(
            add_days(as_of_totals.repartition("id_salon")), registry, run_date
        ):
            results.append(asdict(result))
    return receipts.sparkSession.createDataFrame(
        pa.Table.from_pylist(results, RETRAINING_RESULT_SCHEMA)
    )
