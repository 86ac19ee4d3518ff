"""Incrementally retrain the forecast model on a stream of receipts."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.batch.daily_totals import daily_table
from tillcast.functions.times import DAY, from_epoch_micros
from tillcast.models.release_training import Moments, daily_moments
from tillcast.models.releases import FALLBACK_RELEASE, read_releases
from tillcast.operators.sales import (
    HORIZONS,
    add_days,
    daily_revenue,
    filter_valid_sales,
    with_actuals,
)
from tillcast.sources.batch_log import BatchId, BatchLog
from tillcast.sources.scratch import cached
from tillcast.streaming.runner import RunConfig, start_job


def start_online_learning(
    receipts: DataFrame, releases_path: str, run: RunConfig
) -> StreamingQuery:
    """Append a retrained release to ``releases_path`` after each micro-batch of ``receipts``.

    The job stores daily totals and their regression moments, and recomputes only the months that
    a batch may have affected. Late-arriving sales therefore correct their original days, and each
    release is equivalent to a full retrain on all actuals available at that time.

    In addition to the release table columns, each row has three metrics per horizon: the training
    sample count, the training error (``*_rmse``), and the previous release's out-of-sample error
    on the actuals that have become available since (``*_rmse_ahead``).
    """

    def retrain_model(sales: DataFrame, batch_id: BatchId) -> None:
        spark = sales.sparkSession
        totals_table = daily_table(spark, f"{run.progress}/totals")
        last_received = F.unix_micros(F.max("received_at")).alias("clock")
        with cached(daily_revenue(sales, last_received)) as batch_totals:
            last_received_by_day = dict(
                batch_totals.groupBy("sale_date").agg(F.max("clock")).collect()
            )
            totals_table.merge_batch(batch_totals.drop("clock"), add_days, batch_id)
        moments = _refresh_moments(spark, run, last_received_by_day)

        release_log = BatchLog(spark, releases_path)
        previous = FALLBACK_RELEASE
        if batch_id.number:
            [previous] = read_releases(release_log.read_batch(batch_id.number - 1))
        as_of = max(
            [
                previous.released_at,
                *map(from_epoch_micros, last_received_by_day.values()),
            ]
        )
        training = moments.known(through=as_of.date() - DAY)
        holdout = moments.known(
            through=as_of.date() - DAY, after=previous.released_at.date() - DAY
        )
        release = training.fit(batch_id.number, as_of)

        metrics = {}
        for horizon in HORIZONS:
            metrics |= {
                f"{horizon}_cases": F.lit(training.case_count(horizon)).cast("long"),
                f"{horizon}_rmse": F.lit(training.rmse(release, horizon)).cast(
                    "double"
                ),
                f"{horizon}_rmse_ahead": F.lit(holdout.rmse(previous, horizon)).cast(
                    "double"
                ),
            }
        release_log.append(release.as_row(spark).withColumns(metrics), batch_id)

    return start_job(filter_valid_sales(receipts), retrain_model, run)


def _refresh_moments(
    spark: SparkSession, run: RunConfig, changed_days: Iterable[date]
) -> Moments:
    """Recompute month partitions whose actuals depend on ``changed_days``; return all moments."""
    totals_table = daily_table(spark, f"{run.progress}/totals")
    moments_table = daily_table(spark, f"{run.progress}/moments")
    horizon_days = HORIZONS["month"]
    stale_months = {
        _shifted_month_start(day, -lag)
        for day in changed_days
        for lag in range(horizon_days + 1)
    }
    input_months = {
        _shifted_month_start(month, lead)
        for month in stale_months
        for lead in range(31 + horizon_days)
    }
    updated_df = daily_moments(
        with_actuals(totals_table.read([str(month) for month in input_months]))
    )
    moments_table.replace(
        updated_df.where(moments_table.partition.isin(*stale_months)),
        [str(month) for month in stale_months],
    )
    return Moments.collect(moments_table.read())


def _shifted_month_start(day: date, offset_days: int) -> date:
    """Shift ``day`` by ``offset_days`` and return the first day of the resulting month."""
    ordinal = min(max(day.toordinal() + offset_days, 1), date.max.toordinal())
    return date.fromordinal(ordinal).replace(day=1)
