"""Reconcile and repartition the checkpointed state of a stopped forecast job."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numbers import finite_or_null, zero_if_null
from tillcast.operators.history import FORECAST_KEY, null_safe_join
from tillcast.operators.messages import select_valid_sales
from tillcast.operators.sales import Grain, sale_totals
from tillcast.sources.scratch import materialize
from tillcast.sources.topics import Topic
from tillcast.streaming.runner import RunConfig
from tillcast.streaming.saved_state import SavedState
from tillcast.streaming.totals import LatenessPolicy, validate_sales

log = logging.getLogger(__name__)

_EPSILON = 2.0**-52


def resize_job(
    spark: SparkSession,
    source: Topic,
    old_checkpoint: str,
    new_checkpoint: str,
    partitions: int,
    **rules
) -> DataFrame:
    """Reconcile ``old_checkpoint``, write a repartitioned copy, and return the differences.

    ``rules`` are passed to :func:`reconcile_state_sums`. The saved sums are copied to
    ``new_checkpoint`` unchanged, even if reconciliation finds differences.
    """
    differences = reconcile_state_sums(spark, source, old_checkpoint, **rules)
    SavedState(spark, RunConfig(old_checkpoint)).resize(
        RunConfig(new_checkpoint), partitions
    )
    return differences


def reconcile_state_sums(
    spark: SparkSession,
    source: Topic,
    progress: str,
    grain: Grain = Grain.INSTANT,
    strict: bool = False,
    lateness: LatenessPolicy | None = None,
) -> DataFrame:
    """Return the keys whose checkpointed count or sum doesn't match the consumed messages.

    Pass the same settings that the job ran with. Sums are compared with a tolerance for
    floating-point summation order. A job with a ``lateness`` limit evicts state, so in that case
    only the keys still in state are checked.
    """
    state = SavedState(spark, RunConfig(progress))
    sales = select_valid_sales(validate_sales(state.consumed(source), strict, lateness))
    magnitude = F.sum(F.abs(finite_or_null(F.col("total")))).alias("magnitude")
    state_sums = state.sums().withColumnsRenamed(
        {"sale_count": "saved_count", "total": "saved_total"}
    )
    differences = materialize(
        null_safe_join(
            state_sums,
            sale_totals(sales, grain, magnitude),
            "left" if lateness else "full",
        )
        .withColumns(
            {name: zero_if_null(name) for name in ("saved_count", "sale_count")}
        )
        .where(~_totals_match())
        .select(*FORECAST_KEY, "saved_count", "saved_total", "sale_count", "total")
    )
    count = differences.count()
    level = logging.ERROR if count else logging.INFO
    log.log(
        level, "%d sums saved in %s differ from the messages consumed", count, progress
    )
    return differences


def _totals_match() -> Column:
    saved_total = F.col("saved_total")
    total = F.col("total")
    within_tolerance = F.abs(saved_total - total) <= F.col(
        "sale_count"
    ) * _EPSILON * F.col("magnitude")
    sums_match = saved_total.eqNullSafe(total) | F.coalesce(
        within_tolerance, F.lit(False)
    )
    return (F.col("saved_count") == F.col("sale_count")) & sums_match
