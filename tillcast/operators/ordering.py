"""Running aggregates, row numbers and exact percentiles that stay parallel under data skew.

A window function sends all rows of a key to one task. Here skewed keys are range-partitioned
into chunks instead, and each chunk's result is combined with that of the preceding chunks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.functions.numbers import zero_if_null
from tillcast.session import get_parallelism
from tillcast.sources.scratch import materialize

# A key with fewer rows than this is never worth splitting.
MIN_SPLIT_ROWS = 100_000
_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class Aggregator:
    """An aggregate function and a null-safe function that combines two partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: F.coalesce(left + right, left, right))
MIN = Aggregator(F.min, F.least)
MAX = Aggregator(F.max, F.greatest)


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    fold: Aggregator,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add column ``name``, which aggregates ``value`` over the preceding rows of the same key.

    It is null for a key's first row. ``rows`` is evaluated several times, so pass a plain scan or
    a materialized DataFrame rather than the result of an expensive transformation.
    """
    if not keys:
        return _fold_in_chunks(rows, fold, {name: value}, keys, order)
    num_tasks = get_parallelism(rows.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), num_tasks * _BUCKETS_PER_TASK)
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    skew_threshold = max(MIN_SPLIT_ROWS, sum(bucket_sizes.values()) / num_tasks)
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]

    running_agg = fold.aggregate(value).over(_preceding_window(keys, order))
    if not skewed_buckets:
        return rows.withColumn(name, running_agg)
    skewed_result = _fold_in_chunks(
        rows.where(bucket.isin(skewed_buckets)), fold, {name: value}, keys, order
    )
    return (
        rows.where(~bucket.isin(skewed_buckets))
        .withColumn(name, running_agg)
        .unionByName(skewed_result)
    )


def with_previous(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add a ``previous`` struct with the ``order`` and ``carry`` columns of the key's prior row."""
    return with_running_aggregate(
        rows, "previous", MAX, F.struct(*order, *carry), keys=keys, order=order
    )


def with_position(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a consecutive zero-based global row number sorted by ``order``."""
    return with_running_counts(rows, order, {"position": F.lit(True)})


def with_running_counts(
    rows: DataFrame, order: Sequence[Column | str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Add a column per condition that counts the preceding rows in ``order`` that satisfy it."""
    indicators = {name: condition.cast("int") for name, condition in conditions.items()}
    running_counts = _fold_in_chunks(rows, SUM, indicators, (), order)
    return running_counts.withColumns({name: zero_if_null(name) for name in conditions})


def exact_percentiles(
    counts: DataFrame, value: str, percentiles: Sequence[int], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``p<N>`` per key: the smallest ``value`` with at least N% of values at or below it.

    ``counts`` holds the ``count`` of each value. Values, counts and keys must be non-null.
    """
    ranked = with_running_aggregate(
        counts, "below", SUM, F.col("count"), keys=keys, order=[value]
    )
    total_count = F.sum("count").alias("size")
    if keys:
        ranked = ranked.join(counts.groupBy(*keys).agg(total_count), list(keys))
    else:
        ranked = ranked.withColumn("size", counts.agg(total_count).scalar())
    scaled_cumulative_count = (zero_if_null("below") + F.col("count")) * 100
    return ranked.groupBy(*keys).agg(
        *(
            F.min(
                F.when(scaled_cumulative_count >= F.col("size") * p, F.col(value))
            ).alias(f"p{p}")
            for p in percentiles
        )
    )


def _preceding_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _fold_in_chunks(
    rows: DataFrame,
    fold: Aggregator,
    values: Mapping[str, Column],
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    # The source partition id breaks ties, so even a long run of identical rows is split. Range
    # boundaries are sampled, so materialize the chunks before two branches depend on them.
    # Explicit partition counts stop Spark from coalescing chunks that merely compress well.
    num_tasks = get_parallelism(rows.sparkSession)
    chunks = materialize(
        rows.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(num_tasks, *keys, *order, "_source")
        .select(*rows.columns, F.spark_partition_id().alias("_chunk"))
    )
    chunk_key = ["_chunk", *keys]
    # Only one key can span each chunk boundary, so at most one row per chunk is broadcast.
    chunk_window = _preceding_window(keys, ["_chunk"])
    row_window = _preceding_window(chunk_key, order)
    prefix_aggs = (
        chunks.groupBy(*chunk_key)
        .agg(*(fold.aggregate(value).alias(n) for n, value in values.items()))
        .select(
            F.struct(*chunk_key).alias("_chunk_key"),
            *(
                fold.aggregate(n).over(chunk_window).alias(f"_carried_{n}")
                for n in values
            ),
        )
        .dropna("all", subset=[f"_carried_{n}" for n in values])
    )
    local_aggs = {
        f"_inside_{n}": fold.aggregate(value).over(row_window)
        for n, value in values.items()
    }
    combined_aggs = (
        fold.combine(F.col(f"_carried_{n}"), F.col(f"_inside_{n}")).alias(n)
        for n in values
    )
    return (
        chunks.repartitionById(num_tasks, "_chunk")
        .withColumns(local_aggs)
        .join(
            F.broadcast(prefix_aggs),
            F.struct(*chunk_key) == F.col("_chunk_key"),
            "left",
        )
        .select(*rows.columns, *combined_aggs)
    )
