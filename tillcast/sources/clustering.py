"""Cluster a Parquet table to enable data skipping on any of several columns.

Rows are sorted in Z-order of the columns' ranks. Each file, row group and page then covers a
narrow range of every column, so scans can use Parquet statistics to skip those that can't match.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import TIMESTAMP_PUSHDOWN_SETTINGS, with_settings

_RANK_BITS = 12
_FILE_BYTES = 64 << 20
_ROW_GROUP_BYTES = 16 << 20
# A page is the smallest unit a scan can skip, so target this many even for a small table.
_TARGET_PAGE_COUNT = 2048
_PAGE_ROW_RANGE = range(100, 20_001)


def write_clustered(
    rows: DataFrame, columns: Sequence[str], size: int, path: str
) -> None:
    """Write ``rows``, a scan of about ``size`` bytes, to a new directory Z-ordered by ``columns``.

    String columns also get Bloom filters, which prune row groups that min/max statistics can't.
    """
    string_columns = [
        name for name, dtype in rows.select(*columns).dtypes if dtype == "string"
    ]
    row_count, *distinct_counts = rows.agg(
        F.count("*"), *map(F.approx_count_distinct, string_columns)
    ).first()
    ranked_df = rows
    for i, name in enumerate(columns):
        ranked_df = _with_rank(
            ranked_df,
            name,
            f"_rank_{i}",
            _sample_rank_boundaries(rows, name, row_count),
        )
    interleaved_bits = (
        f"shiftleft(bigint(getbit(_rank_{i}, {bit})), {bit * len(columns) + i})"
        for i in range(len(columns))
        for bit in range(_RANK_BITS)
    )
    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.row.count.limit": min(
            max(row_count // _TARGET_PAGE_COUNT, _PAGE_ROW_RANGE[0]),
            _PAGE_ROW_RANGE[-1],
        ),
    }
    rows_per_group = row_count * _ROW_GROUP_BYTES // max(size, 1)
    for name, distinct_count in zip(string_columns, distinct_counts, strict=True):
        options[f"parquet.bloom.filter.enabled#{name}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{name}"] = max(
            1, min(distinct_count, rows_per_group)
        )

    # Break ties by source partition id so that a skewed key can still be split across partitions.
    sorted_df = (
        ranked_df.select(
            *rows.columns, F.expr(" + ".join(interleaved_bits)).alias("_z")
        )
        .withColumn("_source", F.spark_partition_id())
        .repartitionByRange(
            max(1, math.ceil(size / _FILE_BYTES)), "_z", *columns, "_source"
        )
        .sortWithinPartitions("_z", *columns)
    )
    with with_settings(rows.sparkSession, TIMESTAMP_PUSHDOWN_SETTINGS):
        sorted_df.select(*rows.columns).write.options(**options).parquet(path)


def measure_scan(rows: DataFrame) -> tuple[int, int]:
    """Execute a filtered scan and return the matched and scanned row counts."""
    execution = rows._jdf.queryExecution()
    matched_count = execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return matched_count, sum(
        scan.metrics().apply("numOutputRows").value() for scan in scans
    )


def _sample_rank_boundaries(rows: DataFrame, column: str, row_count: int) -> DataFrame:
    """Return one row holding a sorted, bounded sample of ``column`` to use as rank boundaries."""
    max_boundaries = (1 << _RANK_BITS) - 1
    sample_df = rows.select(column).sample(
        min(1.0, 2 * max_boundaries / max(row_count, 1)), seed=0
    )
    return (
        sample_df.orderBy(F.rand(0))
        .limit(max_boundaries)
        .agg(F.sort_array(F.collect_list(column)))
    )


def _with_rank(
    rows: DataFrame, column: str, rank_column: str, boundaries: DataFrame
) -> DataFrame:
    """Add the count of ``boundaries`` <= each value, using binary search. Nulls rank first."""
    rows = rows.withColumns({"_borders": boundaries.scalar(), rank_column: F.lit(0)})
    for step in (1 << bit for bit in reversed(range(_RANK_BITS))):
        at_or_above_boundary = F.get(
            "_borders", F.col(rank_column) + step - 1
        ) <= F.col(column)
        rows = rows.withColumn(
            rank_column,
            F.col(rank_column) + F.when(at_or_above_boundary, step).otherwise(0),
        )
    return rows.drop("_borders")
