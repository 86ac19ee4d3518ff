"""Reconcile two large forecast datasets, avoiding a full shuffle when few records differ.

Each side is reduced to an invertible Bloom lookup table (IBLT), a fixed-size sketch in which every
forecast adds its fingerprint to four cells. Cells use sums instead of the usual XOR, which would
cancel out duplicate messages. The difference of two sketches is decoded by peeling: a cell with
only one distinct fingerprint reveals it, and subtracting it from its other cells exposes more.
"""

import logging
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import finite_or_null
from tillcast.operators.history import REVENUE_COLUMNS
from tillcast.operators.messages import FORECAST_FIELDS

log = logging.getLogger(__name__)

# A fingerprint has four 31-bit parts. Each indexes a cell in a separate subtable.
_FINGERPRINT_COLUMNS = ("part_0", "part_1", "part_2", "part_3")
_PART_MASK = (1 << 31) - 1

Fingerprint = tuple[int, ...]


def delivery_differences(
    history: DataFrame, received: DataFrame, capacity: int = 10_000
) -> DataFrame:
    """Return each payload whose ``history_count`` and ``topic_count`` differ, with a ``finding``.

    A payload is the four published fields, with non-finite revenues set to null. The finding is
    ``lost`` if the topic has fewer copies, and ``doubled`` otherwise. The result is always
    complete: above roughly ``capacity`` mismatches, this falls back to a full comparison.
    """
    revenues = {name: finite_or_null(F.col(name)) for name in REVENUE_COLUMNS}
    sides = [
        df.select(*FORECAST_FIELDS).withColumns(revenues) for df in (history, received)
    ]
    width = 3 * capacity // 8 + 16
    mismatches = decode_difference(
        *(build_difference_sketch(df, width) for df in sides), width
    )

    expected, actual = (
        df.withColumn("side", F.lit(index)) for index, df in enumerate(sides)
    )
    combined = expected.unionByName(actual)
    if mismatches is None:
        log.info("too many forecasts differ for the summaries; comparing all of them")
    elif not mismatches:
        combined = combined.limit(0)
    else:
        # Safe to broadcast: the row count is bounded by the number of sketch cells.
        table = pa.table(dict(zip(_FINGERPRINT_COLUMNS, zip(*mismatches), strict=True)))
        lookup = F.broadcast(history.sparkSession.createDataFrame(table))
        combined = _with_fingerprints(combined).join(
            lookup, list(_FINGERPRINT_COLUMNS), "semi"
        )

    history_count = F.col("history_count")
    topic_count = F.col("topic_count")
    return (
        combined.groupBy(*FORECAST_FIELDS)
        .agg(
            F.count_if(F.col("side") == 0).alias("history_count"),
            F.count_if(F.col("side") == 1).alias("topic_count"),
        )
        .where(history_count != topic_count)
        .withColumn(
            "finding", F.when(topic_count < history_count, "lost").otherwise("doubled")
        )
    )


def build_difference_sketch(payloads: DataFrame, width: int) -> DataFrame:
    """Count forecasts and sum their fingerprint parts and checksums per ``table`` and ``cell``.

    A sum is null on 64-bit overflow, which requires billions of forecasts in one cell.
    """
    parts = [F.col(name) for name in _FINGERPRINT_COLUMNS]
    cells = F.posexplode(F.array(*(part % width for part in parts)))
    return (
        _with_fingerprints(payloads)
        .select(cells.alias("table", "cell"), *parts, _checksum(*parts).alias("check"))
        .groupBy("table", "cell")
        .agg(
            F.count("*").alias("count"),
            *map(F.try_sum, (*_FINGERPRINT_COLUMNS, "check")),
        )
    )


def decode_difference(
    left: DataFrame, right: DataFrame, width: int
) -> set[Fingerprint] | None:
    """Return fingerprints whose counts differ between two sketches, or None if decoding fails."""
    cells = defaultdict(lambda: [0] * (len(_FINGERPRINT_COLUMNS) + 2))

    def update_cell(key: tuple[int, int], multiplier: int, values: list[int]) -> None:
        cells[key] = [
            total + multiplier * value for total, value in zip(cells[key], values)
        ]

    for sign, sketch in ((1, left), (-1, right)):
        for table, cell, *sums in sketch.collect():
            if None in sums:
                return None
            update_cell((table, cell), sign, sums)

    decoded, pending = set(), list(cells)
    while pending:
        count, *sums = cells[key := pending.pop()]
        if count == 0 or any(value % count for value in sums):
            continue
        *parts, checksum = (value // count for value in sums)
        cell_keys = list(enumerate(part % width for part in parts))
        if (
            checksum == _checksum(*parts)
            and key in cell_keys
            and tuple(parts) not in decoded
        ):
            decoded.add(tuple(parts))
            for cell_key in cell_keys:
                update_cell(cell_key, -count, [1, *parts, checksum])
            pending += cell_keys
    return None if any(map(any, cells.values())) else decoded


def _with_fingerprints(payloads: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each field.
    fields = (*FORECAST_FIELDS, *(F.col(name).isNull() for name in FORECAST_FIELDS))
    hashes = [F.xxhash64(F.lit(seed), *fields) for seed in (1, 2)]
    parts = (
        F.shiftright(value, n).bitwiseAND(_PART_MASK)
        for value in hashes
        for n in (0, 32)
    )
    return payloads.withColumns(dict(zip(_FINGERPRINT_COLUMNS, parts, strict=True)))


def _checksum(
    a: Column | int, b: Column | int, c: Column | int, d: Column | int
) -> Column | int:
    """Compute a nonlinear checksum that almost always detects cells with mixed fingerprints."""
    return (a * b + c * d) % _PART_MASK
