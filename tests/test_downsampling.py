"""Compare chart downsampling with a sequential reference that uses exact rational arithmetic."""

import math
import random
from fractions import Fraction
from itertools import groupby

import pytest

from tests.builders import naive_utc, make_df
from tests.compare import collect_rows
from tillcast.operators.downsampling import downsample_chart
from tillcast.plans.history import downsample_forecast_chart
from tillcast.sources.tables import read_table


def reference_downsample_series(points: list[tuple], size: int) -> list[tuple]:
    if len(points) <= size:
        return points
    interior = points[1:-1]
    groups = groupby(
        enumerate(interior), lambda item: item[0] * (size - 2) // len(interior)
    )
    buckets = [[point for _, point in bucket] for _, bucket in groups]
    selected = [points[0]]
    for bucket, next_bucket in zip(buckets, [*buckets[1:], points[-1:]]):
        (x, y), (avg_x, avg_y) = selected[-1], (
            Fraction(sum(axis), len(next_bucket)) for axis in zip(*next_bucket)
        )
        extrema = sorted(agg(bucket, key=lambda point: point[1]) for agg in (min, max))
        areas = [
            abs((x - avg_x) * (p[1] - y) - (x - p[0]) * (avg_y - y)) for p in extrema
        ]
        selected.append(extrema[areas.index(max(areas))])
    return [*selected, points[-1]]


def reference_downsample_history(history: list[tuple], size: int) -> list[tuple]:
    def to_fraction(value: float | None) -> Fraction | None:
        return Fraction(value) if value is not None and math.isfinite(value) else None

    rows = [
        (n, salon, timestamp, to_fraction(m), to_fraction(w))
        for n, _, salon, timestamp, _, m, w in history
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [
        (series, position, float(revenue))
        for series, column in (("month", 3), ("week", 4))
        for position, revenue in reference_downsample_series(
            [(n, row[column]) for n, row in enumerate(rows) if row[column] is not None],
            size,
        )
    ]


@pytest.mark.parametrize(("tables", "size"), [("sample_dir", 500), ("awkward_dir", 40)])
def test_matches_reference_on_stored_histories(spark, request, tables, size):
    data_dir = request.getfixturevalue(tables)
    expected = reference_downsample_history(
        collect_rows(read_table(spark, data_dir, "forecast_log")), size
    )
    assert (
        sorted(collect_rows(downsample_forecast_chart(spark, data_dir, size)))
        == expected
    )
    assert len(expected) == 2 * size


@pytest.mark.parametrize(
    ("length", "size"), [(1, 3), (10, 10), (11, 10), (402, 102), (66, 3)]
)
def test_matches_reference_on_ties_and_boundary_lengths(spark, length, size):
    rng = random.Random(length)
    timestamp = naive_utc("2025-05-01")
    rows = [
        (n, timestamp, "a", timestamp, None, float(rng.randrange(3)), None)
        for n in range(length)
    ]
    result_df = downsample_chart(make_df(spark, rows, "forecast_log"), size)
    assert sorted(collect_rows(result_df)) == reference_downsample_history(rows, size)
