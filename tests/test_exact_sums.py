"""Test that exact sums match a reference based on Python's fractions, bit for bit."""

import math
import random
import struct
import sys
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import collect_rows
from tillcast.batch.exact_totals import ExactTotals
from tillcast.operators import exact_sums as exact
from tillcast.plans.revenue import reproducible_totals
from tillcast.sources.tables import read_table

LARGEST, TINIEST = sys.float_info.max, 5e-324
EDGE_CASES = [
    [None],
    [0.0, -0.0, None],
    [1e30, 0.1, -1e30],
    [LARGEST, LARGEST, -LARGEST],
    [LARGEST, 2.0**970],
    [LARGEST, 2.0**970, -TINIEST],
    [-LARGEST] * 3,
    [TINIEST] * 3,
    [sys.float_info.min, -TINIEST],
    [LARGEST, TINIEST, -LARGEST],
    [math.inf, 1.0],
    [math.inf, -math.inf, 2.0],
    [math.nan, None],
    [-math.inf, LARGEST, LARGEST],
]


def expected(values: list) -> tuple[int, str, str]:
    exact_sum = sum(
        Fraction(value)
        for value in values
        if value is not None and math.isfinite(value)
    )
    try:
        finite_total = float(exact_sum)
    except OverflowError:
        finite_total = math.inf if exact_sum > 0 else -math.inf
    non_finite = [
        value for value in values if value is not None and not math.isfinite(value)
    ]
    total = (
        None
        if set(values) == {None}
        else sum(non_finite) if non_finite else finite_total
    )
    return len(values), repr(finite_total), repr(total)


@pytest.fixture(scope="module")
def groups() -> list[list]:
    rng = random.Random(5)
    cases = list(EDGE_CASES)
    for exponent in range(-1020, 1020, 7):
        # Rounding ties at every digit alignment: exact, and broken up or down by a subnormal.
        base = rng.choice([-1, 1]) * math.ldexp(
            1 + rng.randrange(3) * 2.0**-52, exponent
        )
        cases += [
            [base, math.ldexp(1, exponent - 53), delta]
            for delta in (0.0, TINIEST, -TINIEST)
        ]
        cases += [
            [
                math.ldexp(rng.uniform(-1, 1), exponent - rng.randrange(99))
                for _ in range(9)
            ]
        ]
    cases += [
        [math.nextafter(2.0**n, toward)]
        for n in range(-1056, 1024, 32)
        for toward in (0, LARGEST)
    ]
    return cases + [list(struct.unpack("5d", rng.randbytes(40))) for _ in range(200)]


@pytest.mark.parametrize("merged", [False, True])
def test_sums_are_exact_and_rounded_once(spark, groups, merged):
    pairs = [(key, value) for key, values in enumerate(groups) for value in values]
    df = make_df(spark, pairs, "key INT, value DOUBLE").repartition(7)
    sums_df = exact.exact_sums(df, ["key"], "value")
    if merged:
        partitioned_df = df.withColumn("part", F.spark_partition_id())
        sums_df = exact.merge_sums(
            exact.exact_sums(partitioned_df, ["key", "part"], "value"), ["key"]
        )
    result_df = exact.round_sums(sums_df)
    actual = {
        key: (count, *map(repr, totals))
        for key, count, *totals in collect_rows(result_df)
    }
    assert actual == dict(enumerate(map(expected, groups)))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_merge_sums_handles_digit_sums_exceeding_64_bits(spark):
    """The input digits simulate the partial sums of billions of rows."""
    partial_sums_df = spark.range(1000).selectExpr(
        "0 AS key",
        "1L AS row_count",
        "0D AS special",
        f"map(0, {2**62 + 1}L) AS digits",
    )
    merged_df = exact.merge_sums(partial_sums_df, ["key"])
    assert exact.round_sums(merged_df).first().total == float(1000 * (2**62 + 1))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_daily_and_monthly_receipt_totals_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    amounts_by_period = defaultdict(list)
    for salon, time, total, _ in collect_rows(
        read_table(spark, data_dir, "salon_receipts")
    ):
        amounts_by_period[salon, "day", time and time.date()].append(total)
        amounts_by_period[salon, "month", time and time.date().replace(day=1)].append(
            total
        )
    result = collect_rows(reproducible_totals(spark, data_dir))
    actual = {row[:3]: (row[3], repr(row[4]), repr(row[5])) for row in result}
    assert len(actual) == len(result)
    assert actual == {
        key: expected(values) for key, values in amounts_by_period.items()
    }


def test_incremental_loads_match_full_aggregation(spark, sample_dir, tmp_path):
    receipts_df = read_table(spark, sample_dir, "salon_receipts")
    totals = ExactTotals(spark, str(tmp_path))
    for bucket in (1, 0):
        totals.add(
            receipts_df.where(F.pmod(F.hash("total"), 2) == bucket).repartition(3)
        )
    expected_df = reproducible_totals(spark, sample_dir).where("period = 'month'")
    assert sorted(map(repr, collect_rows(totals.read("month")))) == sorted(
        map(repr, collect_rows(expected_df))
    )
