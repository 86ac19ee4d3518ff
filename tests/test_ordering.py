"""Test ordered operations against plain Python, with and without splitting skewed keys."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_rows_equal
from tillcast.operators import ordering

AGGREGATIONS = {
    "sum": (ordering.SUM, sum),
    "min": (ordering.MIN, min),
    "max": (ordering.MAX, max),
}


@pytest.fixture(scope="module")
def rows():
    """Return rows with two skewed keys (one null), many rare keys and some null values."""
    rng = random.Random(3)
    keys = rng.choices(
        ["busy", None, *map(str, range(60))], [100, 60, *[1] * 60], k=600
    )
    return [
        (key, position, rng.choice([None, *range(-9, 9)]))
        for position, key in enumerate(keys)
    ]


@pytest.mark.parametrize("min_split_rows", [1, 10**6])
@pytest.mark.parametrize("fold", AGGREGATIONS)
def test_running_aggregates_match_python(
    spark, monkeypatch, rows, fold, min_split_rows
):
    monkeypatch.setattr(ordering, "MIN_SPLIT_ROWS", min_split_rows)
    spark_agg, python_agg = AGGREGATIONS[fold]
    result_df = ordering.with_running_aggregate(
        make_df(spark, rows, "key STRING, place INT, value INT"),
        "running",
        spark_agg,
        F.col("value"),
        keys=["key"],
        order=[F.desc("place")],
    )
    expected = []
    for key, position, value in rows:
        preceding = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        expected.append(
            (key, position, value, python_agg(preceding) if preceding else None)
        )
    assert_rows_equal(result_df, expected)


def test_skewed_key_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SPLIT_ROWS", 1)
    skewed_df = spark.range(0, 4000, numPartitions=8).select(
        F.lit("busy").alias("key"), "id"
    )
    result_df = ordering.with_running_aggregate(
        skewed_df, "n", ordering.SUM, F.lit(1), keys=["key"], order=["id"]
    )
    partition_sizes = Counter(
        row[0] for row in result_df.select(F.spark_partition_id(), "n").collect()
    )
    assert max(partition_sizes.values()) < 4000 / 3


def test_with_position_splits_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=8).select(
        F.lit("same").alias("text")
    )
    numbered_df = ordering.with_position(duplicates_df, ["text"]).select(
        "position", F.spark_partition_id()
    )
    positions, partition_ids = zip(*numbered_df.collect(), strict=True)
    assert sorted(positions) == list(range(4000))
    assert max(Counter(partition_ids).values()) <= 4000 / 2


@pytest.mark.parametrize("keys", [(), ("key",)])
def test_percentiles_are_exact(spark, keys):
    rng = random.Random(5)
    values = [
        (rng.choice("ab") if keys else "a", float(rng.randrange(40)))
        for _ in range(200)
    ]
    counts_df = (
        make_df(spark, values, "key STRING, value DOUBLE")
        .groupBy(*keys, "value")
        .count()
    )
    percents = (1, 10, 50, 95, 100)

    expected = []
    for key in {key for key, _ in values}:
        ranked = sorted(value for row_key, value in values if row_key == key)
        percentiles = (
            ranked[math.ceil(percent * len(ranked) / 100) - 1] for percent in percents
        )
        expected.append((key, *percentiles) if keys else tuple(percentiles))
    assert_rows_equal(
        ordering.exact_percentiles(counts_df, "value", percents, keys), expected
    )
