"""Test sketch estimates against exact results on skewed data (one salon has a third of the rows)."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import FakeTopic, make_sale_payload
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows
from tillcast.operators import sketches
from tillcast.plans import sql
from tillcast.plans.sale_streams import approx_hot_salons
from tillcast.sources.batch_log import BatchLog
from tillcast.streaming.runner import RunConfig
from tillcast.streaming.totals import start_hot_salons


@pytest.fixture(scope="module")
def sales(spark):
    row_id = F.col("id")
    row_hash = F.abs(F.hash("id").cast("long"))
    salon = F.when(row_id % 3 == 0, "").otherwise((row_hash % 9000).cast("string"))
    return spark.range(0, 90_000, numPartitions=6).select(
        salon.alias("id_salon"),
        F.timestamp_seconds(1_737_900_000 + row_hash % 50_000 * 20).alias(
            "create_date"
        ),
        (F.pow(row_hash % 5000, 2) - 1000).alias("total"),
    )


def test_quantiles_are_observed_values_within_rank_tolerance(sales):
    groups = defaultdict(list)
    for salon, ts, total in sorted(collect_rows(sales), key=lambda row: row[2]):
        for salon_key in (salon, None):
            groups[ts.date().replace(day=1), salon_key].append(total)

    result = collect_rows(sketches.amount_quantiles(sales))
    assert len(result) == len(groups)
    for month, salon, count, *estimates in result:
        totals = groups[month, salon]
        assert count == len(totals) and estimates == sorted(estimates)
        for quantile, value in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_daily_distinct_counts_roll_up_to_weeks_and_months(sales):
    keys_by_period = defaultdict(list)
    for salon, ts, _ in collect_rows(sales):
        day = ts.date()
        week_start = day - timedelta(days=day.weekday())
        for period in (
            ("day", day),
            ("week", week_start),
            ("month", day.replace(day=1)),
        ):
            keys_by_period[period].append((salon, ts))

    result = collect_rows(sketches.activity_by_period(sketches.daily_activity(sales)))
    assert len(result) == len(keys_by_period)
    for period, start, count, salon_count, key_count in result:
        sale_keys = keys_by_period[period, start]
        assert count == len(sale_keys)
        assert salon_count == pytest.approx(
            len({salon for salon, _ in sale_keys}), rel=0.03
        )
        assert key_count == pytest.approx(len(set(sale_keys)), rel=0.03)


def test_hot_salons_distinguishes_empty_and_unicode_ids(spark, awkward_dir):
    exact_counts_sql = """
        SELECT date_trunc('week', broker_time)::DATE AS week, id_salon,
               (sum(count(*)) OVER (PARTITION BY week))::BIGINT AS messages, count(*)
        FROM decoded_sales WHERE id_salon IS NOT NULL GROUP BY week, id_salon
        QUALIFY count(*) >= 0.015 * messages
    """
    with connect_duckdb(awkward_dir) as connection:
        expected = connection.sql(sql.with_shared_ctes(exact_counts_sql)).fetchall()
    assert_rows_equal(approx_hot_salons(spark, awkward_dir), expected)


def test_detects_hot_salons_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    source = FakeTopic(tmp_path / "topic")
    table_path = str(tmp_path / "table")
    batches = [
        ["early"] * 900 + ["lukewarm"] * 390 + [f"a{n}" for n in range(12_000)],
        ["busy"] * 13_000 + [None] * 500,
        [f"b{n}" for n in range(12_000)] + ["late"] * 810 + ["busy"] * 900,
    ]
    for salons in batches:
        source.send(
            *(make_sale_payload(salon, None, None) for salon in salons),
            arrived="2024-03-03 23:59:59",
        )
        run_config = RunConfig(str(tmp_path / "progress"), catch_up=True)
        start_hot_salons(spark, source.topic, table_path, run_config).awaitTermination()

    exact_counts = Counter(salon for salons in batches for salon in salons if salon)
    result = collect_rows(
        sketches.hot_salons(BatchLog(spark, table_path).latest(["week_start"]))
    )
    assert {row[1] for row in result} == {"early", "busy", "late"}
    for week, salon, message_count, estimate in result:
        assert (week, message_count) == (date(2024, 2, 26), exact_counts.total())
        assert abs(estimate - exact_counts[salon]) <= 0.005 * message_count
