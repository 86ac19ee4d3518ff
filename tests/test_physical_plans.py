"""Tests for the physical plan properties that determine how queries scale to large tables."""

import re

import pytest

from tillcast.plans import forecasts, history, messages, revenue
from tillcast.plans.catalog import QUERIES

REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in (history.__name__, messages.__name__, revenue.__name__)
]


@pytest.fixture
def plan_of(spark, data_root, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def explain(query, condition="true"):
        query(session, str(data_root / "sf0.001")).where(condition).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_single_partition_sorts_and_python_udfs(
    plan_of, name
):
    plan = plan_of(QUERIES[name])
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)
    # Only chunk summaries (one row per task) may be sorted in a single partition.
    assert not re.search(r"Sort \[(?!_chunk).*\n.*Exchange SinglePartition", plan)


def test_totals_are_partially_aggregated_before_single_shuffle(plan_of):
    plan = plan_of(revenue.revenue_totals)
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert "received_at" not in plan


def test_filters_are_pushed_down_to_scan(plan_of):
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)\]", plan_of(revenue.nowcast_open_days)
    )
    assert any(
        "GreaterThanOrEqual(create_date" in filters for filters in pushed_filters
    )
    assert all("LessThan(received_at" in filters for filters in pushed_filters)


def test_placeholder_model_uses_no_python_udf(plan_of):
    assert "Python" not in plan_of(forecasts.forecast_baseline)


def test_python_model_runs_once_and_allows_key_filter_pushdown(plan_of):
    plan = plan_of(forecasts.forecast_model, "id_salon = 'salon_001'")
    assert plan.count("ArrowEvalPython") == 1
    assert "EqualTo(id_salon,salon_001)" in plan


def test_payloads_are_parsed_once_and_not_reparsed_by_filters(plan_of):
    plan_nodes = plan_of(messages.running_totals_changelog).splitlines()
    [parse_node] = [node for node in plan_nodes if "from_json" in node]
    assert "Generate" in parse_node and parse_node.count("cast(payload") == 1
