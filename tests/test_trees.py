"""Tests for gradient-boosted trees and for loading saved Spark ML pipelines as models."""

import logging
import math
import shutil
from datetime import date, timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressionModel

from tests.builders import naive_utc, make_sales_df
from tests.compare import collect_rows
from tillcast.models.basic import PlaceholderModel
from tillcast.models.store import load_model, load_model_or_placeholder
from tillcast.models.trees import train_trees
from tillcast.plans.sql import with_shared_ctes

STREAMED_OUTCOMES_SQL = with_shared_ctes("""
SELECT *, coalesce(sum(total) OVER (salon RANGE BETWEEN 1 FOLLOWING AND 30 FOLLOWING), 0)
           AS actual_month,
       coalesce(sum(total) OVER (salon RANGE BETWEEN 1 FOLLOWING AND 7 FOLLOWING), 0) AS actual_week
FROM (SELECT id_salon, sale_date, sum(total) AS total FROM sales GROUP BY ALL)
WINDOW salon AS (PARTITION BY id_salon ORDER BY sale_date - DATE '1970-01-01')
""")


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Train on salons of varying size, half declining 2% a day, then move and reload the model."""
    days = [naive_utc("2025-01-01 10:00") + timedelta(days=n) for n in range(180)]
    sales = [
        (
            f"s{salon}",
            day,
            1000.0 * (1 + salon) * (0.98 ** (n - 179) if salon % 2 else 1),
        )
        for salon in range(20)
        for n, day in enumerate(days)
    ]
    future_sales = [("s0", "2025-07-05", 1e15)]
    model_dir = tmp_path_factory.mktemp("trees")
    train_trees(
        make_sales_df(spark, sales + future_sales),
        days[-1].date(),
        str(model_dir / "trained"),
    )
    return load_model(
        spark, shutil.move(model_dir / "trained", str(model_dir / "served"))
    )


def test_trees_distinguish_declining_from_stable_salons(spark, model):
    totals_df = make_sales_df(
        spark, [("s10", "2025-07-01", 11_000.0), ("s11", "2025-07-01", 11_500.0)]
    )
    stable, declining = model.forecast(totals_df).orderBy("id_salon").collect()
    assert stable.revenue_month == pytest.approx(30 * 11_000, rel=0.1)
    expected_week = 11_500 * sum(0.98**n for n in range(1, 8))
    assert declining.revenue_week == pytest.approx(expected_week, rel=0.25)
    assert (
        sum(isinstance(stage, GBTRegressionModel) for stage in model.pipeline.stages)
        == 2
    )


def test_non_null_totals_get_finite_forecasts_without_python_udfs(spark, model):
    totals = [0.0, -5e15, 9e15, 1e300, None, math.nan]
    keys = [("s0", "2025-07-01"), ("unseen", "1969-12-31"), (None, None)]
    scored = model.forecast(
        make_sales_df(spark, [(*key, n) for key in keys for n in totals])
    )
    assert "Python" not in scored._jdf.queryExecution().executedPlan().toString()
    for row in scored.collect():
        for revenue in (row.revenue_month, row.revenue_week):
            assert revenue is None if row.total is None else 0 <= revenue < 1e9


def test_saved_pipeline_loads_as_model_or_falls_back_if_corrupt(spark, tmp_path):
    statement = (
        "SELECT *, 3 * total AS revenue_month, total AS revenue_week FROM __THIS__"
    )
    PipelineModel([SQLTransformer(statement=statement)]).save(str(tmp_path / "own"))
    scored = load_model(spark, str(tmp_path / "own")).score(
        make_sales_df(spark, [("a", None, 2.0)])
    )
    assert collect_rows(scored) == [("a", None, 2.0, 6.0, 2.0)]
    (tmp_path / "damaged" / "stages").mkdir(parents=True)
    assert (
        load_model_or_placeholder(spark, str(tmp_path / "damaged"))
        == PlaceholderModel()
    )
