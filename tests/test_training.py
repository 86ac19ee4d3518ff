"""Tests for trained models: holdout accuracy, data leakage, and use by the forecast job."""

from dataclasses import astuple
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import naive_utc, make_df, make_sales_df, aware_utc
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows
from tillcast.batch.retraining import retrain_monthly
from tillcast.functions.times import utc_day
from tillcast.models import salon_models, weekly
from tillcast.models.release_training import Moments, daily_moments
from tillcast.models.releases import read_releases
from tillcast.models.store import load_model, save_model
from tillcast.operators.sales import daily_revenue, with_actuals
from tillcast.plans import forecasts, sql
from tillcast.plans.forecasts import TRAIN_THROUGH
from tillcast.sources.batch_log import BatchLog
from tillcast.streaming.learning import start_online_learning
from tillcast.streaming.replay import Replay, equal_time_boundaries, run_replays
from tillcast.streaming.runner import RunConfig


def perturb_future_sales(sales):
    after_cutoff = utc_day("create_date") > TRAIN_THROUGH
    return sales.withColumn(
        "total", F.when(after_cutoff, F.col("total") * -50).otherwise(F.col("total"))
    )


def make_constant_receipts(spark, num_days):
    """Build receipts for five salons of different sizes, each with constant daily revenue."""
    timestamps = [
        naive_utc("2025-01-01 10:00") + timedelta(days=n) for n in range(num_days)
    ]
    rows = [
        (f"s{size}", ts, 1000.0 * size, ts) for size in range(1, 6) for ts in timestamps
    ]
    return make_df(spark, rows, "salon_receipts")


def query_outcomes(data_dir, columns: str, condition: str):
    with connect_duckdb(data_dir) as connection:
        statement = sql.with_shared_ctes(
            f"SELECT {columns} FROM outcomes WHERE {condition}"
        )
        return connection.sql(statement).fetchall()


def test_revenue_model_is_no_worse_than_two_month_average(spark, sample_dir):
    result = collect_rows(forecasts.train_revenue_model(spark, sample_dir))
    columns = "id_salon, sale_date, revenue, actual_month, actual_week"
    assert_rows_equal(
        [row[:5] for row in result],
        query_outcomes(sample_dir, columns, "month(sale_date) = 5"),
    )

    march_and_april = "month(sale_date) IN (3, 4) GROUP BY id_salon"
    baseline_totals = dict(
        query_outcomes(sample_dir, "id_salon, sum(revenue)", march_and_april)
    )
    daily_avg = np.array([[baseline_totals.get(row[0], 0) / 61] for row in result])
    actual = np.array([row[3:5] for row in result])
    forecast = np.array([row[5:] for row in result])
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert (
        np.abs(forecast - actual).sum(0) <= np.abs(daily_avg * [30, 7] - actual).sum(0)
    ).all()


def test_revenue_model_ignores_sales_after_training_cutoff(
    spark, usable_awkward_sales, tmp_path
):
    salons = ("salon_001", "never seen")
    totals = (9e5, -9e9)
    totals_df = make_sales_df(
        spark, [(salon, "2025-05-01", n) for salon in salons for n in totals]
    )
    scored = []
    for sales in (usable_awkward_sales, perturb_future_sales(usable_awkward_sales)):
        model = salon_models.train_levels(
            sales, TRAIN_THROUGH, str(tmp_path / str(len(scored)))
        )
        scored.append(
            collect_rows(
                model.score(totals_df).select("id_salon", "total", "revenue_month")
            )
        )
    assert_rows_equal(*scored)
    assert all(revenue_month >= 0 for _, _, revenue_month in scored[0])


@pytest.mark.parametrize("day", ["2025-01-10", "2025-03-20"])
def test_models_are_robust_to_historical_outlier(spark, sample_sales, tmp_path, day):
    sales = sample_sales.drop("received_at")
    with_outliers = sales.union(
        make_sales_df(spark, [(s, day, 9e15) for s in ("salon_001", "rare")])
    )
    totals_df = make_sales_df(
        spark, [("salon_001", "2025-05-01", 9e15), ("rare", "2025-05-01", 1.0)]
    )
    model = salon_models.train_levels(
        with_outliers, TRAIN_THROUGH, str(tmp_path / "levels")
    )
    assert model.score(totals_df).agg(F.max("revenue_month")).first()[0] < 1e10

    daily = daily_revenue(with_outliers)
    holdout = weekly.weekly_features(daily).where(F.month("sale_date") == 5)
    forecast = weekly.tune(daily, TRAIN_THROUGH).forecast()
    errors = (
        F.sum(F.abs(F.col("actual_week") - f))
        for f in (forecast, F.col("benchmark_week"))
    )
    model_error, benchmark_error = holdout.agg(*errors).first()
    assert model_error <= benchmark_error


def test_fitted_multipliers_load_as_model(spark, tmp_path):
    table_path = str(tmp_path / "factors")
    model_path = str(tmp_path / "model.pkl")
    salon_models.fit_multipliers(
        make_constant_receipts(spark, 60), date(2025, 1, 20)
    ).write.parquet(table_path)
    save_model(spark, salon_models.SalonMultiplierModel(table_path), model_path)
    totals_df = make_sales_df(
        spark, [("s1", "2025-03-01", 2.0), ("new", "2025-03-01", 2.0)]
    )
    scored = load_model(spark, model_path).score(totals_df).drop("create_date", "total")
    assert_rows_equal(scored, [("s1", 60.0, 14.0), ("new", 50.0, 12.0)])


def test_weekly_model_is_no_worse_than_four_week_average(spark, sample_dir):
    result = collect_rows(forecasts.tune_weekly_model(spark, sample_dir))
    benchmark_sql = """(SELECT sum(d.revenue) / 4 FROM daily d WHERE d.id_salon = outcomes.id_salon
                 AND d.sale_date BETWEEN outcomes.sale_date - 27 AND outcomes.sale_date)"""
    holdout_filter = "sale_date BETWEEN '2025-05-01' AND '2025-06-23'"
    expected = query_outcomes(
        sample_dir, f"id_salon, sale_date, actual_week, {benchmark_sql}", holdout_filter
    )
    assert_rows_equal([row[:4] for row in result], expected)

    actual, benchmark, forecast = np.array([row[2:] for row in result]).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert np.abs(forecast - actual).sum() <= np.abs(benchmark - actual).sum()


def test_future_sales_do_not_leak_into_weekly_model_or_forecasts(usable_awkward_sales):
    models, cutoff_forecasts = [], []
    for sales in (usable_awkward_sales, perturb_future_sales(usable_awkward_sales)):
        daily = daily_revenue(sales)
        models.append(weekly.tune(daily, TRAIN_THROUGH))
        cutoff_features = weekly.weekly_features(daily).where(
            F.col("sale_date") == TRAIN_THROUGH
        )
        cutoff_forecasts.append(
            collect_rows(cutoff_features.select("id_salon", models[-1].forecast()))
        )
    assert models[0].name == models[1].name
    assert models[0].weights == pytest.approx(models[1].weights)
    assert_rows_equal(*cutoff_forecasts)


def test_release_matches_weighted_least_squares_fit(usable_awkward_sales):
    daily = with_actuals(daily_revenue(usable_awkward_sales))
    moments = Moments.collect(daily_moments(daily))
    release = moments.fit(1, aware_utc("2025-07-01"))

    rows = collect_rows(
        daily.select(F.weekday("sale_date"), "sale_count", "revenue", "actual_month")
    )
    weekday, count, revenue, actual = np.array(rows).T
    scaled = revenue * np.array(release.weekday_factors)[weekday.astype(int)]
    slope, intercept = np.polyfit(scaled, actual, 1, w=count**-0.5)
    assert (release.month_slope, release.month_base) == pytest.approx(
        (slope, intercept)
    )
    mse = np.average((intercept + slope * scaled - actual) ** 2, weights=1 / count)
    assert moments.rmse(release, "month") == pytest.approx(mse**0.5)


@pytest.mark.parametrize(
    ("slopes", "promoted"), [((20.0, 5.0), 8), ((30.0, 7.0), None)]
)
def test_candidate_is_promoted_only_if_better(spark, tmp_path, slopes, promoted):
    registry = str(tmp_path / "releases")
    active_release = (
        1,
        naive_utc("2025-01-01"),
        0.0,
        slopes[0],
        0.0,
        slopes[1],
        [1.0] * 7,
    )
    corrupt_release = (7, naive_utc("2025-01-02"), None, None, None, None, None)
    make_df(spark, [active_release, corrupt_release], "model_releases").write.parquet(
        registry
    )

    [result] = retrain_monthly(make_constant_receipts(spark, 90), registry).collect()
    assert (result.run_date, result.current_release) == (date(2025, 4, 1), 1)
    assert (result.training_cases, result.test_cases) == (5 * 16, 5 * 14)
    assert result.promoted_release == promoted
    latest_release = max(
        read_releases(spark.read.parquet(registry)), key=lambda r: r.released_at
    )
    assert latest_release.release_id == (promoted or 1)
    assert (latest_release.month_slope, latest_release.week_slope) == pytest.approx(
        (30, 7)
    )


def test_online_learning_matches_batch_fit(spark, usable_awkward_sales, tmp_path):
    sales = usable_awkward_sales
    release_log = BatchLog(spark, str(tmp_path / "releases"))
    replay = Replay(
        sales, "received_at", equal_time_boundaries(sales, "received_at", 4)
    )
    run_replays(
        start_online_learning(
            replay.stream(), release_log.path, RunConfig(str(tmp_path / "progress"))
        ),
        replay,
    )

    [online_release] = read_releases(release_log.read_batch(3))
    moments = Moments.collect(daily_moments(with_actuals(daily_revenue(sales))))
    last_complete_day = online_release.released_at.date() - timedelta(days=1)
    expected = moments.known(last_complete_day).fit(3, online_release.released_at)
    assert astuple(online_release)[2:6] == pytest.approx(astuple(expected)[2:6])
    assert online_release.weekday_factors == pytest.approx(expected.weekday_factors)
