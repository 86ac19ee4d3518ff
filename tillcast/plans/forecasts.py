"""Queries for batch scoring, model training and evaluation on archived sales."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.batch.backfill import backfill, forecast_table
from tillcast.batch.retraining import retrain_monthly
from tillcast.functions.times import DAY
from tillcast.models import outlooks, salon_models, weekly
from tillcast.models.basic import PlaceholderModel
from tillcast.models.releases import get_latest_release
from tillcast.models.store import load_model, save_model
from tillcast.operators import evaluation
from tillcast.operators.history import FORECAST_KEY, REVENUE_COLUMNS
from tillcast.operators.sales import daily_revenue, filter_by_date_range, sale_totals
from tillcast.plans.inputs import (
    LAST_MONTH_LABEL_DATE,
    LAST_WEEK_LABEL_DATE,
    RUN_DATE,
    Workspace,
    read_archived_sales,
    read_valid_releases,
)
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_table

# Last date of the training set (inclusive). Later dates form the holdout set.
TRAIN_THROUGH = date(2025, 4, 30)

FORECAST_COLUMNS = (*FORECAST_KEY, "date_predict", "total", *REVENUE_COLUMNS)


def forecast_baseline(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate reproducible placeholder forecasts for every salon and timestamp."""
    totals = sale_totals(read_archived_sales(spark, data_dir))
    return (
        PlaceholderModel(seed, whole_seconds=True)
        .forecast(totals)
        .select(*FORECAST_COLUMNS)
    )


def forecast_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score every salon and timestamp with the model file at ``model_path``.

    If no path is given, save and use an example model: a plain function of all three features.
    """
    if model_path is None:

        def example_model(features):
            revenue_month = (
                25 * features["total"] + 1000 * features["Id_salon"].str.len()
            )
            revenue_week = (
                6 * features["total"] + 1000 * features["create_date"].dt.hour
            )
            return np.column_stack([revenue_month, revenue_week])

        model_path = Workspace(spark, "model").path("model.pkl")
        save_model(spark, example_model, model_path)
    totals = sale_totals(read_archived_sales(spark, data_dir))
    return load_model(spark, model_path).forecast(totals).select(*FORECAST_COLUMNS)


def backfill_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily forecasts with the latest release, then reprocess the last month."""
    release = get_latest_release(read_valid_releases(spark, data_dir))
    receipts = read_table(spark, data_dir, "salon_receipts")
    output_path = Workspace(spark, "backfill").path("forecasts")
    backfill(receipts, output_path, release)
    backfill(
        receipts, output_path, release, first=RUN_DATE.replace(day=1), last=RUN_DATE
    )
    forecasts = forecast_table(spark, output_path).read()
    return forecasts.select(
        "id_salon", "date_predict", "total", "release_id", *REVENUE_COLUMNS
    )


def forecast_method_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the placeholder multipliers against baselines from each salon's recent revenue."""
    return evaluation.method_backtest(
        read_archived_sales(spark, data_dir), LAST_MONTH_LABEL_DATE
    )


def model_release_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all valid releases on archived sales and rank them by error."""
    releases = read_valid_releases(spark, data_dir)
    return evaluation.release_backtest(
        read_archived_sales(spark, data_dir), releases, LAST_MONTH_LABEL_DATE
    )


def fit_salon_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weekly and monthly multipliers per salon and save them as a forecast model."""
    workspace = Workspace(spark, "multipliers")
    multipliers = salon_models.fit_multipliers(
        read_archived_sales(spark, data_dir), LAST_MONTH_LABEL_DATE
    )
    multipliers.write.parquet(workspace.path("factors"))
    save_model(
        spark,
        salon_models.SalonMultiplierModel(workspace.path("factors")),
        workspace.path("model.pkl"),
    )
    return spark.read.schema(multipliers.schema).parquet(workspace.path("factors"))


def train_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model for the forecast job, then reload it and score the holdout set."""
    workspace = Workspace(spark, "training")
    sales = read_archived_sales(spark, data_dir)
    model = salon_models.train_levels(sales, TRAIN_THROUGH, workspace.path("levels"))
    save_model(spark, model, workspace.path("model.pkl"))
    holdout_revenue = daily_revenue(
        filter_by_date_range(sales, first=TRAIN_THROUGH + DAY)
    )
    holdout_cases = evaluation.build_evaluation_cases(
        holdout_revenue, LAST_MONTH_LABEL_DATE
    )
    scored = load_model(spark, workspace.path("model.pkl")).score(holdout_cases)
    return scored.select(
        "id_salon",
        "sale_date",
        "total",
        "actual_month",
        "actual_week",
        *REVENUE_COLUMNS
    )


def tune_weekly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, fit and save a weekly model, then compare it with a four-week mean on holdout data."""
    model_path = Workspace(spark, "tuning").path("weekly.json")
    daily_totals = materialize(daily_revenue(read_archived_sales(spark, data_dir)))
    weekly.tune(daily_totals, TRAIN_THROUGH).save(spark, model_path)
    forecast = (
        weekly.WeeklyModel.load(spark, model_path).forecast().alias("revenue_week")
    )
    return (
        weekly.weekly_features(daily_totals)
        .where(F.col("sale_date").between(TRAIN_THROUGH + DAY, LAST_WEEK_LABEL_DATE))
        .select("id_salon", "sale_date", "actual_week", "benchmark_week", forecast)
    )


def salon_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each salon's next week and month using a trend with weekday effects."""
    return outlooks.trend_outlook(read_archived_sales(spark, data_dir), RUN_DATE)


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each salon's next week and month using exponential smoothing tuned per salon."""
    return outlooks.smoothing_outlook(read_archived_sales(spark, data_dir), RUN_DATE)


def new_salon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast cold-start salons (little or no history) using their regional average as a prior."""
    salons = read_table(spark, data_dir, "salons")
    return outlooks.new_salon_outlook(
        read_archived_sales(spark, data_dir), salons, RUN_DATE
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain monthly against a copy of the release registry and report each promotion decision."""
    registry_path = Workspace(spark, "retraining").path("releases")
    read_table(spark, data_dir, "model_releases").write.parquet(registry_path)
    return retrain_monthly(read_table(spark, data_dir, "salon_receipts"), registry_path)
