"""Distributed training of gradient-boosted trees for both horizons with Spark ML.

Trees can't extrapolate, and salon sizes span three orders of magnitude. The target is therefore a
ratio: future daily revenue over the salon's *level*, its daily mean across two 30-day periods.

Salon profiles go stale in serving, so each training example uses the profile as of the end of the
previous period to avoid training-serving skew. A salon's earliest days have no such profile and
act as cold-start examples for unseen salons.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import (
    MIN_AMOUNT,
    clip,
    zero_if_null,
    divide_by_amount,
    sum_where,
)
from tillcast.functions.times import day_start
from tillcast.models.salon_models import SPIKE_FACTOR, cap_spikes
from tillcast.models.spark_ml import save_pipeline
from tillcast.operators.sales import (
    HORIZONS,
    daily_revenue,
    filter_by_date_range,
    with_actuals,
)
from tillcast.sources.scratch import materialize, scratch_scope

_PERIOD_DAYS = 30
# A salon's first few days are noisy, so its level is averaged over at least this many days.
_MIN_LEVEL_DAYS = 14
# Cap each example's target ratio and its weight (relative to a typical day) to limit its influence.
_MAX_RATIO = 3.0
_MAX_WEIGHT = 20.0

# Features are defined in SQL so that they are saved with the trees and stay in sync with them.
_FEATURES = {
    "surprise": f"greatest(least(total / scale, {SPIKE_FACTOR}), 0)",
    "weekday": "coalesce(pmod(floor(unix_seconds(create_date) / 86400D) + 3, 7), 0)",
    "trend": "coalesce(recent_share, 0.5)",
    "regularity": "coalesce(trading_share, 0)",
}


@scratch_scope()
def train_trees(
    sales: DataFrame, through: date, folder: str, trees: int = 10, depth: int = 3
) -> None:
    """Train on sales up to ``through`` and save the model to ``folder`` for the forecast job.

    Each horizon is trained on every salon and day whose actual revenue is known by ``through``.
    """
    spark = sales.sparkSession
    raw = materialize(daily_revenue(filter_by_date_range(sales, last=through)))
    median_revenue = raw.agg(F.percentile_approx(F.abs("revenue"), 0.5)).first()[0]
    global_scale = max(median_revenue or 0.0, MIN_AMOUNT)
    daily = cap_spikes(raw, global_scale).withColumn(
        "age", F.datediff(F.lit(through), "sale_date")
    )
    profiles = materialize(_build_salon_profiles(daily))

    feature_stages = _build_feature_stages(global_scale)
    examples = materialize(
        PipelineModel(feature_stages)
        .transform(_build_training_examples(daily, profiles))
        .select(
            "age", "features", "scale", *(f"actual_{horizon}" for horizon in HORIZONS)
        )
    )

    def fit_horizon(horizon: str) -> Transformer:
        days, scale = HORIZONS[horizon], F.col("scale")
        labeled = examples.where(F.col("age") >= days).select(
            "features",
            clip(F.col(f"actual_{horizon}") / days / scale, 0.0, _MAX_RATIO).alias(
                "label"
            ),
            F.least(scale / global_scale, F.lit(_MAX_WEIGHT)).alias("weight"),
        )
        if labeled.isEmpty():
            return _add_columns_transformer({f"{horizon}_ratio": "1D"})
        return GBTRegressor(
            weightCol="weight",
            predictionCol=f"{horizon}_ratio",
            maxIter=trees,
            maxDepth=depth,
            minWeightFractionPerNode=0.05,
            seed=0,
        ).fit(labeled)

    with ThreadPoolExecutor(len(HORIZONS)) as pool:
        regressors = list(pool.map(fit_horizon, HORIZONS))
    revenues = {
        f"revenue_{h}": f"if(total IS NULL, NULL, {days} * scale * greatest({h}_ratio, 0))"
        for h, days in HORIZONS.items()
    }
    pipeline = PipelineModel(
        [*feature_stages, *regressors, _add_columns_transformer(revenues)]
    )
    save_pipeline(
        spark, pipeline, folder, profiles.where(F.col("period") == 0).drop("period")
    )


def _build_salon_profiles(daily: DataFrame) -> DataFrame:
    """Build each salon's profile as of the end of every ``period``, where 0 is the most recent."""
    sale_period = F.floor(F.col("age") / _PERIOD_DAYS)
    days_back = F.col("age") - _PERIOD_DAYS * F.col("period")
    day_count = F.greatest(F.max(days_back) + 1, F.lit(_MIN_LEVEL_DAYS))
    recent_sum = zero_if_null(sum_where(days_back < _PERIOD_DAYS, "revenue"))
    return (
        daily.withColumn("period", F.explode(F.array(sale_period, sale_period - 1)))
        .where(F.col("period") >= 0)
        .groupBy("id_salon", "period")
        .agg(
            (F.sum("revenue") / day_count).alias("level"),
            clip(divide_by_amount(recent_sum, F.sum("revenue")), 0.0, 1.0).alias(
                "recent_share"
            ),
            (F.count("*") / day_count).alias("trading_share"),
        )
        .where(F.col("level") >= MIN_AMOUNT)
    )


def _build_training_examples(daily: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the scoring columns, actuals and previous period's profile to each salon and day."""
    scoring_columns = {
        "create_date": day_start("sale_date"),
        "total": F.col("revenue"),
        "period": F.floor(F.col("age") / _PERIOD_DAYS) + 1,
    }
    examples = with_actuals(daily).withColumns(scoring_columns)
    return examples.join(profiles, ["id_salon", "period"], "left")


def _build_feature_stages(global_scale: float) -> list[Transformer]:
    """Build the ``features`` stages. Unseen salons blend the daily total with the global scale."""
    fallback = (
        f"(greatest(least(total, {100 * global_scale!r}D), 0) + {global_scale!r}D) / 2"
    )
    return [
        _add_columns_transformer({"scale": f"coalesce(level, {fallback})"} | _FEATURES),
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
    ]


def _add_columns_transformer(columns: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
