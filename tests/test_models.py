"""Tests for model persistence, the Python model interface and the placeholder model."""

import math
import pickle

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.builders import naive_utc, make_df, make_sales_df, aware_utc
from tests.compare import assert_rows_equal, collect_rows
from tillcast.functions.times import HOUR
from tillcast.models import releases
from tillcast.models.basic import MultiplierModel, PlaceholderModel
from tillcast.models.store import (
    CorruptModelError,
    load_model,
    load_model_or_placeholder,
    save_model,
)

REVENUE_COLUMNS = ("revenue_month", "revenue_week")


@pytest.fixture
def score(spark, tmp_path):
    """Return a function that saves and reloads a model, then scores sales totals with it."""

    def save_and_score(model, totals=(("a", "2024-03-10 02:30:00", 150.5),)):
        path = str(tmp_path / "model.pkl")
        save_model(spark, model, path)
        forecasts_df = load_model_or_placeholder(spark, path).forecast(
            make_sales_df(spark, totals)
        )
        return collect_rows(forecasts_df.select(*REVENUE_COLUMNS))

    return save_and_score


def test_model_receives_ordered_columns_with_utc_timestamps(score):
    def check_input(pdf):
        assert list(pdf.columns) == ["Id_salon", "create_date", "total"]
        return np.column_stack([pdf["total"] * 25, pdf["create_date"].dt.hour])

    assert score(check_input) == [(3762.5, 2.0)]


def test_uses_predict_when_model_is_not_callable(score):
    class Estimator:
        def predict(self, pdf):
            return [[1, 2, 3]] * len(pdf)

    assert score(Estimator()) == [(1.0, 2.0)]


def test_call_takes_precedence_over_predict(score):
    class CallableEstimator:
        def __call__(self, pdf):
            return np.ones((len(pdf), 2))

        def predict(self, pdf):
            return np.zeros((len(pdf), 2))

    assert score(CallableEstimator()) == [(1.0, 1.0)]


def test_model_receives_nulls_and_extreme_dates_and_nan_output_becomes_null(score):
    totals = [(None, None, None), ("a", "9999-12-31", math.inf)]
    result = score(
        lambda pdf: np.column_stack([pdf["total"], pdf["create_date"].dt.year]), totals
    )
    assert_rows_equal(result, [(None, None), (None, 9999.0)])


@pytest.mark.parametrize(
    "answer", [np.ones((1, 1)), np.ones((0, 2)), np.ones(2), None], ids=str
)
def test_invalid_prediction_shape_fails_job(score, answer):
    with pytest.raises(PythonException, match="expected 1 rows of month and week"):
        score(lambda pdf: answer)


def test_fallback_does_not_suppress_prediction_errors(score):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        score(lambda pdf: 1 / 0)


def test_builtin_model_round_trips(score):
    assert score(MultiplierModel(month=2, week=1)) == [(301.0, 150.5)]


# Synthetic file contents: invalid bytes, an empty file and a valid pickle of a non-model object.
@pytest.mark.parametrize("content", [b"junk", b"", pickle.dumps([1, 2])])
def test_distinguishes_corrupt_from_missing_model_file(
    spark, tmp_path, caplog, content
):
    path = tmp_path / "model.pkl"
    assert load_model_or_placeholder(spark, str(path)) == PlaceholderModel()
    assert "is missing" in caplog.text and "is damaged" not in caplog.text

    path.write_bytes(content)
    assert load_model_or_placeholder(spark, str(path)) == PlaceholderModel()
    assert "is damaged" in caplog.text
    with pytest.raises(CorruptModelError):
        load_model(spark, str(path))


def test_save_does_not_overwrite_existing_model(spark, tmp_path):
    path = str(tmp_path / "model.pkl")
    save_model(spark, MultiplierModel(1, 1), path)
    with pytest.raises(FileExistsError):
        save_model(spark, MultiplierModel(2, 2), path)
    assert load_model(spark, path) == MultiplierModel(1, 1)


def test_placeholder_factors_are_uniform_independent_and_deterministic(spark):
    totals_df = spark.range(20_000).select(
        F.format_string("salon_%d", F.col("id") % 100).alias("id_salon"),
        F.timestamp_seconds(F.floor(F.col("id") / 100)).alias("create_date"),
        F.lit(1.0).alias("total"),
    )

    def collect_factors(model, df):
        return np.array(
            sorted(collect_rows(model.forecast(df).select(*REVENUE_COLUMNS)))
        )

    factors = collect_factors(PlaceholderModel(), totals_df)
    for column, bounds in zip(factors.T, [(20, 30), (5, 7)], strict=True):
        counts = np.histogram(column, bins=10, range=bounds)[0]
        assert counts.sum() == 20_000 and np.abs(counts - 2000).max() < 200
    assert abs(np.corrcoef(factors.T)[0, 1]) < 0.03
    assert np.array_equal(
        factors, collect_factors(PlaceholderModel(), totals_df.repartition(7))
    )
    assert not np.array_equal(
        factors, collect_factors(PlaceholderModel(seed=1), totals_df)
    )


def test_as_of_lookup_returns_latest_valid_release(spark):
    def make_release(release_id, day, slope):
        return release_id, naive_utc(day), 0.0, slope, 0.0, 1.0, [1.0] * 7

    rows = [make_release(5, "2025-01-01", 1.0), make_release(1, "2025-02-01", 1.0)]
    rows += [make_release(2, "2025-02-01", 1.0), make_release(9, "2025-03-01", None)]
    valid_releases = releases.read_releases(make_df(spark, rows, "model_releases"))

    as_of_dates = ("2024-12-31", "2025-01-01", "2025-02-01", "2025-04-01")
    active_ids = [
        releases.get_release_as_of(valid_releases, aware_utc(day)).release_id
        for day in as_of_dates
    ]
    assert active_ids == [None, 5, 2, 2]
    assert releases.get_latest_release(valid_releases).release_id == 5


def test_oversized_release_table_is_filtered_to_time_range(spark):
    hours = range(releases.MAX_RELEASES + 1)
    start = naive_utc("2025-01-01")
    factors = [1.0] * 7
    rows = [
        (n, start + n * HOUR, 0.0, None if n == 50 else 1.0, 0.0, 1.0, factors)
        for n in hours
    ]
    releases_df = make_df(spark, rows, "model_releases")
    with pytest.raises(ValueError, match="releases at once"):
        releases.read_releases(releases_df)

    filtered_df = releases.releases_during(
        releases_df, start + 50.5 * HOUR, start + 52 * HOUR
    )
    assert sorted(
        release.release_id for release in releases.read_releases(filtered_df)
    ) == [49, 51, 52]


@pytest.mark.parametrize(("whole_seconds", "different"), [(False, 3), (True, 1)])
def test_subsecond_keys_get_distinct_factors_unless_truncated(
    spark, whole_seconds, different
):
    timestamps = (
        "2025-07-01 09:00:00",
        "2025-07-01 09:00:00.25",
        "2025-07-01 09:00:00.250001",
    )
    totals_df = make_sales_df(spark, [("a", ts, 1.0) for ts in timestamps])
    scored_df = PlaceholderModel(whole_seconds=whole_seconds).score(totals_df)
    assert len({row.revenue_month for row in scored_df.collect()}) == different
