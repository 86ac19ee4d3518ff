"""Test per-salon and chain-wide model fits against naive reference implementations."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.builders import make_sales_df
from tests.compare import assert_rows_equal, collect_rows
from tillcast.models import outlooks
from tillcast.operators.day_factors import day_factors
from tillcast.operators.segments import salon_segments

RUN_DATE = date(2025, 6, 30)


@pytest.fixture(scope="module")
def sales(usable_awkward_sales):
    """Edge-case sales, plus a salon with revenue declining to zero and a long-inactive salon."""
    declining_rows = [
        ("fading", f"2025-05-{day:02d}", 3000.0 - 100 * day) for day in range(1, 30)
    ]
    inactive_rows = [
        ("veteran", f"2019-03-{day:02d}", 50.0 + day % 7) for day in range(1, 31)
    ]
    df = usable_awkward_sales.select("id_salon", "create_date", "total")
    return df.union(make_sales_df(df.sparkSession, declining_rows + inactive_rows))


def date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def build_daily_series(sales_df, min_days=28):
    """Yield (salon, days, revenue), zero-filled from each salon's first sale to the run date."""
    daily_revenue = defaultdict(Counter)
    for salon, time, total in collect_rows(sales_df):
        if time.date() <= RUN_DATE:
            daily_revenue[salon][time.date()] += total
    for salon, revenue in daily_revenue.items():
        if len(revenue) >= min_days:
            days = date_range(min(revenue), RUN_DATE)
            yield salon, days, [float(revenue.get(day, 0)) for day in days]


def forecast_dates(horizon_days: int) -> list[date]:
    return date_range(
        RUN_DATE + timedelta(days=1), RUN_DATE + timedelta(days=horizon_days)
    )


def test_trend_matches_ordinary_least_squares(sales):
    def design_matrix(days):
        weekday_dummies = np.eye(7)[[day.weekday() for day in days]]
        return np.column_stack(
            [weekday_dummies, [(day - RUN_DATE).days for day in days]]
        )

    expected = []
    for salon, days, revenue in build_daily_series(sales):
        coefs = np.linalg.lstsq(design_matrix(days), revenue)[0]
        week, month = (
            max(float((design_matrix(forecast_dates(n)) @ coefs).sum()), 0.0)
            for n in (7, 30)
        )
        expected.append((salon, len(days), float(coefs[-1]), week, month))
    assert_rows_equal(outlooks.trend_outlook(sales, RUN_DATE), expected)


def test_exponential_smoothing_matches_daily_recurrence(sales):
    def smooth(days, revenue, alpha):
        level = sum(revenue[:7]) / 7
        seasonal = {
            day.weekday(): value - level for day, value in zip(days[:7], revenue)
        }
        sse = 0.0
        for day, value in zip(days[7:], revenue[7:], strict=True):
            error = value - level - seasonal[day.weekday()]
            sse += error**2
            level += alpha * error
            seasonal[day.weekday()] += 0.1 * error
        forecasts = (
            sum(level + seasonal[day.weekday()] for day in forecast_dates(n))
            for n in (7, 30)
        )
        return sse, alpha, *(max(total, 0.0) for total in forecasts)

    expected = [
        (
            salon,
            *min(smooth(days, revenue, alpha) for alpha in (0.02, 0.05, 0.1, 0.2, 0.4))[
                1:
            ],
        )
        for salon, days, revenue in build_daily_series(sales)
    ]
    assert_rows_equal(outlooks.smoothing_outlook(sales, RUN_DATE), expected)


@pytest.mark.parametrize("passes", [20, 3])
def test_day_factors_match_iterative_proportional_fitting(sales, passes):
    sale_dates = [(salon, time.date()) for salon, time, _ in collect_rows(sales)]
    salon_counts = Counter(s for s, _ in sale_dates)
    day_counts = Counter(d for _, d in sale_dates)
    active_days = {
        salon: [day for s, day in sale_dates if s == salon] for salon in salon_counts
    }
    active_days = {
        salon: date_range(min(days), max(days)) for salon, days in active_days.items()
    }
    active_salons = defaultdict(list)
    for salon, days in active_days.items():
        for day in days:
            active_salons[day].append(salon)

    factors = dict.fromkeys(active_salons, 1.0)
    for _ in range(passes):
        levels = {
            s: salon_counts[s] / sum(factors[day] for day in active_days[s])
            for s in active_days
        }
        factors = {
            day: day_counts[day] / sum(levels[s] for s in active_salons[day])
            for day in active_salons
        }
    mean = sum(factors.values()) / len(factors)
    expected = [
        (day, len(active_salons[day]), day_counts[day], factors[day] / mean)
        for day in active_salons
    ]
    assert_rows_equal(day_factors(sales, passes), expected)


def test_segments_fit_no_worse_than_quartiles_and_use_nearest_centroid(sample_sales):
    revenue = defaultdict(lambda: np.zeros(7))
    counts = Counter()
    for salon, time, total, _ in collect_rows(sample_sales.where("total > 0")):
        revenue[salon][time.weekday()] += total
        counts[salon] += 1
    weekday_shares = {
        s: sums / sums.sum() for s, sums in revenue.items() if counts[s] >= 50
    }
    salons = sorted(
        weekday_shares, key=lambda salon: (weekday_shares[salon][5:].sum(), salon)
    )
    points = np.array([weekday_shares[salon] for salon in salons])

    def compute_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[np.arange(len(points)), labels], squared_distances.min(
            axis=1
        )

    result = {row[0]: row for row in collect_rows(salon_segments(sample_sales))}
    expected = [
        (salon, counts[salon], float(weekday_shares[salon][5:].sum()))
        for salon in salons
    ]
    assert_rows_equal([row[:3] for row in result.values()], expected)
    assigned_dist, nearest_dist = compute_distances(
        np.array([result[salon][3] for salon in salons])
    )
    assert (
        assigned_dist.sum()
        <= compute_distances(4 * np.arange(len(salons)) // len(salons))[0].sum()
    )
    assert (assigned_dist <= nearest_dist + 1e-12).mean() >= 0.98


def test_fewer_salons_than_segments(spark):
    sales_df = make_sales_df(
        spark, [(salon, "2025-01-04", 1.0) for salon in "ab" for _ in range(50)]
    )
    segments = collect_rows(salon_segments(sales_df))
    assert_rows_equal([row[:3] for row in segments], [("a", 50, 1.0), ("b", 50, 1.0)])
    assert {row[3] for row in segments} <= {0, 1, 2, 3}
