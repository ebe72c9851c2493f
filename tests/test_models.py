"""Test fitted models against brute-force search, optimality conditions and held-out data."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.models import investor_mix, outcomes
from barloom.models.robust_lines import fit_huber_regression
from barloom.operators.bars import traded
from barloom.plans import models
from barloom.plans.definitions import render_sql
from tests.builders import day, make_df, make_ticker_df, collect_sorted
from tests.comparison import assert_same_table, run_sql

CUTOFF = dt.date(2023, 1, 31)


def huber_loss(residuals: np.ndarray) -> float:
    return np.where(abs(residuals) <= 2, residuals**2 / 2, 2 * abs(residuals) - 2).sum()


def minimize_convex(objective, bound: float) -> float:
    """Return the minimum of a convex function on ``[-bound, bound]`` by golden-section search."""
    low = -bound
    high = bound
    best_x = 0.0
    best_value = objective(0.0)
    for _ in range(60):
        far_endpoint = high if high - best_x > best_x - low else low
        probe = best_x + 0.382 * (far_endpoint - best_x)
        if (probe_value := objective(probe)) < best_value:
            probe, best_x, best_value = best_x, probe, probe_value
        low, high = (probe, high) if probe < best_x else (low, probe)
    return best_value


def assert_optimal_fit(x, y, alpha, beta, loss):
    assert loss == pytest.approx(huber_loss(y - alpha - beta * x), rel=1e-9, abs=1e-9)
    x_scaled = (x - x.mean()) / x.std()
    bound = 50 * (abs(y).max() + 1)
    min_loss = minimize_convex(
        lambda b: minimize_convex(lambda a: huber_loss(y - a - b * x_scaled), bound),
        bound,
    )
    assert loss <= min_loss * (1 + 1e-6) + 1e-9


@pytest.mark.parametrize("noise", [0, 0.1, 5, 1e3, 1e9])
@pytest.mark.parametrize("shape", ["spread", "two values", "one far point"])
def test_huber_regression_minimizes_loss(noise, shape):
    rng = np.random.default_rng(7)
    x = {
        "spread": rng.standard_normal(40),
        "two values": np.arange(20) % 2 * 1e-6 + 3,
        "one far point": np.append(rng.standard_normal(20), 1e3),
    }[shape]
    y = 1 + 2 * x + noise * rng.standard_cauchy(len(x))
    assert_optimal_fit(x, y, *fit_huber_regression(x, y, threshold=2))


def test_robust_index_regression_is_optimal_for_each_ticker(spark, awkward):
    observations = run_sql(render_sql("home_index_observations"), awkward).to_pandas()
    expected = {
        code: group for code, group in observations.groupby("code") if len(group) >= 20
    }
    fits = collect_sorted(models.robust_index_regression(spark, awkward))
    assert [(code, n) for code, n, *_ in fits] == [
        (code, len(group)) for code, group in expected.items()
    ]
    for code, _, *fit in fits:
        assert_optimal_fit(
            expected[code]["x"].to_numpy(), expected[code]["y"].to_numpy(), *fit
        )


def test_outcome_model_exceeds_min_auc_on_held_out_bars(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored = models.outcome_model(spark, folder).toArrow()
    assert_same_table(
        scored.drop("probability"), run_sql(render_sql("held_out_outcomes"), folder)
    )
    bars = scored.to_pandas()
    assert bars["probability"].between(0, 1).all()
    positive_ranks = bars["probability"].rank()[bars["success"]]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(bars) - len(positive_ranks)
    )
    assert auc > 0.6


def test_outcome_probability_has_no_lookahead(landed):
    bars = traded(landed["daily_price"])
    is_future = F.col("date") > dt.date(2023, 2, 3)
    factor = F.when(is_future, 9).otherwise(1)
    perturbed_bars = bars.withColumns(
        {name: F.col(name) * factor for name in ("high", "close")}
    )
    baseline_scores, perturbed_scores = (
        outcomes.fit_and_score_after_cutoff(df, CUTOFF)
        .where(~is_future)
        .drop("success")
        .toArrow()
        for df in (bars, perturbed_bars)
    )
    assert len(baseline_scores["probability"].unique()) > 10
    assert_same_table(perturbed_scores, baseline_scores)


@pytest.mark.parametrize(("cutoff", "probability"), [(day(1), 1 / 2), (day(80), 1 / 4)])
def test_outcome_model_falls_back_to_base_rate_without_both_classes(
    spark, cutoff, probability
):
    flat_bars = make_ticker_df(
        spark, **dict.fromkeys(("open", "high", "low", "close"), [100] * 120)
    )
    assert set(
        collect_sorted(
            outcomes.fit_and_score_after_cutoff(flat_bars, cutoff), "probability"
        )
    ) == {(probability,)}


def assert_converged(profiles_df, assignments_df, num_clusters: int):
    points = np.array([profile for _, profile in collect_sorted(profiles_df)])
    codes, labels, distances = map(np.array, zip(*collect_sorted(assignments_df)))
    assert [(code,) for code in codes] == collect_sorted(profiles_df, "code")
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = centroid_distances[np.arange(len(points)), labels]
    assert distances == pytest.approx(assigned_distances)
    assert (assigned_distances <= centroid_distances.min(axis=1) + 1e-12).mean() >= 0.99
    distinct_assignments = {(*point, label) for point, label in zip(points, labels)}
    assert len(distinct_assignments) == len(np.unique(points, axis=0))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_investor_mix_clusters_converge_on_market_data(spark, data_root, size):
    folder = str(data_root / size)
    profiles_df = spark.createDataFrame(
        run_sql(render_sql("investor_profiles"), folder)
    )
    assert_converged(
        profiles_df,
        models.investor_mix_clusters(spark, folder),
        min(4, profiles_df.count()),
    )


@pytest.mark.parametrize(
    ("shares", "clusters"),
    [
        ([0.5], 1),
        ([0.1] * 7, 1),
        ([0.1] * 30 + [0.2, 0.9], 3),
        ([0.1] * 500 + [0.1 + 1e-12, 0.1 + 2e-12, 0.9], 4),
    ],
)
def test_clusters_are_never_empty(spark, shares, clusters):
    rows = [
        (f"{n:03}", [share, 1 - share] + [0.0] * 9) for n, share in enumerate(shares)
    ]
    profiles_df = make_df(
        spark, rows, "code string, profile array<double>"
    ).repartition(16, "profile")
    assert_converged(profiles_df, investor_mix.cluster_profiles(profiles_df), clusters)
