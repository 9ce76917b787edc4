"""Test models that have a unique solution against brute-force references on the same rows."""

import math
from collections import Counter

import numpy as np
import pytest

from aquatally.models import censored
from aquatally.models.censored import fit_censored_normal, fit_lognormals
from aquatally.models.neighbours import find_nearest_systems
from aquatally.models.raking import rake_weights
from aquatally.models.source_effects import TERMS
from aquatally.models.vectors import ConvergenceError
from aquatally.plans import models
from aquatally.plans.cleaning_sql import SAMPLE_SUMMARY_SQL, SURVEY_FEATURES_SQL
from aquatally.plans.inputs import Inputs
from aquatally.plans.inputs_sql import READINGS, SIZE_CLASS, WATER_SYSTEMS, listed
from aquatally.vocabulary import COMMON_CONTAMINANTS
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.data import reading


def load_complete_profiles(
    data_dir: str, condition: str = "true"
) -> dict[str, np.ndarray]:
    rows = fetch_sql_rows(
        data_dir,
        f"""SELECT pwsid, list(ln(mean_concentration) ORDER BY contaminant)
        FROM ({SAMPLE_SUMMARY_SQL})
        WHERE contaminant IN ({listed(COMMON_CONTAMINANTS)}) AND mean_concentration > 0
        GROUP BY pwsid HAVING count(*) = 8 AND {condition}""",
    )
    return {pwsid: np.array(profile) for pwsid, profile in rows}


def assert_exact_nearest_neighbours(
    actual: list[tuple], profiles: dict[str, np.ndarray]
) -> None:
    matrix = np.array(list(profiles.values()))
    num_neighbours = min(5, len(profiles) - 1)
    sorted_distances = {
        system_id: np.sort(np.linalg.norm(matrix - profiles[system_id], axis=1))
        for system_id in profiles
    }
    assert len(actual) == len(profiles) * num_neighbours
    assert (
        len({row[:2] for row in actual})
        == len({row[:3:2] for row in actual})
        == len(actual)
    )
    for pwsid, rank, neighbour, distance in actual:
        assert pwsid != neighbour and 1 <= rank <= num_neighbours
        assert abs(distance - sorted_distances[pwsid][rank]) < 1e-9
        assert (
            abs(distance - np.linalg.norm(profiles[pwsid] - profiles[neighbour])) < 1e-9
        )


def test_similar_systems(spark, any_dir):
    profiles = load_complete_profiles(any_dir, "sum(num_detections) > 0")
    assert_exact_nearest_neighbours(
        collect_rows(models.similar_systems(spark, any_dir)), profiles
    )


@pytest.mark.parametrize("size", [1, 4, 900])
def test_nearest_neighbours_are_exact_across_cells_with_duplicates_and_outliers(
    spark, size
):
    rng = np.random.default_rng(1)
    points = rng.standard_t(2, (size, 8)).clip(min=0).round(1)
    points[: size // 3] = points[0]
    profiles = {f"S{index}": point for index, point in enumerate(points)}
    rows = [(pwsid, point.tolist()) for pwsid, point in profiles.items()]
    df = spark.createDataFrame(rows, "pwsid string, profile array<double>")
    assert_exact_nearest_neighbours(
        collect_rows(find_nearest_systems(df, max_cell_size=30)), profiles
    )


def test_principal_components(spark, data_dir):
    profiles = np.array(list(load_complete_profiles(data_dir).values()))
    expected = []
    if len(profiles) >= 4:
        _, singular_values, axes = np.linalg.svd(
            profiles - profiles.mean(0), full_matrices=False
        )
        variances = singular_values**2 / (len(profiles) - 1)
        for component, (variance, axis) in enumerate(zip(variances, axes[:3]), 1):
            loadings = axis * np.sign(max(axis, key=abs))
            stats = (variance, variance / variances.sum(), len(profiles))
            expected += [
                (component, *entry, *stats)
                for entry in zip(COMMON_CONTAMINANTS, loadings)
            ]
    assert_same_rows(
        models.contamination_components(spark, data_dir), expected, rel=1e-7
    )


def test_source_effects(spark, data_dir):
    groups = fetch_sql_rows(
        data_dir,
        f"""SELECT contaminant, list([1, {", ".join(TERMS[1:])}, ln(mean_concentration)])
        FROM ({SAMPLE_SUMMARY_SQL}) JOIN ({SURVEY_FEATURES_SQL}) USING (pwsid)
        WHERE mean_concentration > 0 GROUP BY contaminant HAVING count(*) >= 20""",
    )
    expected = []
    for contaminant, rows in groups:
        ridge_matrix = np.vstack([rows, np.eye(len(TERMS), len(TERMS) + 1)[1:]])
        coefficients = np.linalg.lstsq(ridge_matrix[:, :-1], ridge_matrix[:, -1])[0]
        for term, coefficient, num_flagged in zip(
            TERMS, coefficients, np.sum(rows, axis=0)
        ):
            expected.append(
                (contaminant, term, math.exp(coefficient), len(rows), int(num_flagged))
            )
    assert_same_rows(models.source_effect_regression(spark, data_dir), expected)


def test_raked_weights(spark, data_dir):
    sampling_frame = fetch_sql_rows(
        data_dir,
        f"""SELECT pwsid, state, source, {SIZE_CLASS}, pwsid IN (SELECT pwsid FROM {READINGS})
        FROM (SELECT pwsid, min(state_code) AS state, min(gw_sw_code) AS source,
                     max(population) AS population FROM {WATER_SYSTEMS} GROUP BY pwsid)
        WHERE pwsid IS NOT NULL AND population > 0""",
    )
    weights = {system[:4]: 1.0 for system in sampling_frame if system[4]}
    for margin in (1, 2, 3) * 20:
        targets = Counter(system[margin] for system in sampling_frame)
        totals = Counter()
        for system, weight in weights.items():
            totals[system[margin]] += weight
        for system in weights:
            weights[system] *= targets[system[margin]] / totals[system[margin]]
    expected = [(*system, weight) for system, weight in weights.items()]
    assert_same_rows(models.rake_system_weights(spark, data_dir), expected)


def test_distributed_raking_matches_in_memory_raking(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    tables = (inputs.readings, inputs.water_systems)
    assert_same_rows(
        rake_weights(*tables, passes=2, max_local_cells=0), rake_weights(*tables, 2)
    )


def assert_maximum_likelihood(
    mu: float, sigma: float, values: np.ndarray, limits: np.ndarray
):
    """Assert that (mu, sigma) is an EM fixed point, which holds only at the likelihood maximum."""
    limit_z = (limits - mu) / sigma
    cdf = np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in limit_z])
    inverse_mills = np.exp(-(limit_z**2) / 2) / math.sqrt(2 * math.pi) / cdf
    observed_z = (values - mu) / sigma
    assert abs(observed_z.sum() - inverse_mills.sum()) < 1e-5 * len(values)
    assert abs((observed_z**2 - 1).sum() - limit_z @ inverse_mills) < 1e-5 * len(values)


def test_lognormal_fits(spark, data_dir):
    groups = fetch_sql_rows(
        data_dir,
        f"""SELECT state, contaminant,
               list(concentration) FILTER (detected AND concentration > 0) AS x,
               coalesce(list(mrl) FILTER (NOT detected AND mrl > 0), [])
        FROM {READINGS} WHERE state || contaminant IS NOT NULL
        GROUP BY state, contaminant HAVING list_unique(x) >= 5""",
    )
    fits = {
        row[:2]: row[2:]
        for row in collect_rows(models.censored_lognormal_fit(spark, data_dir))
    }
    assert len(fits) == len(groups)
    for state, contaminant, values, limits in groups:
        *counts, geometric_mean, sigma = fits[state, contaminant]
        assert counts == [len(values), len(limits)]
        assert_maximum_likelihood(
            math.log(geometric_mean), sigma, np.log(values), np.log(limits)
        )


def test_recovers_lognormal_parameters_with_per_reading_limits(make_inputs):
    true_values, limits = np.random.default_rng(2).lognormal(-5, 1.5, (2, 20_000))
    detected = true_values >= limits
    rows = [
        reading("A", "PFOA", value if value >= limit else None, mrl=limit)
        for value, limit in zip(true_values, limits)
    ]
    fit = fit_lognormals(make_inputs(readings=rows).readings, block_size=50).first()
    mu = math.log(fit.geometric_mean)
    assert (mu, fit.sigma) == pytest.approx((-5, 1.5), abs=0.05)
    assert_maximum_likelihood(
        mu, fit.sigma, np.log(true_values[detected]), np.log(limits[~detected])
    )


@pytest.mark.parametrize("limit", [-1e7, -40.0, 0.0, 3.0, 1e7])
@pytest.mark.parametrize("count", [1, 100_000])
def test_fit_converges_with_extreme_limits_and_heavy_censoring(limit, count):
    values = np.array([-1.0, 1.0] * 3)
    mu, sigma = fit_censored_normal(
        len(values), np.array([limit]), np.array([float(count)])
    )
    assert_maximum_likelihood(mu, sigma, values, np.full(count, limit))


def test_fit_raises_convergence_error_after_max_steps(monkeypatch):
    monkeypatch.setattr(censored, "MAX_NEWTON_STEPS", 1)
    with pytest.raises(ConvergenceError):
        fit_censored_normal(6, np.array([0.0]), np.array([100.0]))
