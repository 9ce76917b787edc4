"""Source apportionment of contamination by non-negative matrix factorisation (NMF).

A source profile is the characteristic mix of contaminants released by a type of source. A system's
detected concentrations are modelled as a non-negative linear combination of a few profiles.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.functions.aggregates import POPULATION, weighted_mean
from aquatally.functions.readings import detected_value
from aquatally.models.profiles import (
    NUM_AXES,
    array_over_axes,
    with_contaminant_axis,
    sum_over_axes,
)
from aquatally.models.vectors import ConvergenceError, map_rows, sum_over_batches
from aquatally.operators.answers import build_packed_features
from aquatally.vocabulary import COMMON_CONTAMINANTS, SOURCE_CODES
from aquatally.workspace import materialize


def apportion_sources(
    readings: DataFrame,
    prefixes: DataFrame,
    answers: DataFrame,
    populations: DataFrame,
    num_profiles: int = 4,
) -> DataFrame:
    """Apportion each ZIP prefix's population-weighted contamination to learned source profiles.

    Returns one row per prefix and ``profile_id``. ``total_concentration`` sums the means of the
    common contaminants, treating readings without a detected value as 0 so that reporting limits
    are not mistaken for a source. It equals the sum of the prefix's ``contribution`` values plus
    ``unexplained``. ``likely_source`` is the reported source type most correlated with the
    profile's share of a system's contamination, and ``reporting_share`` is the fraction of the
    prefix's population served by systems that report that type.
    """
    features = build_packed_features(answers).select("pwsid", "sources")
    systems = materialize(detected_amounts(readings).join(features, "pwsid", "left"))
    # Normalise to proportions so that a few outlier systems cannot dominate the profiles.
    proportions = systems.filter("total > 0").withColumn(
        "mix", array_over_axes("amounts[{axis}] / total")
    )
    profiles = learn_profiles(proportions.select("mix"), num_profiles)
    correlations = _source_correlations(
        proportions.select("mix", "sources").dropna(), profiles
    )
    profile_info = F.array(*map(_describe_profile, profiles, correlations))[
        F.col("profile_id")
    ]

    contributions = map_rows(
        lambda batch: solve_contributions(batch, profiles), "amounts"
    )
    explained = F.aggregate("parts", F.lit(0.0), lambda acc, x: acc + x)
    system_contributions = (
        systems.withColumn("parts", contributions)
        .withColumn("unexplained", F.col("total") - explained)
        .join(populations.join(prefixes, "pwsid"), "pwsid")
        .select("*", F.posexplode("parts").alias("profile_id", "contribution"))
        .withColumn(
            "reports",
            F.coalesce(F.bit_get("sources", profile_info["source_place"]), F.lit(0)),
        )
    )
    metrics = {
        "num_systems": F.count("*"),
        POPULATION: F.sum(POPULATION),
        "total_concentration": weighted_mean("total"),
        "unexplained": weighted_mean("unexplained"),
        "contribution": weighted_mean("contribution"),
        "share": F.try_divide(weighted_mean("contribution"), weighted_mean("total")),
        "reporting_share": weighted_mean("reports"),
    }
    areas = system_contributions.groupBy("zip3", "profile_id").agg(
        *(metrics[n].alias(n) for n in metrics)
    )
    enriched = areas.withColumn("about", profile_info.dropFields("source_place"))
    return enriched.select(
        "zip3", F.col("profile_id").cast("long"), *metrics, "about.*"
    )


def detected_amounts(readings: DataFrame) -> DataFrame:
    """Return each system's mean detected ``amounts`` of common contaminants and their ``total``."""
    return (
        with_contaminant_axis(readings)
        .withColumn("amount", F.greatest(detected_value(), F.lit(0.0)))
        .groupBy("pwsid")
        .agg(
            array_over_axes("coalesce(avg(IF(axis = {axis}, amount, NULL)), 0)").alias(
                "amounts"
            )
        )
        .withColumn("total", sum_over_axes("amounts[{axis}]"))
    )


def learn_profiles(
    proportions: DataFrame,
    num_profiles: int,
    tolerance: float = 2e-3,
    max_passes: int = 2_000,
) -> np.ndarray:
    """Fit profiles, each summing to 1, to a column of vectors by alternating least squares.

    In each pass, tasks solve for their rows' contributions and return only the small cross-products
    needed to update the profiles. Stops when the relative decrease in error is below ``tolerance``.
    """
    gram = sum_over_batches(proportions, lambda batch: batch.T @ batch)
    if gram is None:
        return np.eye(num_profiles, NUM_AXES)
    gram = gram.reshape(NUM_AXES, NUM_AXES)
    profiles = _init_profiles(gram, num_profiles)
    prev_error = np.inf
    for _ in range(max_passes):
        profiles, error = _update_profiles(proportions, profiles)
        if error >= (1 - tolerance) * prev_error or error <= 1e-9 * gram.trace():
            return profiles[np.argsort(profiles.argmax(1), kind="stable")]
        prev_error = error
    raise ConvergenceError(
        f"The source profiles did not settle in {max_passes} passes."
    )


def solve_contributions(rows: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Solve for each profile's contribution to each row by non-negative least squares."""
    return _solve_nnls(profiles @ profiles.T, rows @ profiles.T)


def _init_profiles(gram: np.ndarray, num_profiles: int) -> np.ndarray:
    """Initialise profiles from residual Gram rows, pivoting on the least explained contaminant."""
    residual = gram + 1e-12 * gram.trace() * np.eye(NUM_AXES)
    profiles = []
    for _ in range(num_profiles):
        pivot = residual.diagonal().argmax()
        profiles.append(residual[pivot].clip(0) ** 2)
        residual = (
            residual
            - np.outer(residual[pivot], residual[pivot]) / residual[pivot, pivot]
        )
    return profiles / np.sum(profiles, axis=1, keepdims=True)


def _update_profiles(
    proportions: DataFrame, profiles: np.ndarray
) -> tuple[np.ndarray, float]:
    def compute_cross_products(batch: np.ndarray) -> np.ndarray:
        contributions = solve_contributions(batch, profiles)
        error = np.square(batch - contributions @ profiles).sum()
        return np.append(contributions.T @ np.hstack([contributions, batch]), error)

    totals = sum_over_batches(proportions, compute_cross_products)
    gram, targets = np.hsplit(totals[:-1].reshape(len(profiles), -1), [len(profiles)])
    fitted = _solve_nnls(gram, targets.T).T
    row_sums = fitted.sum(1, keepdims=True)
    return (
        np.divide(fitted, row_sums, out=profiles.copy(), where=row_sums > 0),
        totals[-1],
    )


def _solve_nnls(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve ``solution @ gram = targets`` row by row with exact non-negative least squares.

    The optimum is the unconstrained solution on some subset of the variables. There are few
    variables, so all subsets are enumerated.
    """
    solution = np.zeros_like(targets)
    best_gain = np.zeros(len(targets))
    for size in range(1, len(gram) + 1):
        for subset in map(list, combinations(range(len(gram)), size)):
            coefs = targets[:, subset] @ np.linalg.pinv(
                gram[np.ix_(subset, subset)], 1e-12
            )
            gain = (coefs * targets[:, subset]).sum(1)
            improved = np.flatnonzero(
                (coefs >= 0).all(1) & (gain > best_gain * (1 + 1e-12))
            )
            solution[improved], best_gain[improved] = 0, gain[improved]
            solution[np.ix_(improved, subset)] = coefs[improved]
    return solution


def _source_correlations(proportions: DataFrame, profiles: np.ndarray) -> np.ndarray:
    """Correlate each profile's share with each source flag, across responding systems."""
    num_profiles = len(profiles)
    bit_positions = np.arange(len(SOURCE_CODES))

    def compute_cross_products(batch: np.ndarray, sources: np.ndarray) -> np.ndarray:
        flags = sources[:, np.newaxis] >> bit_positions & 1
        design_matrix = np.column_stack(
            [np.ones(len(batch)), solve_contributions(batch, profiles), flags]
        )
        return design_matrix.T @ design_matrix

    totals = sum_over_batches(proportions, compute_cross_products)
    if totals is None:
        return np.zeros((num_profiles, len(bit_positions)))
    moments = totals.reshape(-1, 1 + num_profiles + len(bit_positions)) / totals[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    stddev = np.sqrt(
        np.where(covariance.diagonal() > 1e-12, covariance.diagonal(), np.inf)
    )
    return covariance[:num_profiles, num_profiles:] / np.outer(
        stddev[:num_profiles], stddev[num_profiles:]
    )


def _describe_profile(profile: np.ndarray, correlations: np.ndarray) -> Column:
    """Build a struct of profile shares and likely source (null if none correlates positively)."""
    best_index = int(correlations.round(9).argmax())
    is_correlated = F.lit(bool(correlations[best_index] > 1e-9))
    shares = (
        F.lit(float(share)).alias(f"profile_{name.lower()}")
        for name, share in zip(COMMON_CONTAMINANTS, profile)
    )
    return F.struct(
        F.lit(COMMON_CONTAMINANTS[profile.argmax()]).alias("leading_contaminant"),
        *shares,
        F.when(is_correlated, best_index).alias("source_place"),
        F.when(is_correlated, SOURCE_CODES[best_index]).alias("likely_source"),
        F.when(is_correlated, float(correlations[best_index])).alias(
            "source_correlation"
        ),
    )
