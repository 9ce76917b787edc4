"""Impute a system's concentration of each contaminant from its other contaminants."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquatally.models.profiles import NUM_AXES
from aquatally.models.vectors import NUM_FOLDS, assign_fold, map_rows, sum_over_batches
from aquatally.vocabulary import COMMON_CONTAMINANTS
from aquatally.workspace import materialize

# Log values are clipped to this magnitude so that exp() stays positive and finite.
_MAX_LOG = 700


def predict_means(profiles: DataFrame) -> DataFrame:
    """Return the observed mean, if any, and the predicted mean per system and common contaminant.

    Log means are modelled as multivariate normal, and each is predicted by its conditional
    expectation given the system's other observed log means. Each system uses the model fitted
    without its fold, so comparing the two columns measures out-of-sample error. The moments of
    all folds are aggregated in one pass.
    """
    observed_profiles = profiles.filter(F.array_max("means").isNotNull())
    systems = materialize(observed_profiles.withColumn("fold", assign_fold()))
    moments = sum_over_batches(systems.select("fold", "profile"), _fold_moments)
    by_fold = (
        [] if moments is None else moments.reshape(NUM_FOLDS, 3, NUM_AXES, NUM_AXES)
    )
    models = [
        _fit_normal(*np.delete(by_fold, fold, 0).sum(0)) for fold in range(len(by_fold))
    ]

    predicted = map_rows(
        lambda folds, logs: _predict(folds, logs, models), "fold", "profile"
    )
    targets = F.posexplode(F.lit(list(COMMON_CONTAMINANTS))).alias(
        "axis", "contaminant"
    )
    return (
        systems.withColumn("predicted", predicted)
        .select("*", targets)
        .selectExpr(
            "pwsid",
            "contaminant",
            "means[axis] AS observed_mean",
            "predicted[axis] AS predicted_mean",
        )
    )


def _fold_moments(folds: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Compute pairwise-complete counts, sums and sums of products per fold and pair of axes."""
    moments = np.zeros((NUM_FOLDS, 3, NUM_AXES, NUM_AXES))
    for fold in np.unique(folds):
        rows = logs[folds == fold]
        observed = np.isfinite(rows).astype(float)
        values = np.where(np.isfinite(rows), rows, 0)
        moments[fold] = observed.T @ observed, values.T @ observed, values.T @ values
    return moments


def _fit_normal(counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> tuple:
    """Estimate the mean vector and covariance matrix from pairwise moments.

    Each pair is estimated from different rows, so the matrix must be regularized to make it
    positive definite.
    """
    pair_means = sums / counts.clip(1)
    eigenvalues, eigenvectors = np.linalg.eigh(
        products / counts.clip(1) - pair_means * pair_means.T
    )
    ridge = (
        eigenvalues.clip(0).mean() * (0.01 + NUM_AXES / max(counts.mean(), 1)) + 1e-9
    )
    overall_mean = sums.trace() / max(counts.trace(), 1)
    means = np.where(counts.diagonal() > 0, pair_means.diagonal(), overall_mean)
    return means, (eigenvectors * (eigenvalues.clip(0) + ridge)) @ eigenvectors.T


def _predict(folds: np.ndarray, logs: np.ndarray, models: list[tuple]) -> np.ndarray:
    predictions = np.empty_like(logs)
    group_keys = folds << NUM_AXES | np.isfinite(logs) @ (1 << np.arange(NUM_AXES))
    for group_key in np.unique(group_keys):
        rows = np.flatnonzero(group_keys == group_key)
        means, covariance = models[folds[rows[0]]]
        observed_axes = np.flatnonzero(np.isfinite(logs[rows[0]]))
        for target in range(NUM_AXES):
            predictors = observed_axes[observed_axes != target]
            slopes = np.linalg.solve(
                covariance[np.ix_(predictors, predictors)],
                covariance[predictors, target],
            )
            deviations = logs[np.ix_(rows, predictors)] - means[predictors]
            predictions[rows, target] = means[target] + deviations @ slopes
    return np.exp(predictions.clip(-_MAX_LOG, _MAX_LOG))
