"""Maximum likelihood estimation of lognormal distributions, without imputing censored readings."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.functions.readings import is_censored, is_detection
from aquatally.models.vectors import ConvergenceError
from aquatally.operators.joins import join_lookup
from aquatally.workspace import materialize, release_materialized

_KEYS = ("state", "contaminant")
_GROUP = (*_KEYS, "num_observed", "num_censored")

# Floor on the standard deviation, since distinct values can round to the same logarithm.
_LEAST_SPREAD = 1e-15

# Exceeding this limit raises an error; in practice, fits converge within a few dozen steps.
MAX_NEWTON_STEPS = 1_000

# Search state layout: next trial point, best point so far, its log-likelihood, and 1 if converged.
_TRIAL = slice(0, 2)
_BEST = slice(2, 4)
_LIKELIHOOD = 4
_DONE = 5


def fit_lognormals(
    readings: DataFrame, min_distinct_values: int = 5, block_size: int = 10_000
) -> DataFrame:
    """Fit a ``geometric_mean`` and ``sigma`` per state and contaminant with enough detections.

    The likelihood needs only the count, mean and standard deviation of the observed log values, and
    the number of censored readings at each distinct limit. A group's limits are hashed into blocks
    of about ``block_size``, and Spark sums the per-block terms for each Newton step. The search is
    initialised with the mean of the per-block estimates, so one or two steps usually suffice.
    """
    valid_readings = readings.dropna(subset=_KEYS)
    groups = materialize(
        _observed_moments(valid_readings).where(
            F.col("num_values") >= min_distinct_values
        )
    )
    blocks = materialize(_build_limit_blocks(valid_readings, groups, block_size))
    return groups.join(
        _maximise_likelihood(blocks).drop("num_observed"), list(_KEYS), "left"
    ).selectExpr(
        *_KEYS,
        "num_observed",
        "coalesce(num_censored, 0) AS num_censored",
        "exp(centre + spread * coalesce(search[0] / search[1], 0)) AS geometric_mean",
        "spread / coalesce(search[1], 1) AS sigma",
    )


def _observed_moments(readings: DataFrame) -> DataFrame:
    value = F.col("analytical_result_value")
    observed = readings.where(is_detection() & (value > 0))
    return observed.groupBy(*_KEYS).agg(
        F.count_distinct(value).alias("num_values"),
        F.count("*").alias("num_observed"),
        F.avg(F.log(value)).alias("centre"),
        F.greatest(F.stddev_pop(F.log(value)), F.lit(_LEAST_SPREAD)).alias("spread"),
    )


def _build_limit_blocks(
    readings: DataFrame, groups: DataFrame, block_size: int
) -> DataFrame:
    """Count each group's censored readings by limit, z-scored against its observed log values."""
    limits = (
        readings.where(is_censored() & (F.col("mrl") > 0))
        .groupBy(*_KEYS, "mrl")
        .count()
    )
    group_sizes = limits.groupBy(*_KEYS).agg(
        F.ceil(F.count("*") / block_size).alias("num_blocks"),
        F.sum("count").alias("num_censored"),
    )
    return (
        join_lookup(limits, groups.join(group_sizes, list(_KEYS)), _KEYS)
        .withColumn("score", (F.log("mrl") - F.col("centre")) / F.col("spread"))
        .groupBy(*_GROUP, F.pmod(F.xxhash64("mrl"), "num_blocks").alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("score", "count"))).alias("limits"))
    )


def _maximise_likelihood(blocks: DataFrame) -> DataFrame:
    """Run Newton's method and return each group's converged ``search`` state."""

    def fit_block(
        size: int, num_censored: int, limits: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        mu, sigma = fit_censored_normal(
            size, limits, counts * (num_censored / counts.sum())
        )
        return _init_search([mu / sigma, 1 / sigma])

    def aggregate_arrays(
        df: DataFrame, array: Column, agg_func: Callable, *extra_keys: str
    ) -> DataFrame:
        """Aggregate search states or likelihood terms (both of length 6) element-wise per group."""
        agg_expr = F.array(*(agg_func(F.col("array")[i]) for i in range(6)))
        return df.withColumn("array", array).groupBy(*_GROUP, *extra_keys).agg(agg_expr)

    limit_cols = "limits.score", "limits.count"
    initial_search = _apply_row_udf(
        fit_block, "num_observed", "num_censored", *limit_cols
    )
    active = aggregate_arrays(blocks, initial_search, F.avg).toDF(*_GROUP, "search")
    results = None
    for _ in range(MAX_NEWTON_STEPS):
        active_blocks = join_lookup(blocks, active.select(*_KEYS, "search"), _KEYS)
        term_sums = aggregate_arrays(
            active_blocks,
            _apply_row_udf(_censored_likelihood_terms, "search", *limit_cols),
            F.sum,
            "search",
        )
        next_search = _apply_row_udf(
            _newton_step, "search", "num_observed", "terms"
        ).alias("search")
        updated = materialize(
            term_sums.toDF(*_GROUP, "search", "terms").select(*_GROUP, next_search)
        )
        converged, active = (
            updated.where(F.col("search")[_DONE] == flag) for flag in (1, 0)
        )
        results = converged if results is None else results.union(converged)
        if active.isEmpty():
            release_materialized(blocks)
            return results
    raise ConvergenceError(
        f"A lognormal fit did not converge in {MAX_NEWTON_STEPS} steps."
    )


def _apply_row_udf(row_func: Callable[..., np.ndarray], *columns: str) -> Column:
    def apply_to_batch(*values: pd.Series) -> pd.Series:
        return pd.Series([row_func(*row) for row in zip(*values)])

    return F.pandas_udf(apply_to_batch, "array<double>")(*columns)


def fit_censored_normal(
    size: int, limits: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a normal to ``size`` standardised values and ``counts`` left-censored at ``limits``.

    The log-likelihood is concave in the parameters (mu / sigma, 1 / sigma) (Olsen, 1978), so
    Newton's method with step halving finds the unique maximum.
    """
    search = _init_search([0.0, 1 / max(1.0, -limits.min(initial=0))])
    for _ in range(MAX_NEWTON_STEPS):
        search = _newton_step(
            search, size, _censored_likelihood_terms(search, limits, counts)
        )
        if search[_DONE]:
            return search[0] / search[1], 1 / search[1]
    raise ConvergenceError(
        f"A lognormal fit did not converge in {MAX_NEWTON_STEPS} steps."
    )


def _init_search(point: list[float]) -> np.ndarray:
    return np.array([*point, *point, -math.inf, 0])


def _censored_likelihood_terms(
    search: np.ndarray, limits: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return censored log-likelihood, gradient (2) and negative Hessian (3) at the trial point."""
    z_scores = search[1] * limits - search[0]
    log_cdf = _log_cdf(z_scores)
    hazard = np.exp(_log_pdf(z_scores) - log_cdf)
    curvature = hazard * (z_scores + hazard)
    terms = [
        log_cdf,
        -hazard,
        hazard * limits,
        curvature,
        -curvature * limits,
        curvature * limits**2,
    ]
    return np.array(terms) @ counts


def _newton_step(search: np.ndarray, size: int, terms: np.ndarray) -> np.ndarray:
    """Take a Newton step, or halve the previous step if it reduced the log-likelihood."""
    point = search[_TRIAL]
    log_likelihood = size * (math.log(point[1]) - point @ point / 2) + terms[0]
    if log_likelihood < search[_LIKELIHOOD] - 1e-13 * abs(log_likelihood):
        return np.append((point + search[_BEST]) / 2, search[_TRIAL.stop :])
    gradient = size * (np.array([0, 1 / point[1]]) - point) + terms[1:3]
    neg_hessian = size * np.diag([1, 1 + point[1] ** -2]) + terms[[[3, 4], [4, 5]]]
    step = np.linalg.solve(neg_hessian, gradient)
    converged = gradient @ step < 1e-13 * size
    while point[1] + step[1] <= 0:
        step /= 2
    return np.array([*(point + step), *point, log_likelihood, converged])


def _log_pdf(z_scores: np.ndarray) -> np.ndarray:
    return -(z_scores**2 + math.log(2 * math.pi)) / 2


def _log_cdf(z_scores: np.ndarray) -> np.ndarray:
    """Return the standard normal log-CDF, using an asymptotic series where erfc would underflow."""
    z_body = z_scores.clip(min=-30)
    z_tail = z_scores.clip(max=-30)
    direct = np.log([math.erfc(-z / math.sqrt(2)) / 2 for z in z_body])
    series = (
        _log_pdf(z_tail)
        - np.log(-z_tail)
        + np.log1p(-(z_tail**-2) + 3 * z_tail**-4 - 15 * z_tail**-6)
    )
    return np.where(z_scores > -30, direct, series)
