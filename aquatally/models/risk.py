"""Predict a system's detection probability from its registry entry and survey answers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.functions.readings import is_detection
from aquatally.functions.values import parse_number, sql_text
from aquatally.models.vectors import (
    NUM_FOLDS,
    ConvergenceError,
    assign_fold,
    map_rows,
    sum_over_batches,
)
from aquatally.operators.answers import build_packed_features
from aquatally.vocabulary import (
    ACTIVE_SYSTEM,
    OWNER_TYPES,
    ANSWER_PRECEDENCE,
    SOURCE_CODES,
    WATER_SOURCES,
)
from aquatally.workspace import materialize

_REGISTRY_CODES = {
    "gw_sw_code": WATER_SOURCES,
    "owner_type_code": OWNER_TYPES,
    "pws_activity_code": (ACTIVE_SYSTEM,),
}
_CATEGORIES = {
    **_REGISTRY_CODES,
    "prior_pfas": ANSWER_PRECEDENCE,
    "known_pfas_sources": ANSWER_PRECEDENCE,
}

# Maps each predictor's SQL expression to its L2 penalty. Null predictor values are treated as 0.
# Individual source types are rare, so a higher penalty shrinks them towards the shared effect.
PREDICTORS = {
    "1": 0.01,
    "ln(population / 3000)": 1.0,
    "population IS NULL": 3.0,
    "ln(connections / 1000)": 3.0,
    "ln(num_answers / 10)": 1.0,
    "num_answers IS NULL": 3.0,
    "has_pfas_treatment": 1.0,
    "ln(1 + bit_count(sources))": 1.0,
    **{
        f"{name} = {sql_text(code)}": 3.0
        for name, codes in _CATEGORIES.items()
        for code in codes
    },
    **{f"bit_get(sources, {bit})": 5.0 for bit in range(len(SOURCE_CODES))},
}

# Maximum change in any coefficient per iteration, to keep Newton's method from overshooting.
_MAX_STEP = 2.0


def score_detection_risk(
    readings: DataFrame, answers: DataFrame, water_systems: DataFrame
) -> DataFrame:
    """Score the ``risk`` of each sampled or registered system by cross-fitted logistic regression.

    Each system is scored by the model trained without its fold, so its own readings cannot leak
    into its score.
    """
    labels = (
        readings.dropna(subset="pwsid")
        .groupBy("pwsid")
        .agg(F.bool_or(is_detection()).cast("long").alias("has_detection"))
    )
    registry_features = (
        water_systems.dropna(subset="pwsid")
        .groupBy("pwsid")
        .agg(
            _max_positive("population_served_count").alias("population"),
            _max_positive("service_connections_count").alias("connections"),
            *(F.min(name).alias(name) for name in _REGISTRY_CODES),
        )
    )
    answer_features = build_packed_features(answers, F.count("*").alias("num_answers"))
    predictors_sql = ", ".join(
        f"coalesce(double({predictor}), 0)" for predictor in PREDICTORS
    )
    systems = materialize(
        labels.join(registry_features, "pwsid", "full")
        .join(answer_features, "pwsid", "left")
        .withColumn("fold", assign_fold())
        .selectExpr(
            "pwsid", "has_detection", "fold", f"array({predictors_sql}) AS predictors"
        )
    )
    examples = systems.dropna(subset="has_detection").select(
        "fold", "predictors", "has_detection"
    )
    models = fit_logistic_folds(examples, np.array(list(PREDICTORS.values())))

    def predict_risk(folds: np.ndarray, features: np.ndarray) -> np.ndarray:
        return _sigmoid((features * models[folds]).sum(1, keepdims=True))

    risk = map_rows(predict_risk, "fold", "predictors")[0]
    return systems.select("pwsid", "has_detection", risk.alias("risk"))


def _max_positive(col_name: str) -> Column:
    return F.max(F.when(parse_number(col_name) > 0, parse_number(col_name)))


def fit_logistic_folds(
    examples: DataFrame,
    penalties: np.ndarray,
    tolerance: float = 1e-3,
    max_passes: int = 500,
) -> np.ndarray:
    """Fit one coefficient vector per fold on the other folds' ``(fold, predictors, label)`` rows.

    Newton's method converges in a few passes over the data, shared by all folds. Convergence is
    checked per model, so even a model's iteration count is independent of its held-out labels.
    """
    models = np.zeros((NUM_FOLDS, len(penalties)))
    unconverged = np.ones(NUM_FOLDS, dtype=bool)
    for _ in range(max_passes):
        totals = sum_over_batches(
            examples, lambda *batch: _newton_terms(models, *batch)
        )
        if totals is None:
            return models
        terms = totals.reshape(NUM_FOLDS, len(penalties), -1)
        gradients = terms[..., -1:] - (penalties * models)[..., np.newaxis]
        steps = np.linalg.solve(terms[..., :-1] + np.diag(penalties), gradients)[..., 0]
        step_sizes = np.abs(steps).max(1)
        models[unconverged] += (
            steps / np.maximum(step_sizes / _MAX_STEP, 1)[:, np.newaxis]
        )[unconverged]
        unconverged &= step_sizes > tolerance
        if not unconverged.any():
            return models
    raise ConvergenceError(f"The risk model did not converge in {max_passes} passes.")


def _newton_terms(
    models: np.ndarray, folds: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood's negated Hessian per model, with its gradient as a last column."""
    terms = []
    for fold, model in enumerate(models):
        x_train = features[folds != fold]
        y_train = labels[folds != fold]
        probabilities = _sigmoid(x_train @ model)
        x_weighted = x_train * (probabilities * (1 - probabilities))[:, np.newaxis]
        terms.append(x_train.T @ np.column_stack([x_weighted, y_train - probabilities]))
    return np.array(terms)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
