"""Hotspot significance tests and population-weighted variance decomposition by ZIP prefix."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquatally.functions.aggregates import POPULATION, weighted_mean
from aquatally.operators.joins import join_lookup
from aquatally.sources.schemas import AREA_KEY, SUMMARY_KEY
from aquatally.workspace import materialize

_MIN_P_VALUE = 1e-100
_MIN_VARIANCE = 1e-9


def find_hotspots(
    summary: DataFrame, prefixes: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Test each area's detection rate against the rate across all systems with a ZIP prefix.

    ``p_value`` is the exact binomial upper tail. ``q_value`` adjusts for the number of prefixes
    tested per contaminant (Benjamini and Hochberg, 1995); its windows hold one row per prefix.
    """
    systems = materialize(
        summary.selectExpr(*SUMMARY_KEY, "num_detections > 0 AS detects")
    )
    baseline_rates = (
        systems.join(prefixes, "pwsid", "left_semi")
        .groupBy("contaminant")
        .agg((F.count_if("detects") / F.count("*")).alias("overall_share"))
    )
    areas = (
        systems.join(prefixes, "pwsid")
        .groupBy(*AREA_KEY)
        .agg(
            F.count("*").alias("num_systems"),
            F.count_if("detects").alias("num_detecting"),
        )
    )
    p_value = F.pandas_udf(_binomial_tails, "double")(
        "num_systems", "num_detecting", "overall_share"
    )
    contaminant_window = Window.partitionBy("contaminant")
    last_rank_of_ties = F.count("*").over(contaminant_window.orderBy("p_value"))
    adjusted_p = (
        F.col("p_value") * F.count("*").over(contaminant_window) / last_rank_of_ties
    )
    return (
        join_lookup(areas, baseline_rates, ["contaminant"])
        .withColumn("p_value", F.greatest(p_value, F.lit(_MIN_P_VALUE)))
        .withColumn(
            "q_value",
            F.min(adjusted_p).over(contaminant_window.orderBy(F.desc("p_value"))),
        )
        .withColumn("hotspot", F.col("q_value") < false_discovery_rate)
    )


def binomial_tail(trials: int, successes: int, probability: float) -> float:
    """Return the binomial P(X >= successes), exact up to rounding for any number of trials.

    Each term is computed from the previous one by a ratio. Terms outside the cutoff around the
    mean would underflow a double and are skipped, so the cost is O(sqrt(trials)).
    """
    if successes == 0 or probability in (0, 1):
        return float(successes == 0 or probability == 1)
    mean = trials * probability
    cutoff = 40 * math.sqrt(mean * (1 - probability)) + 400
    outcomes = np.arange(
        max(int(mean - cutoff), 0), min(int(mean + cutoff), trials) + 1
    )
    ratios = (trials - outcomes[:-1]) / outcomes[1:] * probability / (1 - probability)
    log_terms = np.append(0, np.log(ratios).cumsum())
    terms = np.exp(log_terms - log_terms.max())
    return min(terms[outcomes >= successes].sum() / terms.sum(), 1.0)


def _binomial_tails(
    trials: pd.Series, successes: pd.Series, chances: pd.Series
) -> pd.Series:
    codes, unique_params = pd.MultiIndex.from_arrays(
        [trials, successes, chances]
    ).factorize()
    return pd.Series(
        np.array([binomial_tail(*params) for params in unique_params])[codes]
    )


def decompose_variance(weighted_rows: DataFrame) -> DataFrame:
    """Decompose each contaminant's variance of log means into between- and within-prefix parts.

    Variances are population-weighted. A high ``between_share`` indicates that a prefix's mean is
    representative of its residents' water. Non-positive means have no logarithm and are excluded.
    """
    positive_rows = weighted_rows.where("mean_concentration > 0")
    log_mean = F.log("mean_concentration").alias("level")
    log_rows = materialize(
        positive_rows.select(*AREA_KEY, "pwsid", POPULATION, log_mean)
    )

    def weighted_variance(col_name: str) -> Column:
        return weighted_mean(f"pow({col_name}, 2)") - weighted_mean(col_name) ** 2

    areas = log_rows.groupBy(*AREA_KEY).agg(
        F.sum(POPULATION).alias(POPULATION),
        weighted_mean("level").alias("area_level"),
        weighted_variance("level").alias("area_variance"),
    )
    between, within = (
        F.when(variance < _MIN_VARIANCE, 0.0).otherwise(variance)
        for variance in (
            weighted_variance("area_level"),
            weighted_mean("area_variance"),
        )
    )
    components = areas.groupBy("contaminant").agg(
        F.count("*").alias("num_areas"),
        between.alias("between_variance"),
        within.alias("within_variance"),
        F.try_divide(between, between + within).alias("between_share"),
    )
    system_counts = log_rows.groupBy("contaminant").agg(
        F.count_distinct("pwsid").alias("num_systems")
    )
    return components.join(system_counts, "contaminant").select(
        "contaminant", "num_areas", "num_systems", *components.columns[2:]
    )
