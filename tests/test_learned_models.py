"""Tests for model accuracy on held-out systems and for reproducibility."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquatally.models.apportionment import learn_profiles
from aquatally.models.bootstrap import area_intervals
from aquatally.models.clusters import cluster_fingerprints, fit_k_means
from aquatally.models.gap_filling import predict_means
from aquatally.models.profiles import fingerprints, log_profiles
from aquatally.models.risk import fit_logistic_folds, score_detection_risk
from aquatally.models.vectors import ConvergenceError
from aquatally.plans import models
from aquatally.plans.cleaning_sql import SAMPLE_SUMMARY_SQL
from aquatally.plans.exposure_sql import WEIGHTED_ROWS
from aquatally.plans.inputs import Inputs
from aquatally.plans.inputs_sql import (
    POPULATIONS,
    PREFIXES,
    READINGS,
    WATER_SYSTEMS,
    listed,
    weighted_mean,
)
from aquatally.vocabulary import COMMON_CONTAMINANTS
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.data import answer, reading, registered, make_service_zips

IS_COMMON = f"contaminant IN ({listed(COMMON_CONTAMINANTS)})"


def test_risk_scores_are_calibrated_and_meet_held_out_auc_threshold(spark, any_dir):
    scores = models.detection_risk_model(spark, any_dir)
    labels_sql = f"""SELECT pwsid, max(detected::BIGINT)
        FROM (FROM {READINGS} UNION ALL BY NAME FROM {WATER_SYSTEMS})
        WHERE pwsid IS NOT NULL GROUP BY pwsid"""
    assert_same_rows(
        scores.where("risk BETWEEN 0 AND 1").drop("risk"),
        fetch_sql_rows(any_dir, labels_sql),
    )

    labelled = scores.dropna().toPandas()
    if len(labelled) >= 300:
        positives, negatives = (
            labelled.risk[labelled.has_detection == label].values for label in (1, 0)
        )
        auc = (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
        assert auc >= (0.75 if len(labelled) >= 3_000 else 0.68)
        assert labelled.risk.mean() == pytest.approx(
            labelled.has_detection.mean(), abs=0.05
        )


def test_label_does_not_leak_into_own_risk_score(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    is_target = F.col("pwsid") == "S20"

    def score_with_sign(sign: str) -> dict[str, float]:
        column = "analytical_results_sign"
        readings = inputs.readings.withColumn(
            column, F.when(is_target, sign).otherwise(F.col(column))
        )
        scores = score_detection_risk(readings, inputs.answers, inputs.water_systems)
        return dict(collect_rows(scores.select("pwsid", "risk")))

    scores_if_negative = score_with_sign("<")
    scores_if_positive = score_with_sign("=")
    assert scores_if_negative["S20"] == pytest.approx(
        scores_if_positive["S20"], rel=1e-12
    )
    assert scores_if_negative != pytest.approx(scores_if_positive)


def test_predicted_means_outperform_mean_baseline(spark, any_dir):
    predictions = models.predict_unmeasured_contaminants(spark, any_dir)
    observed_sql = f"""
        WITH known AS (FROM ({SAMPLE_SUMMARY_SQL}) WHERE {IS_COMMON} AND mean_concentration > 0)
        SELECT pwsid, contaminant, mean_concentration
        FROM (SELECT DISTINCT pwsid, unnest([{listed(COMMON_CONTAMINANTS)}]) AS contaminant
              FROM known)
        LEFT JOIN known USING (pwsid, contaminant)"""
    valid_df = predictions.where(
        "predicted_mean > 0 AND predicted_mean < double('inf')"
    )
    assert_same_rows(
        valid_df.drop("predicted_mean"), fetch_sql_rows(any_dir, observed_sql)
    )

    pdf = predictions.dropna().toPandas()
    if pdf.pwsid.nunique() >= 300:
        log_observed = np.log(pdf.observed_mean)
        error = np.linalg.norm(log_observed - np.log(pdf.predicted_mean))
        baseline = log_observed.groupby(pdf.contaminant).transform("mean")
        assert error <= 0.7 * np.linalg.norm(log_observed - baseline)


def test_observed_value_does_not_leak_into_own_prediction(spark, sample_dir):
    readings = Inputs(spark, sample_dir).common_readings
    measured_df = readings.where("contaminant = 'PFOA' AND analytical_result_value > 0")
    pwsid = measured_df.dropna(subset="pwsid").first().pwsid
    is_target = F.col("pwsid").eqNullSafe(pwsid) & (F.col("contaminant") == "PFOA")
    with_target, without_target = (
        predict_means(log_profiles(df)).where(is_target).first()
        for df in (readings, readings.where(~is_target))
    )
    assert with_target.observed_mean > 0 and without_target.observed_mean is None
    assert with_target.predicted_mean == pytest.approx(
        without_target.predicted_mean, rel=1e-10
    )


def test_clusters_are_compact_and_converged(spark, any_dir):
    peaks_sql = ", ".join(
        f"coalesce(max(concentration) FILTER (contaminant = '{name}'), 0)"
        for name in COMMON_CONTAMINANTS
    )
    systems = fetch_sql_rows(
        any_dir,
        f"""SELECT pwsid, [{peaks_sql}] FROM {READINGS}
        WHERE pwsid IS NOT NULL AND {IS_COMMON} AND detected AND concentration > 0
        GROUP BY pwsid ORDER BY pwsid""",
    )
    result = models.fingerprint_clusters(spark, any_dir).orderBy("pwsid").toPandas()
    assert list(result.pwsid) == [pwsid for pwsid, _ in systems]
    if not systems:
        return
    assert list(result.total_peak) == pytest.approx(
        [sum(peaks) for _, peaks in systems]
    )
    assert set(result.cluster_id) == {0, 1, 2, 3}
    points = np.array([np.divide(peaks, sum(peaks)) for _, peaks in systems])
    centroids = np.array(
        [points[result.cluster_id == cluster].mean(0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points - centroids[result.cluster_id], axis=1)
    assert list(result.distance) == pytest.approx(distances, abs=1e-9)
    min_distances = np.linalg.norm(points[:, np.newaxis] - centroids, axis=2).min(1)
    assert np.mean(distances <= min_distances + 1e-9) >= 0.97
    if len(systems) >= 100:
        assert distances @ distances <= 0.6 * np.square(points - points.mean(0)).sum()


def test_clusters_are_invariant_to_partitioning(spark, sample_dir):
    systems = fingerprints(Inputs(spark, sample_dir).common_readings)
    assert_same_rows(
        cluster_fingerprints(systems.repartition(5)), cluster_fingerprints(systems)
    )


@pytest.mark.parametrize("num_kinds", [1, 3, 4])
def test_rare_fingerprints_get_own_clusters_when_k_is_sufficient(
    spark, make_inputs, num_kinds
):
    rows = [reading(f"common{i}", "PFOA", 1.0 + i) for i in range(500)]
    rows += [reading(name, name, 1.0) for name in COMMON_CONTAMINANTS[: num_kinds - 1]]
    result = models.fingerprint_clusters(spark, make_inputs(readings=rows).data_dir)
    clusters = result.select("cluster_id", "distance").distinct()
    assert_same_rows(clusters, [(cluster, 0.0) for cluster in range(num_kinds)])


def is_near_reference_interval(
    lower: float, upper: float, means: list, weights: list
) -> bool:
    indices = np.random.default_rng(0).integers(len(means), size=(10_000, len(means)))
    bootstrap_means = np.average(
        np.array(means)[indices], weights=np.array(weights)[indices], axis=1
    )
    bounds = (
        np.percentile(bootstrap_means, [1, 12, 88, 99])
        + np.array([-1, 1, -1, 1]) * 1e-12
    )
    return bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3]


def test_intervals_match_reference_bootstrap(spark, any_dir):
    areas = fetch_sql_rows(
        any_dir,
        f"""SELECT zip3, contaminant, count(*), {weighted_mean("mean_concentration")},
               list(mean_concentration ORDER BY pwsid), list(population ORDER BY pwsid)
        FROM {WEIGHTED_ROWS} GROUP BY zip3, contaminant""",
    )
    intervals = models.bootstrap_area_intervals(spark, any_dir)
    assert_same_rows(
        intervals.drop("lower_mean", "upper_mean"), [area[:4] for area in areas]
    )
    bounds_by_key = {row[:2]: row[4:] for row in collect_rows(intervals)}
    matches = []
    for zip3, contaminant, num_systems, mean, means, weights in areas:
        lower, upper = bounds_by_key[zip3, contaminant]
        if num_systems < 10 or mean is None:
            assert lower is None and upper is None
        else:
            assert min(means) - 1e-12 <= lower <= upper <= max(means) + 1e-12
            matches.append(is_near_reference_interval(lower, upper, means, weights))
    assert sum(matches) >= 0.95 * len(matches)


@pytest.mark.parametrize(("size", "block_size"), [(900, 100), (100, 1)])
def test_multi_block_interval_is_accurate_and_invariant_to_partitioning(
    spark, size, block_size
):
    means, weights = np.random.default_rng(3).lognormal(size=(2, size)).tolist()
    df = spark.createDataFrame(
        [("100", "PFOA", f"S{i}", *pair) for i, pair in enumerate(zip(means, weights))],
        ["zip3", "contaminant", "pwsid", "mean_concentration", "population_served"],
    )
    interval = area_intervals(df, block_size=block_size)
    assert is_near_reference_interval(*interval.first()[-2:], means, weights)
    assert_same_rows(area_intervals(df.repartition(3), block_size=block_size), interval)


def test_fitting_raises_convergence_error_at_max_passes(spark):
    points = np.random.default_rng(0).random((200, 8)).tolist()
    rows = [(i % 10, point, int(point[0] > 0.5)) for i, point in enumerate(points)]
    train_df = spark.createDataFrame(rows, "fold long, point array<double>, label long")
    with pytest.raises(ConvergenceError):
        fit_k_means(train_df.select("point"), 4, max_passes=1)
    with pytest.raises(ConvergenceError):
        learn_profiles(train_df.select("point"), 4, max_passes=1)
    with pytest.raises(ConvergenceError):
        fit_logistic_folds(train_df, np.ones(8), max_passes=1)


def test_contributions_and_residual_sum_to_area_total(spark, data_dir):
    totals_sql = f"""SELECT zip3, count(*), 4, {weighted_mean("total")}, {weighted_mean("total")}
        FROM (SELECT pwsid, sum(amount) AS total
              FROM (SELECT pwsid, avg(if(detected, greatest(concentration, 0), 0)) AS amount
                    FROM {READINGS} WHERE {IS_COMMON} GROUP BY pwsid, contaminant) GROUP BY pwsid)
        JOIN {PREFIXES} USING (pwsid) JOIN {POPULATIONS} USING (pwsid) GROUP BY zip3"""
    contributions = models.source_apportionment(spark, data_dir).where(
        "contribution >= 0"
    )
    areas = contributions.groupBy("zip3", "num_systems").agg(
        F.count("*"),
        F.max("total_concentration"),
        F.sum("contribution") + F.max("unexplained"),
    )
    assert_same_rows(areas, fetch_sql_rows(data_dir, totals_sql))


def test_synthetic_source_profiles_are_recovered_and_labelled(spark, make_inputs):
    true_profiles = {
        "AO": (0.6, 0.1, 0, 0.3, 0, 0, 0, 0),
        "MB": (0, 0, 0.7, 0.2, 0.1, 0, 0, 0),
        "FM": (0, 0.2, 0, 0, 0.5, 0.3, 0, 0),
        "OT": (0.1, 0, 0, 0, 0, 0, 0.5, 0.4),
    }
    rng = np.random.default_rng(4)
    codes = list(true_profiles)
    tables = {
        "readings": [],
        "survey_answers": [],
        "service_zips": [],
        "water_systems": [],
    }
    for i in range(200):
        pwsid, source_idx = f"S{i}", i % 4
        weights = 10 * np.eye(4)[source_idx] + rng.binomial(1, 0.2, 4) * rng.uniform(
            0, 5, 4
        )
        values = zip(
            COMMON_CONTAMINANTS, weights @ np.array(list(true_profiles.values()))
        )
        tables["readings"] += [
            reading(pwsid, name, value or None) for name, value in values
        ]
        tables["survey_answers"].append(
            answer(pwsid, "PotentialPFASSourcesDetail", codes[source_idx])
        )
        tables["service_zips"] += make_service_zips(pwsid, f"10{source_idx}01")
        tables["water_systems"].append(registered(pwsid, "100"))

    contributions = models.source_apportionment(spark, make_inputs(**tables).data_dir)
    dominant = contributions.where("share > 0.7").orderBy("zip3").collect()
    assert [(row.likely_source, row.reporting_share) for row in dominant] == [
        (c, 1) for c in codes
    ]
    for row in dominant:
        profile = [row[f"profile_{name.lower()}"] for name in COMMON_CONTAMINANTS]
        assert math.dist(profile, true_profiles[row.likely_source]) < 0.03
        assert abs(row.unexplained) < 0.01 * row.total_concentration
