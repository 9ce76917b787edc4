"""Statistical models of contamination. All models are deterministic across runs."""

from pyspark.sql import DataFrame, SparkSession

from aquatally.models.apportionment import apportion_sources
from aquatally.models.bootstrap import area_intervals
from aquatally.models.censored import fit_lognormals
from aquatally.models.clusters import cluster_fingerprints
from aquatally.models.components import principal_components
from aquatally.models.gap_filling import predict_means
from aquatally.models.neighbours import find_nearest_systems
from aquatally.models.profiles import complete_log_profiles, fingerprints, log_profiles
from aquatally.models.raking import rake_weights
from aquatally.models.risk import score_detection_risk
from aquatally.models.source_effects import regress_on_sources
from aquatally.plans.inputs import Inputs


def censored_lognormal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lognormal per state and contaminant, treating readings below the limit as censored."""
    return fit_lognormals(Inputs(spark, data_dir).readings)


def rake_system_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake sampled systems' weights to match registry totals by state, water source and size."""
    inputs = Inputs(spark, data_dir)
    return rake_weights(inputs.readings, inputs.water_systems)


def bootstrap_area_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 90% confidence interval for each area's weighted mean by resampling systems."""
    return area_intervals(Inputs(spark, data_dir).weighted_rows)


def similar_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each contaminated system's five nearest neighbours by concentration profile."""
    profiles = complete_log_profiles(Inputs(spark, data_dir).common_readings)
    return find_nearest_systems(profiles.filter("has_detection"))


def detection_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each system's detection probability from registry and survey features only."""
    inputs = Inputs(spark, data_dir)
    return score_detection_risk(inputs.readings, inputs.answers, inputs.water_systems)


def source_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each reported source type's adjusted multiplicative effect on concentration."""
    inputs = Inputs(spark, data_dir)
    return regress_on_sources(inputs.summary, inputs.answers)


def fingerprint_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contaminated systems into four clusters by relative contaminant composition."""
    return cluster_fingerprints(fingerprints(Inputs(spark, data_dir).common_readings))


def contamination_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the eight common contaminants to three principal components."""
    return principal_components(
        complete_log_profiles(Inputs(spark, data_dir).common_readings)
    )


def predict_unmeasured_contaminants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing concentrations from measured ones for partially tested systems."""
    return predict_means(log_profiles(Inputs(spark, data_dir).common_readings))


def source_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each area's contamination to learned source profiles linked to reported sources."""
    inputs = Inputs(spark, data_dir)
    return apportion_sources(
        inputs.common_readings, inputs.prefixes, inputs.answers, inputs.populations
    )
