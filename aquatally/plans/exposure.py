"""Queries for population exposure by contaminant and geography."""

from pyspark.sql import DataFrame, SparkSession

from aquatally.operators import exposure, rollup
from aquatally.operators.summaries import summarize_readings
from aquatally.plans.inputs import Inputs


def state_exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted state and national metrics, counting each system once."""
    inputs = Inputs(spark, data_dir)
    return exposure.aggregate_by_state_and_nation(
        inputs.system_rows, inputs.populations
    )


def area_exposure_apportioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by ZIP prefix, apportioning each system's population to avoid double counting."""
    inputs = Inputs(spark, data_dir)
    return exposure.aggregate_by_apportioned_prefix(
        inputs.summary, inputs.zips, inputs.populations
    )


def zip5_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted contamination metrics per five-digit ZIP code."""
    inputs = Inputs(spark, data_dir)
    return exposure.aggregate_by_zip(inputs.summary, inputs.zips, inputs.populations)


def area_contaminant_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the area table to one row per ZIP prefix for joining to other area data."""
    return rollup.build_contaminant_matrix(Inputs(spark, data_dir).area_table)


def imputation_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare area means across imputation methods for readings below the reporting limit."""
    inputs = Inputs(spark, data_dir, more_measures=exposure.substituted_means())
    return exposure.compare_substitutions(inputs.weighted_rows)


def unit_corrected_area_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much nonstandard units, which the job does not convert, inflate area means."""
    inputs = Inputs(spark, data_dir, more_measures=exposure.unit_corrected_measures())
    return exposure.compare_unit_correction(inputs.weighted_rows)


def screening_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count systems whose mean exceeds a screening level, and their population, per ZIP prefix."""
    inputs = Inputs(spark, data_dir)
    summary_df = summarize_readings(inputs.screened_readings)
    return exposure.count_exceedances(
        summary_df, inputs.prefixes, inputs.populations, inputs.contaminants
    )


def area_dominant_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each area's highest-weighted system and compute the area mean without it."""
    return exposure.find_dominant_systems(Inputs(spark, data_dir).weighted_rows)


def top_systems_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten systems with the highest concentrations per state and contaminant."""
    inputs = Inputs(spark, data_dir)
    return exposure.rank_systems(inputs.system_table, inputs.populations)
