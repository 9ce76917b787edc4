"""Queries comparing monitoring coverage and contamination across types of water system."""

from pyspark.sql import DataFrame, SparkSession

from aquatally.operators import area_statistics, comparisons
from aquatally.plans.inputs import Inputs


def monitoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monitoring coverage of active systems and population by state and size class."""
    inputs = Inputs(spark, data_dir)
    return comparisons.compute_coverage_by_state_and_size(
        inputs.readings, inputs.water_systems
    )


def source_type_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare detections between systems that do and don't report each type of nearby source."""
    inputs = Inputs(spark, data_dir)
    return comparisons.contrast_source_types(inputs.summary, inputs.answers)


def water_source_size_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contamination over a cube of water source (ground or surface) and size class."""
    inputs = Inputs(spark, data_dir)
    return comparisons.break_down_by_source_and_size(
        inputs.summary, inputs.water_systems
    )


def self_report_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare systems' self-reported prior detections and sources with lab results."""
    inputs = Inputs(spark, data_dir)
    return comparisons.compare_with_self_reports(inputs.summary, inputs.answers)


def detection_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIP prefixes where significantly more systems detect a contaminant than expected."""
    inputs = Inputs(spark, data_dir)
    return area_statistics.find_hotspots(inputs.summary, inputs.prefixes)


def area_variance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose population-weighted log-concentration variance between and within ZIP prefixes."""
    return area_statistics.decompose_variance(Inputs(spark, data_dir).weighted_rows)
