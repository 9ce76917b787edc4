"""Queries for concentration distributions and monitoring coverage."""

from pyspark.sql import DataFrame, SparkSession

from aquatally.operators import distributions
from aquatally.plans.inputs import Inputs


def population_weighted_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted 50th, 90th and 99th percentiles of concentration."""
    inputs = Inputs(spark, data_dir)
    return distributions.compute_weighted_quantiles(inputs.summary, inputs.populations)


def censored_distribution_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each contaminant's CDF by reverse Kaplan-Meier, without imputing censored values."""
    return distributions.reverse_kaplan_meier(Inputs(spark, data_dir).readings)


def approx_concentration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of detected values, by state and nationally."""
    return distributions.estimate_quantiles(Inputs(spark, data_dir).detections)


def approx_monitoring_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct samples, systems and cumulative systems per contaminant and quarter."""
    return distributions.estimate_distinct_counts(Inputs(spark, data_dir).readings)
