"""Queries for contaminants that co-occur in the same sample."""

from pyspark.sql import DataFrame, SparkSession

from aquatally.operators import mixtures
from aquatally.plans.inputs import Inputs


def mixture_hazard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hazard indexes for each system's samples relative to screening levels."""
    inputs = Inputs(spark, data_dir)
    return mixtures.compute_hazard_indexes(inputs.readings, inputs.contaminants)


def contaminant_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each contaminant pair is detected in the same sample relative to chance."""
    return mixtures.cooccurrence(Inputs(spark, data_dir).readings)


def frequent_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of contaminants detected together in at least 1% of samples."""
    return mixtures.frequent_sets(Inputs(spark, data_dir).readings)
