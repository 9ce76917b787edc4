"""Exact and sketch-based concentration distributions that scale to groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquatally.functions.aggregates import POPULATION
from aquatally.functions.places import explode_rollup_levels
from aquatally.functions.readings import collection_quarter, concentration, is_detection
from aquatally.operators.ordering import (
    partition_into_ordered_blocks,
    with_running_total,
)
from aquatally.workspace import materialize

PERCENTILES = (50, 90, 99)

# Ensures a cumulative share exactly at a threshold still meets it despite floating-point error.
_ROUNDING_TOLERANCE_FACTOR = 1 - 1e-14

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# HyperLogLog sketches use 2 ** SKETCH_PRECISION registers, for a standard error of about 0.8%.
SKETCH_PRECISION = 14


def compute_weighted_quantiles(summary: DataFrame, populations: DataFrame) -> DataFrame:
    """Compute the population-weighted p50, p90 and p99 of system means per contaminant.

    Each is the lowest system mean with at least that share of the population at or below it.
    """
    keys = ["contaminant"]
    value_col = "mean_concentration"
    systems = summary.dropna(subset=value_col).join(populations, "pwsid")
    # Materialize the means: they become shuffle keys, and a task retry could round them differently.
    value_weights = (
        materialize(systems.select(*keys, value_col, POPULATION))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("num_systems"), F.sum(POPULATION).alias(POPULATION))
    )
    running_totals = with_running_total(
        partition_into_ordered_blocks(value_weights, keys, value_col),
        keys,
        value_col,
        POPULATION,
    )
    cumulative_share = (F.col("before") + F.col(POPULATION)) / F.col("total")

    def quantile(percent: int) -> Column:
        return F.min(
            F.when(
                cumulative_share >= percent / 100 * _ROUNDING_TOLERANCE_FACTOR,
                F.col(value_col),
            )
        )

    return running_totals.groupBy(*keys).agg(
        F.sum("num_systems").alias("num_systems"),
        F.sum(POPULATION).alias(POPULATION),
        *(quantile(percent).alias(f"p{percent}") for percent in PERCENTILES),
    )


def reverse_kaplan_meier(readings: DataFrame) -> DataFrame:
    """Estimate each contaminant's CDF at its detected values, without imputing non-detects.

    Non-detects are left-censored: the true value is only known to be below the reporting limit.
    The CDF at a value is a product over all higher detected values, computed as a running sum of
    logarithms.
    """
    keys = ["contaminant"]
    value_col = "detected_value"
    value_counts = (
        readings.withColumn(value_col, concentration(divisor=1.0))
        .filter(F.isnotnull("contaminant") & (F.col(value_col) > 0))
        .groupBy(*keys, value_col)
        .agg(
            F.count_if(is_detection()).alias("num_detections"),
            F.count("*").alias("num_readings"),
        )
    )
    cdf_steps = materialize(
        with_running_total(
            partition_into_ordered_blocks(value_counts, keys, value_col),
            keys,
            value_col,
            "num_readings",
        )
        .filter("num_detections > 0")
        .withColumn("num_at_or_below", F.col("before") + F.col("num_readings"))
        .withColumn(
            "log_factor", F.log1p(-F.col("num_detections") / F.col("num_at_or_below"))
        )
        .drop("before", "total")
    )
    return with_running_total(
        cdf_steps, keys, value_col, "log_factor", descending=True
    ).select(
        *keys,
        value_col,
        "num_detections",
        "num_at_or_below",
        F.exp("before").alias("cumulative_share"),
    )


def estimate_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of detected values at the state and national levels."""
    value_col = "analytical_result_value"
    estimates = F.percentile_approx(
        value_col, [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        readings.filter(is_detection())
        .dropna(subset=["contaminant", value_col])
        .select(explode_rollup_levels(), "contaminant", value_col)
        .groupBy("rollup_level", "state", "contaminant")
        .agg(
            F.count("*").alias("num_detections"),
            *(
                estimates[i].alias(f"p{percent}")
                for i, percent in enumerate(PERCENTILES)
            ),
        )
    )


def estimate_distinct_counts(readings: DataFrame) -> DataFrame:
    """Estimate distinct samples and systems per contaminant and quarter, and systems to date."""
    quarterly_sketches = (
        readings.withColumn("quarter_start", collection_quarter())
        .dropna(subset=["contaminant", "quarter_start"])
        .groupBy("contaminant", "quarter_start")
        .agg(
            F.count("*").alias("num_readings"),
            F.hll_sketch_agg("sample_id", SKETCH_PRECISION).alias("samples"),
            F.hll_sketch_agg("pwsid", SKETCH_PRECISION).alias("systems"),
        )
    )
    cumulative_window = Window.partitionBy("contaminant").orderBy("quarter_start")
    return quarterly_sketches.withColumn(
        "systems_to_date", F.hll_union_agg("systems").over(cumulative_window)
    ).select(
        "contaminant",
        "quarter_start",
        "num_readings",
        _estimate_cardinality("samples").alias("approx_samples"),
        _estimate_cardinality("systems").alias("approx_systems"),
        _estimate_cardinality("systems_to_date").alias("approx_systems_to_date"),
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    """Estimate an HLL sketch's cardinality. The self-union makes it independent of input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))
