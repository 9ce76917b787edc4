"""Population-weighted exposure metrics for geographic levels beyond those in the area table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquatally.functions.aggregates import (
    POPULATION,
    strict_weighted_mean,
    sum_or_zero,
    weighted_mean,
)
from aquatally.functions.places import explode_rollup_levels, zip3
from aquatally.functions.readings import LIMIT_DIVISOR, concentration
from aquatally.functions.values import index_in
from aquatally.operators.joins import join_lookup
from aquatally.sources.schemas import AREA_KEY, SUMMARY_KEY
from aquatally.vocabulary import MICROGRAMS_PER_UNIT
from aquatally.workspace import materialize

_WEIGHTED_METRICS = ("mean_concentration", "detection_rate")

# Divisor applied to the reporting limit under each common substitution rule for non-detects.
SUBSTITUTION_RULES = {
    "mean_zero": float("inf"),
    "mean_half": 2.0,
    "mean_sqrt2": LIMIT_DIVISOR,
    "mean_limit": 1.0,
}


def _aggregate_weighted_metrics(
    df: DataFrame, location_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate by location and contaminant. Each system must appear at most once per group."""
    return (
        df.dropna(subset="mean_concentration")
        .groupBy(*location_cols, "contaminant")
        .agg(
            F.count("*").alias("num_systems"),
            F.sum(POPULATION).alias(POPULATION),
            *(weighted_mean(name).alias(name) for name in _WEIGHTED_METRICS),
            *extra_aggs,
        )
    )


def aggregate_by_state_and_nation(
    system_rows: DataFrame, populations: DataFrame
) -> DataFrame:
    """Compute weighted metrics at the state and national levels, counting a system once in each."""
    weighted_rows = system_rows.join(populations, "pwsid")
    exploded = weighted_rows.select(
        explode_rollup_levels(), *SUMMARY_KEY, *_WEIGHTED_METRICS, POPULATION
    )
    location_cols = ["rollup_level", "state"]
    return _aggregate_weighted_metrics(
        exploded.dropDuplicates([*location_cols, *SUMMARY_KEY]), location_cols
    )


def aggregate_by_apportioned_prefix(
    summary: DataFrame, zips: DataFrame, populations: DataFrame
) -> DataFrame:
    """Compute weighted metrics per prefix, splitting a system's population evenly over its ZIPs."""
    num_zips = F.col("count")
    share = num_zips / F.sum(num_zips).over(Window.partitionBy("pwsid"))
    zip_counts = zips.groupBy("pwsid", zip3("zip5").alias("zip3")).count()
    weights = zip_counts.join(populations, "pwsid").withColumn(
        POPULATION, F.col(POPULATION) * share
    )
    return _aggregate_weighted_metrics(summary.join(weights, "pwsid"), ["zip3"])


def aggregate_by_zip(
    summary: DataFrame, zips: DataFrame, populations: DataFrame
) -> DataFrame:
    """Compute metrics per five-digit ZIP code, weighting each system by its full population."""
    joined = summary.join(populations, "pwsid").join(zips, "pwsid")
    return _aggregate_weighted_metrics(
        joined, ["zip5"], F.max("max_concentration").alias("peak_concentration")
    )


def substituted_means() -> list[Column]:
    """Return extra summary aggregates for the mean concentration under each substitution rule."""
    return [
        F.avg(concentration(divisor)).alias(name)
        for name, divisor in SUBSTITUTION_RULES.items()
    ]


def compare_substitutions(weighted_rows: DataFrame) -> DataFrame:
    """Aggregate system rows with :func:`substituted_means` columns to the area level."""
    metric_cols = ("detection_rate", *SUBSTITUTION_RULES)
    by_area = weighted_rows.groupBy(*AREA_KEY)
    return by_area.agg(
        *(strict_weighted_mean(name).alias(name) for name in metric_cols)
    )


def unit_corrected_measures() -> list[Column]:
    """Return extra summary aggregates: the mean in micrograms per litre and the conversion count.

    Readings with a missing or unknown unit are assumed to be in micrograms per litre already.
    """
    factors = F.lit(list(MICROGRAMS_PER_UNIT.values()))
    factor = F.get(factors, index_in("units", MICROGRAMS_PER_UNIT))
    converted = concentration() * factor
    return [
        F.avg(F.coalesce(converted, concentration())).alias("corrected_mean"),
        F.count(converted).alias("num_converted"),
    ]


def compare_unit_correction(weighted_rows: DataFrame) -> DataFrame:
    """Aggregate system rows with :func:`unit_corrected_measures` columns to the area level."""
    area_metrics = weighted_rows.groupBy(*AREA_KEY).agg(
        F.sum("num_converted").alias("num_converted"),
        strict_weighted_mean("mean_concentration").alias("published_mean"),
        strict_weighted_mean("corrected_mean").alias("corrected_mean"),
    )
    return area_metrics.withColumn(
        "inflation", F.try_divide("published_mean", "corrected_mean")
    )


def get_screening_levels(contaminants: DataFrame) -> DataFrame:
    """Return each contaminant and its ``screening_level``, where that level is positive."""
    return contaminants.filter("screening_level > 0").select(
        "contaminant", "screening_level"
    )


def count_exceedances(
    summary: DataFrame,
    prefixes: DataFrame,
    populations: DataFrame,
    contaminants: DataFrame,
) -> DataFrame:
    """Count systems whose mean exceeds the screening level, and their population, per prefix."""
    measured = summary.dropna(subset="mean_concentration")
    with_screening_levels = join_lookup(
        measured, get_screening_levels(contaminants), ["contaminant"]
    )
    joined = with_screening_levels.join(populations, "pwsid", "left").join(
        prefixes, "pwsid"
    )
    is_exceedance = F.col("mean_concentration") > F.col("screening_level")
    area_metrics = joined.groupBy(*AREA_KEY).agg(
        F.count("*").alias("num_systems"),
        sum_or_zero(POPULATION).alias(POPULATION),
        F.count_if(is_exceedance).alias("num_above"),
        sum_or_zero(F.when(is_exceedance, F.col(POPULATION))).alias("population_above"),
    )
    return area_metrics.withColumn(
        "share_above", F.try_divide("population_above", POPULATION)
    )


def find_dominant_systems(weighted_rows: DataFrame) -> DataFrame:
    """Find the largest system by population per area and contaminant, and the mean excluding it.

    That mean is recomputed from the remaining systems, because subtracting a large system from
    the total would lose the small systems' contribution to floating-point cancellation.
    """
    systems = materialize(
        weighted_rows.select(*AREA_KEY, "pwsid", "mean_concentration", POPULATION)
    )
    dominant_pwsid = F.min_by("pwsid", F.struct(-F.col(POPULATION), "pwsid")).alias(
        "dominant_pwsid"
    )
    with_dominant = join_lookup(
        systems, systems.groupBy(*AREA_KEY).agg(dominant_pwsid), AREA_KEY
    ).withColumn(
        "other_weight",
        F.when(F.col("pwsid") != F.col("dominant_pwsid"), F.col(POPULATION)),
    )
    all_others_measured = F.bool_and(
        F.isnull("other_weight") | F.isnotnull("mean_concentration")
    )
    mean_without_dominant = F.when(
        all_others_measured, weighted_mean("mean_concentration", "other_weight")
    )
    area_metrics = with_dominant.groupBy(*AREA_KEY, "dominant_pwsid").agg(
        F.count("*").alias("num_systems"),
        strict_weighted_mean("mean_concentration").alias("mean_concentration"),
        (F.max(POPULATION) / F.sum(POPULATION)).alias("weight_share"),
        mean_without_dominant.alias("mean_without"),
    )
    area_cols = (*AREA_KEY, "num_systems", "mean_concentration")
    return area_metrics.select(
        *area_cols, "dominant_pwsid", "weight_share", "mean_without"
    )


def rank_systems(
    system_table: DataFrame, populations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` systems by maximum concentration for each state and contaminant.

    Spark applies the limit within each task before the shuffle, so large states do not cause skew.
    """
    metric_cols = ("max_concentration", "mean_concentration", "has_pfas_treatment")
    rank_window = Window.partitionBy("state", "contaminant").orderBy(
        F.desc(metric_cols[0]), "pwsid"
    )
    top_systems = (
        system_table.filter("num_detections > 0")
        .dropna(subset=["state", "max_concentration"])
        .select("state", *SUMMARY_KEY, *metric_cols)
        .dropDuplicates(["state", *SUMMARY_KEY])
        .withColumn("system_rank", F.row_number().over(rank_window))
        .filter(F.col("system_rank") <= top_n)
    )
    return top_systems.join(populations, "pwsid", "left").select(
        "state",
        "contaminant",
        F.col("system_rank").cast("long"),
        "pwsid",
        *metric_cols,
        POPULATION,
    )
