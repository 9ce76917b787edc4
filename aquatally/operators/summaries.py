"""Aggregate individual readings to one row per water system and contaminant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.functions.aggregates import first_non_null
from aquatally.functions.readings import concentration, is_detection
from aquatally.sources.schemas import SUMMARY_KEY


def impute_readings(readings: DataFrame) -> DataFrame:
    """Derive a concentration and a 0/1 detection flag for every reading, without dropping rows."""
    return readings.select(
        "seq",
        "pwsid",
        "collection_date",
        "contaminant",
        "mrl",
        "units",
        "analytical_results_sign",
        concentration().alias("concentration"),
        "state",
        is_detection().cast("long").alias("detected"),
    )


def summarize_readings(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate readings by system and contaminant; supports batch and streaming DataFrames.

    Readings with a null in either key are dropped. The reporting limit, unit and state each take
    the first non-null value by ``seq``. Every metric is partially aggregated before the shuffle,
    so a system with a very large number of readings does not cause skew.
    """
    imputed = readings.dropna(subset=SUMMARY_KEY).withColumns(
        {"concentration": concentration(), "detected": is_detection()}
    )
    return imputed.groupBy(*SUMMARY_KEY).agg(
        F.avg("concentration").alias("mean_concentration"),
        F.max("concentration").alias("max_concentration"),
        first_non_null("mrl").alias("mrl"),
        first_non_null("units").alias("units"),
        (F.count_if("detected") / F.count("*")).alias("detection_rate"),
        F.count("*").alias("num_samples"),
        F.count_if("detected").alias("num_detections"),
        first_non_null("state").alias("state"),
        *extra_aggs,
    )
