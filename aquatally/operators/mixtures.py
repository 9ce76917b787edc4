"""Sample-level analysis of test panel coverage and contaminant co-occurrence.

A sample can have any number of readings and contaminant names. Each report filters to the
contaminants that can appear in its result before collecting them per sample.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.functions.aggregates import sum_or_zero
from aquatally.functions.readings import detected_value, is_detection
from aquatally.operators.exposure import get_screening_levels
from aquatally.operators.joins import join_lookup
from aquatally.sources.schemas import SAMPLE_KEY
from aquatally.workspace import materialize


def _collect_contaminants_where(condition: Column) -> Column:
    return F.sort_array(F.collect_set(F.when(condition, F.col("contaminant"))))


def find_panel_gaps(readings: DataFrame, contaminants: DataFrame) -> DataFrame:
    """Return one row per sample and lab method where a monitored contaminant has no reading."""
    monitored_contaminants = _collect_contaminants_where(F.isnotnull("lab_method"))
    panels = contaminants.groupBy("lab_method").agg(
        monitored_contaminants.alias("expected")
    )
    all_panels = panels.agg(F.collect_list(F.struct("lab_method", "expected"))).scalar()
    gaps = (
        join_lookup(
            readings.dropna(subset=SAMPLE_KEY), contaminants, ["contaminant"], "left"
        )
        .groupBy(*SAMPLE_KEY)
        .agg(monitored_contaminants.alias("tested"))
        .withColumn("panels", all_panels)
        .select(*SAMPLE_KEY, "tested", F.inline("panels"))
        .withColumn("lacking", F.array_except("expected", "tested"))
        .filter(F.size("lacking") > 0)
    )
    return gaps.select(
        *SAMPLE_KEY,
        "lab_method",
        F.size("expected").cast("long").alias("num_expected"),
        (F.size("expected") - F.size("lacking")).cast("long").alias("num_reported"),
        "lacking",
    )


def compute_hazard_indexes(readings: DataFrame, contaminants: DataFrame) -> DataFrame:
    """Summarise sample hazard indexes (sum of detected value / screening level) per system."""
    sample_readings = readings.dropna(subset=SAMPLE_KEY)
    with_screening_levels = join_lookup(
        sample_readings, get_screening_levels(contaminants), ["contaminant"], "left"
    )
    hazard_quotient = F.greatest(
        detected_value() / F.col("screening_level"), F.lit(0.0)
    )
    # Non-contributing readings collapse into one row per sample, so the sample is still counted.
    contributor = F.when(hazard_quotient > 0, F.col("contaminant")).alias("contributor")
    hazard_indexes = (
        with_screening_levels.groupBy(*SAMPLE_KEY, contributor)
        .agg(F.max(hazard_quotient).alias("ratio"))
        .groupBy(*SAMPLE_KEY)
        .agg(F.sum("ratio").alias("index"), F.max("ratio").alias("top_ratio"))
    )
    is_exceedance = F.col("index") > 1
    return hazard_indexes.groupBy("pwsid").agg(
        F.count("*").alias("num_samples"),
        F.avg("index").alias("mean_index"),
        F.max("index").alias("max_index"),
        F.count_if(is_exceedance).alias("num_above"),
        F.count_if(is_exceedance & (F.col("top_ratio") <= 1)).alias("num_mixture_only"),
    )


def cooccurrence(readings: DataFrame) -> DataFrame:
    """Compute the lift and Jaccard index of each contaminant pair detected in the same sample.

    Samples are pre-aggregated by their pattern of tested and detected contaminants, so later stages
    scale with the number of patterns rather than samples. Each contaminant is paired only with
    those it has been detected with, which avoids generating pairs that are not in the result.
    """
    sample_readings = readings.dropna(subset=[*SAMPLE_KEY, "contaminant"])
    detected_contaminants = materialize(
        sample_readings.filter(is_detection()).select("contaminant").distinct()
    )
    patterns = materialize(
        join_lookup(
            sample_readings, detected_contaminants, ["contaminant"], "left_semi"
        )
        .groupBy(*SAMPLE_KEY)
        .agg(
            _collect_contaminants_where(F.lit(True)).alias("tested"),
            _collect_contaminants_where(is_detection()).alias("detected"),
        )
        .groupBy("tested", "detected")
        .count()
    )
    exploded = patterns.withColumn("contaminant_a", F.explode("tested"))
    pairs = join_lookup(
        exploded, _find_cooccurring_contaminants(patterns), ["contaminant_a"]
    ).withColumn("contaminant_b", F.explode(F.array_intersect("partners", "tested")))
    is_a_detected, is_b_detected = (
        F.array_contains("detected", F.col(f"contaminant_{x}")) for x in "ab"
    )
    pair_counts = pairs.groupBy("contaminant_a", "contaminant_b").agg(
        F.sum("count").alias("num_tested"),
        sum_or_zero(F.when(is_a_detected, F.col("count"))).alias("num_a"),
        sum_or_zero(F.when(is_b_detected, F.col("count"))).alias("num_b"),
        sum_or_zero(F.when(is_a_detected & is_b_detected, F.col("count"))).alias(
            "num_both"
        ),
    )
    return pair_counts.withColumns(
        {
            "lift": F.expr("double(num_both) * num_tested / (double(num_a) * num_b)"),
            "jaccard": F.expr("num_both / (num_a + num_b - num_both)"),
        }
    )


def _find_cooccurring_contaminants(patterns: DataFrame) -> DataFrame:
    """For each contaminant, collect the co-detected contaminants that sort after it."""
    return (
        patterns.select("detected")
        .distinct()
        .selectExpr("detected", "posexplode(detected) AS (place, contaminant_a)")
        .withColumn(
            "partner", F.expr("explode(slice(detected, place + 2, size(detected)))")
        )
        .groupBy("contaminant_a")
        .agg(F.collect_set("partner").alias("partners"))
    )


def frequent_sets(
    readings: DataFrame, min_percent: int = 1, min_samples: int = 2
) -> DataFrame:
    """Find frequent itemsets of co-detected contaminants using parallel FP-growth.

    An itemset must occur in at least ``min_samples`` samples and ``min_percent`` percent of all
    samples, including those with no detections.
    """
    sample_readings = readings.dropna(subset=SAMPLE_KEY)
    num_samples = sample_readings.select(*SAMPLE_KEY).distinct().count()
    min_count = max(min_samples, math.ceil(num_samples * min_percent / 100))

    raw_detections = sample_readings.filter(is_detection()).select(
        *SAMPLE_KEY, "contaminant"
    )
    detections = materialize(raw_detections.dropna().distinct())
    frequent_contaminants = (
        detections.groupBy("contaminant").count().filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        join_lookup(detections, frequent_contaminants, ["contaminant"], "left_semi")
        .groupBy(*SAMPLE_KEY)
        .agg(F.collect_list("contaminant").alias("items"))
        .select("items")
    )
    return _mine_frequent_itemsets(baskets, min_count).select(
        F.array_join(F.sort_array("items"), " + ").alias("mixture"),
        F.size("items").cast("long").alias("num_contaminants"),
        F.col("freq").alias("num_samples"),
        F.try_divide("freq", F.lit(num_samples)).alias("support"),
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    num_baskets = baskets.count()
    if num_baskets == 0:
        return baskets.withColumn("freq", F.lit(0).cast("long"))
    # FPGrowth rounds the support up to a count, so subtract 0.5 to absorb floating-point error.
    return (
        FPGrowth(minSupport=(min_count - 0.5) / num_baskets).fit(baskets).freqItemsets
    )
