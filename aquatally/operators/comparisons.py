"""Compare water systems by size, water source and self-reported answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.functions.aggregates import POPULATION, sum_or_zero, weighted_mean
from aquatally.functions.answers import answer_rank, is_question
from aquatally.functions.places import size_class
from aquatally.functions.values import index_in
from aquatally.operators.answers import build_packed_features
from aquatally.operators.registry import filter_populated_entries
from aquatally.vocabulary import (
    ACTIVE_SYSTEM,
    OCCURRENCE_QUESTION,
    ANSWER_PRECEDENCE,
    SOURCE_CODES,
    SOURCES_QUESTION,
    WATER_SOURCES,
)


def get_sampled_systems(readings: DataFrame) -> DataFrame:
    """Return the distinct IDs of systems with at least one reading."""
    return readings.select("pwsid").dropna().distinct()


def compute_coverage_by_state_and_size(
    readings: DataFrame, water_systems: DataFrame
) -> DataFrame:
    """Compute sampling coverage of active systems and their population by state and size class."""
    active_entries = filter_populated_entries(water_systems).filter(
        F.col("pws_activity_code") == ACTIVE_SYSTEM
    )
    systems = (
        active_entries.dropna(subset="state_code")
        .groupBy("pwsid")
        .agg(
            F.min_by("state_code", F.struct(-F.col(POPULATION), "state_code")).alias(
                "state_code"
            ),
            F.max(POPULATION).alias(POPULATION),
        )
    )
    sampled_systems = get_sampled_systems(readings).withColumn("sampled", F.lit(True))
    return (
        systems.join(sampled_systems, "pwsid", "left")
        .groupBy("state_code", size_class().alias("size_class"))
        .agg(
            F.count("*").alias("num_systems"),
            F.sum(POPULATION).alias(POPULATION),
            F.count("sampled").alias("num_sampled"),
            sum_or_zero(F.when(F.col("sampled"), F.col(POPULATION))).alias(
                "population_sampled"
            ),
        )
        .withColumn("population_share", F.col("population_sampled") / F.col(POPULATION))
    )


def contrast_source_types(summary: DataFrame, answers: DataFrame) -> DataFrame:
    """Build a 2x2 contingency table (reported vs. detected) per source type and contaminant.

    Systems are pre-aggregated by combination of reported sources before exploding the 24 types.
    The odds ratio adds 0.5 to each cell so that it stays finite when a cell is empty.
    """
    combination_counts = (
        summary.join(build_packed_features(answers), "pwsid")
        .groupBy(
            "contaminant", "sources", (F.col("num_detections") > 0).alias("detects")
        )
        .count()
    )
    is_reported = F.bit_get("sources", "place") == 1
    is_detected = F.col("detects")
    cell_conditions = {
        "with_detected": is_reported & is_detected,
        "with_clear": is_reported & ~is_detected,
        "without_detected": ~is_reported & is_detected,
        "without_clear": ~is_reported & ~is_detected,
    }
    with_detected, with_clear, without_detected, without_clear = (
        F.col(c) + 0.5 for c in cell_conditions
    )
    exploded_codes = F.posexplode(F.lit(list(SOURCE_CODES))).alias(
        "place", "source_code"
    )
    return (
        combination_counts.select("*", exploded_codes)
        .groupBy("contaminant", "source_code")
        .agg(
            *(
                sum_or_zero(F.when(cell_conditions[cell], F.col("count"))).alias(cell)
                for cell in cell_conditions
            )
        )
        .withColumn(
            "odds_ratio",
            with_detected * without_clear / (with_clear * without_detected),
        )
    )


def break_down_by_source_and_size(
    summary: DataFrame, water_systems: DataFrame
) -> DataFrame:
    """Aggregate contamination by water source and system size, with subtotals labelled ``ALL``."""
    source_index = F.coalesce(
        index_in("gw_sw_code", WATER_SOURCES), F.lit(len(WATER_SOURCES))
    )
    primary_source_index = F.min_by(
        source_index, F.struct(-F.col(POPULATION), source_index)
    )
    systems = (
        filter_populated_entries(water_systems)
        .groupBy("pwsid")
        .agg(
            F.get(F.lit([*WATER_SOURCES, "other"]), primary_source_index).alias(
                "water_source"
            ),
            F.max(POPULATION).alias(POPULATION),
        )
    )
    joined = summary.join(systems.withColumn("size_class", size_class()), "pwsid")
    dimensions = ["water_source", "size_class"]
    grouping_sets = [
        ["contaminant", *cols]
        for cols in (dimensions, dimensions[:1], dimensions[1:], [])
    ]
    totals = joined.groupingSets(grouping_sets, "contaminant", *dimensions).agg(
        F.count("*").alias("num_systems"),
        F.count_if(F.col("num_detections") > 0).alias("num_detecting"),
        F.sum(POPULATION).alias(POPULATION),
        weighted_mean("mean_concentration").alias("mean_concentration"),
    )
    return totals.fillna("ALL", subset=dimensions)


def compare_with_self_reports(summary: DataFrame, answers: DataFrame) -> DataFrame:
    """Aggregate lab results by the systems' answers about prior occurrence and sources."""
    questions_by_col = {
        "prior_answer": OCCURRENCE_QUESTION,
        "sources_answer": SOURCES_QUESTION,
    }
    self_reports = answers.groupBy("pwsid").agg(
        *(
            _classify_answer(question).alias(name)
            for name, question in questions_by_col.items()
        )
    )
    num_detecting = F.count_if(F.col("num_detections") > 0)
    return (
        summary.join(self_reports, "pwsid", "left")
        .fillna("unanswered", subset=list(questions_by_col))
        .groupBy("contaminant", *questions_by_col)
        .agg(
            F.count("*").alias("num_systems"),
            num_detecting.alias("num_detecting"),
            (num_detecting / F.count("*")).alias("detecting_share"),
            F.avg("mean_concentration").alias("mean_concentration"),
        )
    )


def _classify_answer(question: str) -> Column:
    best_rank = F.min(
        F.when(is_question(question) & F.isnotnull("response"), answer_rank())
    )
    return F.get(F.lit([*ANSWER_PRECEDENCE, "other"]), best_rank)
