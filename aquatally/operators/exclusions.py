"""Exclusion rules that filter located summary rows before publication."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquatally.functions.values import is_one_of
from aquatally.operators.joins import join_lookup
from aquatally.vocabulary import (
    FULL_PANEL_SIZE,
    MIN_DETECTIONS,
    RARE_CONTAMINANTS,
    TERRITORIES,
)
from aquatally.workspace import materialize


@dataclass(frozen=True)
class ExclusionRules:
    """Rules for excluding rows from the published tables. The last three are off by default."""

    excluded_contaminants: Sequence[str] = RARE_CONTAMINANTS
    excluded_states: Sequence[str] = TERRITORIES
    min_detections: int | None = None
    panel_size: int | None = None
    drop_unresolved_states: bool = False


STANDARD_RULES = ExclusionRules()
STRICT_RULES = ExclusionRules(panel_size=FULL_PANEL_SIZE, drop_unresolved_states=True)


def apply_exclusion_rules(
    located_rows: DataFrame, rules: ExclusionRules = STANDARD_RULES
) -> DataFrame:
    """Filter out the located rows that ``rules`` exclude.

    Panel sizes and detections are counted over the unfiltered input, so the rules are independent.
    """
    filtered = located_rows
    if rules.panel_size is not None:
        filtered = filter_complete_panels(filtered, rules.panel_size)
    if rules.min_detections is not None:
        frequent_contaminants = count_detections_by_contaminant(located_rows).filter(
            F.col("num_detections") >= rules.min_detections
        )
        filtered = join_lookup(
            filtered, frequent_contaminants, ["contaminant"], "left_semi"
        )
    if rules.drop_unresolved_states:
        filtered = filter_known_states(filtered)
    filtered = exclude_values(filtered, "contaminant", rules.excluded_contaminants)
    return exclude_values(filtered, "state", rules.excluded_states)


def exclude_values(df: DataFrame, col_name: str, values: Sequence[str]) -> DataFrame:
    """Drop rows where ``col_name`` is in ``values``, keeping nulls."""
    return df.filter(~is_one_of(col_name, values))


def filter_known_states(located_rows: DataFrame) -> DataFrame:
    """Drop rows whose state is still null after state resolution."""
    return located_rows.dropna(subset="state")


def with_panel_size(df: DataFrame) -> DataFrame:
    """Add ``num_contaminants``, the number each system was tested for, to summary or located rows.

    The counts are aggregated and joined back, so a system with many unrecognised contaminant names
    cannot overload one task. This scans ``df`` twice; materialize it first if it is expensive.
    """
    panel_keys = [key for key in ("pwsid", "zip3") if key in df.columns]
    return join_lookup(
        df,
        df.groupBy(*panel_keys).agg(F.count("*").alias("num_contaminants")),
        panel_keys,
    )


def filter_complete_panels(
    located_rows: DataFrame, panel_size: int = FULL_PANEL_SIZE
) -> DataFrame:
    """Keep the systems that were tested for exactly ``panel_size`` contaminants."""
    complete_panels = with_panel_size(located_rows).filter(
        F.col("num_contaminants") == panel_size
    )
    return complete_panels.drop("num_contaminants")


def count_detections_by_contaminant(located_rows: DataFrame) -> DataFrame:
    """Sum detections per contaminant, counting each once per ZIP prefix that its system serves."""
    return located_rows.groupBy("contaminant").agg(
        F.sum("num_detections").alias("num_detections")
    )


def rank_by_detections(located_rows: DataFrame) -> DataFrame:
    """Return one row per contaminant, ranked by descending total detections; ties share a rank.

    Only distinct totals go through the single-partition window. However many contaminant names
    there are, n detections produce at most sqrt(2n) + 1 distinct totals.
    """
    totals = materialize(count_detections_by_contaminant(located_rows))
    preceding_window = Window.orderBy(F.desc("num_detections")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1).alias(
        "detection_rank"
    )
    ranks = totals.groupBy("num_detections").count().select("num_detections", rank)
    return join_lookup(totals, ranks, ["num_detections"]).orderBy(
        "detection_rank", "contaminant"
    )


def flag_frequently_detected(
    located_rows: DataFrame, min_detections: int = MIN_DETECTIONS
) -> DataFrame:
    """Add each contaminant's ``total_detections`` and a ``kept`` flag for meeting the threshold."""
    totals = count_detections_by_contaminant(located_rows).withColumnRenamed(
        "num_detections", "total_detections"
    )
    flagged = totals.withColumn("kept", F.col("total_detections") >= min_detections)
    return join_lookup(located_rows, flagged, ["contaminant"])
