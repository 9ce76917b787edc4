"""Data quality audits of records that the cleaning job drops, merges or silently accepts."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.functions.aggregates import POPULATION, first_non_null, sum_or_zero
from aquatally.functions.places import is_region_code
from aquatally.functions.values import is_one_of
from aquatally.operators.geography import get_listed_prefixes, assign_locations
from aquatally.operators.registry import parse_registry_numbers
from aquatally.sources.schemas import SUMMARY_KEY
from aquatally.vocabulary import RARE_CONTAMINANTS, TERRITORIES
from aquatally.workspace import materialize


def count_attrition(
    readings: DataFrame, service_zips: DataFrame, water_systems: DataFrame
) -> DataFrame:
    """Count the input, dropped and retained rows for each of the cleaning job's five filters.

    The readings are scanned once and grouped, keeping null keys. The last four filters are
    counted in a single pass using cumulative filter conditions.
    """
    aggs = F.count("*").alias("count"), first_non_null("state").alias("state")
    groups = materialize(readings.groupBy(*SUMMARY_KEY).agg(*aggs))
    has_key = F.isnotnull("pwsid") & F.isnotnull("contaminant")
    num_with_key = sum_or_zero(F.when(has_key, F.col("count")))
    first_stage = _aggregate_stage_counts(
        groups, 1, missing_key=(sum_or_zero("count"), num_with_key)
    )

    prefixes = get_listed_prefixes(service_zips)
    registry_counts = (
        parse_registry_numbers(water_systems)
        .groupBy("pwsid")
        .agg(
            F.count("*").alias("num_entries"),
            F.count_if("has_weight").alias("num_weighted"),
        )
    )
    located = assign_locations(groups.filter(has_key), prefixes, keep_unplaced=True)
    joined = located.join(registry_counts, "pwsid", "left")
    has_area = F.isnotnull("zip3")
    is_common = has_area & ~is_one_of("contaminant", RARE_CONTAMINANTS)
    is_published = is_common & ~is_one_of("state", TERRITORIES)
    later_stages = _aggregate_stage_counts(
        joined,
        2,
        missing_area=(F.count("*"), F.count_if(has_area)),
        excluded_contaminant=(F.count_if(has_area), F.count_if(is_common)),
        territory=(F.count_if(is_common), F.count_if(is_published)),
        no_population=(
            sum_or_zero(F.when(is_published, F.coalesce("num_entries", F.lit(1)))),
            sum_or_zero(F.when(is_published, F.col("num_weighted"))),
        ),
    )
    return first_stage.union(later_stages)


def _aggregate_stage_counts(
    df: DataFrame, first_number: int, **counts: tuple[Column, Column]
) -> DataFrame:
    stages = [
        F.struct(
            F.lit(stage_number).cast("long").alias("stage_number"),
            F.lit(stage).alias("stage"),
            rows_in.alias("rows_in"),
            (rows_in - rows_kept).alias("rows_dropped"),
            rows_kept.alias("rows_kept"),
        )
        for stage_number, (stage, (rows_in, rows_kept)) in enumerate(
            counts.items(), first_number
        )
    ]
    return df.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def audit_system_keys(
    readings: DataFrame,
    service_zips: DataFrame,
    answers: DataFrame,
    water_systems: DataFrame,
) -> DataFrame:
    """Count each system's rows in the four inputs and report the first linkage check it fails."""
    inputs = {
        "num_readings": (readings, F.isnotnull("contaminant")),
        "num_zip_rows": (service_zips, F.isnotnull("zipcode")),
        "num_survey_rows": (answers, F.lit(True)),
        "num_registry_rows": (
            parse_registry_numbers(water_systems),
            F.col("has_weight"),
        ),
    }
    tagged_inputs = (
        df.select("pwsid", F.lit(name).alias("counts_as"), is_usable.alias("usable"))
        for name, (df, is_usable) in inputs.items()
    )

    def count_rows(name: str) -> Column:
        return F.count_if(F.col("counts_as") == name)

    def has_no_usable_rows(name: str) -> Column:
        return ~F.bool_or((F.col("counts_as") == name) & F.col("usable"))

    link_status = (
        F.when(has_no_usable_rows("num_readings"), "not_sampled")
        .when(has_no_usable_rows("num_zip_rows"), "no_area")
        .when(count_rows("num_registry_rows") == 0, "not_registered")
        .when(has_no_usable_rows("num_registry_rows"), "no_population")
        .otherwise("linked")
    )
    return (
        reduce(DataFrame.union, tagged_inputs)
        .dropna(subset="pwsid")
        .groupBy("pwsid")
        .agg(
            *(count_rows(name).alias(name) for name in inputs),
            link_status.alias("link_status"),
        )
    )


def find_registry_conflicts(
    water_systems: DataFrame, system_rows: DataFrame
) -> DataFrame:
    """List systems with duplicate registry rows, with their actual and expected population weight."""
    variants = (
        parse_registry_numbers(water_systems)
        .dropna(subset="pwsid")
        .groupBy("pwsid", POPULATION, "water_source_type", "service_connections")
        .count()
    )
    population = F.greatest(POPULATION, F.lit(0.0))
    systems = variants.groupBy("pwsid").agg(
        F.sum("count").alias("num_rows"),
        F.count("*").alias("num_variants"),
        F.sum(population * F.col("count")).alias("counted_population"),
        F.max(population).alias("largest_population"),
    )
    area_counts = system_rows.groupBy("pwsid").agg(
        F.count_distinct("zip3").alias("num_areas")
    )
    return (
        systems.filter("num_rows > 1")
        .join(area_counts, "pwsid", "left")
        .fillna({"num_areas": 0})
    )


def find_mixed_summaries(readings: DataFrame) -> DataFrame:
    """List the summaries whose readings differ in reporting limit, unit or state."""
    check_cols = ("mrl", "units", "state")
    value_counts = (
        readings.dropna(subset=SUMMARY_KEY)
        .groupingSets(
            [[*SUMMARY_KEY, name] for name in check_cols], *SUMMARY_KEY, *check_cols
        )
        .count()
    )
    summaries = value_counts.groupBy(*SUMMARY_KEY).agg(
        F.expr(f"sum(count) DIV {len(check_cols)}").alias("num_readings"),
        F.count("mrl").alias("num_limits"),
        F.count("units").alias("num_units"),
        F.count("state").alias("num_states"),
        F.min("mrl").alias("min_mrl"),
        F.max("mrl").alias("max_mrl"),
        F.sort_array(F.collect_list("units")).alias("unit_names"),
    )
    return summaries.filter(F.greatest("num_limits", "num_units", "num_states") > 1)


def audit_state_repair(summary: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Compare the assigned state with the majority state for each prefix with region codes."""
    candidate = F.when(~is_region_code(), F.col("state")).alias("candidate")
    system_states = summary.dropna(subset="state").select("pwsid", candidate).distinct()
    state_counts = (
        system_states.join(prefixes, "pwsid").groupBy("zip3", "candidate").count()
    )
    has_region_code = F.isnull("candidate")
    majority_sort_key = F.when(~has_region_code, F.struct(-F.col("count"), "candidate"))
    areas = state_counts.groupBy("zip3").agg(
        F.sum(F.when(has_region_code, F.col("count"))).alias("num_coded_systems"),
        F.count("candidate").alias("num_candidates"),
        F.min("candidate").alias("assigned_state"),
        F.min_by("candidate", majority_sort_key).alias("majority_state"),
    )
    verdict = (
        F.when(F.col("num_candidates") == 0, "unresolved")
        .when(F.col("assigned_state") == F.col("majority_state"), "agrees")
        .otherwise("differs")
    )
    return areas.filter("num_coded_systems > 0").withColumn("verdict", verdict)
