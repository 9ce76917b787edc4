"""Intermediate results of the cleaning job, for tracing the lineage of published values.

Steps are listed in pipeline order. Those that select a few columns from a later stage compute only
those columns, since Spark prunes the rest from the plan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquatally.functions.aggregates import POPULATION
from aquatally.functions.answers import answer_rank, is_question, reports_treatment
from aquatally.functions.places import is_region_code, zip3
from aquatally.functions.readings import substitute_value
from aquatally.functions.values import parse_number
from aquatally.jobs.publish import (
    INPUT_FILES,
    MAIN_AREA_COLUMNS,
    export_inputs,
    read_input,
)
from aquatally.operators import answers, exclusions, geography, registry, summaries
from aquatally.operators.ordering import with_row_positions
from aquatally.plans import cleaning
from aquatally.plans.inputs import Inputs
from aquatally.sources.schemas import AREA_KEY, SUMMARY_KEY, SYSTEM_KEY
from aquatally.vocabulary import (
    ANSWER_PRECEDENCE,
    RARE_CONTAMINANTS,
    SOURCE_COLUMNS,
    SOURCE_DETAIL_QUESTION,
    TERRITORIES,
    TREATMENT_QUESTION,
)
from aquatally.workspace import new_scratch_path


def _read_delimited_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    input_dir = new_scratch_path(spark, "delimited")
    export_inputs(spark, data_dir, input_dir, [name])
    return read_input(spark, input_dir, name).select(*INPUT_FILES[name].columns)


def _select_summary_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return Inputs(spark, data_dir).summary.select(*SUMMARY_KEY, *columns)


def _select_area_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return Inputs(spark, data_dir).area_table.select(*AREA_KEY, *columns)


def readings_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings from CSV with the job's schema: string identifiers and numeric measures."""
    return _read_delimited_input(spark, data_dir, "readings")


def answers_from_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load survey answers from TSV with the job's schema."""
    return _read_delimited_input(spark, data_dir, "survey_answers")


def registry_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four columns the job uses from the wide registry CSV."""
    return _read_delimited_input(spark, data_dir, "water_systems")


def used_reading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the reading columns used by the published tables, plus the collection date."""
    columns = INPUT_FILES["readings"].columns
    return Inputs(spark, data_dir).readings.select(*columns, "collection_date")


def substitute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per contaminant and reporting limit, and add the non-detect substitute."""
    limits = Inputs(spark, data_dir).readings.groupBy("contaminant", "mrl").count()
    return limits.withColumn("substitute", substitute_value())


def imputed_concentrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's concentration after imputation."""
    return summaries.impute_readings(Inputs(spark, data_dir).readings).select(
        "seq", "concentration"
    )


def detection_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection flag for each reading."""
    return summaries.impute_readings(Inputs(spark, data_dir).readings).select(
        "seq", "detected"
    )


def system_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean concentration per system and contaminant, including imputed values."""
    return _select_summary_columns(spark, data_dir, "mean_concentration")


def system_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum concentration per system and contaminant, which may be imputed."""
    return _select_summary_columns(spark, data_dir, "max_concentration")


def system_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first reporting limit, unit and state per system and contaminant."""
    return _select_summary_columns(spark, data_dir, "mrl", "units", "state")


def system_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection rate per system and contaminant."""
    return _select_summary_columns(spark, data_dir, "detection_rate")


def system_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per system and contaminant, including those with null values."""
    return _select_summary_columns(spark, data_dir, "num_samples")


def system_detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per system and contaminant."""
    return _select_summary_columns(spark, data_dir, "num_detections")


def zip_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the three-digit prefix of each service ZIP code."""
    return Inputs(spark, data_dir).service_zips.withColumn("zip3", zip3())


def system_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ZIP prefixes served by each system."""
    return Inputs(spark, data_dir).prefixes


def fanned_out_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join summary rows to each system's listed ZIP prefixes, before state repair."""
    inputs = Inputs(spark, data_dir)
    prefixes = geography.get_listed_prefixes(inputs.service_zips)
    return geography.fan_out_to_prefixes(inputs.summary, prefixes, keep_unplaced=True)


def placed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fanned-out summary rows with a non-null ZIP prefix."""
    return Inputs(spark, data_dir).placed


def region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag summary rows that have a numeric region code instead of a state."""
    return _select_summary_columns(spark, data_dir, "state").withColumn(
        "is_region_code", is_region_code()
    )


def candidate_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct state repair candidates per ZIP prefix, excluding region codes."""
    summary_with_prefixes = placed_summary(spark, data_dir)
    return (
        summary_with_prefixes.filter(~is_region_code())
        .select("zip3", "state")
        .distinct()
    )


def chosen_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state that replaces region codes in each ZIP prefix."""
    inputs = Inputs(spark, data_dir)
    return geography.resolve_prefix_states(inputs.summary, inputs.prefixes)


def detection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per contaminant across all summary rows with a ZIP prefix."""
    return exclusions.count_detections_by_contaminant(Inputs(spark, data_dir).placed)


def without_rare_contaminants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter rare contaminants out of the located summary."""
    return exclusions.exclude_values(
        Inputs(spark, data_dir).located, "contaminant", RARE_CONTAMINANTS
    )


def without_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter territories out of the located summary, keeping rows with an unknown state."""
    return exclusions.exclude_values(
        Inputs(spark, data_dir).located, "state", TERRITORIES
    )


def answer_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's priority: Yes = 2, DK = 1, No = 0, otherwise -1."""
    priority = (len(ANSWER_PRECEDENCE) - 1 - answer_rank()).cast("long")
    return Inputs(spark, data_dir).answers.select(
        "seq", "response", priority.alias("priority")
    )


def best_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each system's highest-priority answers on prior PFAS detections and nearby sources."""
    features = answers.build_answer_features(Inputs(spark, data_dir).answers)
    return features.select("pwsid", "prior_pfas", "known_pfas_sources")


def source_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survey answers that report nearby source types."""
    source_details = Inputs(spark, data_dir).answers.filter(
        is_question(SOURCE_DETAIL_QUESTION)
    )
    return source_details.select("seq", "pwsid", "response")


def source_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct source codes reported by each system, including unknown codes."""
    by_system = source_answers(spark, data_dir).dropna(subset="pwsid").groupBy("pwsid")
    return by_system.agg(F.sort_array(F.collect_set("response")).alias("codes"))


def source_flag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each responding system's known source codes as 24 indicator columns."""
    return answers.build_answer_features(Inputs(spark, data_dir).answers).select(
        "pwsid", *SOURCE_COLUMNS
    )


def treatment_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each treatment answer with a flag set to 1 if it indicates treatment."""
    responses = Inputs(spark, data_dir).answers.filter(is_question(TREATMENT_QUESTION))
    return responses.select(
        "seq", "response", reports_treatment().cast("long").alias("treats")
    )


def system_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag systems with at least one answer that indicates treatment."""
    features = answers.build_answer_features(Inputs(spark, data_dir).answers)
    return features.select("pwsid", "has_pfas_treatment")


def system_rows_with_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the system table without writing it."""
    return Inputs(spark, data_dir).system_table


def system_rows_without_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the system table without its 24 source columns, for readability."""
    return Inputs(spark, data_dir).system_table.drop(*SOURCE_COLUMNS)


def system_row_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each system row's source and treatment flags, which are 0 for non-respondents."""
    system_table = Inputs(spark, data_dir).system_table
    return system_table.select(*SYSTEM_KEY, *SOURCE_COLUMNS, "has_pfas_treatment")


def parsed_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed population for each registry row."""
    raw_column = "population_served_count"
    water_systems = Inputs(spark, data_dir).water_systems
    return water_systems.select(
        "pwsid", raw_column, parse_number(raw_column).alias(POPULATION)
    )


def registry_under_published_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed registry with columns renamed to match the area table."""
    return registry.parse_registry_numbers(Inputs(spark, data_dir).water_systems).drop(
        "has_weight"
    )


def system_rows_with_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the system table to the registry; duplicate registry entries fan out the rows."""
    return Inputs(spark, data_dir).analysis_table


def weighted_system_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined system and registry rows with a positive population."""
    return system_rows_with_registry(spark, data_dir).filter(F.col(POPULATION) > 0)


def area_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area table without writing it."""
    return Inputs(spark, data_dir).area_table


def area_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's population-weighted concentrations and detection rate."""
    return _select_area_columns(
        spark, data_dir, "mean_concentration", "max_concentration", "detection_rate"
    )


def area_source_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each area's population served by systems reporting each source type."""
    return _select_area_columns(spark, data_dir, *SOURCE_COLUMNS)


def area_limits_and_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting limit and unit of each area's first system, even if null."""
    return _select_area_columns(spark, data_dir, "mrl", "units")


def area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's total samples, detections, population and service connections."""
    columns = ("num_samples", "num_detections", POPULATION, "service_connections")
    return _select_area_columns(spark, data_dir, *columns)


def area_system_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct systems per area and contaminant."""
    return _select_area_columns(spark, data_dir, "num_systems")


def area_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's most frequent state."""
    return _select_area_columns(spark, data_dir, "state")


def area_water_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's most frequent water source type."""
    return _select_area_columns(spark, data_dir, "water_source_type")


def area_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's aggregated answers on prior PFAS detections and nearby sources."""
    return _select_area_columns(spark, data_dir, "prior_pfas", "known_pfas_sources")


def area_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag areas where at least one system has PFAS treatment."""
    return _select_area_columns(spark, data_dir, "has_pfas_treatment")


def area_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area table's main columns with row numbers in the published sort order."""
    areas = Inputs(spark, data_dir).area_table.select(*MAIN_AREA_COLUMNS)
    return with_row_positions(areas, AREA_KEY).orderBy("row_position")


def area_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area table's row and column counts."""
    return (
        cleaning.area_table_profile(spark, data_dir)
        .select("num_rows", "num_columns")
        .distinct()
    )


def area_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and missing value count of each area table column."""
    profile = cleaning.area_table_profile(spark, data_dir)
    return profile.select("column_name", "data_type", "num_missing")


def area_table_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the area table columns with at least one missing value."""
    return (
        area_table_columns(spark, data_dir).filter("num_missing > 0").drop("data_type")
    )


def area_table_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct ZIP prefixes and contaminants in the area table."""
    profile = cleaning.area_table_profile(spark, data_dir)
    return profile.select("column_name", "num_distinct").dropna()
