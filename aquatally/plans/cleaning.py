"""Entry points for the cleaning job, its two output tables, optional filters and audit reports."""

from pyspark.sql import DataFrame, SparkSession

from aquatally.jobs.publish import OutputPublisher, export_inputs, publish
from aquatally.operators import (
    answers,
    audits,
    exclusions,
    profiling,
    registry,
    summaries,
)
from aquatally.operators.exclusions import STANDARD_RULES, STRICT_RULES, ExclusionRules
from aquatally.operators.geography import fan_out_to_prefixes
from aquatally.plans.inputs import Inputs
from aquatally.session import overridden
from aquatally.sources.outputs import write_table
from aquatally.sources.schemas import AREA_KEY, SYSTEM_KEY
from aquatally.workspace import materialize, new_scratch_path, resolve_output_folder


def clean_and_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the job end to end, from delimited files to CSV, and return totals for the outputs."""
    input_dir = new_scratch_path(spark, "delimited")
    export_inputs(spark, data_dir, input_dir, compression="gzip")
    publisher = OutputPublisher(spark, output or new_scratch_path(spark, "published"))
    # Spark sizes partitions by on-disk bytes, so each task would otherwise sort several gzip files.
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with overridden(spark, "spark.sql.files.openCostInBytes", max_partition_bytes):
        publish(input_dir, publisher)
    return publisher.totals()


def system_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: ExclusionRules = STANDARD_RULES,
) -> DataFrame:
    """Publish one row per system, contaminant and ZIP prefix, with the system's survey answers."""
    publisher = OutputPublisher(spark, output or new_scratch_path(spark, "published"))
    return publisher.write_system_table(Inputs(spark, data_dir, rules).system_table)


def system_analysis_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish system rows joined to each registry entry's population, source and connections."""
    publisher = OutputPublisher(spark, output or new_scratch_path(spark, "published"))
    return publisher.write_analysis_table(Inputs(spark, data_dir).analysis_table)


def area_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: ExclusionRules = STANDARD_RULES,
) -> DataFrame:
    """Publish population-weighted metrics and survey answers per ZIP prefix and contaminant."""
    publisher = OutputPublisher(spark, output or new_scratch_path(spark, "published"))
    return publisher.write_area_table(Inputs(spark, data_dir, rules).area_table)


def area_table_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the area table, excluding incompletely tested systems and unknown states."""
    return area_table(spark, data_dir, output, STRICT_RULES)


def published_area_preview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the area table and a report of its first five rows, then read back the first 50."""
    publisher = OutputPublisher(spark, output or new_scratch_path(spark, "published"))
    area_table(spark, data_dir, publisher.folder)
    publisher.write_report("first_areas", publisher.first_areas())
    return publisher.preview()


def imputed_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every reading with its imputed concentration and a detection flag."""
    path = resolve_output_folder(spark, output, "imputed_readings")
    return write_table(
        summaries.impute_readings(Inputs(spark, data_dir).readings), path
    )


def sample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by system and contaminant."""
    return Inputs(spark, data_dir).summary


def located_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each summary row to the ZIP prefixes its system serves and resolve numeric states."""
    return Inputs(spark, data_dir).located


def survey_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-system features: two top-ranked answers, 24 source flags and a treatment flag."""
    return answers.build_answer_features(Inputs(spark, data_dir).answers)


def registry_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract population, water source and connections from every registry row."""
    return registry.parse_registry_numbers(Inputs(spark, data_dir).water_systems)


def coverage_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each located row with the number of contaminants its system was tested for."""
    inputs = Inputs(spark, data_dir)
    coverage_df = fan_out_to_prefixes(
        exclusions.with_panel_size(materialize(inputs.summary)), inputs.prefixes
    )
    return coverage_df.select(*SYSTEM_KEY, "num_samples", "num_contaminants")


def filter_complete_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter located rows to systems tested for the full panel of exactly 29 contaminants."""
    return exclusions.filter_complete_panels(Inputs(spark, data_dir).located)


def filter_low_detection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag and write located rows for contaminants with 1,000+ detections; return all rows."""
    flagged_df = exclusions.flag_frequently_detected(Inputs(spark, data_dir).located)
    write_table(
        flagged_df.filter("kept"),
        resolve_output_folder(spark, output, "often_detected"),
    )
    return flagged_df


def drop_unresolved_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop located rows whose state is null after resolving numeric state codes."""
    return exclusions.filter_known_states(Inputs(spark, data_dir).located)


def detection_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all contaminants by detection count to show which are too rare to publish."""
    return exclusions.rank_by_detections(Inputs(spark, data_dir).placed)


def area_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the area table: shape, data types, null counts and distinct counts of key columns."""
    return profiling.profile_table(
        Inputs(spark, data_dir).area_table, count_distinct=AREA_KEY
    )


def area_population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the area table's ``population_served`` column."""
    stats_df = profiling.describe_column(
        Inputs(spark, data_dir).area_table, "population_served"
    )
    return stats_df.withColumnsRenamed(
        {stat: f"{stat}_population" for stat in ("mean", "std", "min", "max")}
    )


def row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each filter in the cleaning job."""
    inputs = Inputs(spark, data_dir)
    return audits.count_attrition(
        inputs.readings, inputs.service_zips, inputs.water_systems
    )
