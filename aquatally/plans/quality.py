"""Lab file ingestion and data quality checks for input errors that aggregation would mask."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquatally.jobs.publish import INPUT_FILES
from aquatally.operators import (
    answers,
    audits,
    lab_files,
    mixtures,
    profiling,
    validation,
)
from aquatally.operators.identifiers import (
    recover_identifiers,
    apply_recovered_identifiers,
)
from aquatally.plans.inputs import Inputs
from aquatally.sources.outputs import write_table
from aquatally.sources.tables import read_raw_table
from aquatally.workspace import materialize, resolve_output_folder


def load_lab_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse lab files into typed readings and quarantine invalid records."""
    classified = lab_files.classify_records(Inputs(spark, data_dir).table("lab_files"))
    path = resolve_output_folder(spark, output, "lab_records")
    return lab_files.get_accepted_records(
        write_table(classified, path, partition_by=["outcome"])
    )


def lab_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts for every lab file and flag duplicate files."""
    return lab_files.audit_files(Inputs(spark, data_dir).table("lab_files"))


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the cleaning job's four raw input tables."""
    tables = {name: read_raw_table(spark, data_dir, name) for name in INPUT_FILES}
    return profiling.profile_raw_tables(tables)


def validate_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store passed and quarantined readings in one partitioned write and return rule violations."""
    inputs = Inputs(spark, data_dir)
    path = resolve_output_folder(spark, output, "checked_readings")
    validated = validation.apply_validation_rules(inputs.readings, inputs.contaminants)
    failed = write_table(validated, path, partition_by=["outcome"]).filter(
        "outcome = 'quarantined'"
    )
    rule_name = F.explode("broken_rules").alias("rule_name")
    return failed.select("seq", rule_name, "pwsid", "contaminant")


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resubmitted readings, keeping the latest per sample and contaminant."""
    return validation.get_latest_results(Inputs(spark, data_dir).readings)


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier detections per system and contaminant, such as those caused by unit errors."""
    return validation.find_outliers(Inputs(spark, data_dir).detections)


def system_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit join key coverage per input to find systems with no area or population weight."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_system_keys(
        inputs.readings, inputs.service_zips, inputs.answers, inputs.water_systems
    )


def recover_system_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair missing or malformed system IDs, write the readings and return the repair attempts."""
    inputs = Inputs(spark, data_dir)
    attempts = materialize(recover_identifiers(inputs.readings, inputs.water_systems))
    path = resolve_output_folder(spark, output, "repaired_readings")
    write_table(apply_recovered_identifiers(inputs.readings, attempts), path)
    return attempts


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate registry entries inflate the area table's weights."""
    inputs = Inputs(spark, data_dir)
    return audits.find_registry_conflicts(inputs.water_systems, inputs.system_rows)


def mixed_limits_and_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find summary rows whose readings have inconsistent reporting limits, units or states."""
    return audits.find_mixed_summaries(Inputs(spark, data_dir).readings)


def state_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ZIP prefix's replacement state with the state most of its systems report."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_state_repair(inputs.summary, inputs.prefixes)


def survey_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List systems with conflicting or unrecognized survey answers."""
    return answers.find_contradictions(Inputs(spark, data_dir).answers)


def sample_panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing results per sample and lab method."""
    inputs = Inputs(spark, data_dir)
    return mixtures.find_panel_gaps(inputs.readings, inputs.contaminants)
