"""Backfills that replay a full stored table through each streaming job in micro-batches.

Rerun an interrupted backfill with the same ``output`` folder to resume it. To ingest from a landing
folder instead, pass the jobs a stream from :mod:`aquatally.streaming.sources`.
"""

from pyspark.sql import DataFrame, SparkSession

from aquatally.plans.inputs import Inputs
from aquatally.streaming.alerts import DetectionsDespiteTreatmentJob, ExceedanceAlertJob
from aquatally.streaming.intake import DistinctReadingsJob, LabFileIntakeJob
from aquatally.streaming.sources import Replay
from aquatally.streaming.totals import (
    AreaExposureJob,
    MonthlyDetectionsJob,
    SampleSummaryJob,
)
from aquatally.workspace import resolve_output_folder, run_concurrently


def stream_lab_file_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and ingest incoming lab files, and compute ingestion totals per system."""
    folder = resolve_output_folder(spark, output, "lab_file_intake")
    files = Replay.of(spark, data_dir, "lab_files", folder)
    return LabFileIntakeJob(files.stream(), folder).catch_up(files.useful_partitions)


def stream_distinct_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the readings stream, dropping copies resubmitted by labs."""
    folder = resolve_output_folder(spark, output, "distinct_readings")
    readings = Replay.of(spark, data_dir, "readings", folder)
    return DistinctReadingsJob(readings.stream(), folder).catch_up(
        readings.useful_partitions
    )


def stream_sample_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the summary per system and contaminant as readings arrive."""
    folder = resolve_output_folder(spark, output, "sample_summary")
    readings = Replay.of(spark, data_dir, "readings", folder)
    return SampleSummaryJob(readings.stream(), folder).catch_up(
        readings.useful_partitions
    )


def stream_area_exposure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update population-weighted concentrations per ZIP prefix as readings arrive."""
    folder = resolve_output_folder(spark, output, "area_exposure")
    inputs = Inputs(spark, data_dir)
    readings = Replay.of(spark, data_dir, "readings", folder)
    job = AreaExposureJob(
        readings.stream(), inputs.prefixes, inputs.populations, folder
    )
    return job.catch_up(readings.useful_partitions)


def stream_monthly_detections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count detections per collection month, separating out late data for closed months."""
    folder = resolve_output_folder(spark, output, "monthly_detections")
    readings = Replay.of(spark, data_dir, "readings", folder)
    return MonthlyDetectionsJob(readings.stream(), folder).catch_up(
        readings.useful_partitions
    )


def stream_exceedance_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when a reading exceeds a screening level; a second sample confirms it."""
    folder = resolve_output_folder(spark, output, "exceedance_alerts")
    readings = Replay.of(spark, data_dir, "readings", folder)
    job = ExceedanceAlertJob(
        readings.stream(), Inputs(spark, data_dir).contaminants, folder
    )
    return job.catch_up(readings.useful_partitions)


def stream_detections_despite_treatment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the reading and survey streams to find detections in samples reported as treated."""
    folder = resolve_output_folder(spark, output, "detections_despite_treatment")
    readings, answers = run_concurrently(
        spark,
        lambda: Replay.of(spark, data_dir, "readings", folder),
        lambda: Replay.of(spark, data_dir, "survey_answers", folder),
    )
    job = DetectionsDespiteTreatmentJob(readings.stream(), answers.stream(), folder)
    return job.catch_up(readings.useful_partitions)
