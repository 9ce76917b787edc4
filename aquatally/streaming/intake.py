"""Streaming ingestion and deduplication of lab readings and files.

Duplicates can arrive at any time, so deduplication state never expires. It holds one digest per
reading or file and is stored on the executors' disks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquatally.functions.readings import concentration, is_detection
from aquatally.operators.lab_files import (
    get_accepted_records,
    content_hash,
    get_quarantined_records,
    classify_records,
)
from aquatally.sources.schemas import RESULT_COLUMNS, SUMMARY_KEY
from aquatally.streaming.job import (
    ParquetSink,
    ForeachBatchSink,
    StreamingJob,
    deduplicate_stream,
)


class DistinctReadingsJob(StreamingJob):
    """Appends deduplicated lab results to a table. A new value for a sample is not a duplicate."""

    def __init__(self, readings: DataFrame, folder: str):
        super().__init__(readings.sparkSession, folder)
        # Add zero to normalize -0.0 to 0.0, since the two would produce different digests.
        normalized_values = {
            name: F.col(name) + 0.0 for name in ("mrl", "analytical_result_value")
        }
        results = readings.select(*RESULT_COLUMNS).withColumns(normalized_values)
        digest = F.unhex(F.sha2(F.to_json(F.struct(*RESULT_COLUMNS)), 256))
        deduped = deduplicate_stream(
            results.withColumn("digest", digest), ["digest"]
        ).drop("digest")
        self.distinct = ParquetSink(deduped, f"{folder}/readings")

    def outputs(self) -> dict[str, ForeachBatchSink | ParquetSink]:
        return {"readings": self.distinct}

    def result(self) -> DataFrame:
        return self.distinct.read()


class LabFileIntakeJob(StreamingJob):
    """Ingests lab files, deduplicated by content hash, and maintains running totals."""

    def __init__(self, files: DataFrame, folder: str):
        super().__init__(files.sparkSession, folder)
        new_files = deduplicate_stream(
            files.withColumn("digest", content_hash()), ["digest"]
        )
        self._outcomes = classify_records(new_files)
        self.records = self.table("records", self._outcomes.schema)
        self.totals = self.table(
            "totals", _aggregate_file_totals(self.accepted()).schema, SUMMARY_KEY
        )

    def outputs(self) -> dict[str, ForeachBatchSink | ParquetSink]:
        return {"records": ForeachBatchSink(self._outcomes, self._apply)}

    def result(self) -> DataFrame:
        return self.totals.read()

    def accepted(self) -> DataFrame:
        """Return the typed readings ingested so far."""
        return get_accepted_records(self.records.read())

    def quarantined(self) -> DataFrame:
        """Return the quarantined files and records with their rejection reasons."""
        return get_quarantined_records(self.records.read())

    def _apply(self, classified_records: DataFrame, batch_id: int) -> None:
        self.records.commit(classified_records, batch_id)
        deltas = _aggregate_file_totals(
            get_accepted_records(self.records.changes_from(batch_id))
        )
        existing = self.totals.read().join(deltas, list(SUMMARY_KEY), "left_semi")
        totals = (
            existing.unionByName(deltas)
            .groupBy(*SUMMARY_KEY)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("num_files", "num_samples", "num_detections")
                ),
                F.max("max_concentration").alias("max_concentration"),
            )
        )
        self.totals.commit(totals, batch_id)


def _aggregate_file_totals(records: DataFrame) -> DataFrame:
    return (
        records.dropna(subset=SUMMARY_KEY)
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.count_distinct("file_name").alias("num_files"),
            F.count("*").alias("num_samples"),
            F.count_if(is_detection()).alias("num_detections"),
            F.max(concentration()).alias("max_concentration"),
        )
    )
