"""Streaming jobs match the batch result regardless of arrival order, batching and restarts."""

import os
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from aquatally.plans import streams_sql
from aquatally.plans.inputs import Inputs
from aquatally.plans.streams import (
    stream_detections_despite_treatment,
    stream_sample_summary,
)
from aquatally.sources.tables import table_path
from aquatally.streaming import sources
from aquatally.streaming.alerts import DetectionsDespiteTreatmentJob, ExceedanceAlertJob
from aquatally.streaming.intake import DistinctReadingsJob, LabFileIntakeJob
from aquatally.streaming.sources import Replay, read_lab_csv_stream, read_stream
from aquatally.streaming.totals import (
    AreaExposureJob,
    MonthlyDetectionsJob,
    SampleSummaryJob,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.data import DEFAULT_RECEIVED_AT, answer, reading, write_rows
from tests.faults import stopping_before_commit


class LandingFolder:
    """A landing directory for one table's incoming files."""

    def __init__(self, spark, parent: Path, name: str):
        self.spark = spark
        self.name = name
        self.folder = parent / name
        self.folder.mkdir()

    def deliver(self, rows: list[dict]) -> None:
        write_rows(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet", self.name, rows
        )

    def stream(self) -> DataFrame:
        return read_stream(self.spark, str(self.folder), self.name, bytes_per_batch=1)


def read_rows_in_arrival_order(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).sort_by("received_at").to_pylist()


@pytest.mark.parametrize(
    ("job_class", "static_tables", "last_table", "sql"),
    [
        (SampleSummaryJob, (), "summaries", streams_sql.STREAM_SAMPLE_SUMMARY_SQL),
        (
            AreaExposureJob,
            ("prefixes", "populations"),
            "areas",
            streams_sql.STREAM_AREA_EXPOSURE_SQL,
        ),
        (MonthlyDetectionsJob, (), "months", streams_sql.STREAM_MONTHLY_DETECTIONS_SQL),
        (
            ExceedanceAlertJob,
            ("contaminants",),
            "alerts",
            streams_sql.STREAM_EXCEEDANCE_ALERTS_SQL,
        ),
    ],
    ids=["summary", "exposure", "monthly", "alerts"],
)
def test_handles_out_of_order_rows_and_mid_batch_crash(
    spark, odd_dir, tmp_path, job_class, static_tables, last_table, sql
):
    rows = read_rows_in_arrival_order(odd_dir, "readings")
    landing = LandingFolder(spark, tmp_path, "readings")
    static_dfs = [getattr(Inputs(spark, odd_dir), name) for name in static_tables]

    def run_job() -> DataFrame:
        return job_class(
            landing.stream(), *static_dfs, str(tmp_path / "job")
        ).catch_up()

    landing.deliver(rows[1_000:])
    run_job()
    landing.deliver(rows[:1_000])
    with stopping_before_commit(last_table), pytest.raises(StreamingQueryException):
        run_job()
    assert_matches_sql(run_job(), odd_dir, sql)


def test_replayed_batch_adds_no_duplicates(spark, odd_dir, tmp_path):
    rows = read_rows_in_arrival_order(odd_dir, "readings")
    landing = LandingFolder(spark, tmp_path, "readings")
    landing.deliver(rows[:1_000] + rows[:1] * 5_000)
    landing.deliver(rows[500:])
    DistinctReadingsJob(landing.stream(), str(tmp_path / "job")).catch_up()
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "job/checkpoints/readings/commits" / commit_file).unlink()
    landing.deliver(rows)
    result = DistinctReadingsJob(landing.stream(), str(tmp_path / "job")).catch_up()
    assert_matches_sql(result, odd_dir, streams_sql.STREAM_DISTINCT_READINGS_SQL)


def test_monthly_window_closes_exactly_90_days_after_month_end(spark, tmp_path):
    cutoff = datetime(2024, 5, 1)
    landing = LandingFolder(spark, tmp_path, "readings")
    landing.deliver([reading("future", "PFOS", collection_date="2099-01-01")])
    landing.deliver(
        [
            reading(
                "on time", "PFOA", 1.0, received_at=cutoff - timedelta(microseconds=1)
            ),
            reading("late", "PFOA", 9.0, received_at=cutoff),
            reading("undated", "PFOA", 9.0, collection_date="pending"),
        ]
    )
    job = MonthlyDetectionsJob(landing.stream(), str(tmp_path / "job"))
    monthly_df = job.catch_up().select(
        "contaminant", "num_samples", "max_detected", "num_late"
    )
    assert_same_rows(monthly_df, [("PFOS", 1, None, 0), ("PFOA", 1, 1.0, 1)])
    rejected_df = job.set_aside.read().select("pwsid", "reason")
    assert_same_rows(rejected_df, [("late", "late"), ("undated", "undated")])


def test_stream_join_tolerates_years_of_lag_and_evicts_old_state(spark, tmp_path):
    readings, answers = (
        LandingFolder(spark, tmp_path, name) for name in ("readings", "survey_answers")
    )
    event_times = {
        f"s{year}": DEFAULT_RECEIVED_AT + timedelta(days=365 * year)
        for year in range(3)
    }

    def make_job() -> DetectionsDespiteTreatmentJob:
        job_dir = str(tmp_path / "job")
        streams = readings.stream(), answers.stream()
        return DetectionsDespiteTreatmentJob(
            *streams, job_dir, max_disorder=timedelta(0)
        )

    readings.deliver(
        [
            reading("A", "PFOA", 1.0, sample_id=s, received_at=event_times[s])
            for s in event_times
        ]
    )
    assert make_job().catch_up().isEmpty()
    answers.deliver(
        [
            answer(
                "A",
                "PFASTreatment",
                "GAC",
                sample_id=sample_id,
                received_at=event_time + delay,
            )
            for sample_id, event_time in event_times.items()
            for delay in (timedelta(days=30), timedelta(days=-30, microseconds=-1))
        ]
    )
    # After a restart, the watermark advances only once both streams have received new data.
    readings.deliver([reading("A", "PFOA", 1.0, seq=3, received_at=event_times["s2"])])
    (query,) = make_job().start(availableNow=True)
    query.awaitTermination()
    assert_same_rows(
        make_job().result().select("reading_seq", "answer_seq"),
        [(0, 0), (1, 2), (2, 4)],
    )
    assert (
        sum(
            progress.stateOperators[0].numRowsRemoved
            for progress in query.recentProgress
        )
        > 0
    )

    readings.deliver(
        [
            reading(
                "A", "PFOA", 1.0, seq=4, sample_id="s0", received_at=event_times["s0"]
            )
        ]
    )
    make_job().catch_up()
    assert_same_rows(
        make_job().late_rows.read(), [("reading", 4, event_times["s0"], "A", "s0")]
    )


def test_resumed_backfill_joins_late_arriving_rows(spark, tmp_path):
    def write_events(day: int) -> None:
        event = {
            "seq": day,
            "sample_id": f"s{day}",
            "received_at": DEFAULT_RECEIVED_AT + timedelta(days=day),
        }
        rows = reading("A", "PFOA", 1.0, **event), answer(
            "A", "PFASTreatment", "GAC", **event
        )
        for name, row in zip(("readings", "survey_answers"), rows):
            table_dir = Path(table_path(str(tmp_path), name))
            table_dir.mkdir(exist_ok=True)
            write_rows(table_dir / f"{day}.parquet", name, [row])

    for days in ((0, 100, 200), (50,)):
        for day in days:
            write_events(day)
        matched_df = stream_detections_despite_treatment(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_same_rows(matched_df.select("answer_seq"), [(0,), (50,), (100,), (200,)])


@pytest.mark.parametrize("job_class", [SampleSummaryJob, DistinctReadingsJob])
def test_existing_tables_reject_new_checkpoint(spark, tmp_path, job_class):
    landing = LandingFolder(spark, tmp_path, "readings")
    landing.deliver([reading("A", "PFOA")])
    job_class(landing.stream(), str(tmp_path / "job")).catch_up()
    ignore_checkpoints = shutil.ignore_patterns("checkpoints")
    copy_dir = shutil.copytree(
        tmp_path / "job", tmp_path / "copy", ignore=ignore_checkpoints
    )
    landing.deliver([reading("B", "PFOA")])
    with pytest.raises(
        (ValueError, StreamingQueryException), match="checkpoint.*use a new folder"
    ):
        job_class(landing.stream(), str(copy_dir)).catch_up()


def test_lab_files_of_any_age_are_ingested_exactly_once_after_crash(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    header = "State,PWSID,CollectionDate,Contaminant,MRL,Units,AnalyticalResultsSign,"
    # The records are synthetic, and the last one is deliberately malformed.
    csv_text = (
        f"{header}AnalyticalResultValue\r\nNY,007,,PFOA,1,u,=,5\r\nNY,007,,PFOA,x\r\n"
    )

    def make_job() -> LabFileIntakeJob:
        return LabFileIntakeJob(
            read_lab_csv_stream(spark, str(landing_dir)), str(tmp_path / "job")
        )

    (landing_dir / "first.csv").write_text(csv_text, newline="")
    make_job().catch_up()
    (landing_dir / "again.csv").write_text(csv_text, newline="")
    (landing_dir / "second.csv").write_text(csv_text.replace(",5", ",7"), newline="")
    (landing_dir / "other.csv").write_text("some,other,header")
    os.utime(landing_dir / "second.csv", (1, 1))
    with stopping_before_commit("totals"), pytest.raises(StreamingQueryException):
        make_job().catch_up()

    assert_same_rows(make_job().catch_up(), [("007", "PFOA", 2, 2, 2, 7.0)])
    assert_same_rows(
        make_job().accepted().select("file_name"), [("first.csv",), ("second.csv",)]
    )
    assert_same_rows(
        make_job().quarantined().select("file_name", "reason"),
        [
            ("first.csv", "bad_number"),
            ("second.csv", "bad_number"),
            ("other.csv", "missing_column"),
        ],
    )


def test_replay_streams_all_rows_in_multiple_batches(spark, odd_dir, tmp_path):
    replay = Replay.of(spark, odd_dir, "readings", str(tmp_path))
    (query,) = SampleSummaryJob(replay.stream(), str(tmp_path)).start(availableNow=True)
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == len(
        read_rows_in_arrival_order(odd_dir, "readings")
    )


def test_backfill_resumes_and_preserves_session_config(
    spark, odd_dir, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    with stopping_before_commit("summaries"), pytest.raises(StreamingQueryException):
        stream_sample_summary(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        result = stream_sample_summary(spark, odd_dir, str(tmp_path))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert not list(tmp_path.glob("*/checkpoints/*/state/0/1999"))
    assert list(tmp_path.glob("*/checkpoints/*/state/0/0/*.changelog"))
    assert_matches_sql(result, odd_dir, streams_sql.STREAM_SAMPLE_SUMMARY_SQL)


def test_multi_file_table_is_replayed_in_place_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sources, "_BATCH_BYTES_PER_CORE", 1)
    table_dir = Path(table_path(str(tmp_path), "readings"))
    table_dir.mkdir()
    for file_index in range(6):
        write_rows(
            table_dir / f"{file_index}.parquet", "readings", [reading("A", "PFOA")]
        )
    replay = Replay.of(spark, str(tmp_path), "readings", str(tmp_path / "job"))
    assert replay.landing_dir == str(table_dir)
    writer = replay.stream().writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1] * 6


def test_replay_rejects_source_table_changed_since_staging(
    spark, odd_dir, sample_dir, tmp_path
):
    Replay.of(spark, odd_dir, "readings", str(tmp_path))
    with pytest.raises(ValueError, match="different readings"):
        Replay.of(spark, sample_dir, "readings", str(tmp_path))
