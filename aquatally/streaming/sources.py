"""Streaming sources that read new files from a landing folder or replay a stored table."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from aquatally.functions.aggregates import sum_or_zero
from aquatally.sources import folders
from aquatally.sources.origins import validate_input_identity
from aquatally.sources.outputs import get_overwrite_writer
from aquatally.sources.schemas import LAB_FILES, TABLE_SCHEMAS
from aquatally.sources.tables import (
    normalize_missing_values,
    read_raw_table,
    table_path,
)

# Minimum row count that justifies the overhead of a separate file or state partition.
_MIN_ROWS_PER_TASK = 25_000

# Micro-batch size limit per core. A batch always includes at least one file.
_BATCH_BYTES_PER_CORE = 128 * 2**20


def read_stream(
    spark: SparkSession, landing_dir: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the schema of the input table ``name``."""
    df = (
        _build_stream_reader(spark, bytes_per_batch)
        .schema(TABLE_SCHEMAS[name])
        .parquet(landing_dir)
    )
    return normalize_missing_values(df, TABLE_SCHEMAS[name])


def read_lab_csv_stream(
    spark: SparkSession, landing_dir: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream lab CSV files from ``landing_dir`` as one (``file_name``, ``body``) row per file."""
    files = _build_stream_reader(spark, bytes_per_batch).text(
        landing_dir, wholetext=True
    )
    return normalize_missing_values(
        files.selectExpr("_metadata.file_name", "value AS body"), LAB_FILES
    )


def _build_stream_reader(
    spark: SparkSession, bytes_per_batch: int | None
) -> DataStreamReader:
    max_bytes = bytes_per_batch or _get_default_batch_bytes(spark)
    # By default, Spark ignores files with a timestamp more than a week older than the newest file.
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=max_bytes)


def _get_default_batch_bytes(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at ``path`` and their total size in bytes."""
    files = spark.read.format("binaryFile").load(path)
    return files.agg(F.count("*"), sum_or_zero("length")).first()


@dataclass(frozen=True)
class Replay:
    """A stored table exposed as a landing folder for backfilling a streaming job."""

    spark: SparkSession
    landing_dir: str
    name: str
    bytes_per_batch: int
    useful_partitions: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        name: str,
        folder: str,
        min_batches: int = 3,
    ) -> "Replay":
        """Replay the table in place if it has enough files, or else split a copy into ``folder``.

        The copy is written only once, because a resumed job tracks processed files by name.
        A table whose size has changed since it was copied is therefore rejected.
        """
        df = read_raw_table(spark, data_dir, name)
        landing_dir = table_path(data_dir, name)
        num_rows = df.count()
        num_cores = spark.sparkContext.defaultParallelism
        num_files, num_bytes = _get_file_count_and_size(spark, landing_dir)
        if num_files < max(min_batches, 2):
            rows_per_batch = ceil(num_rows / min_batches)
            files_per_batch = max(
                min(rows_per_batch // _MIN_ROWS_PER_TASK, num_cores), 1
            )
            landing_dir = f"{folder}/landing/{name}"
            validate_input_identity(spark, folder, name, f"copy-{num_rows}-{num_bytes}")
            _copy_if_absent(
                df, landing_dir, rows_per_file=ceil(rows_per_batch / files_per_batch)
            )
            num_files, num_bytes = _get_file_count_and_size(spark, landing_dir)
        else:
            validate_input_identity(spark, folder, name, "in-place")
        # Add half the average file size so uneven file sizes do not produce a tiny extra batch.
        target_batch_bytes = ceil(
            num_bytes / min_batches + num_bytes / max(num_files, 1) / 2
        )
        return cls(
            spark,
            landing_dir,
            name,
            bytes_per_batch=min(target_batch_bytes, _get_default_batch_bytes(spark)),
            useful_partitions=max(num_rows // _MIN_ROWS_PER_TASK, num_cores),
        )

    def stream(self) -> DataFrame:
        """Return the table as a stream of size-limited micro-batches."""
        return read_stream(
            self.spark, self.landing_dir, self.name, self.bytes_per_batch
        )


def _copy_if_absent(df: DataFrame, path: str, rows_per_file: int) -> None:
    marker_path = f"{path}/_complete"
    if not folders.exists(df.sparkSession, marker_path):
        get_overwrite_writer(df, path).option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(path)
        folders.create_empty_file(df.sparkSession, marker_path)
