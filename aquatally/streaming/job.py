"""Shared streaming infrastructure: the base job class, checkpoints and exactly-once sinks."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from aquatally.session import ROCKSDB_STATE_STORE_SETTINGS
from aquatally.sources import folders
from aquatally.sources.origins import validate_input_identity
from aquatally.sources.versioned import VersionedTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_QUERY_ID_KEY = "sql.streaming.queryId"


class ForeachBatchSink(NamedTuple):
    """A sink whose ``apply`` callback commits each micro-batch to versioned tables by batch ID."""

    stream: DataFrame
    apply: Callable[[DataFrame, int], None]
    output_mode: str = "append"


class ParquetSink(NamedTuple):
    """A Parquet file sink. Spark's metadata log hides files from uncommitted batches."""

    stream: DataFrame
    path: str

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        spark = self.stream.sparkSession
        schema = self.stream.schema
        if not folders.exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path)


class StreamingJob(ABC):
    """Base class for jobs whose streaming queries maintain the tables in one folder.

    A job recreated with the same folder and inputs resumes from its checkpoints.
    Queries run in an isolated session and use the RocksDB state store, unless the caller's
    session configures a different one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def outputs(self) -> dict[str, ForeachBatchSink | ParquetSink]:
        """Return the job's sinks, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, max_state_partitions: int | None = None, **trigger
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger such as ``processingTime="1 minute"``.

        The first run permanently sets the number of state partitions to the session's shuffle
        partition count, capped at ``max_state_partitions``. Every partition is checkpointed in
        every batch, so small jobs run faster with fewer partitions.
        """
        session = _create_isolated_session(self.spark, max_state_partitions)
        sinks = self.outputs()
        for name in sinks:
            self._require_checkpoint(name, sinks[name])
        return [
            self._writer(session, name, sink)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.folder}/checkpoints/{name}")
            for name, sink in sinks.items()
        ]

    def catch_up(self, max_state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop the queries, and return the result."""
        await_queries(self.start(max_state_partitions, availableNow=True))
        return self.result()

    def table(
        self, name: str, schema: StructType, key: Sequence[str] = ()
    ) -> VersionedTable:
        """Return a table in the job's folder, versioned by batch ID."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def _require_checkpoint(
        self, name: str, sink: ForeachBatchSink | ParquetSink
    ) -> None:
        """Raise if a Parquet sink has committed batches but its checkpoint is missing.

        A new checkpoint restarts batch IDs at 0, so the sink would skip new batches as replays.
        """
        has_commits = isinstance(sink, ParquetSink) and folders.list_names(
            self.spark, f"{sink.path}/_spark_metadata"
        )
        if has_commits and not folders.exists(
            self.spark, f"{self.folder}/checkpoints/{name}"
        ):
            raise ValueError(f"{sink.path} has lost its checkpoint; use a new folder.")

    def _writer(
        self, session: SparkSession, name: str, sink: ForeachBatchSink | ParquetSink
    ) -> DataStreamWriter:
        writer = _transfer_to_session(session, sink.stream).writeStream
        if isinstance(sink, ParquetSink):
            return writer.format("parquet").option("path", sink.path)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = session.sparkContext.getLocalProperty(_QUERY_ID_KEY)
            validate_input_identity(
                session, self.folder, f"{name}-checkpoint", query_id
            )
            sink.apply(batch, batch_id)

        return writer.outputMode(sink.output_mode).foreachBatch(process_batch)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _create_isolated_session(
    spark: SparkSession, max_state_partitions: int | None
) -> SparkSession:
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    overrides = {
        _SHUFFLE_PARTITIONS_KEY: min(
            num_partitions, max_state_partitions or num_partitions
        )
    }
    session = spark.newSession()
    settings = ROCKSDB_STATE_STORE_SETTINGS | spark.conf.getAll | overrides
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _transfer_to_session(session: SparkSession, stream: DataFrame) -> DataFrame:
    """Rebind a stream to ``session`` via a global temp view, the only way to share its plan."""
    view_name = f"stream_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming deduplication shuffles all rows with the same key to one task. Deduplicating locally
    before the shuffle prevents a row with millions of duplicates from overloading that task.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
