"""Storage and caching of intermediate results, so that jobs tolerate executor loss."""

import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from aquatally.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCRATCH_NAME = f"aquatally-{uuid.uuid4().hex}"
_scratch_folders: set[str] = set()
_scratch_lock = threading.Lock()
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. In local mode it is optional, and the
    system temp folder is used as a fallback.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch folder, which is deleted when the run ends."""
    scratch_dir = f"{get_shared_folder(spark)}/{_SCRATCH_NAME}"
    with _scratch_lock:
        if scratch_dir not in _scratch_folders:
            folders.create_temp_folder(spark, scratch_dir)
            _scratch_folders.add(scratch_dir)
    return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return the subfolder ``name`` of ``output_dir`` if set, or else a new scratch path."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, truncating its lineage.

    The result survives executor loss. Unlike an RDD checkpoint, Parquet allows column pruning, and
    joins are planned from its actual size rather than an estimate that grows with each iteration.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path, compression=compression)
    materialized = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that will not be read again.

    Other DataFrames are ignored, so a loop can safely release its initial input.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            folders.remove_temp_subfolder(df.sparkSession, path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits, leaving no files behind. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that none waits on another's straggler tasks."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect all rows of ``df``, or return None if it has more than ``max_rows``."""
    rows = df.limit(max_rows + 1).toArrow()
    return rows if len(rows) <= max_rows else None
