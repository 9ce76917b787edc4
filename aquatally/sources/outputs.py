"""Overwrite result tables idempotently without deleting unrelated files."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, DataFrameWriter

from aquatally.session import overridden
from aquatally.sources import folders

# Name prefixes of the entries Spark creates in a table folder, including those from failed writes.
_TABLE_FILE_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging-",
)

# By default, each task of a partitioned write first sorts its rows by the partition columns. With
# this setting, it keeps one writer open per partition and sorts only after reaching the limit.
_MAX_FILE_WRITERS_SETTING = ("spark.sql.maxConcurrentOutputFileWriters", "4")


def get_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer in overwrite mode; fail if ``path`` contains anything but table files."""
    allowed_prefixes = _TABLE_FILE_PREFIXES + tuple(
        f"{column}=" for column in partition_by
    )
    for name in folders.list_names(df.sparkSession, path):
        if not name.startswith(allowed_prefixes):
            raise FileExistsError(
                f"Will not replace {path}: {name!r} is not part of a table."
            )
    return df.write.mode("overwrite").partitionBy(*partition_by)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    with (
        overridden(df.sparkSession, *_MAX_FILE_WRITERS_SETTING)
        if partition_by
        else nullcontext()
    ):
        get_overwrite_writer(df, path, partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
