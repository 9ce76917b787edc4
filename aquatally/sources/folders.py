"""Hadoop FileSystem helpers for file and folder operations that the DataFrame API lacks."""

from contextlib import closing

from pyspark.sql import SparkSession

_temp_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, unambiguous across machines and libraries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist.

    If ``path`` is a file, the list contains only that file's name.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` leading bytes of a file, decompressing by extension as Spark does."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(byte for _ in range(count) if (byte := stream.read()) >= 0)


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders; fail if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def create(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a temporary folder that is deleted on application exit; fail if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temp_folders.add(hadoop_path.toString())


def remove_temp_subfolder(spark: SparkSession, path: str) -> None:
    """Delete a direct subfolder of a folder this run created with :func:`create_temp_folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if hadoop_path.getParent().toString() not in _temp_folders:
        raise PermissionError(f"{path} is not a scratch folder of this run.")
    fs.delete(hadoop_path, True)
