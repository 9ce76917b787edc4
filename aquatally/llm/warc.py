"""Write web pages to WARC archives and read them back, tolerating corrupt data.

Tasks open the archives through ``pyarrow.fs``, so they must be on a supported file system that
all executors can access, such as HDFS, S3, GCS or a shared mount.
"""

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aquatally.llm import salvage
from aquatally.operators.joins import join_lookup
from aquatally.sources import folders
from aquatally.workspace import materialize

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + salvage.BLANK_LINE
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_URI_CHARS = 1 << 16
_TASK_BYTES = 1 << 26
_BATCH_BYTES = 1 << 23
_BATCH_ROWS = 4096

# Maps output column names to WARC header fields.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "refers_to_record": "warc-refers-to",
    "page_id": "page-id",
}
_ROWS = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
    }
    | dict.fromkeys(_FIELD_COLUMNS, pa.string())
    | {"payload": pa.binary()}
)


def sha1_base32(data: Column | str) -> Column:
    """Return the SHA-1 of binary data in upper-case Base32, the format of WARC digests."""
    hex_chunks = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    digits = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    alphabets = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(F.array_join(digits, ""), *alphabets)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row into a new or empty folder.

    The payload is the UTF-8 HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the largest id (nulls sort first) become
    responses, and the rest become revisits of one of them. A URL that is null or over 65,536
    characters is written as ``about:blank``; line breaks in a URL are percent-encoded.

    Each task writes one temporary file with a gzip member per record and renames it on completion,
    so retries neither lose nor duplicate records. Returns ``(path, records)`` per file.
    """
    spark = pages.sparkSession
    if folders.list_names(spark, folder):
        raise FileExistsError(
            f"Will not write archives into {folder}: it is not empty."
        )
    folders.create(spark, folder)
    records = _with_original_record_ids(pages, min_revisit_bytes).select(
        _serialize_record(captured_at or datetime.now(UTC)).alias("record")
    )
    write = partial(_write_partition, folder=folders.get_qualified_uri(spark, folder))
    return materialize(records.mapInArrow(write, "path string, records long"))


def read_archives(
    spark: SparkSession,
    path: str,
    max_unit_bytes: int = 1 << 28,
    split_bytes: int = 1 << 31,
) -> DataFrame:
    """Read the WARC files at ``path``, compressed or not, into one row per record or gap.

    Every row has the ``path``, ``offset`` and ``length`` of its byte range. A record has its type,
    ids, ``date``, ``url`` and ``payload``. A gap is a quarantined byte range and has only the
    ``problem`` found at its start. Memory is bounded by ``max_unit_bytes``: larger records are
    reported as gaps. A gzip member may be any size. If it contains an oversized record, the gap
    covers the member's byte range, and its other records are still read.

    Files are divided into splits of ``split_bytes``. Every split except a file's first also reads
    the preceding ``max_unit_bytes``, so splits should be several times that size. If any file has
    multiple splits, an initial scan of all splits finds long members that cross split boundaries.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.select(
        "_metadata.file_path", "length", F.explode(starts).alias("start")
    )
    splits = splits.withColumn("stop", F.least(F.col("start") + split_bytes, "length"))
    agg_exprs = F.count("*"), F.sum(F.col("stop") - F.col("start")), F.max("start") > 0
    num_splits, total_bytes, has_split_files = splits.agg(*agg_exprs).first()
    num_tasks = max(
        (total_bytes or 0) // _TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    partition_args = min(num_tasks, num_splits or 1), "file_path", "start"
    partitioned = splits.withColumn("resume", F.lit(0).cast("long")).repartitionByRange(
        *partition_args
    )
    if has_split_files:
        find_offsets = partial(_find_resume_offsets, max_unit_bytes=max_unit_bytes)
        with_offsets = materialize(
            partitioned.mapInArrow(find_offsets, partitioned.schema)
        )
        file_window = Window.partitionBy("file_path").orderBy("start")
        resume_offset = F.max("resume").over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        partitioned = with_offsets.withColumn(
            "resume", F.zeroifnull(resume_offset)
        ).repartitionByRange(*partition_args)
    read = partial(_read_splits, max_unit_bytes=max_unit_bytes)
    rows = partitioned.mapInArrow(read, from_arrow_schema(_ROWS))
    return rows.withColumn("page_id", F.col("page_id").try_cast("long"))


def quarantined_gaps(rows: DataFrame) -> DataFrame:
    """Return the byte ranges where :func:`read_archives` failed to read a valid record."""
    return rows.where("problem IS NOT NULL").select(
        "path", "offset", "length", "problem"
    )


def resolve_revisits(rows: DataFrame, **payload_exprs: Column) -> DataFrame:
    """Return the responses and revisits from :func:`read_archives` with payload-derived columns.

    Each keyword names an expression over ``payload``. A revisit inherits its response's values,
    plus that page's id as ``refers_to``; all are null if the response is missing.
    """
    payload_info = F.struct(
        *(expr.alias(name) for name, expr in payload_exprs.items()), "page_id"
    )
    captures = rows.where("record_type IN ('response', 'revisit')").withColumn(
        "facts", payload_info
    )
    captures = materialize(captures.drop("payload", "problem"))
    is_response = F.col("record_type") == "response"
    originals = (
        captures.where(is_response)
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.first("facts").alias("facts"))
    )
    revisits = join_lookup(
        captures.where(~is_response).drop("facts"),
        originals,
        ["refers_to_record"],
        "left",
    )
    resolved = captures.where(is_response).unionByName(revisits)
    columns = {name: F.col("facts")[name] for name in payload_exprs}
    columns["refers_to"] = F.when(~is_response, F.col("facts.page_id"))
    return resolved.withColumns(columns).drop("facts")


def _with_original_record_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add a ``record_id`` to each page and, for revisits, the id of the ``original`` record."""
    url = F.when(F.length("url") <= _MAX_URI_CHARS, F.col("url")).otherwise(
        "about:blank"
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    captures = captures.withColumn("record_id", record_id)
    latest = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("latest"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    original_id = F.expr("if(page_id <=> latest.page_id, NULL, latest.record_id)")
    return join_lookup(captures, latest, ["content"], "left").withColumn(
        "original", original_id
    )


def _serialize_record(captured_at: datetime) -> Column:
    is_revisit = F.col("original").isNotNull()
    block = F.concat(
        F.lit(_HTTP_HEAD), F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_base32("payload")),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), sha1_base32(block)),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(header, F.lit(salvage.BLANK_LINE), block, F.lit(salvage.BLANK_LINE))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI, mapping Hadoop's ``s3a`` and ``s3n`` schemes to ``s3`` as Arrow requires."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_system, location = _resolve_filesystem(folder)
    name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = f"{location}/.{name}.{uuid.uuid4().hex}"
    final_path = f"{location}/{name}"
    num_records = 0
    with file_system.open_output_stream(temp_path, None, _BATCH_BYTES) as archive:
        for batch in chain([first_batch], batches):
            for record in batch["record"]:
                archive.write(zlib.compress(record.as_buffer(), wbits=31))
            num_records += len(batch)
    if file_system.get_file_info(final_path).type == FileType.NotFound:
        file_system.move(temp_path, final_path)
    else:
        file_system.delete_file(temp_path)
    yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [num_records]})


def _find_resume_offsets(
    batches: Iterable[pa.RecordBatch], max_unit_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each split with the ``resume`` offset for subsequent splits of the same file."""
    for batch in batches:
        for split in batch.to_pylist():
            file_system, location = _resolve_filesystem(split["file_path"])
            with file_system.open_input_file(location) as file:
                end = salvage.find_long_member_end(
                    file, max_unit_bytes, split["start"], split["stop"]
                )
            yield pa.RecordBatch.from_pylist([split | {"resume": end}], batch.schema)


def _read_splits(
    batches: Iterable[pa.RecordBatch], max_unit_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in _read_split_rows(split, max_unit_bytes):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, _ROWS)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ROWS)


def _read_split_rows(split: dict, max_unit_bytes: int) -> Iterator[dict]:
    path, start, stop, resume_offset = map(
        split.get, ("file_path", "start", "stop", "resume")
    )
    file_system, location = _resolve_filesystem(path)
    with file_system.open_input_file(location) as file:
        for span in salvage.scan(file, max_unit_bytes, start, stop, resume_offset):
            byte_range = {"path": path, "offset": span.offset, "length": span.length}
            if span.problem:
                yield byte_range | {"problem": span.problem}
            for record in span.records:
                fields = dict(
                    zip(_FIELD_COLUMNS, map(record.fields.get, _FIELD_COLUMNS.values()))
                )
                yield byte_range | fields | {"payload": record.payload}
