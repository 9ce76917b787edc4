"""Parse delimited files into records, in parallel across file splits.

A task that starts in the middle of a file cannot know whether it is inside a quoted field. Files
are therefore read as lines, and each line's ending quote state is computed for both possible
initial states. Composing these transitions, first within splits and then across them, gives the
actual quote state and each record's number. Only the lines of multiline records are shuffled.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from aquatally.functions.fields import ends_inside_quotes, split_fields
from aquatally.sources import folders
from aquatally.workspace import materialize

# These encodings use multiple bytes for an LF, and the byte order may differ between files.
_WIDE_ENCODINGS = ("UTF-16", "UTF-32")

_SPLIT_KEY = ["file", "split"]

# Maps each quote state column to whether it assumes that the split starts inside quotes.
_INITIAL_QUOTE_STATES = {"if_outside": False, "if_inside": True}
_QUOTE_STATE_SCHEMA = (
    StructType()
    .add("continues", "boolean")
    .add("inside", "boolean")
    .add("skipped", "long")
)


def read_records(
    spark: SparkSession,
    path: str,
    separator: str,
    encoding: str,
    numbered: bool = False,
) -> tuple[list[str], DataFrame]:
    """Return the header fields and a DataFrame of each ``record`` and its sort key, ``place``.

    All files must start with the same header line. Blank lines are skipped, as are repeated
    headers, which occur in concatenated files. ``place`` reflects input order; with ``numbered``,
    it is the 1-based record number.
    """
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"The input file {path} does not exist.")
    lines = _read_lines(spark, path, encoding).withColumns(
        {
            "opens": ends_inside_quotes(F.col("line"), separator, starts_inside=False),
            "stays_open": ends_inside_quotes(
                F.col("line"), separator, starts_inside=True
            ),
        }
    )
    text = F.expr(r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)")
    may_be_header = (F.col("split") == 0) & (F.trim(text) != "")
    header = (
        lines.filter(may_be_header)
        .select(text, split_fields(text, separator), "opens")
        .first()
    )
    if header is None:
        raise ValueError(f"The input file {path} is empty; it needs at least a header.")
    file_stats = lines.groupBy("file").agg(
        F.min_by(F.xxhash64(text), F.when(may_be_header, F.col("row"))).alias("header"),
        F.max("opens").alias("opens"),
    )
    headers_match, has_multiline = file_stats.agg(
        F.min("header") == F.max("header"), F.max("opens")
    ).first()
    if header.opens or not headers_match:
        raise ValueError(
            f"The input files {path} must all start with the same one-line header."
        )
    lines = lines.withColumn("has_data", (F.trim(text) != "") & (text != header[0]))
    records = (
        _merge_multiline_records(lines, path)
        if has_multiline or numbered
        else lines.filter("has_data")
    )
    sort_key = F.col("position") if numbered else F.struct(*_SPLIT_KEY, "row")
    return header[1], records.select(sort_key.alias("place"), text.alias("record"))


def _read_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read each ``line`` without its LF, along with its ``file``, ``split`` offset and ``row`` ID."""
    is_wide = encoding.upper().startswith(_WIDE_ENCODINGS)
    text_df = spark.read.text(path, lineSep="\n")
    if text_df.columns != ["value"]:
        raise ValueError(
            f"The input folder {path} must hold its files without subfolders."
        )
    text = F.col("value")
    if is_wide:
        filters = _build_byte_order_filters(text_df, encoding.upper()).items()
        text_df = reduce(
            lambda a, b: a.union(b),
            (_read_wide_encoded_lines(spark, path, *item) for item in filters),
        )
    elif encoding.upper() != "UTF-8":
        text = F.decode(text.cast("binary"), encoding)
    text = F.make_valid_utf8(text)
    text = F.when(text.startswith("\N{BOM}"), F.substr(text, F.lit(2))).otherwise(text)
    lines = text_df.select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        (F.explode(F.split(text, "\n")) if is_wide else text).alias("line"),
    )
    return lines.withColumn("row", F.monotonically_increasing_id())


def _build_byte_order_filters(text_df: DataFrame, encoding: str) -> dict[str, Column]:
    """Map each byte-order variant of ``encoding`` to a file filter. No BOM means big-endian."""
    if encoding not in _WIDE_ENCODINGS:
        return {encoding: F.lit(True)}
    bom = "\N{BOM}".encode(f"{encoding}LE")
    little_endian_files = [
        uri.rpartition("/")[2]
        for uri in text_df.inputFiles()
        if folders.read_first_bytes(text_df.sparkSession, unquote(uri), len(bom)) == bom
    ]
    is_little_endian = F.col("_metadata.file_name").isin(little_endian_files)
    return {f"{encoding}LE": is_little_endian, f"{encoding}BE": ~is_little_endian}


def _read_wide_encoded_lines(
    spark: SparkSession, path: str, encoding: str, file_filter: Column
) -> DataFrame:
    """Read the decoded ``value`` and ``_metadata`` of each line in files of one byte order.

    Rare character pairs, such as U+0A05 and U+0100, contain the bytes of an LF across their
    boundary. If a file's lines then contain partial characters or do not sum to the file size, the
    whole file is returned as a single value instead.
    """
    bom = "\N{BOM}".encode(encoding)
    file_name = F.col("_metadata.file_name")
    line_size = F.octet_length("value") + len(bom)
    lines = (
        spark.read.option("encoding", encoding)
        .text(path, lineSep="\n")
        .filter(file_filter)
    )
    size_diff = F.sum(line_size) - F.max("_metadata.file_size")
    sizes_match = (F.max(line_size % len(bom)) == 0) & size_diff.isin(0, len(bom))
    file_stats = lines.groupBy(file_name.alias("file")).agg(
        sizes_match.alias("adds_up")
    )
    is_misaligned = file_name.isin(
        [row.file for row in file_stats.filter("NOT adds_up").collect()]
    )
    whole_files = spark.read.text(path, wholetext=True).filter(is_misaligned)
    value = F.decode(F.concat(F.lit(bom), F.col("value").cast("binary")), encoding[:-2])
    columns = value.alias("value"), "_metadata"
    return (
        lines.filter(~is_misaligned)
        .select(*columns)
        .union(whole_files.select(*columns))
    )


def _merge_multiline_records(lines: DataFrame, path: str) -> DataFrame:
    """Return one row per record, with its first line's sort key and a 1-based ``position``."""
    # Materialize the lines, since another scan might use different split boundaries.
    line_states = materialize(_add_quote_states(lines), compression="zstd")
    splits = materialize(_resolve_split_states(line_states))
    file_states = splits.groupBy("file").agg(
        F.max_by("ends_inside", "split").alias("unclosed")
    )
    if malformed := file_states.filter("unclosed").first():
        raise ValueError(
            f"The input file {malformed.file} at {path} ends inside a quoted field."
        )

    def resolve_state(field: str) -> Column:
        return F.expr(f"IF(starts_inside, if_inside.{field}, if_outside.{field})")

    lines = (
        line_states.join(F.broadcast(splits), _SPLIT_KEY)
        .withColumn(
            "position", F.col("row") - resolve_state("skipped") + F.col("shift")
        )
        .withColumn("is_part", resolve_state("continues") | resolve_state("inside"))
    )
    parts = F.sort_array(F.collect_list(F.struct("split", "row", "line"))).alias(
        "parts"
    )
    first_line = F.col("parts")[0]
    text = F.array_join("parts.line", "\n")
    multiline_records = (
        lines.filter("is_part")
        .groupBy("file", "position")
        .agg(parts)
        .select("file", first_line["split"], first_line["row"], "position", text)
    )
    single_line_records = lines.filter("has_data AND NOT is_part")
    return single_line_records.select(*_SPLIT_KEY, "row", "position", "line").union(
        multiline_records
    )


def _add_quote_states(lines: DataFrame) -> DataFrame:
    """Add a quote state column for each possible initial state of a split.

    Each holds whether the line starts inside quotes (``continues``), whether it ends ``inside``
    them, and the split's running count of lines that do not start a record (``skipped``).
    ``lines`` must come directly from a scan so that they are in file order.
    """
    base_schema = lines.drop("opens", "stays_open").schema

    def compute_states(chunk: pa.RecordBatch, prev_state: dict) -> pa.StructArray:
        opens, stays_open, has_data = (
            chunk[name].to_numpy(zero_copy_only=False)
            for name in ("opens", "stays_open", "has_data")
        )
        toggled = np.logical_xor.accumulate(opens & ~stays_open)
        is_reset = opens == stays_open
        inside = (
            np.append(prev_state["inside"], (opens ^ toggled)[is_reset])[
                np.cumsum(is_reset)
            ]
            ^ toggled
        )
        continues = np.append(prev_state["inside"], inside[:-1])
        skipped = prev_state["skipped"] + np.cumsum(continues | ~has_data)
        return pa.StructArray.from_arrays(
            [continues, inside, skipped], _QUOTE_STATE_SCHEMA.names
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, prev_states = None, []
        for batch in batches:
            split_changed = pc.or_(
                *(pc.not_equal(batch[key][1:], batch[key][:-1]) for key in _SPLIT_KEY)
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(split_changed) + 1), len(batch)]
            ):
                chunk = batch[start:end]
                if split != (split := [chunk[key][0].as_py() for key in _SPLIT_KEY]):
                    prev_states = [
                        {"inside": inside, "skipped": 0}
                        for inside in _INITIAL_QUOTE_STATES.values()
                    ]
                state_arrays = [
                    compute_states(chunk, prev_state) for prev_state in prev_states
                ]
                prev_states = [states[-1].as_py() for states in state_arrays]
                columns = [*chunk.select(base_schema.names).columns, *state_arrays]
                yield pa.record_batch(
                    columns, [*base_schema.names, *_INITIAL_QUOTE_STATES]
                )

    schema = StructType(
        [
            *base_schema,
            *(
                StructField(state, _QUOTE_STATE_SCHEMA)
                for state in _INITIAL_QUOTE_STATES
            ),
        ]
    )
    return lines.mapInArrow(process_batches, schema)


def _resolve_split_states(line_states: DataFrame) -> DataFrame:
    """Compute each split's start and end quote states and row-to-position offset (``shift``)."""
    splits = line_states.groupBy(*_SPLIT_KEY).agg(
        F.max_by("if_outside.inside", "row").alias("opens"),
        F.max_by("if_inside.inside", "row").alias("stays_open"),
        F.min("row").alias("first_row"),
        *(
            (F.count("*") - F.max(f"{state}.skipped")).alias(f"records_{state}")
            for state in _INITIAL_QUOTE_STATES
        ),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    # Like a line, a split preserves the quote state, toggles it, or resets it to a fixed value. The
    # current state is therefore the value of the last reset with all later toggles applied.
    toggled = F.count_if(F.expr("opens AND NOT stays_open")).over(file_window) % 2 == 1
    reset_state = F.when(F.expr("opens = stays_open"), F.col("opens") != toggled)
    last_reset = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(file_window), F.lit(False)
    )
    num_records = F.expr("IF(starts_inside, records_if_inside, records_if_outside)")
    record_offset = F.sum(num_records).over(Window.orderBy(*_SPLIT_KEY)) - num_records
    return (
        splits.withColumn("ends_inside", last_reset != toggled)
        .withColumn("starts_inside", F.lag("ends_inside", 1, False).over(file_window))
        .withColumn("shift", record_offset + 1 - F.col("first_row"))
        .select(*_SPLIT_KEY, "starts_inside", "ends_inside", "shift")
    )
