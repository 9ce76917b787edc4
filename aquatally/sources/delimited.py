"""Read and write CSV and TSV files with a header row and quotes escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from aquatally.functions.fields import split_fields
from aquatally.functions.values import parse_number, text_or_null
from aquatally.sources.outputs import get_overwrite_writer
from aquatally.sources.records import read_records
from aquatally.sources.schemas import REAL
from aquatally.sources.tables import normalize_missing_values

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Published part files are not splittable on read, so this bounds the work per task.
MAX_ROWS_PER_FILE = 1_000_000


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ",",
    encoding: str = "UTF-8",
    order_column: str | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Read the columns of ``schema`` from a file, or from a folder of files with the same header.

    Columns are matched by header name, ignoring case and underscores, so ``AnalyticalResultValue``
    maps to ``analytical_result_value``; other columns are ignored. Strings keep leading zeros and
    spaces. Missing-value markers and unparseable numbers become null. If ``order_column`` is given,
    it is added as a sort key that reflects input order, with files ordered by name. With
    ``numbered`` it is a 1-based row number, which requires materializing the lines once.

    LF and CRLF line endings may be mixed. Short records are padded with nulls. A record with more
    fields than the header fails the job, since its values may be misaligned with the columns.
    """
    headers, records = read_records(spark, path, separator, encoding, numbered)
    indices = _resolve_column_indices(headers, schema.names, path)
    error_message = F.concat(
        F.lit(f"A record of {path} has more fields than the header: "),
        F.left("record", F.lit(200)),
    )
    size_check = F.when(F.size("fields") > len(headers), F.raise_error(error_message))
    # Explode a single-element array so each record is split once, even with several field filters.
    fields = F.explode(F.array(split_fields(F.col("record"), separator)))
    df = records.withColumn("fields", fields).select(
        *(
            F.get(size_check.otherwise(F.col("fields")), indices[name]).alias(name)
            for name in indices
        ),
        *([F.col("place").alias(order_column)] if order_column else []),
    )
    return df.withColumns({field.name: _cast_field(field) for field in schema})


def write_delimited(
    df: DataFrame,
    path: str,
    separator: str = ",",
    part_rows: int = MAX_ROWS_PER_FILE,
    compression: str | None = None,
) -> None:
    """Overwrite the table at ``path`` with delimited files of up to ``part_rows`` rows each.

    Each file has a header, and nulls are written as empty fields. If ``df`` is sorted, reading the
    files in name order preserves that sort order.
    """
    writer = get_overwrite_writer(df, path).option("maxRecordsPerFile", part_rows)
    options = {
        "compression": compression,
        "emptyValue": "",
        "lineSep": "\n",
        **_CSV_OPTIONS,
    }
    writer.csv(path, sep=separator, **options)


def read_published(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_delimited`; fail if its header differs from ``schema``.

    Missing-value markers become null only in nullable columns, since a ZIP prefix can match one.
    """
    options = {
        "multiLine": True,
        "lineSep": "\n",
        "enforceSchema": False,
        **_CSV_OPTIONS,
    }
    return normalize_missing_values(spark.read.csv(path, schema, **options), schema)


def _cast_field(field: StructField) -> Column:
    if field.dataType == REAL:
        return parse_number(field.name)
    return text_or_null(field.name).try_cast(field.dataType)


def _resolve_column_indices(
    headers: Sequence[str], names: Sequence[str], path: str
) -> dict[str, int]:
    def normalize(name: str) -> str:
        return name.replace("_", "").lower()

    header_lookup = {normalize(header): header for header in reversed(headers)}
    resolved = {
        name: name if name in headers else header_lookup.get(normalize(name))
        for name in names
    }
    missing = [name for name, header in resolved.items() if header is None]
    if missing:
        raise ValueError(
            f"The input file {path} lacks the column(s) {', '.join(missing)}."
        )
    return {name: headers.index(header) for name, header in resolved.items()}
