"""Parse lab CSV files into typed readings.

Column order varies by lab, and invalid files or records must be quarantined rather than fail the
load. Spark's CSV reader applies one header to all files, so each file is instead parsed with
built-in string functions in the task that reads it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.functions.fields import record_pattern, split_fields
from aquatally.functions.values import parse_number, sql_list, text_or_null
from aquatally.operators.joins import join_lookup
from aquatally.workspace import materialize

# Maps each standard lab file header to its output column.
STANDARD_HEADERS = {
    "PWSID": "pwsid",
    "FacilityID": "facility_id",
    "CollectionDate": "collection_date",
    "Contaminant": "contaminant",
    "MRL": "mrl",
    "Units": "units",
    "AnalyticalResultsSign": "analytical_results_sign",
    "AnalyticalResultValue": "analytical_result_value",
    "State": "state",
}
REQUIRED_HEADERS = tuple(
    header for header in STANDARD_HEADERS if header != "FacilityID"
)
_NUMBER_COLUMNS = ("mrl", "analytical_result_value")

ACCEPTED, QUARANTINED = "accepted", "quarantined"

_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def content_hash() -> Column:
    """Return the SHA-256 digest of a file's body, used to detect duplicate files."""
    return F.unhex(F.sha2("body", 256))


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into one row per record, or one row with a null ``record`` if it yields none.

    ``reason`` holds the rejection reason for a file (``empty``, ``missing_column``) or a record
    (``too_long``, ``bad_number``), and is null otherwise. Short records are padded with nulls.
    """
    explode_records_sql = (
        "explode_outer(IF(refusal IS NULL, slice(lines, 2, size(lines)), NULL))"
    )
    columns = STANDARD_HEADERS.values()
    raw_records = (
        _parse_headers(files)
        .withColumn("record", F.expr(explode_records_sql))
        .withColumn("fields", split_fields(F.col("record")))
        .withColumns({column: F.get("fields", f"{column}_place") for column in columns})
        .withColumns({column: text_or_null(column) for column in columns})
    )
    is_invalid_limit, is_invalid_value = (
        F.isnotnull(c) & parse_number(c).isNull() for c in _NUMBER_COLUMNS
    )
    reason = F.coalesce(
        "refusal",
        F.when(F.size("fields") > F.col("width"), "too_long"),
        F.when(is_invalid_limit | is_invalid_value, "bad_number"),
    )
    validated = raw_records.select(
        "file_name", *columns, "record", "refusal", reason.alias("reason")
    )
    return validated.withColumns(
        {column: parse_number(column) for column in _NUMBER_COLUMNS}
    )


def _parse_headers(files: DataFrame) -> DataFrame:
    """Split each file into ``lines`` and find each column's header index, or -1 if it is absent."""
    text = F.regexp_replace("body", _BYTE_ORDER_MARK, "")
    lines = F.array_remove(F.regexp_extract_all(text, F.lit(record_pattern()), 0), "")
    has_missing_columns = F.expr(
        f"size(array_except(array({sql_list(REQUIRED_HEADERS)}), header)) > 0"
    )
    rejection_reason = F.when(F.isnull("header"), "empty").when(
        has_missing_columns, "missing_column"
    )
    column_indexes = {
        f"{column}_place": F.expr(f"int(array_position(header, '{header}')) - 1")
        for header, column in STANDARD_HEADERS.items()
    }
    return (
        files.select("file_name", lines.alias("lines"))
        .withColumn("header", split_fields(F.get("lines", 0)))
        .withColumns(
            {"refusal": rejection_reason, "width": F.size("header"), **column_indexes}
        )
    )


def classify_records(files: DataFrame) -> DataFrame:
    """Assign an ``outcome`` to each record and rejected file. Only rejected records keep raw text."""
    is_rejected = F.col("reason").isNotNull()
    parsed = (
        parse_files(files)
        .filter("record IS NOT NULL OR refusal IS NOT NULL")
        .drop("refusal")
    )
    return parsed.withColumns(
        {
            "record": F.when(is_rejected, F.col("record")),
            "outcome": F.when(is_rejected, QUARANTINED).otherwise(ACCEPTED),
        }
    )


def get_accepted_records(classified_records: DataFrame) -> DataFrame:
    """Return the accepted, typed readings from the output of :func:`classify_records`."""
    accepted = classified_records.filter(F.col("outcome") == ACCEPTED)
    return accepted.select("file_name", *STANDARD_HEADERS.values())


def get_quarantined_records(classified_records: DataFrame) -> DataFrame:
    """Return the rejected files and records from the output of :func:`classify_records`."""
    return classified_records.filter(F.col("outcome") == QUARANTINED).select(
        "file_name", "reason", "record"
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its load status, record counts and any file it duplicates."""
    reason = F.col("reason")
    record_counts = (
        parse_files(files)
        .groupBy("file_name", "refusal")
        .agg(
            F.count("record").alias("num_records"),
            F.count_if(reason == "too_long").alias("num_too_long"),
            F.count_if(reason == "bad_number").alias("num_bad_number"),
            F.count_if(reason.isNull() & F.isnotnull("record")).alias("num_accepted"),
        )
    )
    files_with_body = files.dropna(subset="body")
    digests = materialize(
        files_with_body.select("file_name", content_hash().alias("digest"))
    )
    canonical_files = digests.groupBy("digest").agg(F.min("file_name").alias("copy_of"))
    duplicates = join_lookup(digests, canonical_files, ["digest"]).filter(
        "file_name <> copy_of"
    )
    load_status = F.coalesce("refusal", F.lit("loaded"))
    return record_counts.join(duplicates, "file_name", "left").select(
        "file_name",
        load_status.alias("load_status"),
        "num_records",
        "num_too_long",
        "num_bad_number",
        "num_accepted",
        F.when(load_status != "empty", F.col("copy_of")).alias("copy_of"),
    )
