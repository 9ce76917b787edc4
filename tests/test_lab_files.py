"""Tests for lab file ingestion, using Python's csv module as the reference parser."""

import csv
import io
import math
import re
from collections import Counter, defaultdict

from aquatally.operators.lab_files import REQUIRED_HEADERS, STANDARD_HEADERS
from aquatally.plans.quality import lab_file_audit, load_lab_files
from aquatally.plans.streams import stream_lab_file_intake
from aquatally.vocabulary import MISSING_MARKERS
from tests.compare import assert_same_rows, fetch_sql_rows

NUMBER_PATTERN = re.compile(
    r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", re.ASCII | re.IGNORECASE
)
HEADER = ",".join(STANDARD_HEADERS)


def load(body: str | None) -> tuple[str, list[tuple], Counter]:
    """Parse a lab file and return its status, accepted records and rejection counts by reason."""
    text = (
        "" if body is None or body in MISSING_MARKERS else body.removeprefix("\ufeff")
    )
    rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    if not rows or not set(REQUIRED_HEADERS) <= set(rows[0]):
        return "missing_column" if rows else "empty", [], Counter()
    accepted, rejected = [], Counter()
    for row in rows[1:]:
        record = {
            name: value
            for name, value in zip(rows[0], row)
            if value not in MISSING_MARKERS
        }
        numbers = {
            name: record[name]
            for name in record.keys() & {"MRL", "AnalyticalResultValue"}
        }
        if len(row) > len(rows[0]):
            rejected["too_long"] += 1
        elif not all(
            NUMBER_PATTERN.fullmatch(n) and math.isfinite(float(n))
            for n in numbers.values()
        ):
            rejected["bad_number"] += 1
        else:
            record.update({name: float(number) for name, number in numbers.items()})
            accepted.append(tuple(map(record.get, STANDARD_HEADERS)))
    return "loaded", accepted, rejected


def read_lab_file_bodies(data_dir: str) -> dict[str, str | None]:
    return dict(sorted(fetch_sql_rows(data_dir, "FROM lab_files")))


def test_loaded_records_match_reference_parser(spark, data_dir):
    expected = [
        (name, *row)
        for name, body in read_lab_file_bodies(data_dir).items()
        for row in load(body)[1]
    ]
    assert_same_rows(load_lab_files(spark, data_dir), expected)


def test_audit_reports_status_counts_and_duplicates(spark, data_dir):
    first_file_by_body, expected = {}, []
    for name, body in read_lab_file_bodies(data_dir).items():
        status, accepted, rejected = load(body)
        counts = (rejected["too_long"], rejected["bad_number"], len(accepted))
        expected.append(
            (name, status, sum(counts), *counts, first_file_by_body.get(body))
        )
        if status != "empty":
            first_file_by_body.setdefault(body, name)
    assert_same_rows(lab_file_audit(spark, data_dir), expected)


def test_streaming_totals_deduplicate_files_by_content(spark, data_dir):
    groups = defaultdict(list)
    for body in set(read_lab_file_bodies(data_dir).values()):
        for pwsid, _, _, contaminant, mrl, _, sign, value, _ in load(body)[1]:
            substitute = None if mrl is None else mrl / math.sqrt(2)
            concentration = substitute if sign == "<" else value
            groups[pwsid, contaminant].append((body, sign != "<", concentration))
    expected = []
    for key, records in groups.items():
        files, detections, values = zip(*records)
        max_value = max((value for value in values if value is not None), default=None)
        if None not in key:
            expected.append(
                (*key, len(set(files)), len(records), sum(detections), max_value)
            )
    assert_same_rows(stream_lab_file_intake(spark, data_dir), expected)


def test_rejects_are_quarantined_with_file_and_reason(spark, make_inputs, tmp_path):
    # Synthetic records, intentionally malformed.
    too_long = "A,1,d,PFOA,x,u,<,,NY,extra"
    bad_number = 'A,1,d,PFOA,"1,2",u,<,,NY'
    files = {
        "ok": f"{HEADER}\n{too_long}\n{bad_number}\nA",
        "refused": "PWSID\nA",
        "blank": None,
    }
    inputs = make_inputs(
        lab_files=[{"file_name": name, "body": files[name]} for name in files]
    )
    assert load_lab_files(spark, inputs.data_dir, str(tmp_path)).count() == 1
    quarantined_df = spark.read.parquet(f"{tmp_path}/lab_records/outcome=quarantined")
    assert_same_rows(
        quarantined_df.select("file_name", "reason", "record"),
        [
            ("ok", "too_long", too_long),
            ("ok", "bad_number", bad_number),
            ("refused", "missing_column", None),
            ("blank", "empty", None),
        ],
    )


def test_load_tolerates_long_fields_and_malformed_quoting(spark, make_inputs):
    units = 'a "quoted",\nline ' * 50_000
    escaped = units.replace('"', '""')
    # The second file's quoting is intentionally malformed.
    files = {
        "long": f'{HEADER}\nA,,,PFOA,1,"{escaped}",<,,NY',
        "broken": f'{HEADER}\n"A,1\nB,"',
    }
    inputs = make_inputs(
        lab_files=[{"file_name": name, "body": files[name]} for name in files]
    )
    loaded_df = load_lab_files(spark, inputs.data_dir).filter("file_name = 'long'")
    assert_same_rows(loaded_df.select("units", "state"), [(units, "NY")])
