"""Test that WARC archives round-trip and that corruption loses only the affected records.

All pages and corruption in these tests are synthetic.
"""

import base64
import gzip
import hashlib
import io
import itertools
import random
import tracemalloc
from functools import partial
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aquatally.llm import salvage, warc
from tests.compare import assert_same_rows, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string, payload string"


def record(number, block=None):
    block = block or b"page %d " % number * 4
    digest = base64.b32encode(hashlib.sha1(block).digest())
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:%d>\r\n"
        b"WARC-Date:\r\n  2020-01-01T00:00:00Z\r\nWARC-Block-Digest: sha1:%s\r\n"
        b"content-length: %d\r\n\r\n%s\r\n\r\n" % (number, digest, len(block), block)
    )


def scan_and_check_coverage(data, max_unit_bytes=1 << 20):
    """Assert that the spans cover the input, then return the concatenated record IDs and gaps."""
    spans = list(salvage.scan(io.BytesIO(data), max_unit_bytes))
    ends = [0, *(span.offset + span.length for span in spans)]
    assert [*(span.offset for span in spans), len(data)] == ends
    ids = [
        rec.fields["warc-record-id"][10:-1] for span in spans for rec in span.records
    ]
    gaps = [(span.offset, span.length, span.problem) for span in spans if span.problem]
    return "".join(ids), gaps


def generate_large_archive(seed):
    """Build a multi-megabyte archive with nested archives, truncated units and a zero-filled gap."""
    rng = random.Random(seed)
    gzip_stored = partial(gzip.compress, compresslevel=0)
    units = []
    for number in range(150):
        nested_units = (
            rng.choice([bytes, gzip_stored])(record(0, rng.randbytes(900)))
            for _ in range(25)
        )
        unit = rng.choice([bytes, gzip_stored, gzip.compress])(
            record(number, b"".join(nested_units))
        )
        units.append(unit[: rng.randrange(len(unit))] if number % 9 == 5 else unit)
    units.insert(100, bytes(1_500_000))
    return b"".join(units)


def round_trip(spark, folder, rows, **options):
    pages_df = spark.createDataFrame([(*row, "extra") for row in rows], PAGE_SCHEMA)
    files_df = warc.write_archives(pages_df, str(folder), **options)
    assert sum(row.records for row in files_df.collect()) == len(rows)
    return read_archived_pages(spark, folder)


def read_archived_pages(spark, folder):
    html = F.col("payload").cast("string")
    captures_df = warc.resolve_revisits(
        warc.read_archives(spark, str(folder)), html=html
    )
    return captures_df.select("page_id", "url", "html", "record_type", "refers_to")


@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
def test_unit_truncated_at_any_offset_yields_one_gap(wrap):
    first, second, third = (wrap(record(number)) for number in (1, 2, 3))
    for truncated_length in range(1, len(second)):
        ids, gaps = scan_and_check_coverage(first + second[:truncated_length] + third)
        assert (ids, [gap[:2] for gap in gaps]) == (
            "13",
            [(len(first), truncated_length)],
        )


@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
def test_flipped_byte_preserves_adjacent_records_and_yields_no_corrupt_block(wrap):
    first, second, third = (wrap(record(number)) for number in (1, 2, 3))
    for offset, byte in enumerate(second):
        data = (
            first
            + second[:offset]
            + bytes([byte ^ 0x55])
            + second[offset + 1 :]
            + third
        )
        spans = salvage.scan(io.BytesIO(data), 1 << 20)
        blocks = [rec.block for span in spans for rec in span.records]
        assert blocks in (
            [b"page %d " % n * 4 for n in ids] for ids in ((1, 3), (1, 2, 3))
        )


def test_long_garbage_with_false_magic_bytes_yields_one_gap():
    garbage = b"\x00" * 16_380 + b"WARC/1.1\r\nno header\x1f\x8b\x08 nor member" * 3
    data = garbage + record(1) + gzip.compress(record(2) + record(3)) + b"tail"
    gaps = [(0, len(garbage), "no version line"), (len(data) - 4, 4, "no version line")]
    assert scan_and_check_coverage(data) == ("123", gaps)
    for size in range(16_375, 16_390):
        assert scan_and_check_coverage(b"x" * size + record(1))[0] == "1"


def test_skips_records_nested_in_valid_blocks_and_oversized_units():
    assert scan_and_check_coverage(record(1, block=record(2))) == ("1", [])
    gzip_bomb = gzip.compress(record(1, block=bytes(5_000)))
    assert scan_and_check_coverage(gzip_bomb + record(2), max_unit_bytes=1_000) == (
        "2",
        [(0, len(gzip_bomb), "unit too large")],
    )


def test_size_limit_applies_per_record_within_gzip_member():
    small_records = b"".join(map(record, range(10)))
    member = gzip.compress(small_records)
    assert scan_and_check_coverage(member, max_unit_bytes=1_000) == ("0123456789", [])
    assert scan_and_check_coverage(member[:-8] + bytes(8), 1_000) == (
        "",
        [(0, len(member), "corrupt gzip member")],
    )
    mixed_member = gzip.compress(
        small_records + record(1, block=bytes(50_000)) + record(2)
    )
    assert scan_and_check_coverage(mixed_member, 1_000) == (
        "01234567892",
        [(0, len(mixed_member), "unit too large")],
    )


def test_large_gzip_member_is_read_with_bounded_memory():
    block = random.Random(0).randbytes(40_000)
    member = gzip.compress(record(1, block) * 500, compresslevel=1)
    tracemalloc.start()
    result, (_, peak_bytes) = (
        scan_and_check_coverage(member, 100_000),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert result == ("1" * 500, []) and peak_bytes < 1_000_000


def test_gzip_member_spanning_multiple_splits_is_read_once(spark, tmp_path):
    records = b"".join(record(number, bytes(10_000)) for number in range(300))
    member = gzip.compress(records, compresslevel=0)
    (tmp_path / "one.warc.gz").write_bytes(member + b"junk" + record(300))
    rows = warc.read_archives(
        spark, str(tmp_path), 50_000, split_bytes=400_000
    ).collect()
    expected = [f"<urn:test:{number}>" for number in range(301)]
    assert sorted(row.record_id for row in rows if not row.problem) == sorted(expected)
    assert [(row.offset, row.length) for row in rows if row.problem] == [
        (len(member), 4)
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_scanning_arbitrary_splits_matches_full_scan(seed):
    data = generate_large_archive(seed)
    scan_range = partial(salvage.scan, io.BytesIO(data), 50_000)
    expected = list(scan_range())
    rng = random.Random(seed)
    offsets = [span.offset for span in expected if span.problem][::4] + [
        expected[-2].offset
    ]
    split_points = {offset + delta for offset in offsets for delta in (0, 1)} | {
        0,
        len(data),
    }
    split_points = sorted(split_points.union(rng.sample(range(len(data)), 30)))
    assert [
        span
        for bounds in itertools.pairwise(split_points)
        for span in scan_range(*bounds)
    ] == expected


def test_large_archive_is_read_in_multiple_partitions(spark, tmp_path):
    (tmp_path / "long.warc").write_bytes(generate_large_archive(3))
    (tmp_path / "empty.warc").touch()
    split_df = warc.read_archives(spark, str(tmp_path), 50_000, split_bytes=400_000)
    assert_same_rows(split_df, warc.read_archives(spark, str(tmp_path), 50_000))
    assert split_df.select(F.spark_partition_id()).distinct().count() > 1


def test_s3a_scheme_is_translated_to_s3():
    with mock.patch.object(warc, "FileSystem") as mock_filesystem:
        warc._resolve_filesystem("s3a://made-up/archives")
    mock_filesystem.from_uri.assert_called_once_with("s3://made-up/archives")


def test_edge_case_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    long_html = "<p>é😀</p>" * 200_000
    warc_like_html = "\r\n\r\nWARC/1.1\r\n"
    rows = [
        (1, "http://a.example/", "same"),
        (3, "http://b.example/\r\nWARC-Type: x", "same"),
        (None, None, "same"),
        (4, "http://c.example/", None),
        (5, "http://d.example/", ""),
        (6, "http://e.example/", long_html),
        *[(7, "http://f.example/", warc_like_html)] * 2,
    ]
    expected = [
        (1, "http://a.example/", "same", "revisit", 3),
        (3, "http://b.example/%0D%0AWARC-Type: x", "same", "response", None),
        (None, "about:blank", "same", "revisit", 3),
        (4, "http://c.example/", "", "revisit", 5),
        (5, "http://d.example/", "", "response", None),
        (6, "http://e.example/", long_html, "response", None),
        *[(7, "http://f.example/", warc_like_html, "response", None)] * 2,
    ]
    assert_same_rows(round_trip(spark, tmp_path / "a folder", rows), expected)


def test_small_payloads_are_written_as_responses_with_digest(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc")]
    result_df = round_trip(spark, tmp_path, rows, min_revisit_bytes=4)
    assert_same_rows(result_df, [(*row, "response", None) for row in rows])
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    assert decompressed.count(b"\r\nWARC-Payload-Digest: sha1:%s\r\n" % digest) == 2


def test_corrupt_archive_is_salvaged_and_gap_is_quarantined(spark, tmp_path):
    round_trip(spark, tmp_path, [(1, "u", "lost"), (2, "u", "lost"), (3, "u", "kept")])
    target = warc.read_archives(spark, str(tmp_path)).filter("page_id = 2").first()
    with open(tmp_path / target.path.rpartition("/")[2], "r+b") as file:
        file.seek(target.offset + target.length - 8)
        file.write(b"????")
    gaps_df = warc.quarantined_gaps(warc.read_archives(spark, str(tmp_path)))
    assert collect_rows(gaps_df) == [
        (target.path, target.offset, target.length, "corrupt gzip member")
    ]
    expected = [(1, "u", None, "revisit", None), (3, "u", "kept", "response", None)]
    assert_same_rows(read_archived_pages(spark, tmp_path), expected)


def test_retried_tasks_leave_one_complete_file(tmp_path, monkeypatch):
    class FakeTaskContext:
        partitionId = staticmethod(lambda: 3)

    def simulate_executor_loss():
        raise ConnectionError
        yield

    monkeypatch.setattr(warc.TaskContext, "get", FakeTaskContext)
    batch = pa.record_batch({"record": [record(1), record(2)]})
    with pytest.raises(ConnectionError):
        list(
            warc._write_partition(
                itertools.chain([batch], simulate_executor_loss()), tmp_path.as_uri()
            )
        )
    assert not list(tmp_path.glob("part-*"))
    for _ in range(2):
        list(warc._write_partition(iter([batch]), tmp_path.as_uri()))
    assert [
        scan_and_check_coverage(file.read_bytes()) for file in tmp_path.glob("part-*")
    ] == [("12", [])]


def test_empty_input_writes_no_records_and_non_empty_directory_is_rejected(
    spark, tmp_path
):
    assert round_trip(spark, tmp_path / "empty", []).count() == 0
    with pytest.raises(FileExistsError):
        round_trip(spark, tmp_path, [])
