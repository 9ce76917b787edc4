"""Test header-based column mapping, row ordering and round trips for delimited files."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.types import StructType

from aquatally.sources.delimited import read_delimited, read_published, write_delimited
from aquatally.sources.schemas import AREA_TABLE, select_fields
from tests.compare import assert_same_rows, collect_rows
from tests.data import EDGE_CASE_TEXTS

SCHEMA = StructType().add("pwsid", "string").add("result_value", "double")


def test_columns_are_matched_by_normalized_header_in_any_order(spark, tmp_path):
    path = tmp_path / "results.csv"
    lines = [
        "\ufeffResultValue,odd.name,PWSID",
        "1e3,x,007",
        'NA,y,"a ""b"", c"',
        '"1,2",z,NULL',
    ]
    path.write_bytes("\r\n".join(lines).encode())
    df = read_delimited(spark, str(path), SCHEMA)
    assert collect_rows(df) == [("007", 1000.0), ('a "b", c', None), (None, None)]


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-16"])
def test_reads_custom_encoding_and_separator(spark, tmp_path, encoding):
    path = tmp_path / "results.txt"
    path.write_bytes("PWSID\tRESULT_VALUE\nµ, é\t2\n".encode(encoding))
    df = read_delimited(spark, str(path), SCHEMA, "\t", encoding)
    assert collect_rows(df) == [("µ, é", 2.0)]


@pytest.mark.parametrize("encoding", ["UTF-16", "UTF-32"])
def test_wide_encodings_are_read_in_splits(spark, tmp_path, configure, encoding):
    configure({"spark.sql.files.maxPartitionBytes": "301"})
    # The third file is crafted so that the byte sequence for LF spans two adjacent characters.
    files = [
        ("a 1.csv", "LE", "é\n上😀"),
        ("b%2.csv", "BE", "µ上"),
        ("c.csv", "LE", "ਅĀ"),
    ]
    files.append(("d.csv.gz", "LE", "packed"))
    for name, byte_order, value in files:
        text = "﻿pwsid,result_value\n" + "".join(
            f'"{value}",{n}\r\n' for n in range(40)
        )
        compress = gzip.compress if name.endswith(".gz") else bytes
        (tmp_path / name).write_bytes(compress(text.encode(encoding + byte_order)))
    df = read_delimited(
        spark, str(tmp_path), SCHEMA, encoding=encoding, order_column="seq"
    )
    rows = sorted(df.collect(), key=lambda row: row.seq)
    assert [row[:2] for row in rows] == [
        (value, n) for *_, value in files for n in range(40)
    ]
    assert rows[39].seq.split > 0 and rows[79].seq.split > 0


def test_errors_identify_missing_file_empty_file_and_missing_column(spark, tmp_path):
    path = tmp_path / "results.csv"
    with pytest.raises(FileNotFoundError, match="results.csv"):
        read_delimited(spark, str(path), SCHEMA)
    path.write_text("")
    with pytest.raises(ValueError, match="results.csv is empty"):
        read_delimited(spark, str(path), SCHEMA)
    path.write_text("pwsid,other\nA,1\n")
    with pytest.raises(ValueError, match=r"lacks the column\(s\) result_value"):
        read_delimited(spark, str(path), SCHEMA)


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("pwsid,result_value\n1,2\n")
    (tmp_path / "b.csv").write_text("result_value,pwsid\n3,4\n")
    with pytest.raises(ValueError, match="same one-line header"):
        read_delimited(spark, str(tmp_path), SCHEMA).collect()


@pytest.mark.parametrize("name", ["plain", "two\nlines"])
def test_row_order_is_preserved_across_files_and_splits(
    spark, tmp_path, configure, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for file_name, numbers in {
        "a 1.csv": range(10),
        "b%2.csv": range(10, 1_000),
    }.items():
        with open(tmp_path / file_name, "w", newline="") as file:
            records = [SCHEMA.names, *((name, number) for number in numbers)]
            csv.writer(file, lineterminator="\n").writerows(records)
    df = read_delimited(spark, str(tmp_path), SCHEMA, order_column="seq")
    assert df.selectExpr("spark_partition_id()").distinct().count() > 2
    assert collect_rows(df.orderBy("seq").drop("seq")) == [
        (name, n) for n in range(1_000)
    ]
    assert df.select("seq").distinct().count() == 1_000


@pytest.mark.parametrize("read", [read_published, read_delimited])
def test_round_trip_is_lossless(spark, tmp_path, read):
    texts = (
        *EDGE_CASE_TEXTS,
        " ",
        '""',
        "end\r",
        "\rstart",
        "\n",
        "nul\0",
        "long" * 50_000,
        None,
    )
    rows = [(text, value) for text in texts for value in (0.0003, 1 / 3, None)]
    write_delimited(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "table"))
    assert_same_rows(read(spark, str(tmp_path / "table"), SCHEMA), rows, rel=0)


def test_small_splits_preserve_edge_case_values(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    rows = [(text, 1.0) for text in EDGE_CASE_TEXTS]
    with open(tmp_path / "results.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([SCHEMA.names, *rows])
    assert_same_rows(read_delimited(spark, str(tmp_path), SCHEMA), rows)


def read_in_order(
    spark, folder, text: str, column_names: str, separator: str = ","
) -> list[tuple]:
    (folder / "input.csv").write_text(text, newline="")
    schema = StructType.fromDDL(", ".join(f"{name} string" for name in column_names))
    df = read_delimited(
        spark, str(folder / "input.csv"), schema, separator, order_column="seq"
    )
    return collect_rows(df.orderBy("seq").drop("seq"))


@pytest.mark.parametrize("split_bytes", ["8", "128m"])
@pytest.mark.parametrize(
    ("text", "separator", "expected"),
    [
        ("a,b\r\nA,NY\r\nB,CT\nC,VT\r\n", ",", [("A", "NY"), ("B", "CT"), ("C", "VT")]),
        (
            "a,b\nA,PR\r\n\r\na,b\r\nB,01\r\nC",
            ",",
            [("A", "PR"), ("B", "01"), ("C", None)],
        ),
        ('x,a,y,b\n5" main,"one\ntwo",2" tap,NY\n', ",", [("one\ntwo", "NY")]),
        ("a\tb\n\t\n \t \n", "\t", [(None, None), (" ", " ")]),
    ],
    ids=["mixed endings", "joined deliveries", "stray quotes", "blank fields"],
)
def test_parsing_is_independent_of_split_size(
    spark, tmp_path, configure, split_bytes, text, separator, expected
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    assert read_in_order(spark, tmp_path, text, "ab", separator) == expected


def test_quote_and_line_break_handling_matches_csv_module(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "150"})
    rng = random.Random(0)

    def generate_field() -> str:
        tokens = rng.choices(
            ["x", ",", '""', "\n", "\r\n", "no quote\n" * 40], [9] * 5 + [1], k=4
        )
        return rng.choice(["", 'x"', "é", f'"{"".join(tokens)}"', f'"{tokens[0]}"x"'])

    records = (
        f"{generate_field()},{generate_field()},{generate_field()}"
        + rng.choice(["\n", "\r\n"])
        for _ in range(150)
    )
    text = "a,b,c\n" + "".join(records)
    _, *parsed = csv.reader(io.StringIO(text, newline=""))
    expected = [tuple(value or None for value in record) for record in parsed]
    assert read_in_order(spark, tmp_path, text, "abc") == expected


def test_rejects_extra_fields_and_unclosed_quotes(spark, tmp_path):
    with pytest.raises(Exception, match="more fields than the header: 1,2,3"):
        read_in_order(spark, tmp_path, "a,b\n1,2\n1,2,3\n", "a")
    with pytest.raises(ValueError, match="ends inside a quoted field"):
        read_in_order(spark, tmp_path, 'a,b\n1,"2\n3,4\n', "a")


def test_read_published_parses_null_markers_except_in_key_columns(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("zip3,units,mrl\nn/a,n/a,NA\n006,,NaN\n")
    df = read_published(
        spark, str(tmp_path), select_fields(AREA_TABLE, "zip3", "units", "mrl")
    )
    assert collect_rows(df) == [("n/a", None, None), ("006", None, None)]


def test_part_files_are_in_key_order_with_nulls_as_empty_fields(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.createDataFrame(
        [(f"{n * 37 % 100:03}", None) for n in range(100)], SCHEMA
    )
    write_delimited(df.orderBy("pwsid"), str(tmp_path))
    parts = [path.read_text().splitlines() for path in sorted(tmp_path.glob("part-*"))]
    assert len(parts) > 1 and {lines[0] for lines in parts} == {"pwsid,result_value"}
    assert [line for lines in parts for line in lines[1:]] == [
        f"{n:03}," for n in range(100)
    ]


def test_large_partition_is_written_as_bounded_ordered_part_files(spark, tmp_path):
    df = spark.createDataFrame(
        [(f"{n:03}", None) for n in range(100)], SCHEMA
    ).coalesce(1)
    for _ in range(2):
        write_delimited(df, str(tmp_path), part_rows=8)
    parts = [
        path.read_text().splitlines()[1:] for path in sorted(tmp_path.glob("part-*"))
    ]
    assert list(map(len, parts)) == [8] * 12 + [4]
    assert [line for lines in parts for line in lines] == [
        f"{n:03}," for n in range(100)
    ]
    assert_same_rows(read_published(spark, str(tmp_path), SCHEMA), df)


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_delimited(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
