"""Numbers, dates, locations and result signs are parsed according to the source conventions."""

import math
from datetime import date

from pyspark.sql import Column

from aquatally.functions.places import is_region_code, zip3, zip5
from aquatally.functions.values import is_one_of, parse_date, parse_number, text_or_null
from aquatally.operators.summaries import impute_readings
from aquatally.vocabulary import MISSING_MARKERS
from tests.compare import assert_same_rows
from tests.data import INFINITY, NAN, reading


def assert_parsed_values(spark, expression: Column, cases: dict) -> None:
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(input_df.select("text", expression).collect()) == cases


def test_only_exact_missing_markers_become_null(spark):
    unchanged = {text: text for text in (" ", "na", "NA ", "none", "0")}
    assert_parsed_values(
        spark, text_or_null("text"), {**dict.fromkeys(MISSING_MARKERS), **unchanged}
    )


def test_parse_number(spark):
    valid = {
        "12": 12,
        "62.5": 62.5,
        "1e3": 1000,
        " -.5 ": -0.5,
        "+7.": 7,
        "007": 7,
        "2E-1": 0.2,
    }
    invalid = (
        "1,200",
        "1_000",
        "12d",
        "inf",
        "NaN",
        "1e999",
        "0x1p3",
        ".",
        "1 2",
        "5\n",
        "٥",
    )
    assert_parsed_values(
        spark, parse_number("text"), {**valid, **dict.fromkeys((*invalid, None))}
    )


def test_parse_date(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "2/3/2024": date(2024, 2, 3),
        "12/03/1900": date(1900, 12, 3),
        "2099-12-31": date(2099, 12, 31),
    }
    out_of_range = ("2023-02-29", "2/30/2024", "0/1/2024", "1899-12-31", "2100-01-01")
    malformed = (
        "2024-2-3",
        "2024-02-03 ",
        "2024-02-03T10",
        "2/3/24",
        "002/3/2024",
        "pending",
        None,
    )
    assert_parsed_values(
        spark, parse_date("text"), {**valid, **dict.fromkeys(out_of_range + malformed)}
    )


def test_zip3_extracts_prefix_without_normalizing(spark):
    assert_parsed_values(
        spark, zip3("text"), {"00601": "006", "601": "601", "12": "12", " 1234": " 12"}
    )


def test_zip5_returns_null_for_invalid_codes(spark):
    invalid = dict.fromkeys(("00000", "0060", " 00601", "words", "００６０１"))
    assert_parsed_values(
        spark, zip5("text"), {"00601": "00601", "00601-1234": "00601", **invalid}
    )


def test_region_codes_accept_unicode_decimal_digits(spark):
    cases = {
        "01": True,
        "٣": True,
        "NY": False,
        "1a": False,
        "1\n": False,
        "²": False,
        None: None,
    }
    assert_parsed_values(spark, is_region_code("text"), cases)


def test_is_one_of_is_null_safe_and_escapes_values(spark):
    cases = {"it's": True, "a\\b": True, "other": False, None: False}
    assert_parsed_values(spark, is_one_of("text", ["it's", "a\\b"]), cases)
    assert_parsed_values(spark, is_one_of("text", []), {"any": False})


def test_only_exact_less_than_sign_marks_reading_as_censored(make_inputs):
    inputs = make_inputs(
        readings=[
            reading("A", "PFOA", 99.0, analytical_results_sign="<"),
            reading("A", "PFOA", mrl=NAN),
            reading("A", "PFOA", 1.0, analytical_results_sign=None),
            reading("A", "PFOA", -1.0, analytical_results_sign="< "),
            reading(None, None, INFINITY),
        ]
    )
    assert_same_rows(
        impute_readings(inputs.readings).select("seq", "concentration", "detected"),
        [
            (0, 4 / math.sqrt(2), 0),
            (1, None, 0),
            (2, 1.0, 1),
            (3, -1.0, 1),
            (4, None, 1),
        ],
    )
