"""End-to-end tests for the cleaning job, checked against hand-calculated values."""

import csv
import math
import shutil
from pathlib import Path

import pytest

from aquatally.cli import main
from aquatally.jobs.publish import OutputPublisher, publish
from aquatally.plans.catalog import QUERIES
from aquatally.sources.schemas import AREA_KEY, SYSTEM_KEY
from tests.compare import assert_same_rows, collect_rows
from tests.data import reading, registered, make_service_zips

# All systems, results and survey answers below are synthetic.
FILES = {
    "readings.csv": """\
PWSID,FacilityID,Contaminant,MRL,Units,AnalyticalResultsSign,AnalyticalResultValue,State
sysA,001,C0,4,,<,,NY
sysA,001,C0,2,ug/L,=,10,NY
sysA,001,C1,,ug/L,<,,NY
sysA,001,PFNA,4,ug/L,=,5,NY
sysB,001,C0,4,ug/L,<,99,NY
sysB,001,C1,4,ug/L,=,5,NY
sysC,001,C0,4,ug/L,,6,CT
010,001,C0,,ug/L,=,8,01
090,001,C0,4,ug/L,=,7,09
sysD,001,C0,4,ug/L,=,7,PR
sysE,001,C0,4,ug/L,=,7,NY
sysF,001,C0,4,ug/L,=,7,NY
,001,C0,4,ug/L,=,7,NY
""",
    "service_zips.tsv": """\
PWSID\tZIPCODE
sysA\t06301
sysA\t06302
sysA\t10001
sysB\t06390
sysB\tNA
sysC\t06320
010\t06338
090\t99901
sysD\t00601
sysF\t10002
""",
    "survey_answers.tsv": """\
PWSID\tAdditionalDataElement\tResponse
sysA\tPFASOccurrence\tNo
sysA\tPFASOccurrence\tYes
sysB\tPFASOccurrence\tDK
sysA\tPotentialPFASSources\tMaybe
sysA\tPotentialPFASSourcesDetail\tAO
sysA\tPotentialPFASSourcesDetail\tAO
sysA\tPotentialPFASSourcesDetail\tZZ
sysB\tPotentialPFASSourcesDetail\tMB
sysA\tPFASTreatment\tNMT
sysB\tPFASTreatment\t
""",
    "water_systems.csv": """\
PWSID,POPULATION_SERVED_COUNT,GW_SW_CODE,SERVICE_CONNECTIONS_COUNT
sysA,100,GW,"1,200"
sysB,300,SW,30
sysC,400,,40
010,200,,20
090,unknown,GW,5
sysD,50,GW,5
sysF,0,GW,5
""",
}
NON_DETECT_SUBSTITUTE = 4 / math.sqrt(2)
MEAN_A = (NON_DETECT_SUBSTITUTE + 10) / 2


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory) -> Path:
    directory = tmp_path_factory.mktemp("delivered")
    for name, text in FILES.items():
        (directory / name).write_text(text)
    return directory


@pytest.fixture(scope="module")
def published(spark, input_dir, tmp_path_factory) -> tuple[OutputPublisher, dict]:
    publisher = OutputPublisher(spark, str(tmp_path_factory.mktemp("published")))
    return publisher, publish(str(input_dir), publisher)


def test_system_table(published):
    df = published[0].system_table()
    assert len(df.columns) == 38
    metrics = (
        "mean_concentration",
        "max_concentration",
        "mrl",
        "detection_rate",
        "num_samples",
    )
    assert_same_rows(
        df.select("pwsid", "contaminant", "zip3", "state", *metrics),
        [
            ("010", "C0", "063", "CT", 8, 8, None, 1, 1),
            ("090", "C0", "999", None, 7, 7, 4, 1, 1),
            ("sysA", "C0", "063", "NY", MEAN_A, 10, 4, 0.5, 2),
            ("sysA", "C0", "100", "NY", MEAN_A, 10, 4, 0.5, 2),
            ("sysA", "C1", "063", "NY", None, None, None, 0, 1),
            ("sysA", "C1", "100", "NY", None, None, None, 0, 1),
            (
                "sysB",
                "C0",
                "063",
                "NY",
                NON_DETECT_SUBSTITUTE,
                NON_DETECT_SUBSTITUTE,
                4,
                0,
                1,
            ),
            ("sysB", "C1", "063", "NY", 5, 5, 4, 1, 1),
            ("sysC", "C0", "063", "CT", 6, 6, 4, 1, 1),
            ("sysF", "C0", "100", "NY", 7, 7, 4, 1, 1),
        ],
    )
    flags = ("src_airport", "src_military_base", "has_pfas_treatment")
    assert_same_rows(
        df.select(
            "pwsid", "units", "prior_pfas", "known_pfas_sources", *flags
        ).distinct(),
        [
            ("sysA", "ug/L", "Yes", "Maybe", 1, 0, 0),
            ("sysB", "ug/L", "DK", None, 0, 1, 1),
            *(
                (pwsid, "ug/L", None, None, 0, 0, 0)
                for pwsid in ("010", "090", "sysC", "sysF")
            ),
        ],
    )


def test_area_table(published):
    df = published[0].area_table()
    assert len(df.columns) == 41
    other_weighted_sum = 300 * NON_DETECT_SUBSTITUTE + 400 * 6 + 200 * 8
    expected = {
        "zip3": ("063", "063", "100", "100"),
        "contaminant": ("C0", "C1", "C0", "C1"),
        "mean_concentration": (
            (100 * MEAN_A + other_weighted_sum) / 1000,
            None,
            MEAN_A,
            None,
        ),
        "max_concentration": ((100 * 10 + other_weighted_sum) / 1000, None, 10, None),
        "mrl": (None, None, 4, None),
        "detection_rate": (0.65, 0.75, 0.5, 0),
        "num_samples": (5, 2, 2, 1),
        "num_detections": (3, 1, 1, 0),
        "num_systems": (4, 2, 1, 1),
        "state": ("CT", "NY", "NY", "NY"),
        "population_served": (1000, 400, 100, 100),
        "service_connections": (90, 30, 0, 0),
        "water_source_type": ("GW",) * 4,
        "prior_pfas": ("Yes",) * 4,
        "known_pfas_sources": ("No",) * 4,
        "has_pfas_treatment": (1, 1, 0, 0),
        "src_airport": (0.1, 0.25, 1, 1),
        "src_military_base": (0.3, 0.75, 0, 0),
    }
    assert_same_rows(df.select(*expected), zip(*expected.values()))


def test_reports(published):
    reports = published[1]
    assert collect_rows(reports["detection_ranking"]) == [
        ("C0", 7, 1),
        ("PFNA", 2, 2),
        ("C1", 1, 3),
    ]
    missing_counts = reports["area_table_profile"].filter("num_missing > 0")
    assert dict(collect_rows(missing_counts.select("column_name", "num_missing"))) == {
        "mean_concentration": 2,
        "max_concentration": 2,
        "mrl": 3,
    }
    stddev = math.sqrt(180_000)
    assert_same_rows(
        reports["population_served"], [(4, 400, stddev, 100, 100, 250, 550, 1000)]
    )


def test_first_areas_report(published):
    first_areas = published[1]["first_areas"].drop(
        "mean_concentration", "max_concentration"
    )
    assert collect_rows(first_areas) == [
        ("063", "C0", "CT", 4, 1000),
        ("063", "C1", "NY", 2, 400),
        ("100", "C0", "NY", 1, 100),
        ("100", "C1", "NY", 1, 100),
    ]


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("system_table", SYSTEM_KEY),
        ("system_analysis_table", SYSTEM_KEY),
        ("area_table", AREA_KEY),
    ],
)
def test_part_files_are_globally_sorted_by_key(
    spark, odd_dir, tmp_path, configure, name, key
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    QUERIES[name](spark, odd_dir, str(tmp_path))
    part_files = sorted((tmp_path / name).glob("part-*"))
    keys = []
    for path in part_files:
        with path.open(newline="") as file:
            keys += [[row[column] for column in key] for row in csv.DictReader(file)]
    assert len(part_files) > 2 and keys == sorted(keys)


def test_area_overview_is_sorted_and_numbered_by_key(spark, odd_dir):
    rows = collect_rows(
        QUERIES["area_overview"](spark, odd_dir)["row_position", *AREA_KEY]
    )
    keys = sorted(row[1:] for row in rows)
    assert rows == [(position, *key) for position, key in enumerate(keys, 1)]


def test_zip3_matching_missing_marker_is_previewed_as_null_without_reordering(
    spark, make_inputs
):
    inputs = make_inputs(
        readings=[reading("A", "PFOA", 1.0)],
        service_zips=make_service_zips("A", "10001", "n/a x", "nan x", "zzz"),
        water_systems=[registered("A", "10")],
    )
    preview = QUERIES["published_area_preview"](spark, inputs.data_dir)
    assert collect_rows(preview["row_position", "zip3"]) == [
        *enumerate(["100", None, None, "zzz"], 1)
    ]


def test_load_command_assigns_row_numbers_and_overwrites_table(spark, tmp_path):
    header = "Remark,SampleID,CollectionDate," + FILES["readings.csv"].splitlines()[0]
    records = '"two\nlines",s,,007,1,C0,4,u,=,1e3,PR\r\n', "NA,s,,007,1,C0,4,u,<,,01\n"
    (tmp_path / "all.csv").write_text(header + "\n" + "".join(records * 2), newline="")
    for _ in range(2):
        main(["load", str(tmp_path / "all.csv"), str(tmp_path / "table")])
    df = spark.read.parquet(str(tmp_path / "table"))
    expected = [("two\nlines", "007", 1000.0, "PR"), (None, "007", None, "01")] * 2
    assert_same_rows(
        df.select(
            "row_position", "remark", "pwsid", "analytical_result_value", "state"
        ),
        [(position, *row) for position, row in enumerate(expected, 1)],
    )


def test_preview_command_preserves_leading_zeros(published, capsys):
    main(["preview", published[0].folder, "--rows", "2"])
    rows = [
        line.split("|")[1:4]
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ]
    assert [[cell.strip() for cell in row] for row in rows[1:]] == [
        ["1", "063", "C0"],
        ["2", "063", "C1"],
    ]


def test_title_case_headers(spark, published, tmp_path):
    systems = published[0].system_table()
    assert_same_rows(
        OutputPublisher(spark, str(tmp_path), True).write_system_table(systems), systems
    )
    header = (
        min(tmp_path.glob("system_table/part-*")).read_text().splitlines()[0].split(",")
    )
    assert header[:5] == [
        "PWSID",
        "Contaminant",
        "MeanConcentration",
        "MaxConcentration",
        "MRL",
    ]
    assert {"Zip3", "KnownPFASSources", "Src_UpstreamWWTP", "Src_PFASSpill"} < set(
        header
    )


def test_rerun_with_cli_options_overwrites_partial_output(
    spark, input_dir, published, tmp_path
):
    output_dir = shutil.copytree(published[0].folder, tmp_path / "published")
    (output_dir / "area_table" / "_temporary").mkdir()
    (output_dir / "area_table" / "part-99999.csv").write_text("half a row")
    renamed_dir = shutil.copytree(input_dir, tmp_path / "renamed")
    (renamed_dir / "readings.csv").rename(renamed_dir / "all.csv")

    options = [
        "--readings",
        "all.csv",
        "--complete-panels",
        "3",
        "--min-detections",
        "2",
    ]
    main(["publish", str(renamed_dir), str(output_dir), *options])
    areas = OutputPublisher(spark, str(output_dir)).area_table()
    assert_same_rows(
        areas.select("zip3", "contaminant", "num_systems"),
        [(zip3, name, 1) for zip3 in ("063", "100") for name in ("C0", "PFNA")],
    )


def test_invalid_input_fails_before_writing_output(spark, input_dir, tmp_path):
    invalid_dir = shutil.copytree(input_dir, tmp_path / "broken")
    (invalid_dir / "water_systems.csv").write_text("PWSID,GW_SW_CODE\n")
    with pytest.raises(
        SystemExit, match="water_systems.csv lacks .* population_served_count"
    ):
        main(["publish", str(invalid_dir), str(tmp_path / "published")])
    assert not (tmp_path / "published").exists()
