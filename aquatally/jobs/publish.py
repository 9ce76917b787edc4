"""Batch job that cleans four delimited files and publishes the system and area tables as CSV."""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from aquatally.functions.values import text_or_null
from aquatally.operators.answers import (
    build_packed_features,
    unpack_sources,
    with_packed_features,
)
from aquatally.operators.exclusions import (
    STANDARD_RULES,
    ExclusionRules,
    apply_exclusion_rules,
    rank_by_detections,
)
from aquatally.operators.geography import (
    fan_out_to_prefixes,
    assign_locations,
    get_served_prefixes,
)
from aquatally.operators.profiling import describe_column, profile_table
from aquatally.operators.rollup import roll_up_to_areas
from aquatally.operators.summaries import summarize_readings
from aquatally.sources.delimited import read_delimited, read_published, write_delimited
from aquatally.sources.outputs import write_table
from aquatally.sources.schemas import (
    AREA_KEY,
    AREA_TABLE,
    SYSTEM_KEY,
    SYSTEM_TABLE,
    TABLE_SCHEMAS,
    select_fields,
)
from aquatally.sources.tables import read_raw_table
from aquatally.workspace import materialize, run_concurrently


class InputFile(NamedTuple):
    """File name, format and required columns for one of the job's inputs."""

    file_name: str
    separator: str
    columns: tuple[str, ...]
    order_column: str | None = None


INPUT_FILES = {
    "readings": InputFile(
        "readings.csv",
        ",",
        (
            "pwsid",
            "contaminant",
            "mrl",
            "units",
            "analytical_results_sign",
            "analytical_result_value",
            "state",
        ),
        order_column="seq",
    ),
    "service_zips": InputFile("service_zips.tsv", "\t", ("pwsid", "zipcode")),
    "survey_answers": InputFile(
        "survey_answers.tsv",
        "\t",
        ("pwsid", "additional_data_element", "response"),
        order_column="seq",
    ),
    "water_systems": InputFile(
        "water_systems.csv",
        ",",
        ("pwsid", "population_served_count", "gw_sw_code", "service_connections_count"),
    ),
}

MAIN_AREA_COLUMNS = (
    *AREA_KEY,
    "mean_concentration",
    "max_concentration",
    "state",
    "num_systems",
    "population_served",
)

_REGISTRY_COLUMNS = ("population_served", "water_source_type", "service_connections")
_ANALYSIS_TABLE = StructType(
    [
        *SYSTEM_TABLE,
        *(StructField(name, AREA_TABLE[name].dataType) for name in _REGISTRY_COLUMNS),
    ]
)

# Overrides for words that need more than simple capitalisation in title-case headers.
_TITLE_WORDS = {
    "pwsid": "PWSID",
    "mrl": "MRL",
    "pfas": "PFAS",
    "wwtp": "WWTP",
    "src": "Src_",
}


class OutputPublisher:
    """Write and read the published tables and their reports in an output directory.

    Tables are written as CSV with a header row, sorted by key. With ``title_case``, their files
    use headers such as ``MeanConcentration``.
    """

    def __init__(self, spark: SparkSession, folder: str, title_case: bool = False):
        self.spark = spark
        self.folder = folder
        self._header = title_case_header if title_case else str

    def write_system_table(self, df: DataFrame) -> DataFrame:
        """Overwrite the system table and read it back."""
        self._write("system_table", df.orderBy(*SYSTEM_KEY))
        return self.system_table()

    def write_area_table(self, df: DataFrame) -> DataFrame:
        """Overwrite the area table and read it back."""
        self._write("area_table", df.orderBy(*AREA_KEY))
        return self.area_table()

    def write_analysis_table(self, df: DataFrame) -> DataFrame:
        """Overwrite the analysis table (system table plus registry columns) and read it back."""
        self._write("system_analysis_table", df.orderBy(*SYSTEM_KEY))
        return self._read("system_analysis_table", _ANALYSIS_TABLE)

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report and read it back."""
        path = f"{self.folder}/reports/{name}"
        write_delimited(df, path)
        return read_published(self.spark, path, df.schema)

    def system_table(self) -> DataFrame:
        """Read the system table: one row per water system, contaminant and ZIP prefix."""
        return self._read("system_table", SYSTEM_TABLE)

    def area_table(self) -> DataFrame:
        """Read the area table: one row per ZIP prefix and contaminant."""
        return self._read("area_table", AREA_TABLE)

    def preview(self, num_rows: int = 50) -> DataFrame:
        """Return the first rows of the area table, numbered from 1.

        Missing-value markers in the key columns are replaced with null.
        """
        position = F.row_number().over(Window.orderBy(*AREA_KEY)).cast("long")
        first_rows = self.area_table().orderBy(*AREA_KEY).limit(num_rows)
        numbered = first_rows.select(position.alias("row_position"), "*")
        return numbered.withColumns({name: text_or_null(name) for name in AREA_KEY})

    def first_areas(self) -> DataFrame:
        """Return the main columns of the area table's first five rows as a quick sanity check."""
        return self.area_table().select(*MAIN_AREA_COLUMNS).orderBy(*AREA_KEY).limit(5)

    def totals(self) -> DataFrame:
        """Compute control totals per published table and contaminant for reconciliation."""
        columns = (*AREA_KEY, "num_samples", "num_detections", "mean_concentration")
        systems = self.system_table().select(
            F.lit("system").alias("output_name"), *columns
        )
        areas = self.area_table().select(F.lit("area").alias("output_name"), *columns)
        return (
            systems.union(areas)
            .groupBy("output_name", "contaminant")
            .agg(
                F.count("*").alias("num_rows"),
                F.count_distinct("zip3").alias("num_areas"),
                F.sum("num_samples").alias("num_samples"),
                F.sum("num_detections").alias("num_detections"),
                F.count_if(F.isnull("mean_concentration")).alias("num_null_means"),
                F.sum("mean_concentration").alias("sum_of_means"),
            )
        )

    def _write(self, name: str, df: DataFrame) -> None:
        write_delimited(
            df.toDF(*map(self._header, df.columns)), f"{self.folder}/{name}"
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        fields = [
            StructField(self._header(f.name), f.dataType, f.nullable) for f in schema
        ]
        df = read_published(self.spark, f"{self.folder}/{name}", StructType(fields))
        return df.toDF(*schema.names)


def title_case_header(column: str) -> str:
    """Convert a column name to title case, such as ``PriorPFAS`` or ``Src_MilitaryBase``."""
    return "".join(
        _TITLE_WORDS.get(word, word.capitalize()) for word in column.split("_")
    )


def publish(
    input_dir: str,
    publisher: OutputPublisher,
    rules: ExclusionRules = STANDARD_RULES,
    file_names: Mapping[str, str] | None = None,
    encoding: str = "UTF-8",
) -> dict[str, DataFrame]:
    """Clean the files in ``input_dir``, publish both tables and return the reports by name.

    ``file_names`` overrides the default file names in :data:`INPUT_FILES`. All four files are
    parsed once and validated before anything is published. Every output is fully overwritten, so
    an interrupted run is safe to retry.
    """
    spark = publisher.spark

    def read(name: str) -> DataFrame:
        return read_input(
            spark, input_dir, name, (file_names or {}).get(name), encoding
        )

    readings, service_zips, answers, water_systems = run_concurrently(
        spark, *(partial(read, name) for name in INPUT_FILES)
    )
    summary, prefixes, features, registry = run_concurrently(
        spark,
        lambda: materialize(summarize_readings(readings)),
        lambda: materialize(get_served_prefixes(service_zips)),
        lambda: materialize(build_packed_features(answers)),
        lambda: materialize(water_systems),
    )
    filtered = materialize(
        apply_exclusion_rules(assign_locations(summary, prefixes), rules)
    )
    system_table = unpack_sources(with_packed_features(filtered, features))
    _, areas = run_concurrently(
        spark,
        lambda: publisher.write_system_table(system_table),
        lambda: publisher.write_area_table(
            roll_up_to_areas(filtered, features, registry)
        ),
    )
    reports = {
        "detection_ranking": rank_by_detections(fan_out_to_prefixes(summary, prefixes)),
        "area_table_profile": profile_table(areas, count_distinct=AREA_KEY),
        "population_served": describe_column(areas, "population_served"),
        "first_areas": publisher.first_areas(),
    }
    writes = (partial(publisher.write_report, *report) for report in reports.items())
    return dict(zip(reports, run_concurrently(spark, *writes)))


def read_input(
    spark: SparkSession,
    input_dir: str,
    name: str,
    file_name: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read the required columns from one of the job's delimited input files."""
    spec = INPUT_FILES[name]
    path = f"{input_dir}/{file_name or spec.file_name}"
    schema = select_fields(TABLE_SCHEMAS[name], *spec.columns)
    return read_delimited(
        spark, path, schema, spec.separator, encoding, spec.order_column
    )


def load_readings(
    spark: SparkSession, input_path: str, table_path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Overwrite a typed Parquet table with the readings from a CSV file and return the table.

    ``row_position`` is each record's one-based position in the file.
    """
    source_columns = [
        name
        for name in TABLE_SCHEMAS["readings"].names
        if name not in ("seq", "received_at")
    ]
    schema = select_fields(TABLE_SCHEMAS["readings"], *source_columns)
    records = read_delimited(
        spark,
        input_path,
        schema,
        encoding=encoding,
        order_column="row_position",
        numbered=True,
    )
    return write_table(records.select("row_position", *source_columns), table_path)


def export_inputs(
    spark: SparkSession,
    data_dir: str,
    input_dir: str,
    table_names: Iterable[str] = INPUT_FILES,
    compression: str | None = None,
) -> None:
    """Export the raw Parquet tables in ``data_dir`` as the job's delimited input files.

    Tables with an order column are sorted by that column, which is then dropped.
    """

    def export_table(name: str) -> None:
        spec = INPUT_FILES[name]
        df = read_raw_table(spark, data_dir, name)
        if spec.order_column:
            df = df.orderBy(spec.order_column).drop(spec.order_column)
        path = f"{input_dir}/{spec.file_name}"
        write_delimited(df, path, spec.separator, compression=compression)

    run_concurrently(spark, *(partial(export_table, name) for name in table_names))
