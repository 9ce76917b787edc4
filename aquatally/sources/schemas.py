"""Schema definitions for the input tables and the two published tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from aquatally.vocabulary import SOURCE_COLUMNS

TEXT = StringType()
REAL = DoubleType()
WHOLE = LongType()
DAY, MOMENT = DateType(), TimestampNTZType()

SAMPLE_KEY = ("pwsid", "sample_id")
RESULT_KEY = ("sample_id", "contaminant")
SUMMARY_KEY = ("pwsid", "contaminant")
SYSTEM_KEY = ("pwsid", "contaminant", "zip3")
AREA_KEY = ("zip3", "contaminant")


def _build_schema(non_nullable: tuple[str, ...] = (), **types: DataType) -> StructType:
    return StructType(
        [StructField(name, types[name], name not in non_nullable) for name in types]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


_RESULT_TYPES = {
    "pwsid": TEXT,
    "facility_id": TEXT,
    "sample_id": TEXT,
    "collection_date": TEXT,
    "contaminant": TEXT,
    "mrl": REAL,
    "units": TEXT,
    "analytical_results_sign": TEXT,
    "analytical_result_value": REAL,
    "state": TEXT,
}
_REGISTRY_VALUE_TYPES = {
    "population_served_count": TEXT,
    "gw_sw_code": TEXT,
    "service_connections_count": TEXT,
}
_MEASURE_TYPES = {
    "mean_concentration": REAL,
    "max_concentration": REAL,
    "mrl": REAL,
    "units": TEXT,
    "detection_rate": REAL,
    "num_samples": WHOLE,
    "num_detections": WHOLE,
}

# Lab-reported result columns, excluding ingestion metadata.
RESULT_COLUMNS = tuple(_RESULT_TYPES)

READINGS = _build_schema(
    ("seq", "received_at"), seq=WHOLE, **_RESULT_TYPES, remark=TEXT, received_at=MOMENT
)
SERVICE_ZIPS = _build_schema(pwsid=TEXT, zipcode=TEXT)
SURVEY_ANSWERS = _build_schema(
    ("seq", "received_at"),
    seq=WHOLE,
    pwsid=TEXT,
    sample_id=TEXT,
    additional_data_element=TEXT,
    response=TEXT,
    other_text=TEXT,
    received_at=MOMENT,
)
WATER_SYSTEMS = _build_schema(
    pwsid=TEXT,
    pws_name=TEXT,
    state_code=TEXT,
    pws_activity_code=TEXT,
    owner_type_code=TEXT,
    **_REGISTRY_VALUE_TYPES,
)
REGISTRY_FILINGS = _build_schema(
    ("seq",), seq=WHOLE, pwsid=TEXT, effective_date=DAY, **_REGISTRY_VALUE_TYPES
)
READING_REVISIONS = _build_schema(
    ("revision_id",),
    revision_id=WHOLE,
    revision_kind=TEXT,
    revised_at=MOMENT,
    **_RESULT_TYPES,
)
LAB_FILES = _build_schema(("file_name",), file_name=TEXT, body=TEXT)
CONTAMINANTS = _build_schema(
    ("contaminant", "lab_method"),
    contaminant=TEXT,
    lab_method=TEXT,
    screening_level=REAL,
)

TABLE_SCHEMAS = {
    "readings": READINGS,
    "service_zips": SERVICE_ZIPS,
    "survey_answers": SURVEY_ANSWERS,
    "water_systems": WATER_SYSTEMS,
    "registry_filings": REGISTRY_FILINGS,
    "reading_revisions": READING_REVISIONS,
    "lab_files": LAB_FILES,
    "contaminants": CONTAMINANTS,
}

SUMMARY = _build_schema(pwsid=TEXT, contaminant=TEXT, **_MEASURE_TYPES, state=TEXT)
SYSTEM_TABLE = _build_schema(
    SYSTEM_KEY,
    pwsid=TEXT,
    contaminant=TEXT,
    **_MEASURE_TYPES,
    state=TEXT,
    zip3=TEXT,
    prior_pfas=TEXT,
    known_pfas_sources=TEXT,
    **dict.fromkeys(SOURCE_COLUMNS, WHOLE),
    has_pfas_treatment=WHOLE,
)
AREA_TABLE = _build_schema(
    AREA_KEY,
    zip3=TEXT,
    contaminant=TEXT,
    **_MEASURE_TYPES,
    num_systems=WHOLE,
    state=TEXT,
    population_served=REAL,
    service_connections=REAL,
    water_source_type=TEXT,
    prior_pfas=TEXT,
    known_pfas_sources=TEXT,
    has_pfas_treatment=WHOLE,
    **dict.fromkeys(SOURCE_COLUMNS, REAL),
)
