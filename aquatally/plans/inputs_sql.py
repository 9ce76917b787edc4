"""DuckDB subqueries for the cleaned input tables. The raw tables must be registered by name."""

from collections.abc import Iterable

from aquatally.sources.schemas import REAL, TABLE_SCHEMAS, TEXT
from aquatally.vocabulary import MISSING_MARKERS


def listed(values: Iterable[str]) -> str:
    """Format strings as comma-separated, escaped SQL literals."""
    return ", ".join("'" + value.replace("'", "''") + "'" for value in values)


def text(value: str) -> str:
    """Build a SQL expression that replaces missing-value markers with null."""
    return f"CASE WHEN {value} NOT IN ({listed(MISSING_MARKERS)}) THEN {value} END"


def finite(value: str) -> str:
    """Build a SQL expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(value: str) -> str:
    """Build a SQL expression that parses a string as a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = finite(f"try_cast(trim({value}) AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN {parsed} END"


def weighted_mean(value: str, weight: str = "population") -> str:
    """Build a SQL expression for a weighted mean that is null if any value is null."""
    return f"CASE WHEN count({value}) = count(*) THEN sum({value} * {weight}) / sum({weight}) END"


def cleaned_column(table: str, name: str) -> str:
    """Build a SQL expression that normalizes an input column's missing values to null."""
    field = TABLE_SCHEMAS[table][name]
    clean_fn = {TEXT: text, REAL: finite}.get(field.dataType)
    return clean_fn(name) if clean_fn and field.nullable else name


def _build_cleaned_subquery(table: str, *derived_exprs: str) -> str:
    columns = ", ".join(
        f"{cleaned_column(table, name)} AS {name}"
        for name in TABLE_SCHEMAS[table].names
    )
    return f"(SELECT {', '.join(['*', *derived_exprs])} FROM (SELECT {columns} FROM {table}))"


_DAY = """CASE
    WHEN regexp_full_match(collection_date, '(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(collection_date, '%Y-%m-%d')::DATE
    WHEN regexp_full_match(collection_date, '[0-9]{1,2}/[0-9]{1,2}/(19|20)[0-9]{2}')
        THEN try_strptime(collection_date, '%m/%d/%Y')::DATE
END"""
_COUNTS = (
    f"{number('population_served_count')} AS population",
    f"{number('service_connections_count')} AS connections",
)

READINGS = _build_cleaned_subquery(
    "readings",
    "analytical_results_sign IS DISTINCT FROM '<' AS detected",
    "CASE WHEN detected THEN analytical_result_value ELSE mrl / sqrt(2) END AS concentration",
    f"{_DAY} AS day",
    "date_trunc('quarter', day)::DATE AS quarter_start",
)
ANSWERS = _build_cleaned_subquery(
    "survey_answers",
    "additional_data_element AS question",
    "coalesce(question = 'PFASTreatment' AND response IS DISTINCT FROM 'NMT', false) AS treats",
)
SERVICE_ZIPS = _build_cleaned_subquery("service_zips")
WATER_SYSTEMS = _build_cleaned_subquery("water_systems", *_COUNTS)
FILINGS = _build_cleaned_subquery("registry_filings", *_COUNTS)
REVISIONS = _build_cleaned_subquery("reading_revisions")
CONTAMINANTS = _build_cleaned_subquery("contaminants")

PREFIXES = f"""(
    SELECT DISTINCT pwsid, substr(zipcode, 1, 3) AS zip3 FROM {SERVICE_ZIPS}
    WHERE pwsid IS NOT NULL AND zipcode IS NOT NULL)"""

ZIPS = f"""(
    SELECT DISTINCT pwsid, substr(zipcode, 1, 5) AS zip5 FROM {SERVICE_ZIPS}
    WHERE pwsid IS NOT NULL AND regexp_full_match(zip5, '[0-9]{{5}}') AND zip5 <> '00000')"""

POPULATIONS = f"""(
    SELECT pwsid, max(population) AS population FROM {WATER_SYSTEMS}
    WHERE pwsid IS NOT NULL AND population > 0 GROUP BY pwsid)"""

SIZE_CLASS = """CASE
    WHEN population <= 3300 THEN 'small' WHEN population <= 10000 THEN 'medium' ELSE 'large' END"""
