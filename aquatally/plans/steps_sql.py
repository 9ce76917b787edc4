"""DuckDB SQL equivalents of the queries in :mod:`aquatally.plans.steps`."""

from aquatally.plans.cleaning_sql import (
    AREA_TABLE_PROFILE_SQL,
    AREA_TABLE_SQL,
    DETECTION_RANKING_SQL,
    IMPUTED_READINGS_SQL,
    IS_RARE,
    IS_TERRITORY,
    LOCATED_SUMMARY_SQL,
    REGISTRY_NUMBERS_SQL,
    SAMPLE_SUMMARY_SQL,
    SURVEY_FEATURES_SQL,
    SYSTEM_ANALYSIS_TABLE_SQL,
    SYSTEM_TABLE_SQL,
)
from aquatally.plans.inputs_sql import (
    ANSWERS,
    PREFIXES,
    READINGS,
    SERVICE_ZIPS,
    WATER_SYSTEMS,
)
from aquatally.plans.quality_sql import UNREPAIRED_ROWS
from aquatally.vocabulary import SOURCE_COLUMNS

_USED_COLUMNS = "pwsid, contaminant, mrl, units, analytical_results_sign, analytical_result_value, state"
_SOURCE_FLAG_COLUMNS = ", ".join(SOURCE_COLUMNS)


def _select_summary_columns(columns: str) -> str:
    return f"SELECT pwsid, contaminant, {columns} FROM ({SAMPLE_SUMMARY_SQL})"


def _select_area_columns(columns: str) -> str:
    return f"SELECT zip3, contaminant, {columns} FROM ({AREA_TABLE_SQL})"


READINGS_FROM_CSV_SQL = f"SELECT {_USED_COLUMNS} FROM {READINGS}"
ANSWERS_FROM_TSV_SQL = f"SELECT pwsid, additional_data_element, response FROM {ANSWERS}"
REGISTRY_FROM_CSV_SQL = f"""
SELECT pwsid, population_served_count, gw_sw_code, service_connections_count FROM {WATER_SYSTEMS}"""

USED_READING_COLUMNS_SQL = f"SELECT {_USED_COLUMNS}, collection_date FROM {READINGS}"
SUBSTITUTE_VALUES_SQL = f"""
SELECT contaminant, mrl, count(*) AS count, mrl / sqrt(2) AS substitute
FROM {READINGS} GROUP BY contaminant, mrl"""
IMPUTED_CONCENTRATIONS_SQL = f"SELECT seq, concentration FROM ({IMPUTED_READINGS_SQL})"
DETECTION_FLAGS_SQL = f"SELECT seq, detected FROM ({IMPUTED_READINGS_SQL})"

SYSTEM_MEANS_SQL = _select_summary_columns("mean_concentration")
SYSTEM_MAXIMA_SQL = _select_summary_columns("max_concentration")
SYSTEM_FIRST_VALUES_SQL = _select_summary_columns("mrl, units, state")
SYSTEM_DETECTION_RATES_SQL = _select_summary_columns("detection_rate")
SYSTEM_SAMPLE_COUNTS_SQL = _select_summary_columns("num_samples")
SYSTEM_DETECTION_COUNTS_SQL = _select_summary_columns("num_detections")

ZIP_PREFIXES_SQL = f"SELECT *, substr(zipcode, 1, 3) AS zip3 FROM {SERVICE_ZIPS}"
SYSTEM_PREFIXES_SQL = f"SELECT * FROM {PREFIXES}"
FANNED_OUT_SUMMARY_SQL = f"""
SELECT * FROM ({SAMPLE_SUMMARY_SQL})
LEFT JOIN (SELECT DISTINCT pwsid, zip3 FROM ({ZIP_PREFIXES_SQL})) USING (pwsid)"""
PLACED_SUMMARY_SQL = f"SELECT * EXCLUDE (coded) FROM {UNREPAIRED_ROWS}"
REGION_CODES_SQL = _select_summary_columns(
    r"state, regexp_full_match(state, '\p{Nd}+') AS is_region_code"
)
CANDIDATE_STATES_SQL = (
    f"SELECT DISTINCT zip3, state FROM {UNREPAIRED_ROWS} WHERE NOT coded"
)
CHOSEN_STATES_SQL = f"""
SELECT zip3, min(state) AS prefix_state FROM ({CANDIDATE_STATES_SQL}) GROUP BY zip3"""

DETECTION_TOTALS_SQL = (
    f"SELECT contaminant, num_detections FROM ({DETECTION_RANKING_SQL})"
)
WITHOUT_RARE_CONTAMINANTS_SQL = (
    f"SELECT * FROM ({LOCATED_SUMMARY_SQL}) WHERE NOT {IS_RARE}"
)
WITHOUT_TERRITORIES_SQL = (
    f"SELECT * FROM ({LOCATED_SUMMARY_SQL}) WHERE NOT {IS_TERRITORY}"
)

ANSWER_PRIORITIES_SQL = f"""
SELECT seq, response,
       CASE response WHEN 'Yes' THEN 2 WHEN 'DK' THEN 1 WHEN 'No' THEN 0 ELSE -1 END::BIGINT
           AS priority
FROM {ANSWERS}"""
BEST_ANSWERS_SQL = (
    f"SELECT pwsid, prior_pfas, known_pfas_sources FROM ({SURVEY_FEATURES_SQL})"
)
SOURCE_ANSWERS_SQL = f"""
SELECT seq, pwsid, response FROM {ANSWERS} WHERE question = 'PotentialPFASSourcesDetail'"""
SOURCE_CODE_SETS_SQL = f"""
SELECT pwsid, list_sort(list_distinct(list(response))) AS codes
FROM ({SOURCE_ANSWERS_SQL}) WHERE pwsid IS NOT NULL GROUP BY pwsid"""
SOURCE_FLAG_COLUMNS_SQL = (
    f"SELECT pwsid, {_SOURCE_FLAG_COLUMNS} FROM ({SURVEY_FEATURES_SQL})"
)
TREATMENT_ANSWERS_SQL = f"""
SELECT seq, response, treats::BIGINT AS treats FROM {ANSWERS} WHERE question = 'PFASTreatment'"""
SYSTEM_TREATMENT_SQL = f"SELECT pwsid, has_pfas_treatment FROM ({SURVEY_FEATURES_SQL})"

SYSTEM_ROWS_WITH_ANSWERS_SQL = SYSTEM_TABLE_SQL
SYSTEM_ROWS_WITHOUT_FLAGS_SQL = (
    f"SELECT * EXCLUDE ({_SOURCE_FLAG_COLUMNS}) FROM ({SYSTEM_TABLE_SQL})"
)
SYSTEM_ROW_FLAGS_SQL = f"""
SELECT pwsid, contaminant, zip3, {_SOURCE_FLAG_COLUMNS}, has_pfas_treatment FROM ({SYSTEM_TABLE_SQL})"""

PARSED_POPULATIONS_SQL = f"""
SELECT pwsid, population_served_count, population AS population_served FROM {WATER_SYSTEMS}"""
REGISTRY_UNDER_PUBLISHED_NAMES_SQL = (
    f"SELECT * EXCLUDE (has_weight) FROM ({REGISTRY_NUMBERS_SQL})"
)
SYSTEM_ROWS_WITH_REGISTRY_SQL = SYSTEM_ANALYSIS_TABLE_SQL
WEIGHTED_SYSTEM_ROWS_SQL = (
    f"FROM ({SYSTEM_ANALYSIS_TABLE_SQL}) WHERE population_served > 0"
)

AREA_ROWS_SQL = AREA_TABLE_SQL
AREA_MEANS_SQL = _select_area_columns(
    "mean_concentration, max_concentration, detection_rate"
)
AREA_SOURCE_SHARES_SQL = _select_area_columns(_SOURCE_FLAG_COLUMNS)
AREA_LIMITS_AND_UNITS_SQL = _select_area_columns("mrl, units")
AREA_TOTALS_SQL = _select_area_columns(
    "num_samples, num_detections, population_served, service_connections"
)
AREA_SYSTEM_COUNTS_SQL = _select_area_columns("num_systems")
AREA_STATES_SQL = _select_area_columns("state")
AREA_WATER_SOURCES_SQL = _select_area_columns("water_source_type")
AREA_ANSWERS_SQL = _select_area_columns("prior_pfas, known_pfas_sources")
AREA_TREATMENT_SQL = _select_area_columns("has_pfas_treatment")
AREA_OVERVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY zip3, contaminant) AS row_position, zip3, contaminant,
       mean_concentration, max_concentration, state, num_systems, population_served
FROM ({AREA_TABLE_SQL})"""

AREA_TABLE_SHAPE_SQL = (
    f"SELECT DISTINCT num_rows, num_columns FROM ({AREA_TABLE_PROFILE_SQL})"
)
AREA_TABLE_COLUMNS_SQL = f"""
SELECT column_name, data_type, num_missing FROM ({AREA_TABLE_PROFILE_SQL})"""
AREA_TABLE_GAPS_SQL = f"""
SELECT column_name, num_missing FROM ({AREA_TABLE_PROFILE_SQL}) WHERE num_missing > 0"""
AREA_TABLE_CARDINALITY_SQL = f"""
SELECT column_name, num_distinct FROM ({AREA_TABLE_PROFILE_SQL}) WHERE num_distinct IS NOT NULL"""
