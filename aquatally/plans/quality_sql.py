"""DuckDB SQL equivalents of the queries in :mod:`aquatally.plans.quality`."""

from string import ascii_lowercase, ascii_uppercase

from aquatally.plans.cleaning_sql import SAMPLE_SUMMARY_SQL, SYSTEM_TABLE_SQL
from aquatally.plans.inputs_sql import (
    ANSWERS,
    CONTAMINANTS,
    PREFIXES,
    READINGS,
    SERVICE_ZIPS,
    WATER_SYSTEMS,
    cleaned_column,
    listed,
)
from aquatally.sources.schemas import TABLE_SCHEMAS, TEXT
from aquatally.vocabulary import SOURCE_CODES

UNREPAIRED_ROWS = rf"""(
    SELECT *, regexp_full_match(state, '\p{{Nd}}+') AS coded
    FROM ({SAMPLE_SUMMARY_SQL}) JOIN {PREFIXES} USING (pwsid))"""


def _column_profile(table: str, column: str) -> str:
    max_length = (
        "max(length(clean))"
        if TABLE_SCHEMAS[table][column].dataType == TEXT
        else "NULL"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS num_rows,
           count(*) - count(clean) AS num_missing, count(raw) - count(clean) AS num_markers,
           count(DISTINCT clean) AS num_distinct, {max_length}::BIGINT AS max_length
    FROM (SELECT {column} AS raw, {cleaned_column(table, column)} AS clean FROM {table})"""


INPUT_PROFILE_SQL = " UNION ALL ".join(
    _column_profile(table, column)
    for table in ("readings", "service_zips", "survey_answers", "water_systems")
    for column in TABLE_SCHEMAS[table].names
)

VALIDATE_READINGS_SQL = f"""
SELECT * FROM (
    SELECT seq, unnest([
        CASE WHEN pwsid IS NULL OR contaminant IS NULL THEN 'missing_key' END,
        CASE WHEN contaminant IS NOT NULL AND lab_method IS NULL THEN 'unknown_contaminant' END,
        CASE WHEN day IS NULL THEN 'bad_date' END,
        CASE WHEN day > received_at::DATE THEN 'future_date' END,
        CASE WHEN mrl IS NULL OR mrl <= 0 THEN 'bad_limit' END,
        CASE WHEN coalesce(analytical_results_sign, '') NOT IN ('<', '=') THEN 'odd_sign' END,
        CASE WHEN NOT detected AND analytical_result_value IS NOT NULL
             THEN 'censored_with_value' END,
        CASE WHEN detected AND analytical_result_value IS NULL THEN 'detection_without_value' END,
        CASE WHEN detected AND analytical_result_value < mrl THEN 'detection_below_limit' END
    ]) AS rule_name, pwsid, contaminant
    FROM {READINGS} LEFT JOIN {CONTAMINANTS} USING (contaminant))
WHERE rule_name IS NOT NULL"""

DEDUPLICATE_READINGS_SQL = f"""
SELECT seq, pwsid, sample_id, contaminant, mrl, analytical_results_sign, analytical_result_value,
       count(*) OVER versions AS num_versions,
       count(DISTINCT (mrl, analytical_results_sign, analytical_result_value)) OVER versions > 1
           AS conflicting
FROM (SELECT *, CASE WHEN sample_id || contaminant IS NULL THEN seq END AS alone FROM {READINGS})
WINDOW versions AS (PARTITION BY sample_id, contaminant, alone)
QUALIFY row_number() OVER (versions ORDER BY received_at DESC, seq DESC) = 1"""

READING_OUTLIERS_SQL = f"""
WITH centred AS (
    SELECT seq, pwsid, contaminant, analytical_result_value,
           median(analytical_result_value) OVER (PARTITION BY pwsid, contaminant) AS median_value
    FROM {READINGS}
    WHERE detected AND pwsid || contaminant IS NOT NULL AND analytical_result_value IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY pwsid, contaminant) >= 5),
spread AS (
    SELECT *, median(abs(analytical_result_value - median_value))
                  OVER (PARTITION BY pwsid, contaminant) AS median_deviation
    FROM centred)
SELECT *, 0.6745 * (analytical_result_value - median_value) / median_deviation AS score
FROM spread WHERE median_deviation > 0 AND abs(score) > 3.5"""

SYSTEM_KEY_AUDIT_SQL = f"""
SELECT pwsid, coalesce(r.n, 0) AS num_readings, coalesce(z.n, 0) AS num_zip_rows,
       coalesce(a.n, 0) AS num_survey_rows, coalesce(w.n, 0) AS num_registry_rows,
       CASE WHEN coalesce(r.usable, 0) = 0 THEN 'not_sampled'
            WHEN coalesce(z.usable, 0) = 0 THEN 'no_area'
            WHEN w.n IS NULL THEN 'not_registered'
            WHEN w.largest > 0 THEN 'linked' ELSE 'no_population' END AS link_status
FROM (SELECT pwsid, count(*) AS n, count(contaminant) AS usable FROM {READINGS} GROUP BY 1) r
FULL JOIN (SELECT pwsid, count(*) AS n, count(zipcode) AS usable FROM {SERVICE_ZIPS} GROUP BY 1) z
    USING (pwsid)
FULL JOIN (SELECT pwsid, count(*) AS n FROM {ANSWERS} GROUP BY 1) a USING (pwsid)
FULL JOIN (SELECT pwsid, count(*) AS n, max(population) AS largest
           FROM {WATER_SYSTEMS} GROUP BY 1) w
    USING (pwsid)
WHERE pwsid IS NOT NULL"""

REGISTRY_CONFLICTS_SQL = f"""
SELECT repeated.*, coalesce(num_areas, 0) AS num_areas
FROM (SELECT pwsid, count(*) AS num_rows,
             count(DISTINCT (population, gw_sw_code, connections)) AS num_variants,
             coalesce(sum(population) FILTER (population > 0), 0) AS counted_population,
             coalesce(max(population) FILTER (population > 0), 0) AS largest_population
      FROM {WATER_SYSTEMS} WHERE pwsid IS NOT NULL GROUP BY pwsid HAVING count(*) > 1) repeated
LEFT JOIN (SELECT pwsid, count(DISTINCT zip3) AS num_areas FROM ({SYSTEM_TABLE_SQL}) GROUP BY 1)
    USING (pwsid)"""

MIXED_LIMITS_AND_UNITS_SQL = f"""
SELECT pwsid, contaminant, count(*) AS num_readings, count(DISTINCT mrl) AS num_limits,
       count(DISTINCT units) AS num_units, count(DISTINCT state) AS num_states,
       min(mrl) AS min_mrl, max(mrl) AS max_mrl, list_sort(list_distinct(list(units))) AS unit_names
FROM {READINGS} WHERE pwsid IS NOT NULL AND contaminant IS NOT NULL
GROUP BY pwsid, contaminant HAVING greatest(num_limits, num_units, num_states) > 1"""

STATE_REPAIR_AUDIT_SQL = f"""
WITH placed AS MATERIALIZED {UNREPAIRED_ROWS},
votes AS (SELECT zip3, state, count(DISTINCT pwsid) AS n FROM placed WHERE NOT coded GROUP BY ALL),
choices AS (
    SELECT zip3, count(*) AS num_candidates, min(state) AS assigned_state,
           first(state ORDER BY n DESC, state) AS majority_state
    FROM votes GROUP BY zip3)
SELECT zip3, num_coded_systems, coalesce(num_candidates, 0) AS num_candidates,
       assigned_state, majority_state,
       CASE WHEN assigned_state IS NULL THEN 'unresolved'
            WHEN assigned_state = majority_state THEN 'agrees' ELSE 'differs' END AS verdict
FROM (SELECT zip3, count(DISTINCT pwsid) AS num_coded_systems FROM placed WHERE coded GROUP BY 1)
LEFT JOIN choices USING (zip3)"""

SURVEY_CONTRADICTIONS_SQL = f"""
WITH given AS (
    SELECT pwsid, count(*) AS num_answers,
        list_distinct(list(CASE WHEN question = 'PFASOccurrence' THEN response END)) AS occurrence,
        list_distinct(list(CASE WHEN question = 'PotentialPFASSources' THEN response END))
            AS sources,
        list_distinct(list(CASE WHEN question = 'PotentialPFASSourcesDetail' THEN response END))
            AS codes,
        list_distinct(list(CASE WHEN question = 'PFASTreatment' THEN response END)) AS treatment,
        bool_or(question = 'PFASTreatment' AND response IS NULL) AS blank
    FROM {ANSWERS} WHERE pwsid IS NOT NULL GROUP BY pwsid)
SELECT * FROM (
    SELECT pwsid, unnest([
        CASE WHEN list_has_all(occurrence, ['Yes', 'No']) THEN 'occurrence_conflict' END,
        CASE WHEN list_has_all(sources, ['Yes', 'No']) THEN 'sources_conflict' END,
        CASE WHEN NOT list_has_all(['Yes', 'DK', 'No'], occurrence || sources)
             THEN 'odd_answer' END,
        CASE WHEN list_has_any(codes, [{listed(SOURCE_CODES)}])
                  AND NOT list_contains(sources, 'Yes')
             THEN 'codes_without_yes' END,
        CASE WHEN NOT list_has_all([{listed(SOURCE_CODES)}], codes) THEN 'unknown_code' END,
        CASE WHEN list_contains(treatment, 'NMT') AND len(treatment) > 1
             THEN 'treatment_conflict' END,
        CASE WHEN blank AND list_has_all(['NMT'], treatment) THEN 'treatment_by_blank' END
    ]) AS finding, num_answers
    FROM given)
WHERE finding IS NOT NULL"""

SAMPLE_PANEL_GAPS_SQL = f"""
WITH samples AS (
    SELECT pwsid, sample_id, list_distinct(list(contaminant)) AS tested FROM {READINGS}
    WHERE pwsid IS NOT NULL AND sample_id IS NOT NULL GROUP BY pwsid, sample_id),
expected AS (SELECT *, unnest((SELECT list(c) FROM {CONTAMINANTS} c)) AS due FROM samples)
SELECT pwsid, sample_id, due.lab_method AS lab_method, count(*) AS num_expected,
       count(*) FILTER (list_contains(tested, due.contaminant)) AS num_reported,
       list_sort(list(due.contaminant) FILTER (NOT list_contains(tested, due.contaminant)))
           AS lacking
FROM expected GROUP BY 1, 2, 3 HAVING num_reported < num_expected"""

_NORMALIZED_PWSID = (
    f"translate(trim(pwsid, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"
)

RECOVER_SYSTEM_IDS_SQL = f"""
WITH registered AS (SELECT DISTINCT pwsid FROM {WATER_SYSTEMS} WHERE pwsid IS NOT NULL),
forms AS (
    SELECT {_NORMALIZED_PWSID} AS form, min(pwsid) AS respelled FROM registered
    GROUP BY form HAVING count(*) = 1),
named AS (
    SELECT seq, pwsid, sample_id, known IS NOT NULL AS is_registered,
           coalesce(known, respelled) AS system
    FROM {READINGS} LEFT JOIN registered r(known) ON known = pwsid
    LEFT JOIN forms ON form = {_NORMALIZED_PWSID}),
samples AS (
    SELECT sample_id, min(system) AS owner FROM named
    GROUP BY sample_id HAVING count(DISTINCT system) = 1)
SELECT seq, pwsid, sample_id, CASE WHEN pwsid IS NULL THEN owner ELSE system END AS recovered_pwsid,
       CASE WHEN recovered_pwsid IS NULL THEN 'unresolved' WHEN pwsid IS NULL THEN 'sample'
            ELSE 'spelling' END AS outcome
FROM named LEFT JOIN samples USING (sample_id) WHERE NOT is_registered"""
