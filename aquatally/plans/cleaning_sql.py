"""DuckDB SQL equivalents of the queries in :mod:`aquatally.plans.cleaning`."""

from aquatally.plans.inputs_sql import (
    ANSWERS,
    PREFIXES,
    READINGS,
    SERVICE_ZIPS,
    WATER_SYSTEMS,
    listed,
    text,
    weighted_mean,
)
from aquatally.sources.schemas import AREA_KEY, AREA_TABLE
from aquatally.vocabulary import (
    RARE_CONTAMINANTS,
    SOURCE_COLUMNS,
    SOURCE_FLAGS,
    TERRITORIES,
)

IS_RARE = f"contaminant IN ({listed(RARE_CONTAMINANTS)})"
IS_TERRITORY = f"coalesce(state IN ({listed(TERRITORIES)}), false)"


def build_summary_sql(readings_sql: str) -> str:
    """Build SQL that aggregates a readings subquery by system and contaminant."""
    return f"""
    SELECT pwsid, contaminant,
           avg(concentration) AS mean_concentration, max(concentration) AS max_concentration,
           arg_min(mrl, seq) AS mrl, arg_min(units, seq) AS units,
           avg(detected::INT) AS detection_rate, count(*) AS num_samples,
           count(*) FILTER (detected) AS num_detections, arg_min(state, seq) AS state
    FROM {readings_sql} WHERE pwsid IS NOT NULL AND contaminant IS NOT NULL
    GROUP BY pwsid, contaminant"""


def build_located_sql(summary_sql: str) -> str:
    """Build SQL that joins summary rows to ZIP prefixes and resolves numeric state codes."""
    return rf"""
    SELECT * EXCLUDE (coded) REPLACE (
        CASE WHEN coded THEN min(state) FILTER (NOT coded) OVER (PARTITION BY zip3) ELSE state END
        AS state)
    FROM (SELECT *, regexp_full_match(state, '\p{{Nd}}+') AS coded
          FROM ({summary_sql}) JOIN {PREFIXES} USING (pwsid))"""


def build_system_table_sql(located_sql: str) -> str:
    """Build SQL that joins survey features and excludes rare contaminants and territories."""
    flag_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in (*SOURCE_COLUMNS, "has_pfas_treatment")
    )
    return f"""
    SELECT located.*, prior_pfas, known_pfas_sources, {", ".join(flag_exprs)}
    FROM ({located_sql}) located LEFT JOIN ({SURVEY_FEATURES_SQL}) USING (pwsid)
    WHERE NOT {IS_RARE} AND NOT {IS_TERRITORY}"""


def build_area_table_sql(system_table_sql: str) -> str:
    """Build SQL that aggregates the system table by ZIP prefix and contaminant."""

    def build_mode_sql(name: str) -> str:
        return f"""(
        SELECT zip3, contaminant, first({name} ORDER BY votes DESC, {name}) AS usual_{name}
        FROM (SELECT zip3, contaminant, {name}, count(*) AS votes FROM pairs
              WHERE {name} IS NOT NULL GROUP BY ALL)
        GROUP BY zip3, contaminant)"""

    def build_answer_agg_sql(name: str) -> str:
        return f"""CASE WHEN bool_or({name} = 'Yes') THEN 'Yes'
                        WHEN bool_or({name} = 'DK') THEN 'DK'
                        WHEN count({name}) > 0 THEN 'No' END AS {name}"""

    return f"""
    WITH pairs AS MATERIALIZED (
        SELECT * FROM ({system_table_sql}) JOIN {WATER_SYSTEMS} USING (pwsid) WHERE population > 0)
    SELECT zip3, contaminant,
           {weighted_mean("mean_concentration")} AS mean_concentration,
           {weighted_mean("max_concentration")} AS max_concentration,
           first(mrl ORDER BY pwsid) AS mrl, first(units ORDER BY pwsid) AS units,
           {weighted_mean("detection_rate")} AS detection_rate,
           sum(num_samples)::BIGINT AS num_samples, sum(num_detections)::BIGINT AS num_detections,
           count(DISTINCT pwsid) AS num_systems, min(usual_state) AS state,
           sum(population) AS population_served,
           coalesce(sum(connections), 0) AS service_connections,
           min(usual_gw_sw_code) AS water_source_type,
           {build_answer_agg_sql("prior_pfas")}, {build_answer_agg_sql("known_pfas_sources")},
           max(has_pfas_treatment) AS has_pfas_treatment,
           {", ".join(f"{weighted_mean(name)} AS {name}" for name in SOURCE_COLUMNS)}
    FROM pairs
    LEFT JOIN {build_mode_sql("state")} USING (zip3, contaminant)
    LEFT JOIN {build_mode_sql("gw_sw_code")} USING (zip3, contaminant)
    GROUP BY zip3, contaminant"""


def _top_ranked_response(question: str) -> str:
    rank_expr = "coalesce(list_position(['Yes', 'DK', 'No'], response), 4)"
    return f"first(response ORDER BY {rank_expr}, seq) FILTER (question = '{question}')"


def _source_flag(code: str, name: str) -> str:
    predicate = f"question = 'PotentialPFASSourcesDetail' AND response = '{code}'"
    return f"(count(*) FILTER ({predicate}) > 0)::BIGINT AS {name}"


def _column_profile(position: int, name: str) -> str:
    distinct_count_expr = (
        f"count(DISTINCT {name})" if name in AREA_KEY else "NULL::BIGINT"
    )
    return f"""
    SELECT '{name}' AS column_name, {position}::BIGINT AS column_position,
           '{AREA_TABLE[name].dataType.simpleString()}' AS data_type, count(*) AS num_rows,
           41::BIGINT AS num_columns, count(*) - count({name}) AS num_missing,
           {distinct_count_expr} AS num_distinct
    FROM areas"""


IMPUTED_READINGS_SQL = f"""
SELECT seq, pwsid, collection_date, contaminant, mrl, units, analytical_results_sign,
       concentration, state, detected::BIGINT AS detected
FROM {READINGS}"""

REGISTRY_NUMBERS_SQL = f"""
SELECT pwsid, population AS population_served, gw_sw_code AS water_source_type,
       connections AS service_connections, coalesce(population > 0, false) AS has_weight
FROM {WATER_SYSTEMS}"""

SURVEY_FEATURES_SQL = f"""
SELECT pwsid, {_top_ranked_response("PFASOccurrence")} AS prior_pfas,
       {_top_ranked_response("PotentialPFASSources")} AS known_pfas_sources,
       {", ".join(_source_flag(code, name) for code, name in SOURCE_FLAGS.items())},
       bool_or(treats)::BIGINT AS has_pfas_treatment
FROM {ANSWERS} WHERE pwsid IS NOT NULL GROUP BY pwsid"""

SAMPLE_SUMMARY_SQL = build_summary_sql(READINGS)
LOCATED_SUMMARY_SQL = build_located_sql(SAMPLE_SUMMARY_SQL)
SYSTEM_TABLE_SQL = build_system_table_sql(LOCATED_SUMMARY_SQL)
AREA_TABLE_SQL = build_area_table_sql(SYSTEM_TABLE_SQL)

COVERAGE_COUNT_SQL = f"""
SELECT pwsid, contaminant, zip3, num_samples,
       count(*) OVER (PARTITION BY pwsid, zip3) AS num_contaminants
FROM ({LOCATED_SUMMARY_SQL})"""

FILTER_COMPLETE_COVERAGE_SQL = f"""
SELECT * FROM ({LOCATED_SUMMARY_SQL}) QUALIFY count(*) OVER (PARTITION BY pwsid, zip3) = 29"""

FILTER_LOW_DETECTION_SQL = f"""
SELECT *, (sum(num_detections) OVER (PARTITION BY contaminant))::BIGINT AS total_detections,
       total_detections >= 1000 AS kept
FROM ({LOCATED_SUMMARY_SQL})"""

DROP_UNRESOLVED_STATES_SQL = (
    f"SELECT * FROM ({LOCATED_SUMMARY_SQL}) WHERE state IS NOT NULL"
)

AREA_TABLE_STRICT_SQL = build_area_table_sql(
    build_system_table_sql(
        f"SELECT * FROM ({FILTER_COMPLETE_COVERAGE_SQL}) WHERE state IS NOT NULL"
    )
)

PUBLISHED_AREA_PREVIEW_SQL = f"""
SELECT * REPLACE ({text("zip3")} AS zip3)
FROM (SELECT row_number() OVER (ORDER BY zip3, contaminant) AS row_position, *
      FROM ({AREA_TABLE_SQL}) QUALIFY row_position <= 50)"""

SYSTEM_ANALYSIS_TABLE_SQL = f"""
SELECT * EXCLUDE (has_weight)
FROM ({SYSTEM_TABLE_SQL}) LEFT JOIN ({REGISTRY_NUMBERS_SQL}) USING (pwsid)"""

CLEAN_AND_PUBLISH_SQL = f"""
SELECT output_name, contaminant, count(*) AS num_rows, count(DISTINCT zip3) AS num_areas,
       sum(num_samples)::BIGINT AS num_samples, sum(num_detections)::BIGINT AS num_detections,
       count(*) - count(mean_concentration) AS num_null_means,
       sum(mean_concentration) AS sum_of_means
FROM (SELECT 'system' AS output_name, * FROM ({SYSTEM_TABLE_SQL})
      UNION ALL BY NAME SELECT 'area' AS output_name, * FROM ({AREA_TABLE_SQL}))
GROUP BY output_name, contaminant"""

DETECTION_RANKING_SQL = f"""
SELECT *, rank() OVER (ORDER BY num_detections DESC) AS detection_rank
FROM (SELECT contaminant, sum(num_detections)::BIGINT AS num_detections
      FROM ({LOCATED_SUMMARY_SQL}) GROUP BY contaminant)"""

AREA_TABLE_PROFILE_SQL = f"""
WITH areas AS MATERIALIZED ({AREA_TABLE_SQL})
{" UNION ALL ".join(_column_profile(*column) for column in enumerate(AREA_TABLE.names, 1))}"""

AREA_POPULATION_SUMMARY_SQL = f"""
SELECT count(*) AS num_rows, avg(population_served) AS mean_population,
       stddev_samp(population_served) AS std_population, min(population_served) AS min_population,
       quantile_cont(population_served, 0.25) AS p25, quantile_cont(population_served, 0.5) AS p50,
       quantile_cont(population_served, 0.75) AS p75, max(population_served) AS max_population
FROM ({AREA_TABLE_SQL})"""

ROW_ATTRITION_SQL = f"""
WITH located AS MATERIALIZED ({LOCATED_SUMMARY_SQL}),
stages(stage_number, stage, rows_in, rows_kept) AS (
    SELECT 1::BIGINT, 'missing_key', count(*), count(pwsid || contaminant) FROM {READINGS}
    UNION ALL
    SELECT 2, 'missing_area', count(*), count(zip3)
    FROM ({SAMPLE_SUMMARY_SQL})
    LEFT JOIN (SELECT DISTINCT pwsid, substr(zipcode, 1, 3) AS zip3 FROM {SERVICE_ZIPS})
        USING (pwsid)
    UNION ALL
    SELECT 3, 'excluded_contaminant', count(*), count(*) FILTER (NOT {IS_RARE}) FROM located
    UNION ALL
    SELECT 4, 'territory', count(*), count(*) FILTER (NOT {IS_TERRITORY})
    FROM located WHERE NOT {IS_RARE}
    UNION ALL
    SELECT 5, 'no_population', count(*), count(*) FILTER (population > 0)
    FROM located LEFT JOIN {WATER_SYSTEMS} USING (pwsid) WHERE NOT {IS_RARE} AND NOT {IS_TERRITORY})
SELECT stage_number, stage, rows_in, rows_in - rows_kept AS rows_dropped, rows_kept FROM stages"""
