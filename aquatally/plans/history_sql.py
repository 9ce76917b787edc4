"""DuckDB SQL equivalents of the queries in :mod:`aquatally.plans.history`."""

from aquatally.plans.cleaning_sql import (
    AREA_TABLE_SQL,
    build_area_table_sql,
    build_located_sql,
    build_summary_sql,
    build_system_table_sql,
)
from aquatally.plans.inputs_sql import FILINGS, READINGS, REVISIONS
from aquatally.sources.schemas import RESULT_COLUMNS

MERGE_READING_REVISIONS_SQL = f"""
WITH winners AS MATERIALIZED (
    SELECT * FROM {REVISIONS}
    WHERE sample_id || contaminant IS NOT NULL AND revision_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY sample_id, contaminant
                               ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1)
SELECT 'reading' AS origin, seq AS origin_id, {", ".join(RESULT_COLUMNS)}
FROM {READINGS} ANTI JOIN winners USING (sample_id, contaminant)
UNION ALL
SELECT 'revision', revision_id, {", ".join(RESULT_COLUMNS)}
FROM winners WHERE revision_kind = 'upsert'"""

_REVISED_READINGS = f"""(
    SELECT *, row_number() OVER (ORDER BY origin, origin_id) AS seq,
           analytical_results_sign IS DISTINCT FROM '<' AS detected,
           CASE WHEN detected THEN analytical_result_value ELSE mrl / sqrt(2) END AS concentration
    FROM ({MERGE_READING_REVISIONS_SQL}))"""

REVISED_AREA_TABLE_SQL = build_area_table_sql(
    build_system_table_sql(build_located_sql(build_summary_sql(_REVISED_READINGS)))
)

REFRESH_AREA_TABLE_SQL = f"""
SELECT zip3, contaminant,
       CASE WHEN o.num_systems IS NULL THEN 'added' WHEN n.num_systems IS NULL THEN 'removed'
            ELSE 'both' END AS presence,
       o.num_systems AS old_num_systems, n.num_systems AS new_num_systems,
       o.num_samples AS old_num_samples, n.num_samples AS new_num_samples,
       o.num_detections AS old_num_detections, n.num_detections AS new_num_detections,
       o.mean_concentration AS old_mean_concentration,
       n.mean_concentration AS new_mean_concentration
FROM ({AREA_TABLE_SQL}) o FULL JOIN ({REVISED_AREA_TABLE_SQL}) n USING (zip3, contaminant)"""

REGISTRY_HISTORY_SQL = f"""
WITH last_of_day AS (
    SELECT * FROM {FILINGS} WHERE pwsid IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY pwsid, effective_date)),
changes AS (
    SELECT * FROM last_of_day WINDOW filed AS (PARTITION BY pwsid ORDER BY effective_date)
    QUALIFY row_number() OVER filed = 1
        OR population IS DISTINCT FROM lag(population) OVER filed
        OR gw_sw_code IS DISTINCT FROM lag(gw_sw_code) OVER filed
        OR connections IS DISTINCT FROM lag(connections) OVER filed)
SELECT pwsid, effective_date AS valid_from, lead(effective_date) OVER in_order AS valid_to,
       row_number() OVER in_order AS version_number, population AS population_served,
       gw_sw_code AS water_source_type, connections AS service_connections
FROM changes WINDOW in_order AS (PARTITION BY pwsid ORDER BY effective_date)"""
