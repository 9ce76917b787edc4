"""DuckDB SQL equivalents of the queries in :mod:`aquatally.plans.exposure`."""

from aquatally.plans.cleaning_sql import (
    AREA_TABLE_SQL,
    LOCATED_SUMMARY_SQL,
    SAMPLE_SUMMARY_SQL,
    SYSTEM_TABLE_SQL,
)
from aquatally.plans.inputs_sql import (
    CONTAMINANTS,
    POPULATIONS,
    READINGS,
    WATER_SYSTEMS,
    ZIPS,
    listed,
    weighted_mean,
)
from aquatally.vocabulary import COMMON_CONTAMINANTS

_WEIGHTED_METRICS = f"""count(*) AS num_systems, sum(population) AS population_served,
    {weighted_mean("mean_concentration")} AS mean_concentration,
    {weighted_mean("detection_rate")} AS detection_rate"""
_IS_COMMON = f"contaminant IN ({listed(COMMON_CONTAMINANTS)})"
_MEAN_COLUMNS = ", ".join(
    f"max(mean_concentration) FILTER (contaminant = '{name}') AS mean_{name.lower()}"
    for name in COMMON_CONTAMINANTS
)

WEIGHTED_ROWS = f"""(
    SELECT zip3, contaminant, pwsid, mean_concentration, detection_rate,
           sum(population) AS population
    FROM ({SYSTEM_TABLE_SQL}) JOIN {WATER_SYSTEMS} USING (pwsid)
    WHERE population > 0 GROUP BY ALL)"""

STATE_EXPOSURE_ROLLUP_SQL = f"""
WITH systems AS MATERIALIZED (
    SELECT state, contaminant, pwsid, mean_concentration, detection_rate, population
    FROM ({SYSTEM_TABLE_SQL}) JOIN {POPULATIONS} USING (pwsid) WHERE mean_concentration IS NOT NULL)
SELECT rollup_level, state, contaminant, {_WEIGHTED_METRICS}
FROM (SELECT 'state' AS rollup_level, * FROM systems WHERE state IS NOT NULL
      UNION SELECT 'nation', * REPLACE ('ALL' AS state) FROM systems)
GROUP BY rollup_level, state, contaminant"""

AREA_EXPOSURE_APPORTIONED_SQL = f"""
WITH shares AS (
    SELECT pwsid, zip5, population / count(*) OVER (PARTITION BY pwsid) AS people
    FROM {ZIPS} JOIN {POPULATIONS} USING (pwsid))
SELECT zip3, contaminant, {_WEIGHTED_METRICS}
FROM ({SAMPLE_SUMMARY_SQL})
JOIN (SELECT pwsid, substr(zip5, 1, 3) AS zip3, sum(people) AS population FROM shares GROUP BY ALL)
    USING (pwsid)
WHERE mean_concentration IS NOT NULL GROUP BY zip3, contaminant"""

ZIP5_EXPOSURE_SQL = f"""
SELECT zip5, contaminant, {_WEIGHTED_METRICS}, max(max_concentration) AS peak_concentration
FROM ({SAMPLE_SUMMARY_SQL}) JOIN {ZIPS} USING (pwsid) JOIN {POPULATIONS} USING (pwsid)
WHERE mean_concentration IS NOT NULL GROUP BY zip5, contaminant"""

AREA_CONTAMINANT_MATRIX_SQL = f"""
SELECT zip3, {_MEAN_COLUMNS},
       count(mean_concentration) FILTER ({_IS_COMMON}) AS num_measured,
       sum(mean_concentration) FILTER ({_IS_COMMON}) AS total_concentration,
       count(*) FILTER ({_IS_COMMON} AND num_detections > 0) AS num_detected
FROM ({AREA_TABLE_SQL}) GROUP BY zip3"""

IMPUTATION_SENSITIVITY_SQL = f"""
WITH means AS (
    SELECT pwsid, contaminant,
           avg(CASE WHEN detected THEN concentration ELSE mrl * 0 END) AS zero,
           avg(CASE WHEN detected THEN concentration ELSE mrl * 0.5 END) AS half,
           avg(CASE WHEN detected THEN concentration ELSE mrl END) AS whole
    FROM {READINGS} GROUP BY pwsid, contaminant)
SELECT zip3, contaminant, {weighted_mean("detection_rate")} AS detection_rate,
       {weighted_mean("zero")} AS mean_zero, {weighted_mean("half")} AS mean_half,
       {weighted_mean("mean_concentration")} AS mean_sqrt2, {weighted_mean("whole")} AS mean_limit
FROM {WEIGHTED_ROWS} JOIN means USING (pwsid, contaminant) GROUP BY zip3, contaminant"""

UNIT_CORRECTED_AREA_MEANS_SQL = f"""
WITH means AS (
    SELECT pwsid, contaminant, count(concentration) FILTER (units IN ('ng/L', 'mg/L')) AS converted,
           avg(CASE units WHEN 'ng/L' THEN concentration / 1000
                          WHEN 'mg/L' THEN concentration * 1000 ELSE concentration END) AS corrected
    FROM {READINGS} GROUP BY pwsid, contaminant)
SELECT zip3, contaminant, sum(converted)::BIGINT AS num_converted,
       {weighted_mean("mean_concentration")} AS published_mean,
       {weighted_mean("corrected")} AS corrected_mean,
       published_mean / nullif(corrected_mean, 0) AS inflation
FROM {WEIGHTED_ROWS} JOIN means USING (pwsid, contaminant) GROUP BY zip3, contaminant"""

SCREENING_EXCEEDANCE_SQL = f"""
SELECT zip3, contaminant, count(*) AS num_systems,
       coalesce(sum(population), 0) AS population_served,
       count(*) FILTER (mean_concentration > screening_level) AS num_above,
       coalesce(sum(population) FILTER (mean_concentration > screening_level), 0)
           AS population_above,
       population_above / nullif(population_served, 0) AS share_above
FROM ({LOCATED_SUMMARY_SQL}) JOIN {CONTAMINANTS} USING (contaminant)
LEFT JOIN {POPULATIONS} USING (pwsid)
WHERE mean_concentration IS NOT NULL AND screening_level > 0 GROUP BY zip3, contaminant"""

AREA_DOMINANT_SYSTEM_SQL = f"""
WITH ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY zip3, contaminant ORDER BY population DESC, pwsid)
                  AS place
    FROM {WEIGHTED_ROWS})
SELECT zip3, contaminant, num_systems, areas.mean_concentration, pwsid AS dominant_pwsid,
       population / population_served AS weight_share, mean_without
FROM ({AREA_TABLE_SQL}) areas
JOIN (SELECT * FROM ranked WHERE place = 1) USING (zip3, contaminant)
LEFT JOIN (SELECT zip3, contaminant, {weighted_mean("mean_concentration")} AS mean_without
           FROM ranked WHERE place > 1 GROUP BY zip3, contaminant) USING (zip3, contaminant)"""

TOP_SYSTEMS_BY_STATE_SQL = f"""
SELECT state, contaminant,
       row_number() OVER (PARTITION BY state, contaminant ORDER BY max_concentration DESC, pwsid)
           AS system_rank,
       pwsid, max_concentration, mean_concentration, has_pfas_treatment,
       population AS population_served
FROM (SELECT DISTINCT * EXCLUDE (zip3) FROM ({SYSTEM_TABLE_SQL}))
LEFT JOIN {POPULATIONS} USING (pwsid)
WHERE state IS NOT NULL AND max_concentration IS NOT NULL AND num_detections > 0
QUALIFY system_rank <= 10"""
